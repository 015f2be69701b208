"""Reading project folders from disk into the input-table shapes."""

import os
import tempfile
from datetime import datetime

from codegauge.plans.analyze import SourceAnalysis
from codegauge.operators import rules as R
from codegauge.sources.disk import list_files, scan_project_tree
from codegauge.sources.reports import report_inventory
from codegauge.sources.tables import CODE_PROJECTS, REPORT_MANIFEST, RULE_OVERRIDES, read_tables


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_project_tree_feeds_the_pipelines(spark, data_root):
    root = tempfile.mkdtemp(prefix="codegauge-tree-")
    outer, inner = os.path.join(root, "outer"), os.path.join(root, "outer", "inner")
    write(outer, "src/main.adb", "procedure Main is\nbegin\n\tgoto Done;\nend Main;\n")
    write(outer, "src/sub/util.ads", "package Util is\nend Util;\n")
    write(outer, "src/x+y.adb", "procedure X is begin null; end X;\n")
    write(outer, "src/with space.adb", "procedure W is begin null; end W;\n")
    write(outer, "src/notes.txt", "not Ada\n")
    write(outer, "tests/t.adb", "procedure T is begin null; end T;\n")
    write(outer, "reports/findings.csv", "src/main.adb:3:2:Check:ERROR:Rule:message\n")
    write(outer, "src/empty.adb", "")
    write(outer, "src/_under.adb", "")
    write(outer, "src/.hidden/100%41 [a] é.adb", "procedure H is begin null; end H;\n")
    with open(os.path.join(outer, "src/bytes.adb"), "wb") as f:
        f.write(b"procedure \xff")
    os.symlink(outer, os.path.join(outer, "src", "loop"))
    write(root, "elsewhere.csv", "src/main.adb,3,2,Check,ERROR,Rule,message\n")
    write(inner, "c.adb", "procedure C is begin null; end C;\n")

    now = datetime(2026, 1, 1)
    projects = spark.createDataFrame(
        [(1, "outer", outer, ["src"], ["tests"], None, now), (3, "gone", f"{root}/gone", ["."], [], None, now),
         (2, "inner", inner, ["."], [], ".adb", now)], CODE_PROJECTS)
    manifest = spark.createDataFrame(
        [(1, "adacontrol", f"reports/findings.csv, reports/absent.csv, {root}/elsewhere.csv", None)], REPORT_MANIFEST)
    base = read_tables(spark, os.path.join(data_root, "sf0.001")).with_frames(
        code_projects=projects, report_manifest=manifest,
        rule_overrides=spark.createDataFrame([], RULE_OVERRIDES))

    tables = scan_project_tree(spark, base)
    files = {(r.project_id, r.rel_path) for r in list_files(projects).collect()}
    assert (1, "src/x+y.adb") in files and (1, "src/with space.adb") in files
    assert (1, "inner/c.adb") in files and (2, "c.adb") in files
    assert all(r.abs_path.startswith(root) for r in tables.source_files.collect())

    analysis = SourceAnalysis(tables)
    main = {(r.project_id, r.path) for r in analysis.sources.collect()}
    assert main == {(1, "src/main.adb"), (1, "src/sub/util.ads"), (1, "src/x+y.adb"), (1, "src/with space.adb"), (2, "c.adb"),
                    (1, "src/empty.adb"), (1, "src/_under.adb"), (1, "src/.hidden/100%41 [a] é.adb")}
    assert [(r.path, r.reason) for r in analysis.quarantine.collect()] == [("src/bytes.adb", "not_utf8")]
    found = {(r.path, r.rule_id, r.line, r.start_offset) for r in analysis.violations().collect()}
    assert {(R.TAB, 3, 0), (R.GOTO, 3, 1)} <= {v[1:] for v in found if v[0] == "src/main.adb"}
    sizes = {r.path: (r.lines, r.complexity) for r in analysis.metrics.collect()}
    assert sizes["src/empty.adb"] == (0, 1) and len(sizes) == 8

    inventory = {r.report_path: r.status for r in
                 report_inventory(tables.projects, tables.report_manifest, tables.report_files).collect()}
    assert inventory == {"reports/findings.csv": "ok", "reports/absent.csv": "missing", f"{root}/elsewhere.csv": "ok"}
