"""Odd reports and sources, all made up for the tests, with the rows expected of them."""

import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from codegauge.operators import structured_reports as sr
from codegauge.operators.anchor import anchor_ranges, imported_range
from codegauge.operators.console_reports import console_declared_counts, console_findings, console_obligations, has_console_entries
from codegauge.operators.duplicates import duplicate_blocks


def reports(spark, *contents):
    return spark.createDataFrame([(1, str(i), c) for i, c in enumerate(contents)], "project_id bigint, report_id string, content string")


def test_a_repeated_key_costs_no_finding(spark):
    found = sr.json_report_findings(reports(spark, '{"findings":[{"file":"a","file":"b","line":3},{"file":"c"},7]}')).orderBy("ordinal")
    assert [(r.ordinal, r.file, r.line) for r in found.collect()] == [(0, "b", 3), (1, "c", None), (2, "", None)]
    result = '{"ruleId":"x","ruleId":"%s","locations":[{"physicalLocation":{"artifactLocation":{"uri":"f"}}}]}'
    sarif = '{"runs":[{"results":[%s,%s],"properties":{"proofObligations":[{"kind":"k","kind":"l"}]}}]}' % (result % "r1", result % "r2")
    assert {r.rule_id for r in sr.sarif_report_findings(reports(spark, sarif)).collect()} == {"r1", "r2"}
    assert [r.kind for r in sr.sarif_report_obligations(reports(spark, sarif)).collect()] == ["l"]
    assert sr.sarif_declared_counts(reports(spark, sarif)).first().obligations == 1


def test_a_string_is_no_object(spark):
    inner = json.dumps({"file": "x", "id": "r", "kind": "k", "ruleId": "r", "locations": [{}]})
    elements = [inner, {"file": "y", "id": "s", "kind": "l"}, " " + inner, 7]
    found = sr.json_report_findings(reports(spark, json.dumps({"findings": elements}))).orderBy("ordinal")
    assert [r.file for r in found.collect()] == ["", "y", "", ""]
    found = sr.json_report_obligations(reports(spark, json.dumps({"proofObligations": elements}))).orderBy("ordinal")
    assert [r.kind for r in found.collect()] == ["", "l", "", ""]
    sarif = reports(spark, json.dumps({"runs": [{"tool": {"driver": {"rules": elements}}, "results": elements,
                                                 "properties": {"proofObligations": elements}}]}), json.dumps({"runs": [inner]}), '{"runs":[]}')
    assert {r.rule_id for r in sr.sarif_rule_descriptions(sarif).collect()} == {"", "s"}
    assert sr.sarif_report_findings(sarif).count() == 0
    assert [r.kind for r in sr.sarif_report_obligations(sarif).orderBy("ordinal").collect()] == ["", "l", "", ""]
    assert [r.obligations for r in sr.sarif_declared_counts(sarif).orderBy("report_id").collect()] == [4, 0, None]


def test_a_large_report_keeps_all_findings(spark):
    finding = json.dumps({"file": "a.adb", "line": 1, "message": "m" * 1000})
    large = reports(spark, "x").withColumn("content", F.concat(F.lit('{"findings":['), F.repeat(F.lit(finding + ","), 139_999), F.lit(finding + "]}")))
    assert sr.json_report_findings(large).count() == 140_000


def test_totals_stay_on_their_lines(spark):
    logs = ["Proof obligations\nTotal : 2\nViolations : 4", "Proof obligations\n\nTotal : 2", "Violations :\n7\nfiles scanned:3"]
    got = console_declared_counts(reports(spark, *logs)).orderBy("report_id").collect()
    assert [(r.files, r.violations, r.obligations) for r in got] == [(None, 4, 2), (None, None, None), (3, None, None)]


def test_a_huge_column_covers_the_line(spark):
    start, end = imported_range(F.col("column"), F.lit(3))
    rows = spark.createDataFrame([(1, "a", 1, 2147483647)], "project_id bigint, path string, line int, column int")
    lines = spark.createDataFrame([(1, "a", 1, "begin")], "project_id bigint, path string, line int, text string")
    got = anchor_ranges(rows.withColumns({"rng_start": start, "rng_end": end}), lines).first()
    assert (got.line, got.start_offset, got.end_offset) == (1, 0, 5)


@pytest.mark.parametrize("size", [1, 3, 7, 8])
def test_duplicates_match_brute_force(spark, size):
    rng = random.Random(size)
    files = {f: [rng.choice(["true", "false"]) for _ in range(25)] for f in "abcd"}
    tokens = [(1, f, i + 1, 0, t) for f, images in files.items() for i, t in enumerate(images)]
    got = duplicate_blocks(spark.createDataFrame(tokens, "project_id bigint, path string, line int, start_offset int, image string"), size)
    windows = [(f, i, tuple(t[i:i + size])) for f, t in files.items() for i in range(len(t) - size + 1)]
    seen = [w for _, _, w in windows]
    covered = {f: {k for g, i, w in windows if g == f and seen.count(w) > 1 for k in range(i + 1, i + size + 1)} for f in files}
    want = set()
    for f, lines in covered.items():
        for _, run in itertools.groupby(enumerate(sorted(lines)), lambda p: p[1] - p[0]):
            run = [line for _, line in run]
            want.add((f, run[0], run[-1]))
    assert {(r.path, r.start_line, r.end_line) for r in got.collect()} == want


@pytest.mark.parametrize("line,want", [
    ("a.adb:1:2: warning: m [R]", ("a.adb", 1, 2, "warning", "m", "R")),
    ("C:\\x y.adb:3:4: ERROR: see b:1:2: error: deep: [x] [R/2]  ", ("C:\\x y.adb:3:4: ERROR: see b", 1, 2, "error", "deep: [x]", "R/2")),
    ("a.adb:1:2: warning: odd \u2028 and \u0085 separators [R]", ("a.adb", 1, 2, "warning", "odd \u2028 and \u0085 separators", "R")),
    (":1:2:warning:[R]", ("", 1, 2, "warning", "", "R")),
    ("a.adb:99999999999:2: error: m [R]", ("a.adb", None, 2, "error", "m", "R")),
    ("1:2: warning: m [R]", None), ("a.adb:1:2: warning: m [R x]", None), ("a.adb:1:2: warning: m []", None), ("a.adb:1:2: note: m [R]", None),
    ("a.adb:1:b: warning: m [R]", None), ("a.adb:1:2: warning: m", None), ("a.adb:1:2: warning m [R]", None)])
def test_finding_headers(spark, line, want):
    found = [tuple(r) for r in console_findings(reports(spark, line)).select("file", "line", "column", "level", "message", "rule_id").collect()]
    assert found == ([want] if want else [])
    assert reports(spark, f"log\n{line}\nend").select(has_console_entries(F.col("content"))).first()[0] == bool(want)


@pytest.mark.parametrize("line,want", [
    ("    a.adb:1:2 [k] unproved", ("a.adb", 1, 2, "k", "unproved")),
    ("\t   my dir/a:b.adb:1:2\t[Range/Check]  proved-safe \t", ("my dir/a:b.adb", 1, 2, "Range/Check", "proved-safe")),
    ("        a.adb:1:2 [k] unproved", None), ("   a.adb:1:2 [k] unproved", None), ("    a.adb:1:2 [k k] unproved", None),
    ("    a.adb:1:2 [k] two words", None), ("    a.adb:1:2[k] unproved", None), ("    a.adb:1 [k] unproved", None), ("    [k] unproved", None)])
def test_obligation_headers(spark, line, want):
    log = f"{line}\n      Method:  x : y \n       why: too deep\n      why:\n      other: z\n      blocked AT:b"
    found = console_obligations(reports(spark, log)).collect()
    assert [(r.file, r.line, r.column, r.kind, r.outcome) for r in found] == ([want] if want else [])
    assert [(r.method, r.why, r.blocking_expression) for r in found] == ([("x : y", "", "b")] if want else [])


@pytest.mark.parametrize("line,want", [
    ("quality: Security (Low)", ("Security", "Low")), ("\t QUALITY:a(b) ", ("a", "b")), ("quality: a (b) c", ("", "")),
    ("quality: (b)", ("", "b")), ("quality: a (b) (c)", ("", "")), ("quality a (b)", ("", ""))])
def test_quality_lines(spark, line, want):
    found = console_findings(reports(spark, f"a.adb:1:2: warning: m [R]\n{line}")).first()
    assert (found.quality, found.quality_severity) == want
