"""Report inventory: each project's configured report paths, resolved and checked.

The report path setting of a tool is a raw comma-separated list.  Every kept
entry is one report (a path listed twice is two reports), resolved against the
project folder and matched to the report files found on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegauge.functions.paths import resolve_path
from codegauge.functions.text import ctl_trim
from codegauge.joins import bounded_broadcast

INVENTORY_COLUMNS = ["project_id", "tool", "report_id", "report_path", "resolved_path", "status",
                     "content", "fail_on_error"]


def listed_reports(projects: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per kept entry of report_paths, with its 0-based position."""
    entries = F.filter(F.transform(F.split(F.col("report_paths"), ","), lambda e: ctl_trim(e)),
                       lambda e: e != "")
    bases = bounded_broadcast(projects.select("project_id", "base_dir"))
    listed = (manifest.dropDuplicates(["project_id", "tool"])
              .join(bases, "project_id")
              .select("project_id", "tool", "fail_on_error", "base_dir",
                      F.posexplode(entries).alias("position", "report_path")))
    return listed.select(
        "project_id", "tool", "fail_on_error", "report_path",
        F.concat(F.col("tool"), F.lit(":"), F.col("position").cast("string")).alias("report_id"),
        resolve_path(F.col("report_path"), F.col("base_dir")).alias("resolved_path"))


def report_inventory(projects: DataFrame, manifest: DataFrame, report_files: DataFrame) -> DataFrame:
    """project_id, tool, report_id, report_path, resolved_path, status, content, fail_on_error.

    status is 'missing' (no such file), 'empty' (no bytes or only whitespace),
    'not_utf8' or 'ok'; content is the decoded text of usable reports.
    """
    listed = listed_reports(projects, manifest)
    # Only listed files are looked at: the contents of the others are never dealt out.
    wanted = bounded_broadcast(listed.select("project_id", F.col("resolved_path").alias("abs_path")).distinct())
    files = (report_files.join(wanted, ["project_id", "abs_path"], "left_semi")
             .groupBy("project_id", F.col("abs_path").alias("resolved_path"))
             .agg(F.any_value("content").alias("bytes")))
    joined = listed.join(files, ["project_id", "resolved_path"], "left")
    text = F.col("bytes").cast("string")
    status = (F.when(F.col("bytes").isNull(), F.lit("missing"))
              .when(F.octet_length("bytes") == 0, F.lit("empty"))
              .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
              .when(text.rlike(r"^[\s\x00-\x20]*$"), F.lit("empty"))
              .otherwise(F.lit("ok")))
    return (joined.withColumn("status", status)
            .withColumn("content", F.when(F.col("status") == "ok", text))
            .select(*INVENTORY_COLUMNS))
