"""Follow issues and quoted lines from one state of the sources to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codegauge.functions.text import ctl_trim
from codegauge.operators.rules import COMPLEX_FILE, LONG_FILE

FILE = ["project_id", "path"]
MATCH = [*FILE, "rule_id", "said", "nth"]


def _keyed(issues: DataFrame, lines: DataFrame) -> DataFrame:
    """Issues under what stays the same when their line moves; the text counts without its blanks."""
    said = lines.select(*FILE, "line", F.regexp_replace("text", "[ \t]+", "").alias("said"))
    on_lines = issues.where(~F.col("rule_id").isin(LONG_FILE, COMPLEX_FILE)).join(said, [*FILE, "line"])
    on_files = issues.where(F.col("rule_id").isin(LONG_FILE, COMPLEX_FILE)).withColumn("said", F.lit(""))
    order = Window.partitionBy(*FILE, "rule_id", "said").orderBy("line", "start_offset")
    columns = [*FILE, "rule_id", "said", "line", "start_offset"]
    return on_lines.select(columns).unionByName(on_files.select(columns)).withColumn("nth", F.row_number().over(order))


def compare_issues(earlier: DataFrame, earlier_lines: DataFrame, later: DataFrame, later_lines: DataFrame) -> DataFrame:
    """project_id, path, rule_id, status, earlier_line, later_line of the issues of two versions.

    An issue is known ('open') when the other version has one of the same rule
    on a line of the same text in the same file; several are paired in order.
    The others are 'new' or 'fixed'.  Issues of whole files need no line.
    ``earlier`` and ``later`` are anchored issues, the others the lines they lie on.
    """
    before = _keyed(earlier, earlier_lines).select(*MATCH, F.col("line").alias("earlier_line"))
    after = _keyed(later, later_lines).select(*MATCH, F.col("line").alias("later_line"))
    status = (F.when(F.col("earlier_line").isNull(), "new").when(F.col("later_line").isNull(), "fixed").otherwise("open"))
    return before.join(after, MATCH, "full").select(*FILE, "rule_id", status.alias("status"), "earlier_line", "later_line")


def locate_quotes(quotes: DataFrame, lines: DataFrame) -> DataFrame:
    """``quotes`` (project_id, path, line, source and more) with current_line and status instead of source.

    ``current_line`` is the line that now reads as ``source``, blanks and control
    characters at both ends aside: the nearest to ``line``, the smaller of two.

    Quotes and lines of one text are walked in order, so a line that occurs
    thousands of times is never paired with thousands of quotes.
    """
    others = [c for c in quotes.columns if c not in (*FILE, "line", "source")]
    asked = quotes.select(*FILE, ctl_trim(F.col("source")).alias("said"), F.coalesce("line", F.lit(0)).alias("at"),
                          F.struct("line", *others).alias("quote"))
    given = (lines.select(*FILE, ctl_trim(F.col("text")).alias("said"), F.col("line").alias("at"))
             .join(asked.select(*FILE, "said").distinct(), [*FILE, "said"], "left_semi"))
    order = Window.partitionBy(*FILE, "said").orderBy("at", F.col("quote").isNotNull())
    place = F.when(F.col("quote").isNull(), F.col("at"))
    walked = asked.unionByName(given, allowMissingColumns=True).withColumns({
        "above": F.last(place, True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "below": F.first(place, True).over(order.rowsBetween(0, Window.unboundedFollowing))})
    nearest = (F.when(F.col("above").isNull(), F.col("below")).when(F.col("below").isNull(), F.col("above"))
               .when(F.col("at") - F.col("above") <= F.col("below") - F.col("at"), F.col("above")).otherwise(F.col("below")))
    found = walked.where(F.col("quote").isNotNull()).select(*FILE, "quote.*", nearest.alias("current_line"))
    status = (F.when(F.col("current_line").isNull(), "gone")
              .when(F.col("current_line").eqNullSafe(F.col("line")), "in_place").otherwise("moved"))
    return found.withColumn("status", status)
