"""Seven-field CSV analyzer reports (comma or semicolon separated).

Per line: the separator is ';' when unquoted semicolons outnumber unquoted
commas, else ','.  A quote toggles quoting anywhere; inside quotes '""' is a
literal quote.  A line that does not give seven fields and does not start with
a quote is retried with a quote prepended (same separator).  Lines giving
seven fields whose line and column are positive 32-bit integers are kept, with
every field trimmed.

Quote handling without a character loop: splitting a line on '"' gives
segments whose odd positions are quoted; an empty even segment between two
quotes is a literal quote.  Separators in even segments are field breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegauge.functions.numbers import checked_int
from codegauge.functions.text import ctl_trim, is_blank
from codegauge.operators.report_lines import REPORT, report_lines

CSV_COLUMNS = ["project_id", "report_id", "tool", "line_no", "file", "line", "column", "key",
               "label", "rule", "message"]
FIELD_BREAK = "\n"  # never inside a report line, which was split at line breaks


def _segments(line: Column) -> Column:
    return F.split(line, '"', -1)


def _unquoted_count(line: Column, sep: str) -> Column:
    segs = _segments(line)
    counts = F.transform(segs, lambda s, i: F.when(
        i % 2 == 0, F.length(s) - F.length(F.replace(s, F.lit(sep), F.lit("")))).otherwise(0))
    return F.aggregate(counts, F.lit(0), lambda acc, x: acc + x)


def _fields(line: Column, sep: Column) -> Column:
    segs = _segments(line)
    n = F.size(segs)
    pieces = F.transform(segs, lambda s, i: (
        F.when(i % 2 == 1, s)
        .when((s == "") & (i > 0) & (i < n - 1), F.lit('"'))
        .otherwise(F.replace(s, sep, F.lit(FIELD_BREAK)))))
    return F.split(F.array_join(pieces, ""), FIELD_BREAK, -1)


def csv_report_rows(reports: DataFrame) -> DataFrame:
    """Parsed rows of reports with format 'csv' (input: project_id, report_id, tool, content)."""
    lines = report_lines(reports, "tool").where(~is_blank(F.col("text")))
    sep = F.when(_unquoted_count(F.col("text"), ";") > _unquoted_count(F.col("text"), ","),
                 F.lit(";")).otherwise(F.lit(","))
    first = lines.withColumn("sep", sep).withColumn("fields", _fields(F.col("text"), F.col("sep")))
    retried = first.withColumn("fields", F.when(
        (F.size("fields") != 7) & ~F.col("text").startswith('"'),
        _fields(F.concat(F.lit('"'), F.col("text")), F.col("sep"))).otherwise(F.col("fields")))
    f = [ctl_trim(F.get("fields", F.lit(i))) for i in range(7)]
    parsed = retried.where(F.size("fields") == 7).select(
        *REPORT, "tool", "line_no", f[0].alias("file"),
        checked_int(f[1]).alias("line"), checked_int(f[2]).alias("column"),
        f[3].alias("key"), f[4].alias("label"), f[5].alias("rule"), f[6].alias("message"))
    return parsed.where((F.col("line") > 0) & (F.col("column") > 0)).select(*CSV_COLUMNS)
