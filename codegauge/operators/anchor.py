"""Fit issue positions onto real lines and valid ranges of those lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegauge.operators.lines import line_width

FILE = ["project_id", "path"]


def line_lengths(lines: DataFrame) -> DataFrame:
    """project_id, path, n (physical line count), widths (UTF-16 length per line).

    ``lines`` hold the ``width`` of each line or its text.  Where the first line of
    each file already has the ``widths`` of all, nothing is gathered.
    """
    if "widths" in lines.columns:
        return lines.where(F.col("widths").isNotNull()).select(*FILE, F.size("widths").alias("n"), "widths")
    per_file = lines.groupBy(*FILE).agg(
        F.sort_array(F.collect_list(F.struct("line", line_width(lines).alias("w")))).alias("ws"))
    return per_file.select(*FILE, F.size("ws").alias("n"),
                           F.transform("ws", lambda x: x.w).alias("widths"))


def builtin_range(start: Column, end: Column) -> tuple[Column, Column]:
    s = F.greatest(F.coalesce(start, F.lit(0)).cast("long"), F.lit(0))
    return s, F.greatest(s + 1, F.coalesce(end, s + 1))


def imported_range(column: Column, span: Column) -> tuple[Column, Column]:
    s = F.greatest(F.coalesce(column, F.lit(1)).cast("long") - 1, F.lit(0))
    return s, s + F.greatest(F.coalesce(span, F.lit(1)), F.lit(1))


def anchor_ranges(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Clamp ``line`` to the file and ``[rng_start, rng_end)`` to the line.

    ``rows`` carries project_id, path, line, rng_start and rng_end (already
    derived from the rule's or report's coordinates); other columns pass
    through.  A NULL line becomes 1; the line is clamped to [1, n].  A range
    ending past the line covers the whole line.  One output row per input row.
    """
    sized = rows.join(line_lengths(lines), FILE, "left")
    n = F.coalesce(F.col("n"), F.lit(1))
    line = F.least(F.greatest(F.coalesce(F.col("line"), F.lit(1)), F.lit(1)), n)
    width = F.coalesce(F.try_element_at(F.col("widths"), line), F.lit(0))
    past = F.col("rng_end") > width
    others = [c for c in rows.columns if c not in ("line", "rng_start", "rng_end")]
    return sized.select(
        *others, line.cast("int").alias("line"),
        F.when(past, F.lit(0)).otherwise(F.col("rng_start")).cast("int").alias("start_offset"),
        F.when(past, width).otherwise(F.col("rng_end")).cast("int").alias("end_offset"))
