"""Duplicated blocks: line ranges covered by token runs repeated within a project.

A window is ``min_tokens`` consecutive copy-detection tokens of one file.  Its
64-bit fingerprint is built by doubling: the hash of 2n tokens is the hash of
the pair of hashes of n tokens, and two overlapping parts cover a length that is
no power of two.  Order counts, and the work per token grows with the logarithm
of the window.  Windows whose fingerprint occurs at least twice in
a project are duplicated; overlapping or touching line ranges of one file are
merged.  Occurrences are never paired up, so boilerplate repeated thousands of
times stays linear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE = ["project_id", "path"]
DEFAULT_MIN_TOKENS = 100


def duplicate_blocks(cpd_tokens: DataFrame, min_tokens: int = DEFAULT_MIN_TOKENS) -> DataFrame:
    """project_id, path, start_line, end_line of each maximal duplicated range."""
    k = int(min_tokens)
    if k < 1:
        raise ValueError("min_tokens must be positive")
    # Two numbers share one column where rows move or are sorted: first the line and offset of a token, then both lines of a window.
    pair = lambda high, low: F.shiftleft(high.cast("long"), 32) + low
    order = Window.partitionBy(*FILE).orderBy("at")
    hashed = cpd_tokens.select(*FILE, pair(F.col("line"), F.col("start_offset")).alias("at"), F.xxhash64("image").alias("h"))
    size = 1
    while 2 * size <= k:
        hashed = hashed.withColumn("h", F.xxhash64("h", F.lead("h", size).over(order)))
        size *= 2
    keyed = (hashed.select(*FILE, "at", F.shiftright(F.lead("at", k - 1).over(order), 32).alias("end_line"),
                           F.xxhash64("h", F.lead("h", k - size).over(order)).alias("h")).where("end_line is not null")
             .select(*FILE, pair(F.shiftright("at", 32), F.col("end_line")).alias("lines"), "h"))
    # Windows move once to where equal ones meet, each with its lines.
    alike = Window.partitionBy("project_id", "h")
    covered = keyed.withColumn("occurrences", F.count("*").over(alike)).where("occurrences > 1").select(*FILE, "lines").distinct()
    return merge_ranges(covered.select(*FILE, F.shiftright("lines", 32).alias("start_line"),
                                       F.col("lines").bitwiseAND(0xFFFFFFFF).alias("end_line")))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or touching [start_line, end_line] ranges per file."""
    order = Window.partitionBy(*FILE).orderBy("start_line", "end_line")
    reach = F.max("end_line").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (ranges.withColumn("reach", reach)
               .withColumn("new", F.col("reach").isNull() | (F.col("start_line") > F.col("reach") + 1))
               .withColumn("island", F.sum(F.col("new").cast("int")).over(
                   order.rowsBetween(Window.unboundedPreceding, 0))))
    return (islands.groupBy(*FILE, "island")
            .agg(F.min("start_line").alias("start_line"), F.max("end_line").alias("end_line"))
            .select(*FILE, F.col("start_line").cast("int"), F.col("end_line").cast("int")))
