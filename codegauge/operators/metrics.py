"""Per-file metrics: size, comments, null statements, subprogram bodies, complexity.

Every file has at least one line, so one aggregation over the marked elements of
all files gives a row for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE = ["project_id", "path"]
# Decision points beside exception handlers, which are counted on their own.
DECISION_KINDS = ["if", "elsif", "case", "for", "while", "bool_op"]

LINE_METRICS = ["lines", "ncloc", "comment_lines"]
STRUCTURE_METRICS = ["statements", "functions"]
FILE_METRICS = [*LINE_METRICS, *STRUCTURE_METRICS, "complexity"]


def file_metrics(marked: DataFrame, handlers: DataFrame) -> DataFrame:
    """One row per file: its metrics, and first_code_line, 1 without code.

    lines is the last line that holds a token; statements counts null
    statements, functions subprogram bodies; complexity is 1 and the number of
    decision points.
    """
    kind, construct = F.col("kind"), F.col("construct.kind")
    counts = marked.groupBy(*FILE).agg(
        F.coalesce(F.max(F.when(F.col("has_code") | (kind == "comment"), F.col("line"))), F.lit(0)).alias("lines"),
        F.count_if("has_code").alias("ncloc"),
        F.count_if(kind == "comment").alias("comment_lines"),
        F.count_if(construct == "null_stmt").alias("statements"),
        F.count_if(construct == "subp_body").alias("functions"),
        F.count_if(construct.isin(*DECISION_KINDS)).alias("decisions"),
        F.coalesce(F.min(F.when(F.col("has_code"), F.col("line"))), F.lit(1)).alias("first_code_line"))
    handled = handlers.groupBy(*FILE).agg(F.count("*").alias("handlers"))
    complexity = F.col("decisions") + F.coalesce("handlers", F.lit(0)) + 1
    return counts.join(handled, FILE, "left").withColumn("complexity", complexity).select(
        *FILE, *[F.col(c).cast("int").alias(c) for c in [*FILE_METRICS, "first_code_line"]])


def file_line_metrics(elements: DataFrame) -> DataFrame:
    """lines, ncloc and comment_lines per file, from elements that need no construct marks."""
    kind = F.col("kind")
    per_line = elements.groupBy(*FILE, "line").agg(F.bool_or(~kind.isin("comment", "line")).alias("code"),
                                                   F.bool_or(kind == "comment").alias("comment"))
    return per_line.groupBy(*FILE).agg(
        F.coalesce(F.max(F.when(F.col("code") | F.col("comment"), F.col("line"))), F.lit(0)).cast("int").alias("lines"),
        F.count_if("code").cast("int").alias("ncloc"), F.count_if("comment").cast("int").alias("comment_lines"))
