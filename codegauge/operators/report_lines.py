"""Shared line handling of text reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT = ["project_id", "report_id"]

LINE_BREAK = "\r\n|\r|\n"
# Also vertical tabs, form feeds and the separators of Unicode.
ANY_LINE_BREAK = r"\R"


def report_lines(reports: DataFrame, *keep: str, line_break: str = LINE_BREAK) -> DataFrame:
    """One row per line of each report: line_no (from 1) and text.

    Lines end at CRLF, CR or LF, or at ``line_break``; a final line break adds
    no empty line.
    """
    parts = F.split(F.col("content"), line_break, -1)
    trimmed = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return (reports.select(*REPORT, *keep, F.posexplode(trimmed).alias("pos", "text"))
            .select(*REPORT, *keep, (F.col("pos") + 1).cast("int").alias("line_no"), "text"))


def is_number(text: Column) -> Column:
    return text.rlike(r"^[0-9]+\z")


def indent(text: Column) -> Column:
    """How many whitespace characters ``text`` starts with."""
    return F.length(text) - F.length(F.regexp_replace(text, r"^\s+", ""))


def without_end_blanks(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\s)\s++\z", "")


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))
