"""Physical lines of source files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegauge.functions.text import utf16_length

# CRLF, a lone CR or a lone LF ends a line.
LINE_BREAK = "\r\n|\r|\n"


def source_lines(sources: DataFrame) -> DataFrame:
    """One row per physical line: project_id, path, line (from 1), text.

    The piece after a final line break is kept as an empty last line, so empty
    content gives one empty line.  Exploding keeps the input partitioning, so
    lines stay with their file.
    """
    return (sources
            .select("project_id", "path",
                    F.posexplode(F.split(F.col("content"), LINE_BREAK, -1)).alias("pos", "text"))
            .select("project_id", "path", (F.col("pos") + 1).cast("int").alias("line"), "text"))


def line_facts(text: Column) -> dict[str, Column]:
    """What the line rules ask of a line, in UTF-16 units: its width, its first tab, and where blanks at its end start."""
    tail = F.regexp_replace(text, r"(?<![ \t])[ \t]++\z", "")
    return {"width": utf16_length(text),
            "tab_at": F.when(F.instr(text, "\t") > 0, utf16_length(F.substring_index(text, "\t", 1))),
            "tail_at": F.when(text.rlike(r"[ \t]\z"), utf16_length(tail))}


def measured_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with the facts of each line in place of its text."""
    return lines.select("project_id", "path", "line", *[c.alias(name) for name, c in line_facts(F.col("text")).items()])


def line_width(lines: DataFrame) -> Column:
    """The UTF-16 length of each line, of which ``lines`` hold the ``width`` or the text."""
    return F.col("width") if "width" in lines.columns else utf16_length(F.col("text"))
