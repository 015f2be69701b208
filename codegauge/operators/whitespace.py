"""Repair trailing blanks and tabs in source texts, and nothing else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegauge.operators.lines import LINE_BREAK
from codegauge.operators.rules import TAB, TRAILING_WHITESPACE

# Comments, string literals, character literals (none starts after a word, ')' or ']') and the text between them.
PIECE = "|".join([r"--[\s\S]*+", r'"(?:[^"]++|"")*+"', r"(?<![\p{L}\p{Nl}\p{Mn}\p{Mc}\p{Nd}\p{Pc})\]])'[\s\S]'", r"""[^-"']++""", r"[\s\S]"])


def without_tabs(line: Column, tab_width: int) -> Column:
    """``line`` with spaces up to the next multiple of ``tab_width`` for each tab outside string and character literals.

    After a tab the column is a multiple again, so the text since the last tab
    alone tells how many spaces the next one needs.
    """
    # No line holds a line feed, which therefore can mark the tabs to replace.
    quoted = lambda piece: F.substring(piece, 1, 1).isin('"', "'") & (F.length(piece) > 1)
    pieces = F.transform(F.regexp_extract_all(line, F.lit(PIECE), 0),
                         lambda p: F.when(quoted(p), p).otherwise(F.translate(p, "\t", "\n")))
    parts = F.split(F.array_join(pieces, ""), "\n", -1)
    return F.array_join(F.transform(parts, lambda part, i: F.when(i == F.size(parts) - 1, part).otherwise(
        F.concat(part, F.repeat(F.lit(" "), F.lit(tab_width) - F.length(part) % tab_width)))), "")


def repair_whitespace(sources: DataFrame, active: DataFrame, tab_width: int = 3) -> DataFrame:
    """project_id, path, changed_lines, content of every file whose text changes; other columns of ``sources`` stay.

    Lines lose the spaces and tabs at their end where that rule is active, then
    tabs become spaces where the tab rule is.  Line ends stay as they are.
    """
    rules = active.groupBy("project_id").agg(F.bool_or(F.col("rule_id") == TRAILING_WHITESPACE).alias("cut"),
                                             F.bool_or(F.col("rule_id") == TAB).alias("expand"))

    def repaired(line: Column) -> Column:
        cut = F.when(F.col("cut") & line.rlike(r"[ \t]\z"), F.regexp_replace(line, r"(?<![ \t])[ \t]++\z", "")).otherwise(line)
        return F.when(F.col("expand") & cut.contains("\t"), without_tabs(cut, tab_width)).otherwise(cut)

    touched = sources.where(F.col("content").rlike("\t|[ \t](\r|\n|\\z)")).join(rules, "project_id")
    lines = touched.withColumn("old", F.split("content", LINE_BREAK, -1)).withColumn("new", F.transform("old", repaired))
    ends = F.array_append(F.regexp_extract_all(F.col("content"), F.lit(LINE_BREAK), 0), F.lit(""))
    changed = F.size(F.filter(F.zip_with("old", "new", lambda a, b: a != b), lambda differs: differs))
    return (lines.withColumn("changed_lines", changed).where(F.col("changed_lines") > 0)
            .withColumn("content", F.array_join(F.zip_with("new", ends, lambda line, end: F.concat(line, end)), ""))
            .drop("old", "new", "cut", "expand"))
