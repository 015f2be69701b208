"""Syntax-highlighting spans and copy-detection token images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegauge.operators.lexing import RESERVED_WORDS

FILE = ["project_id", "path"]
_CONSTANT_WORDS = ["true", "false", "null"]


def syntax_highlights(tokens: DataFrame) -> DataFrame:
    """project_id, path, line, start_offset, end_offset, kind.

    First matching rule: comment -> COMMENT; the word 'pragma' and the next
    non-comment token -> ANNOTATION; string -> STRING; number, character and
    true/false/null -> CONSTANT; other reserved words -> KEYWORD.  ``after_pragma``
    of the tokens tells what follows the word, so nothing is sorted.
    """
    code = F.col("kind") != "comment"
    word = F.when(F.col("kind") == "word", F.lower("text"))
    kind = (F.when(~code, F.lit("COMMENT"))
            .when((word == "pragma") | F.col("after_pragma"), F.lit("ANNOTATION"))
            .when(F.col("kind") == "string", F.lit("STRING"))
            .when(F.col("kind").isin("number", "char") | word.isin(*_CONSTANT_WORDS), F.lit("CONSTANT"))
            .when(word.isin(*RESERVED_WORDS), F.lit("KEYWORD")))
    return (tokens.select(*FILE, "line", "start_offset", "end_offset", kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


def copy_detection_tokens(tokens: DataFrame) -> DataFrame:
    """Non-comment tokens with a normalized image: '$NUMBER' or the lower-cased text."""
    image = F.when(F.col("kind") == "number", F.lit("$NUMBER")).otherwise(F.lower("text"))
    return tokens.where(F.col("kind") != "comment").select(
        *FILE, "line", "start_offset", "end_offset", image.alias("image"))
