"""String expressions: UTF-16 lengths, control-character trimming, blank tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020, the set Java's String.trim() removes.
_CTL_EDGES = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return F.shiftright(F.octet_length(F.encode(col, "UTF-16BE")), 1).cast("int")


def ctl_trim(col: Column) -> Column:
    """Trim characters up to U+0020 from both ends (Spark's trim keeps tabs)."""
    return F.regexp_replace(col, _CTL_EDGES, "")


def is_blank(col: Column) -> Column:
    """True when NULL or nothing but whitespace/control characters."""
    return F.coalesce(F.regexp_replace(col, r"^[\s\x00-\x20]+|[\s\x00-\x20]+$", "") == "", F.lit(True))


def not_blank(col: Column) -> Column:
    return ~is_blank(col)


def text_or_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def decode_utf8(binary: Column) -> Column:
    """Decode UTF-8 bytes; NULL when the bytes are not valid UTF-8.

    A leading byte-order mark is removed.
    """
    as_text = binary.cast("string")
    return F.when(F.is_valid_utf8(as_text), F.regexp_replace(as_text, "^﻿", ""))


def join_nonblank(pieces: list[tuple[str, Column]]) -> Column:
    """Concatenate ``label + value`` for every value that is not blank."""
    parts = [F.when(not_blank(value), F.concat(F.lit(label), value)).otherwise(F.lit(""))
             for label, value in pieces]
    return F.concat(*parts)
