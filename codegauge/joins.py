"""Join helpers that broadcast a side only behind a measured size bound."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables beyond either bound take a shuffle join, which adaptive execution
# splits when one project holds most rows.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 100 * 1024 * 1024

# Rows and bytes of the frames checked so far, forgotten with the frame.
_measured: "weakref.WeakKeyDictionary[DataFrame, tuple[int, int]]" = weakref.WeakKeyDictionary()


def measured_size(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[int, int]:
    """Rows of ``df`` and their bytes as text, over up to ``max_rows + 1`` rows; remembered per frame."""
    size = _measured.get(df)
    if size is None:
        width = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))).cast("long")
        size = tuple(df.select(width.alias("width")).limit(max_rows + 1)
                     .agg(F.count("*"), F.coalesce(F.sum("width"), F.lit(0))).first())
        _measured[df] = size
    return size


def is_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` is within both bounds (an actual measurement)."""
    rows, size = measured_size(df, max_rows)
    return rows <= max_rows and size <= MAX_BROADCAST_BYTES


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` is within the bounds of rows and bytes, else ``df``.

    The size is an actual measurement (a cheap job over a small table,
    stopping after ``max_rows + 1`` rows), so the broadcast never grows past
    the bound as the data grows.
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def broadcast_part(df: DataFrame, whole: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df``, a filtered part of ``whole``, when ``whole`` is within the bound.

    Several parts of one measured table (e.g. one rule's projects out of all
    active rules) share a single measurement.
    """
    return F.broadcast(df) if is_bounded(whole, max_rows) else df
