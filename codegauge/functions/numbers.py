"""Numeric expressions: checked integer parsing and half-up millisecond rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from codegauge.functions.text import ctl_trim

_INT_TEXT = r"^[+-]?[0-9]+$"


def checked_int(text: Column) -> Column:
    """A trimmed decimal integer with optional sign that fits 32 bits, else NULL.

    '+90' is 90; '1e3', '5.0', '' and values beyond 32 bits are NULL.
    """
    trimmed = ctl_trim(text)
    return F.when(trimmed.rlike(_INT_TEXT), trimmed.try_cast("int"))


def checked_long(text: Column) -> Column:
    trimmed = ctl_trim(text)
    return F.when(trimmed.rlike(_INT_TEXT), trimmed.try_cast("long"))


def seconds_to_ms(seconds: Column) -> Column:
    """Seconds (decimal) to milliseconds, rounding half up: floor(s * 1000 + 0.5)."""
    return F.floor(seconds * F.lit(1000) + F.lit(0.5)).cast("long")
