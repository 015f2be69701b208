"""Lenient readers of JSON values held as VARIANT.

Reports are parsed once with ``from_json`` into a struct of VARIANT leaves
(duplicate keys keep the last value, text after the root object is ignored);
these helpers then read a leaf only when it has the expected JSON type:
texts must be JSON strings (else ''), numbers must be JSON numbers (truncated
toward zero to a 32-bit integer, else NULL), and a flag is set only by the
literal ``true``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = r"^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)"


def vget(v: Column, path: str) -> Column:
    """The sub-value at a JSONPath-like ``path`` ('$.a.b', '$[0]'), as VARIANT."""
    return F.try_variant_get(v, path, "variant")


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def vtext(v: Column, key: str | None = None) -> Column:
    leaf = vget(v, f"$.{key}") if key else v
    return F.coalesce(F.when(vtype(leaf) == "STRING", F.try_variant_get(leaf, "$", "string")), F.lit(""))


def vnumber(v: Column, key: str | None = None) -> Column:
    """A JSON number truncated toward zero to int; NULL for anything else or overflow."""
    leaf = vget(v, f"$.{key}") if key else v
    as_double = F.when(vtype(leaf).rlike(_NUMERIC), F.try_variant_get(leaf, "$", "double"))
    return as_double.try_cast("int")


def vnumber_overflows(v: Column, key: str | None = None) -> Column:
    """True when the leaf is a JSON number outside the 32-bit range."""
    leaf = vget(v, f"$.{key}") if key else v
    as_double = F.when(vtype(leaf).rlike(_NUMERIC), F.try_variant_get(leaf, "$", "double"))
    return F.coalesce(as_double.isNotNull() & as_double.try_cast("int").isNull(), F.lit(False))


def vtrue(v: Column, key: str) -> Column:
    leaf = vget(v, f"$.{key}")
    return F.coalesce((vtype(leaf) == "BOOLEAN") & F.try_variant_get(leaf, "$", "boolean"), F.lit(False))


def vitems(v: Column) -> Column:
    """The elements of a JSON array (empty for anything else)."""
    return F.coalesce(F.when(vtype(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>")),
                      F.array().cast("array<variant>"))


def vis_array(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))
