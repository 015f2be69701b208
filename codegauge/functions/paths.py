"""Path expressions: lexical normalization and resolution against a base folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _collapse(segments: Column) -> Column:
    """Drop empty and '.' segments and cancel 'name/..' pairs, like a path stack."""
    def step(acc, seg):
        pop = (seg == "..") & (F.size(acc) > 0) & (F.element_at(acc, -1) != "..")
        return (F.when((seg == "") | (seg == "."), acc)
                .when(pop, F.slice(acc, 1, F.size(acc) - 1))
                .otherwise(F.array_append(acc, seg)))
    return F.aggregate(segments, F.array().cast("array<string>"), step)


def normalize_path(path: Column) -> Column:
    """Lexically normalize a '/'-separated path; keeps a leading '/'."""
    joined = F.array_join(_collapse(F.split(path, "/")), "/")
    return F.when(path.startswith("/"), F.concat(F.lit("/"), joined)).otherwise(joined)


def resolve_path(path: Column, base_dir: Column) -> Column:
    """``path`` as is when absolute, else ``base_dir/path``; then normalized."""
    full = F.when(path.startswith("/"), path).otherwise(F.concat(base_dir, F.lit("/"), path))
    return normalize_path(full)


def slashes(path: Column) -> Column:
    """Read a backslash as a path separator."""
    return F.translate(path, "\\", "/")


def last_segment(path: Column) -> Column:
    """The part after the last '/' (a backslash is not a separator here)."""
    return F.element_at(F.split(path, "/"), -1)


def slash_suffixes(path: Column) -> Column:
    """Every tail of ``path`` that follows a '/', longest first.

    'a/b/c' gives ['b/c', 'c']; used to turn an 'ends with /x' test into an
    equi-join on the tail.
    """
    parts = F.split(path, "/")
    n = F.size(parts)
    tails = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                        lambda i: F.when(i <= n, F.array_join(F.slice(parts, i, n), "/")))
    return F.filter(tails, lambda t: t.isNotNull())
