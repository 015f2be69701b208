"""Selection of each project's main Ada source files (and those set aside).

A file is *main Ada* when it lies under one of the project's source folders,
under none of its test folders, and ends with one of the project's suffixes
(compared ignoring case).  Main files whose bytes cannot be analysed -- NULL
content or bytes that are not UTF-8 -- are quarantined with a reason instead of
being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegauge.functions.text import ctl_trim, decode_utf8
from codegauge.joins import bounded_broadcast

DEFAULT_SUFFIXES = (".adb", ".ads", ".ada")


def project_suffixes(raw: Column) -> Column:
    """Parse the raw comma-separated suffix setting into lower-case suffixes.

    Entries are trimmed, blanks dropped, a '.' added when missing and repeats
    removed; an unset or empty setting means the Ada defaults.
    """
    entries = F.transform(F.split(F.coalesce(raw, F.lit("")), ","), lambda e: F.lower(ctl_trim(e)))
    kept = F.filter(entries, lambda e: e != "")
    dotted = F.array_distinct(F.transform(
        kept, lambda e: F.when(e.startswith("."), e).otherwise(F.concat(F.lit("."), e))))
    defaults = F.array(*[F.lit(s) for s in DEFAULT_SUFFIXES])
    return F.when(F.size(dotted) > 0, dotted).otherwise(defaults)


def _under(path: Column, dirs: Column) -> Column:
    """True when ``path`` lies under one of ``dirs`` ('.' covers everything)."""
    return F.exists(F.coalesce(dirs, F.array().cast("array<string>")),
                    lambda d: (d == ".") | path.startswith(F.concat(d, F.lit("/"))))


def selected_sources(projects: DataFrame, files: DataFrame) -> DataFrame:
    """Those of ``files`` (project_id, rel_path and more) that pass every selection test."""
    settings = bounded_broadcast(projects.select(
        "project_id", "source_dirs", "test_dirs",
        project_suffixes(F.col("file_suffixes")).alias("suffixes")))
    path = F.col("rel_path")
    return (files
            .join(settings, "project_id")
            .where(_under(path, F.col("source_dirs"))
                   & ~_under(path, F.col("test_dirs"))
                   & F.exists("suffixes", lambda s: F.lower(path).endswith(s))))


def candidate_sources(projects: DataFrame, source_files: DataFrame) -> DataFrame:
    """Distinct (project_id, rel_path) rows that pass every selection test.

    Returns project_id, path, abs_path, modified_at, size_bytes, content (raw
    bytes).  Repeated rows of one file collapse into one; the de-duplication is
    the single shuffle of the source pipeline and hash-partitions the files by
    (project_id, path), which every later per-file window reuses.
    """
    # Lexing a file costs far more than moving it, so the partitions are not merged by their bytes.
    parts = int(source_files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    selected = selected_sources(projects, source_files).repartition(parts, "project_id", "rel_path")
    # Copies of one file are identical; keep the newest deterministically.
    latest = F.max_by(F.struct("abs_path", "modified_at", "size_bytes", "content", "file_id"),
                      F.struct("modified_at", "file_id"))
    return (selected.groupBy("project_id", F.col("rel_path").alias("path"))
            .agg(latest.alias("f"))
            .select("project_id", "path", "f.abs_path", "f.modified_at", "f.size_bytes",
                    "f.content"))


def with_decoded(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("text", decode_utf8(F.col("content")))


def main_source_files(projects: DataFrame, source_files: DataFrame,
                      keep_change_marks: bool = False) -> DataFrame:
    """project_id, path, abs_path, content (decoded text without a BOM)."""
    decoded = with_decoded(candidate_sources(projects, source_files)).where(F.col("text").isNotNull())
    cols = ["project_id", "path", "abs_path", F.col("text").alias("content")]
    if keep_change_marks:
        cols += ["modified_at", F.sha2(F.col("content"), 256).alias("content_sha")]
    return decoded.select(*cols)


def source_quarantine(projects: DataFrame, source_files: DataFrame) -> DataFrame:
    """Main-looking files that cannot be analysed, with the reason.

    reason is 'unreadable' for NULL content and 'not_utf8' for bytes that are
    not valid UTF-8.
    """
    decoded = with_decoded(candidate_sources(projects, source_files))
    return (decoded.where(F.col("text").isNull())
            .select("project_id", "path",
                    F.when(F.col("content").isNull(), F.lit("unreadable"))
                    .otherwise(F.lit("not_utf8")).alias("reason"),
                    "size_bytes"))
