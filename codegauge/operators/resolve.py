"""Matching reported file paths to main source files.

Reports name files in many ways: relative or absolute, from another checkout,
Windows-style, with '..', or by bare name.  Matching works on the distinct
(project_id, file) pairs only, as equi-joins, and the result is joined back,
so repeated findings keep their multiplicity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegauge.functions.paths import last_segment, resolve_path, slash_suffixes, slashes
from codegauge.functions.text import is_blank
from codegauge.joins import bounded_broadcast

KEY = ["project_id", "file"]


def _with_base(files: DataFrame, projects: DataFrame) -> DataFrame:
    return files.join(bounded_broadcast(projects.select("project_id", "base_dir")), "project_id")


def adacontrol_path_matches(files: DataFrame, sources: DataFrame, projects: DataFrame) -> DataFrame:
    """project_id, file, path: absolute path, then relative path, then unique base name."""
    files = files.select(*KEY).distinct()
    src = _with_base(sources.select("project_id", "path"), projects).withColumn(
        "abs_key", F.concat(F.col("base_dir"), F.lit("/"), F.col("path")))
    probes = _with_base(files.where(~is_blank(F.col("file"))), projects).select(
        *KEY, slashes(resolve_path(F.col("file"), F.col("base_dir"))).alias("abs_key"),
        slashes(F.col("file")).alias("rel_key"), last_segment(F.col("file")).alias("name"))
    by_abs = probes.join(src.select("project_id", "abs_key", "path"), ["project_id", "abs_key"]) \
        .select(*KEY, "path", F.lit(1).alias("rank"))
    by_rel = probes.join(src.select("project_id", F.col("path").alias("rel_key"), "path"),
                         ["project_id", "rel_key"]).select(*KEY, "path", F.lit(2).alias("rank"))
    unique_names = (src.select("project_id", "path", last_segment(F.col("path")).alias("name"))
                    .groupBy("project_id", "name").agg(F.count("*").alias("n"), F.any_value("path").alias("path"))
                    .where(F.col("n") == 1).drop("n"))
    by_name = probes.join(unique_names, ["project_id", "name"]).select(*KEY, "path", F.lit(3).alias("rank"))
    return _rank(files, [by_abs, by_rel, by_name])


def adalang_path_matches(files: DataFrame, sources: DataFrame, projects: DataFrame) -> DataFrame:
    """project_id, file, path: literal path, normalized path, then the longest '/'-suffix."""
    files = files.select(*KEY).distinct()
    src = _with_base(sources.select("project_id", "path"), projects)
    keys = src.select("project_id", "path", F.explode(F.array(
        F.col("path"), F.concat(F.col("base_dir"), F.lit("/"), F.col("path")))).alias("key"))
    probes = _with_base(files.where(~is_blank(F.col("file"))), projects).select(
        *KEY, slashes(F.col("file")).alias("f"),
        slashes(resolve_path(F.col("file"), F.col("base_dir"))).alias("resolved"))
    literal = probes.join(keys.withColumnRenamed("key", "f"), ["project_id", "f"]) \
        .select(*KEY, "path", F.lit(1).alias("rank"))
    normalized = probes.join(keys.withColumnRenamed("key", "resolved"), ["project_id", "resolved"]) \
        .select(*KEY, "path", F.lit(2).alias("rank"))
    # 'f ends with /path' becomes an equi-join on every tail of f that follows a '/'.
    tails = probes.select(*KEY, F.explode(slash_suffixes(F.col("f"))).alias("path"))
    by_suffix = tails.join(src.select("project_id", "path"), ["project_id", "path"]) \
        .select(*KEY, "path", (F.lit(3) * 1_000_000 - F.length("path")).alias("rank"))
    return _rank(files, [literal, normalized, by_suffix])


def _rank(files: DataFrame, candidates: list[DataFrame]) -> DataFrame:
    hits = candidates[0]
    for c in candidates[1:]:
        hits = hits.unionByName(c)
    best = hits.groupBy(*KEY).agg(F.min_by("path", F.struct("rank", "path")).alias("path"))
    return files.join(best, KEY, "left").select(*KEY, "path")
