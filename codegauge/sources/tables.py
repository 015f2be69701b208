"""Explicit schemas and readers for the input tables.

Every table is read with a fixed schema, never inferred, so a malformed or
evolving file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CODE_PROJECTS = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("project_key", T.StringType()),
    T.StructField("base_dir", T.StringType()),
    T.StructField("source_dirs", T.ArrayType(T.StringType())),
    T.StructField("test_dirs", T.ArrayType(T.StringType())),
    T.StructField("file_suffixes", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SOURCE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("abs_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

RULE_CATALOG = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("rule_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("quality", T.StringType()),
    T.StructField("impact", T.StringType()),
    T.StructField("attribute", T.StringType()),
    T.StructField("effort_min", T.IntegerType()),
    T.StructField("default_active", T.BooleanType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("default_params", T.MapType(T.StringType(), T.StringType())),
])

RULE_OVERRIDES = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("rule_id", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("updated_at", T.TimestampType()),
])

REPORT_MANIFEST = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("tool", T.StringType()),
    T.StructField("report_paths", T.StringType()),
    T.StructField("fail_on_error", T.BooleanType()),
])

REPORT_FILES = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("abs_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "code_projects": CODE_PROJECTS,
    "source_files": SOURCE_FILES,
    "rule_catalog": RULE_CATALOG,
    "rule_overrides": RULE_OVERRIDES,
    "report_manifest": REPORT_MANIFEST,
    "report_files": REPORT_FILES,
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


@dataclass
class CodeTables:
    """The six input tables of one run, read lazily from a folder."""

    spark: SparkSession
    base: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def with_frames(self, **frames: DataFrame) -> "CodeTables":
        """A copy whose named tables (e.g. ``source_files=df``) are given frames."""
        unknown = set(frames) - set(SCHEMAS)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        copy = CodeTables(self.spark, self.base, dict(self._cache))
        copy._cache.update(frames)
        return copy

    @property
    def projects(self) -> DataFrame:
        return self._get("code_projects")

    @property
    def source_files(self) -> DataFrame:
        return self._get("source_files")

    @property
    def rule_catalog(self) -> DataFrame:
        return self._get("rule_catalog")

    @property
    def rule_overrides(self) -> DataFrame:
        return self._get("rule_overrides")

    @property
    def report_manifest(self) -> DataFrame:
        return self._get("report_manifest")

    @property
    def report_files(self) -> DataFrame:
        return self._get("report_files")


def read_tables(spark: SparkSession, base: str) -> CodeTables:
    """All input tables under ``base`` (one Parquet file or folder per table)."""
    return CodeTables(spark, base)
