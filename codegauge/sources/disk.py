"""Project folders on disk, or in another shared store, as input tables.

The analysis jobs take their inputs as tables.  When the projects are real
checkouts, ``scan_project_tree`` finds their source files and reports and
returns the rows in the shape of the ``source_files`` and ``report_files``
tables, so the same jobs run on them unchanged.

Tasks list the folders, each project on its own, and tasks read the files, dealt
anew by their number of bytes.  Nothing is gathered on the driver.  Every name is
an ordinary name, and empty files are files: Spark's ``binaryFile`` reader
leaves out both empty files and names that start with ``_`` or ``.``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegauge.session import store_rows
from codegauge.sources.files import selected_sources
from codegauge.sources.reports import listed_reports
from codegauge.sources.tables import CodeTables

LISTED = "project_id bigint, rel_path string, abs_path string, size_bytes bigint"
READ = "project_id bigint, rel_path string, abs_path string, modified_at timestamp, size_bytes bigint, content binary"

#: Rows listed, and bytes read, that a task passes on together.
LISTED_TOGETHER = 10_000
READ_TOGETHER = 16 << 20
#: Bytes of files that one task reads.
TASK_BYTES = 128 << 20


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a plain path or a URI, and the path in it.

    Only the scheme and host are read as a URI: in the path, every character
    stands for itself.
    """
    if "://" not in path:
        return fs.LocalFileSystem(), path
    scheme, rest = path.split("://", 1)
    host, _, below = rest.partition("/")
    store, top = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return store, f"{top.rstrip('/')}/{below}"


def _files_below(folder: str) -> Iterator[tuple[str, int]]:
    """Path below ``folder`` and size of every file in it; links to folders are not followed, a missing folder is empty."""
    store, top = _store(folder.rstrip("/") or "/")
    folders = [top]
    while folders:
        for info in store.get_file_info(fs.FileSelector(folders.pop(), allow_not_found=True)):
            if info.type == fs.FileType.File:
                yield info.path[len(top):].lstrip("/"), info.size
            elif info.type == fs.FileType.Directory and not (isinstance(store, fs.LocalFileSystem) and os.path.islink(info.path)):
                folders.append(info.path)


def list_files(projects: DataFrame) -> DataFrame:
    """project_id, rel_path, abs_path, size_bytes of every file below each project's ``base_dir``.

    Nested projects each see the files below them, as a scan run per project would.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for project_id, base_dir in zip(*(batch[c].to_pylist() for c in ("project_id", "base_dir"))):
                rows = []
                for rel_path, size in _files_below(base_dir):
                    rows.append((project_id, rel_path, f"{base_dir.rstrip('/')}/{rel_path}", size))
                    if len(rows) == LISTED_TOGETHER:
                        yield _batch(rows, listed)
                        rows = []
                yield _batch(rows, listed)

    listed = pa.schema([("project_id", pa.int64()), ("rel_path", pa.string()), ("abs_path", pa.string()), ("size_bytes", pa.int64())])
    parts = int(projects.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return projects.select("project_id", "base_dir").repartition(parts, "project_id").mapInArrow(run, LISTED)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def read_files(files: DataFrame) -> DataFrame:
    """project_id, rel_path, abs_path, modified_at, size_bytes, content of the files at ``abs_path``.

    A file that cannot be read has no content; one that is gone has no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for project_id, rel_path, abs_path in zip(*(batch[c].to_pylist() for c in ("project_id", "rel_path", "abs_path"))):
                store, path = _store(abs_path)
                info = store.get_file_info(path)
                if info.type != fs.FileType.File:
                    continue
                try:
                    with store.open_input_stream(path) as stream:
                        content = stream.read()
                except OSError:
                    content = None
                rows.append((project_id, rel_path, abs_path, info.mtime, info.size, content))
                held += info.size
                if held > READ_TOGETHER:
                    yield _batch(rows, read)
                    rows, held = [], 0
        yield _batch(rows, read)

    read = pa.schema([("project_id", pa.int64()), ("rel_path", pa.string()), ("abs_path", pa.string()),
                      ("modified_at", pa.timestamp("us", "UTC")), ("size_bytes", pa.int64()), ("content", pa.binary())])
    size = files.agg(F.sum("size_bytes")).first()[0] or 0
    parts = max(size // TASK_BYTES + 1, files.sparkSession.sparkContext.defaultParallelism)
    return files.select("project_id", "rel_path", "abs_path").repartition(parts, "project_id", "abs_path").mapInArrow(run, READ)


def scan_project_tree(spark: SparkSession, tables: CodeTables) -> CodeTables:
    """``tables`` with source_files and report_files read from where the projects lie.

    code_projects, rule_catalog, rule_overrides and report_manifest are kept
    from ``tables``.  Of the files below the project folders, only those that can
    be main source files are read.  Reports are read where the projects list
    them, in or outside their folders.  file_id is a stable hash of the path.
    """
    found = store_rows(selected_sources(tables.projects, list_files(tables.projects)).select("project_id", "rel_path", "abs_path", "size_bytes"))
    listed = listed_reports(tables.projects, tables.report_manifest).select(
        "project_id", F.lit(None).cast("string").alias("rel_path"), F.col("resolved_path").alias("abs_path"),
        F.lit(0).cast("long").alias("size_bytes")).distinct()
    return tables.with_frames(source_files=read_files(found).withColumn("file_id", F.xxhash64("abs_path")),
                              report_files=read_files(listed).drop("rel_path"))


def _inside(path: str) -> bool:
    """Whether a relative path names a file below the folder it starts in."""
    return "\0" not in path and all(part not in ("", ".", "..") for part in path.split("/"))


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write the ``content`` of each row to ``folder``/project_id/path; returns (project_id, path) of the files written.

    A path that leaves its project's folder or cannot be a file there is left
    out.  A task that runs again writes the same files again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for project_id, path, content in zip(batch["project_id"].to_pylist(), batch["path"].to_pylist(), batch["content"]):
                if not _inside(path):
                    continue
                store, full = _store(f"{folder.rstrip('/')}/{project_id}/{path}")
                try:
                    store.create_dir(full.rsplit("/", 1)[0], recursive=True)
                    with store.open_output_stream(full) as out:
                        out.write(content.as_buffer())
                except OSError:
                    continue
                rows.append((project_id, path))
            yield _batch(rows, written)

    written = pa.schema([("project_id", pa.int64()), ("path", pa.string())])
    return store_rows(files.select("project_id", "path", "content").mapInArrow(run, "project_id bigint, path string"))
