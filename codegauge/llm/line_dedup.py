"""Remove runs of lines that occurred before, anywhere in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from codegauge.llm import repeats
from codegauge.llm.texts import (LINE_ENDS, join_hashes, range_hashes, split_words, text_bytes, text_slices,
                                 window_hashes)


def remove_repeated_lines(docs: DataFrame, window: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows of ``docs`` without lines that ``window`` consecutive lines shared with an earlier place cover.

    Windows overlap: one starts at every line.  Of the places where a window's
    lines follow each other, the first by id and position stays; the lines that
    any other window covers go, with their line ends.  Lines are compared as
    they are; blank lines between them do not count and go with the line before.

    Adds n_lines and n_removed; columns of these names are replaced, all others
    are returned as they came.  Null texts stay null, texts of fewer lines than
    a window stay whole.  Different texts that share an id are ordered by a hash;
    rows with the same id and text count as one.  A null id counts as the smallest.
    """
    if window < 2:
        raise ValueError("a window needs at least two lines")
    places, shared = repeats.places_of(docs), repeats.ids_repeat(docs, id_column)
    docs = docs.drop(*({"n_lines", "n_removed"} - {id_column, text_column}))
    text, width = docs.columns.index(text_column), len(docs.columns)
    id_at = docs.columns.index(id_column)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_removed", T.LongType())])
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = repeats.WindowSender(repeats.all_but_first, places)
        for batch in batches:
            for part in text_slices(batch, text_column):
                lines = split_words(*text_bytes(part[text_column]), LINE_ENDS)
                hashes = range_hashes(lines.data, lines.start, lines.end)
                at = np.flatnonzero(lines.position + window <= lines.count[lines.row])
                second = join_hashes(hashes[at + window - 1], hashes[at])
                ids, texts = repeats.text_ids(part, id_column, text_column, shared)
                yield from sender.add(ids[lines.row[at]], texts[lines.row[at]], lines.position[at],
                                      window_hashes(hashes, window)[at], second)
        yield from sender.rest()

    def kept(slices: Iterator[tuple[pa.RecordBatch, repeats.Marks]]) -> Iterator[pa.RecordBatch]:
        for part, marks in slices:
            data, bounds = text_bytes(part[f"c{text}"])
            lines = split_words(data, bounds, LINE_ENDS)
            marked = np.unique(marks.of(*repeats.text_ids(part, f"c{id_at}", f"c{text}", shared), lines.first, lines.count))
            gone = np.zeros(len(lines.row), bool)
            for step in range(window):
                gone[marked + step] = True
            last = lines.position == lines.count[lines.row] - 1
            until = np.where(last, bounds[lines.row + 1], np.append(lines.start[1:], 0))
            change = np.zeros(len(data) + 1, np.int64)
            change[lines.start[gone]] += 1
            np.subtract.at(change, until[gone], 1)
            keep = np.cumsum(change)[:-1] == 0
            left = data[keep].tobytes()
            upto = np.concatenate([[0], np.cumsum(keep)])[bounds]
            shortened = np.zeros(len(lines.count), bool)
            shortened[lines.row[gone & last]] = True
            texts = [left[a:b].rstrip(b"\r\n") if cut else left[a:b] for a, b, cut in zip(upto, upto[1:], shortened)]
            columns = [part[f"c{i}"] for i in range(width)]
            columns[text] = pa.array(texts, pa.binary(), mask=columns[text].is_null().to_numpy(zero_copy_only=False)).cast(pa.string())
            removed = np.bincount(lines.row[gone], minlength=len(lines.count)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines.count), pa.array(removed)], names=schema.names)

    sent = docs.select(id_column, text_column).mapInArrow(windows, repeats.SENT)
    found = repeats.compare(sent, repeats.all_but_first, places)
    return repeats.deliver(docs, id_column, text_column, found, places, kept, schema)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without runs of three lines that occurred before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_removed")
