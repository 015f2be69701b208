"""Remove passages that a text shares with an earlier text.

Level-wise doubling: windows of about half the wanted length are looked up in
the whole corpus first.  Only where such a window is repeated can the window of
twice that length be, so only those are hashed and compared again.  Of the short
windows each text sends a part that is chosen by content: the smallest hash in
every run of neighbours that one long window covers.  Equal long windows choose
the same one, so none is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from codegauge.llm import repeats
from codegauge.llm.texts import (WHITE_SPACE, Words, join_hashes, join_kept, range_hashes, split_words, text_bytes,
                                 text_slices, window_hashes)

KEPT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_words", T.LongType()),
                     T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
DIGEST = T.StructType([*KEPT.fields[:3], T.StructField("kept_sha256", T.StringType())])


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = split_words(*text_bytes(texts), WHITE_SPACE)
    return words, range_hashes(words.data, words.start, words.end)


def _windows(words: Words, size: int) -> np.ndarray:
    """Word indices at which a window of one text starts."""
    return np.flatnonzero(words.position + size <= words.count[words.row])


def _extreme(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values, width = pick(values[:-width], values[width:]), 2 * width
    return pick(values[:len(values) - size + width], values[size - width:])


def _chosen(hashes: np.ndarray, run: int) -> np.ndarray:
    """Which entries are the smallest of some ``run`` neighbours."""
    if len(hashes) < run:
        return np.ones(len(hashes), bool)
    least = _extreme(np.minimum, hashes, run)
    edge = np.zeros(run - 1, np.uint64)
    return _extreme(np.maximum, np.concatenate([edge, least, edge]), run) == hashes


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_column: str = "doc_id",
                             text_column: str = "text", digest: bool = False) -> DataFrame:
    """Each text without the words that ``window`` consecutive words shared with an earlier text cover.

    Words are runs of anything but ASCII white space, compared as they are.  A
    window counts as repeated when its words also follow each other in a text
    with a smaller id; repeats inside one text stay.  Returns doc_id, n_words,
    n_removed and kept_text (kept words joined by one space), or its SHA-256
    instead with ``digest``.

    Null and empty texts have no words and give an empty text.  Rows that share
    an id do not remove each other's words.  A null id
    counts as the smallest.  Texts shorter than the window are kept whole.
    Other columns are ignored.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    places, shared = repeats.places_of(docs), repeats.ids_repeat(docs, id_column)
    docs = docs.select(id_column, text_column)
    half = (window + 1) // 2
    run = window - half + 1

    def short_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = repeats.WindowSender(repeats.in_other_texts, places)
        for batch in batches:
            for part in text_slices(batch, text_column):
                words, hashes = _words(part[text_column])
                keys = window_hashes(hashes, half)
                at = np.flatnonzero(_chosen(keys, run))
                at = at[(words.position + half <= words.count[words.row])[at]]
                second = join_hashes(hashes[at + half - 1], keys[at])
                ids, texts = repeats.text_ids(part, id_column, text_column, shared)
                yield from sender.add(ids[words.row[at]], texts[words.row[at]], words.position[at], keys[at], second)
        yield from sender.rest()

    def long_windows(slices: Iterator[tuple[pa.RecordBatch, repeats.Marks]]) -> Iterator[pa.RecordBatch]:
        sender = repeats.WindowSender(repeats.in_earlier_texts, places)
        for part, marks in slices:
            words, hashes = _words(part["c1"])
            ids, texts = repeats.text_ids(part, "c0", "c1", shared)
            near = np.zeros(len(words.row) + 1, np.int64)
            marked = np.unique(marks.of(ids, texts, words.first, words.count))
            np.add.at(near, np.maximum(marked - run + 1, 0), 1)
            np.add.at(near, marked + 1, -1)
            at = _windows(words, window)
            at = at[np.cumsum(near)[at] > 0]
            keys = window_hashes(hashes, window)[at]
            second = join_hashes(window_hashes(hashes, half)[at], hashes[at + window - 1])
            yield from sender.add(ids[words.row[at]], texts[words.row[at]], words.position[at], keys, second)
        yield from sender.rest()

    def kept(slices: Iterator[tuple[pa.RecordBatch, repeats.Marks]]) -> Iterator[pa.RecordBatch]:
        for part, marks in slices:
            words = split_words(*text_bytes(part["c1"]), WHITE_SPACE)
            cover = np.zeros(len(words.row) + 1, np.int64)
            marked = np.unique(marks.of(*repeats.text_ids(part, "c0", "c1", shared), words.first, words.count))
            cover[marked] += 1
            ends = np.minimum(marked + window, len(words.row))
            np.subtract.at(cover, ends, 1)
            keep = np.cumsum(cover)[:-1] == 0
            joined, start, end = join_kept(words, keep)
            texts = [joined[a:b] for a, b in zip(start, end)]
            if digest:
                texts = [hashlib.sha256(t).hexdigest() for t in texts]
            removed = np.bincount(words.row[~keep], minlength=len(words.count))
            yield pa.RecordBatch.from_arrays(
                [part["c0"].cast(pa.int64()), pa.array(words.count), pa.array(removed.astype(np.int64)),
                 pa.array(texts, pa.string() if digest else pa.binary()).cast(pa.string())], names=(DIGEST if digest else KEPT).names)

    halves = repeats.compare(docs.mapInArrow(short_windows, repeats.SENT), repeats.in_other_texts, places)
    candidates = repeats.deliver(docs, id_column, text_column, halves, places, long_windows, repeats.SENT)
    repeated = repeats.compare(candidates, repeats.in_earlier_texts, places)
    return repeats.deliver(docs, id_column, text_column, repeated, places, kept, DIGEST if digest else KEPT)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one in passages of 13 words, and a digest of what is left."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), digest=True)
