"""Find the passages of a benchmark that occur in a corpus.

Multi-pattern search after Wu and Manber, with words as the alphabet: a table
of blocks of words says how far the search may jump, buckets by the hash of a
pattern's last block select the patterns that can end at a place, and a direct
comparison of all words confirms an occurrence.  Many texts are searched at
once, each from its own places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codegauge.llm.storage import stored
from codegauge.llm.texts import LOWER, Words, range_hashes, split_words, text_bytes, text_slices, window_hashes

#: Everything but 0-9, a-z and non-ASCII characters, once A-Z is in lower case.
NOT_WORDS = np.ones(256, bool)
NOT_WORDS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Bytes of benchmark text that one pass searches for; a larger benchmark takes several passes.
PASS_BYTES = 32 << 20
#: Words between the places from which a text is searched.
STRETCH = 512

FOUND = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("digest", T.StringType()), T.StructField("n_words", T.LongType()),
                      T.StructField("hit_words", T.ArrayType(T.LongType())), T.StructField("items", T.ArrayType(T.StringType()))])


def lower_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    data, bounds = text_bytes(texts)
    words = split_words(LOWER[data], bounds, NOT_WORDS)
    return words, range_hashes(words.data, words.start, words.end)


class Patterns(NamedTuple):
    """Patterns of one length: the hashes of their words, the items that hold each, and the search tables."""

    length: int
    block: int
    words: np.ndarray
    items: list[tuple[str, ...]]
    #: Known blocks in order, and how far the search may move on when one ends at the current word.
    blocks: np.ndarray
    shifts: np.ndarray
    #: Hash of each pattern's last block, in order.
    suffixes: np.ndarray
    #: Words of the benchmark, and where each pattern starts among them.
    source: Words
    first: np.ndarray


def compile_patterns(benchmark: pa.Table, window: int, block: int = 3) -> list[Patterns]:
    """Search tables for every ``window`` consecutive words of the items; a shorter item is one pattern."""
    words, hashes = lower_words(benchmark["text"].combine_chunks())
    numbers: dict[bytes, int] = {}
    data = words.data.tobytes()
    number = np.array([numbers.setdefault(data[a:b], len(numbers)) for a, b in zip(words.start.tolist(), words.end.tolist())], np.int64)
    holders: dict[int, dict[bytes, tuple[int, set[str]]]] = defaultdict(dict)
    for item, first, count in zip(benchmark["item_id"].to_pylist(), words.first, words.count):
        size = min(window, count)
        for at in range(first, first + count - size + 1 if size else first):
            holders[int(size)].setdefault(number[at:at + size].tobytes(), (at, set()))[1].add(str(item))
    out = []
    for size, found in holders.items():
        width = min(block, size)
        starts = np.array([at for at, _ in found.values()])
        rows = hashes[starts[:, None] + np.arange(size)]
        ends = np.arange(width, size + 1)
        keys = np.stack([window_hashes(rows[:, e - width:e].T, width)[0] for e in ends])
        blocks, group = np.unique(keys, return_inverse=True)
        shifts = np.full(len(blocks), size - width + 1)
        np.minimum.at(shifts, group.ravel(), np.repeat(size - ends, len(rows)))
        order = np.argsort(keys[-1], kind="stable")
        items = [tuple(sorted(i)) for _, i in found.values()]
        out.append(Patterns(size, width, rows[order], [items[i] for i in order], blocks, shifts, keys[-1][order], words, starts[order]))
    return out


def same_words(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> np.ndarray:
    """Whether word ``i`` of ``a`` has the bytes of word ``j`` of ``b``, for each pair."""
    size = a.end[i] - a.start[i]
    same = size == b.end[j] - b.start[j]
    size = np.where(same, size, 0)
    pair = np.repeat(np.arange(len(size)), size)
    step = np.arange(len(pair)) - (np.cumsum(size) - size)[pair]
    same[pair[a.data[a.start[i][pair] + step] != b.data[b.start[j][pair] + step]]] = False
    return same


def search(patterns: Patterns, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences as (index of the first word, index of the pattern)."""
    length, width = patterns.length, patterns.block
    if len(hashes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ending = window_hashes(hashes, width)
    known = np.minimum(np.searchsorted(patterns.blocks, ending), len(patterns.blocks) - 1)
    jump = np.where(patterns.blocks[known] == ending, patterns.shifts[known], length - width + 1)
    # every stretch of a text is searched by a place of its own: the last word of a possible occurrence
    last = words.first + words.count
    stretches = np.maximum(0, -(-(words.count - length + 1) // STRETCH))
    row = np.repeat(np.arange(len(stretches)), stretches)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    place = words.first[row] + length - 1 + nth * STRETCH
    stop = np.minimum(place + STRETCH, last[row])
    stops = []
    while len(place):
        move = jump[place - width + 1]
        stops.append(place[move == 0])
        place = place + np.maximum(move, 1)
        going = place < stop
        place, stop = place[going], stop[going]
    end = np.concatenate([*stops, np.zeros(0, np.int64)])
    low = np.searchsorted(patterns.suffixes, ending[end - width + 1])
    size = np.searchsorted(patterns.suffixes, ending[end - width + 1], "right") - low
    after = np.cumsum(size)
    which = np.repeat(low - (after - size), size) + np.arange(after[-1] if len(after) else 0)
    start = np.repeat(end - length + 1, size)
    same = np.ones(len(start), bool)
    for i in range(length):
        same[same] = hashes[start[same] + i] == patterns.words[which[same], i]
    for i in range(length):
        same[same] = same_words(words, start[same] + i, patterns.source, patterns.first[which[same]] + i)
    return start[same], which[same]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, hit_words, items) of every row of ``docs`` (doc_id, text).

    Words are runs of 0-9, letters and non-ASCII characters, with A-Z in lower
    case.  A pattern is ``window`` consecutive words of an item of ``benchmark``
    (item_id, text), or all words of a shorter item.  hit_words lists the
    positions, from 0, of a text's words inside any occurrence; items the ids,
    as sorted strings, of the items that occur.  Null and empty texts have no
    words and items; rows with the same item_id are one item, and a null item_id
    is ignored.  Other columns are ignored.

    The benchmark is searched for in passes of at most ``PASS_BYTES`` of text,
    so its size never bounds what a task must hold; a single item may exceed it.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    # id and digest tell rows apart when the passes meet; rows equal in both have equal results
    docs = docs.select("doc_id", "text", (F.sha2("text", 256) if passes > 1 else F.lit(None).cast("string")).alias("digest"))
    first, *others = [_one_pass(docs, benchmark.where(part == i).toArrow(), window) for i in range(passes)]
    if not others:
        return first.drop("digest")
    more = reduce(DataFrame.union, [o.where("size(items) > 0").dropDuplicates(["doc_id", "digest"]) for o in others])
    more = more.groupBy(F.col("doc_id").alias("other_id"), F.col("digest").alias("other_digest")).agg(
        F.flatten(F.collect_list("hit_words")).alias("more_words"), F.flatten(F.collect_list("items")).alias("more_items"))
    merged = lambda a, b: F.array_sort(F.array_union(a, F.coalesce(b, F.array().cast(first.schema[a].dataType)))).alias(a)
    same_row = first["doc_id"].eqNullSafe(more["other_id"]) & (first["digest"] == more["other_digest"])
    return first.join(more, same_row, "left").select("doc_id", "n_words", merged("hit_words", "more_words"), merged("items", "more_items"))


def _one_pass(docs: DataFrame, benchmark: pa.Table, window: int) -> DataFrame:
    tables = docs.sparkSession.sparkContext.broadcast(compile_patterns(benchmark, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, hashes = lower_words(part["text"])
                hit = np.zeros(len(words.row) + 1, np.int64)
                items: dict[int, set[str]] = defaultdict(set)
                for patterns in tables.value:
                    start, which = search(patterns, words, hashes)
                    np.add.at(hit, start, 1)
                    np.subtract.at(hit, start + patterns.length, 1)
                    for row, pattern in set(zip(words.row[start].tolist(), which.tolist())):
                        items[row].update(patterns.items[pattern])
                at = np.flatnonzero(np.cumsum(hit)[:-1])
                count = np.bincount(words.row[at], minlength=len(words.count))
                offsets = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), part["digest"], pa.array(words.count), pa.ListArray.from_arrays(offsets, pa.array(words.position[at])),
                     pa.array([sorted(items.get(i, ())) for i in range(len(words.count))], pa.list_(pa.string()))], names=FOUND.names)

    return docs.mapInArrow(run, FOUND)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, ...) in whose text no passage of ``benchmark`` occurs.

    Rows that share a doc_id, null included, stay or go together.
    """
    hits = stored(find_benchmark_passages(docs, benchmark, window).where("size(items) > 0").select("doc_id").distinct())
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["doc_id"]), "left_anti")


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, in passages of ten words, and a digest of the items found."""
    found = find_benchmark_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                    spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
