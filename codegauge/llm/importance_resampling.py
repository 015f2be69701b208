"""Draw documents in proportion to how much they resemble a target text collection."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codegauge.llm.storage import stored
from codegauge.llm.texts import LOWER, Words, split_words, text_bytes, text_slices

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

#: Hashed features by which documents and target are compared.
BUCKETS = 10_000
#: Texts whose words a task holds at once, in bytes.
SLICE = 8 << 20
#: Keys that report one median together, and keys that are few enough to sort at once.
MEDIAN_OF = 1 << 20
SORTED_AT_ONCE = 1 << 16

#: Words up to this many bytes are hashed side by side, longer ones one by one.
SHORT = 64


def _crc_steps() -> np.ndarray:
    """CRC-32 of every single byte, without the inversions at both ends."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()


def _crc_shifts() -> np.ndarray:
    """What ``n`` further bytes make of each byte of a CRC: entry [n, place of the byte, its value], flattened."""
    shifts = [np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(SHORT):
        shifts.append(_STEPS[shifts[-1] & 255] ^ (shifts[-1] >> 8))
    return np.concatenate(shifts).ravel()


_SHIFTS = _crc_shifts()


def _word_crcs(words: Words) -> np.ndarray:
    """CRC-32 of each word; the shorter ones advance together, byte by byte."""
    sizes = words.end - words.start
    order = np.argsort(-np.minimum(sizes, SHORT + 1), kind="stable")
    long = np.count_nonzero(sizes > SHORT)
    out = np.empty(len(sizes), np.uint32)
    for i in order[:long]:
        out[i] = zlib.crc32(words.data[words.start[i]:words.end[i]])
    order = order[long:]
    start, state = words.start[order], np.full(len(order), 0xFFFFFFFF, np.uint32)
    active = len(order) - np.searchsorted(sizes[order][::-1], np.arange(1, SHORT + 1))
    for at, n in enumerate(active):
        state[:n] = _STEPS[(state[:n] ^ words.data[start[:n] + at]) & 255] ^ (state[:n] >> 8)
    out[order] = ~state
    return out


def _followed(before: np.ndarray, words: Words, crcs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """CRC-32 of the texts with CRCs ``before``, each followed by a space and the word at ``at``."""
    spaced = ~before
    spaced = ~(_STEPS[(spaced ^ 32) & 255] ^ (spaced >> 8))
    sizes = (words.end - words.start)[at]
    base = np.minimum(sizes, SHORT) * 1024
    out = crcs[at]
    for place in range(4):
        out = out ^ _SHIFTS[base + place * 256 + (spaced >> np.uint32(8 * place) & 255)]
    for i in np.flatnonzero(sizes > SHORT):
        out[i] = zlib.crc32(words.data[words.start[at[i]]:words.end[at[i]]], int(spaced[i]))
    return out


def _features(texts: pa.Array) -> tuple[Words, list[tuple[np.ndarray, np.ndarray]]]:
    """The words of each text, and for runs of one, two and three words: their first word's index and their bucket."""
    data, bounds = text_bytes(texts)
    words = split_words(LOWER[data], bounds, SEPARATORS)
    crcs = _word_crcs(words)
    run, first = crcs, np.arange(len(crcs))
    found = [(first, run % BUCKETS)]
    for size in (1, 2):
        ahead = first + size
        keep = ahead < len(crcs)
        keep[keep] = words.row[first[keep]] == words.row[ahead[keep]]
        run, first = _followed(run[keep], words, crcs, ahead[keep]), first[keep]
        found.append((first, run % BUCKETS))
    return words, found


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often the runs of one to three words of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                for _, buckets in _features(part["text"])[1]:
                    counts += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier the target is to fall into each bucket, rounded down."""
    s, t = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def weighted_documents(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each row; ``weight`` sums the gains of the text's features."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                words, features = _features(part["text"])
                gained, n = np.zeros(len(words.row) + 1, np.int64), np.zeros(len(words.row) + 1, np.int64)
                for first, buckets in features:
                    gained[first + 1] += shared.value[buckets]
                    n[first + 1] += 1
                sums = [np.cumsum(x) for x in (n, gained)]
                sums = [x[words.first + words.count] - x[words.first] for x in sums]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, (words.count, *sums))],
                                                 names=["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate, rounded down, drawn from the id; adding it to log weights makes the top k a weighted sample."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))


KEY = ["down", "id", "row"]


def cutoff_key(keys: DataFrame, k: int) -> tuple[int, ...] | None:
    """The ``k``-th smallest of the distinct keys (columns of ``KEY``), or None if there are fewer or ``k`` is 0.

    Every block of the keys still in question reports its median and its size.
    The median of those medians, weighted by the sizes, has at least a quarter
    of the keys on either side, so counting the keys up to it always rules out a
    quarter or more.  What is left once it fits one sort is sorted.
    """
    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, MEDIAN_OF):
                held.append(batch.slice(at, MEDIAN_OF))
                size += held[-1].num_rows
                if size >= MEDIAN_OF:
                    yield median(held, size)
                    held, size = [], 0
        if size:
            yield median(held, size)

    def median(held: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        down, i, row = (table[c].to_numpy() for c in KEY)
        at = np.lexsort((row, i, down))[(size - 1) // 2]
        return pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (down[at], i[at], row[at], size)], names=[*KEY, "size"])

    key = F.struct(*KEY)
    bound = lambda at: F.struct(*[F.lit(x).cast("long").alias(c) for c, x in zip(KEY, at)])
    rest, size = keys, keys.count()
    if not 0 < k <= size:
        return None
    low = high = None
    while size > SORTED_AT_ONCE:
        found = sorted(tuple(r) for r in rest.mapInArrow(medians, "down bigint, id bigint, row bigint, size bigint").collect())
        pivot = found[np.searchsorted(np.cumsum([f[3] for f in found]), size / 2)][:3]
        # The plain comparison of the first column lets the reader skip blocks of the sorted files.
        upto = rest.where((F.col("down") <= pivot[0]) & (key <= bound(pivot))).count()
        if k <= upto:
            high, size = pivot, upto
        else:
            low, k, size = pivot, k - upto, size - upto
        rest = keys
        if high:
            rest = rest.where((F.col("down") <= high[0]) & (key <= bound(high)))
        if low:
            rest = rest.where((F.col("down") >= low[0]) & (key > bound(low)))
    return sorted(tuple(r) for r in rest.select(*KEY).collect())[k - 1]


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; ``rank`` numbers the drawn ones from 1.

    A document's features are its runs of one to three words.  Its weight says
    how much likelier they are in ``target`` than in ``documents``, and its score
    adds noise fixed by its id and ``seed``, so that the highest scores are a
    sample by weight.  Of the N documents with ``least_words`` words,
    ``percent`` * N / 100 are drawn, rounded down; ties go to the smaller id.

    Null and empty texts have no features and weigh nothing.  Each row counts,
    repeated ones too; among rows that share an id and a score any may be drawn.
    Rows without an id share one noise value and come after the others in ties.
    """
    gains = bucket_gains(feature_counts(documents), feature_counts(target))
    scored = stored(weighted_documents(documents, gains)
                    .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
                    .withColumns({"down": -F.col("score"), "id": F.coalesce("doc_id", F.lit(2**63 - 1)),
                                  "row": F.monotonically_increasing_id()})
                    .sortWithinPartitions(*KEY))
    able = scored.where(F.col("n_words") >= least_words)
    last = cutoff_key(able.select(*KEY), percent * able.count() // 100)
    if last is None:
        drawn = F.lit(False)
    else:
        drawn = (F.col("n_words") >= least_words) & (F.struct(*KEY) <= F.struct(*[F.lit(x).cast("long").alias(c) for c, x in zip(KEY, last)]))
    columns = ["doc_id", "n_features", "weight", "score"]
    return (scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
            .union(ranked(scored.where(drawn).select(*columns, *KEY)).select(*columns, "rank")))


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their place in the order of ``KEY``, from 1, without one task that sees them all."""
    # The ids hold the number of the sorted part above bit 33 and the place in that part below.
    rows = stored(rows.orderBy(*KEY).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = sorted(rows.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *[s["count"] for s in sizes]])
    starts = rows.sparkSession.createDataFrame([(s.part, int(b)) for s, b in zip(sizes, before)], "part bigint, before bigint")
    return (rows.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("rank", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five in a hundred documents, drawn by their likeness to the benchmark texts."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
