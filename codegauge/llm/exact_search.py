"""Exact nearest vectors by inner product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codegauge.llm.storage import stored

#: Queries that one pass over the candidates answers, and candidates that are scored at once.
PASS_QUERIES = 20_000
BLOCK = 4_096
#: Queries whose scores a task holds at once.
ROWS = 256

FOUND = T.StructType([T.StructField("query", T.LongType()), T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                      T.StructField("score", T.LongType())])


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """(vec_id, weights): ``floor(scale * x)`` of each component; vectors that are null or not finite throughout are left out."""
    value = lambda x: x.cast("double")
    unusable = lambda x: x.isNull() | F.isnan(value(x)) | (F.abs(value(x)) == float("inf"))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", unusable)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(value(x) * scale)).alias("weights"))


def _matrix(weights: pa.Array) -> np.ndarray:
    """One row a vector; shorter vectors end in zeros."""
    sizes = weights.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = weights.flatten().to_numpy()
    return out


def _accumulate(queries: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Scores of ``size`` candidates for each query, gathered term by term from the postings."""
    scores = np.zeros((len(queries), size), np.int64)
    for weights, (at, values) in zip(queries.T, postings):
        rows = np.flatnonzero(weights)
        if len(at) == size and len(rows) == len(queries):
            scores += weights[:, None] * values
        elif len(at) and len(rows):
            scores[rows[:, None], at] += weights[rows, None] * values
    return scores


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, smaller vec_id first among equals."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], vec[rank < k], score[rank < k]


def top_matches(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates with the highest integer inner product for each query.

    Both tables are (vec_id, weights) with integer weights.  A vector is no
    match for a query of its own vec_id.  Ties go to the smaller vec_id, repeated
    candidates count once each, and fewer candidates than ``k`` are all returned.
    Equal query rows are one query.  Different vectors under one vec_id are
    queries of their own, each with ``k`` ranks.

    Each task turns blocks of candidates into postings by component, and adds
    the weighted postings of a query's terms to a dense array of scores.  Only
    the best ``k`` of a block stay.  Queries come in passes of about
    ``PASS_QUERIES``, each broadcast, so memory does not grow with their number.
    """
    queries = stored(queries.select("vec_id", "weights").distinct())
    passes = -(-queries.count() // PASS_QUERIES) or 1
    part = F.pmod(F.xxhash64("vec_id", "weights"), F.lit(passes))
    found = None
    for i in range(passes):
        one = _one_pass(candidates, queries.where(part == i).toArrow(), k).withColumn("pass", F.lit(i))
        found = one if found is None else found.union(one)
    order = Window.partitionBy("pass", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _one_pass(candidates: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    queries = queries.combine_chunks()
    ids = queries["vec_id"].to_numpy()
    weights = _matrix(queries["weights"].combine_chunks()) if len(ids) else np.zeros((0, 0), np.int64)
    small = np.int32 if abs(weights).max(initial=0) < 2**31 else np.int64
    asked = candidates.sparkSession.sparkContext.broadcast((ids, weights.astype(small)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, weights = asked.value
        best = (np.zeros(0, np.int64),) * 3
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                vec, matrix = block["vec_id"].to_numpy(), _matrix(block["weights"])
                postings = [(np.flatnonzero(column), column[column != 0]) for column in matrix.T]
                found = [best]
                for row in range(0, len(ids), ROWS):
                    query = np.arange(row, min(row + ROWS, len(ids)))
                    scores = _accumulate(weights[row:row + ROWS].astype(np.int64), postings, len(vec))
                    own = ids[query, None] == vec
                    scores[own] = np.iinfo(np.int64).min
                    nth = max(len(vec) - k, 0)
                    least = np.partition(scores, nth, axis=1)[:, nth]
                    q, v = np.nonzero((scores >= least[:, None]) & ~own)
                    found.append(_best(query[q], vec[v], scores[q, v], k))
                best = _best(*map(np.concatenate, zip(*found)), k)
        query, vec, score = best
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (query, ids[query], vec, score))), names=FOUND.names)

    return candidates.mapInArrow(run, FOUND)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every embedding whose vec_id is divisible by 50."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), 256)
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))
