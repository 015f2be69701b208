import math
import random

from pyspark.sql import functions as F

from codegauge.llm import exact_search
from codegauge.llm.exact_search import nearest_embeddings, top_matches, whole_vectors


def brute_force(rows, every, k=5):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in usable:
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:k]
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(scored, 1)}
    return out


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    value = lambda: rng.choice([0.0, 0.0, rng.uniform(-1, 1), 0.5, -0.001])
    rows = [(i, [value() for _ in range(8)]) for i in range(300)]
    rows += [(300, None), (310, [1.0, None]), (320, [float("nan")]), (330, [float("inf")]), (340, []), (350, [1.0]), (360, [0.5] * 12)]
    df = whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("rank", F.lit(0)).repartition(5), 256)
    rows = [(r.vec_id, r.embedding) for r in spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").collect()]
    queries = df.where("vec_id % 10 = 0")
    want = brute_force(rows, 10)
    assert {tuple(r) for r in top_matches(df, queries).collect()} == want
    monkeypatch.setattr(exact_search, "PASS_QUERIES", 7)
    monkeypatch.setattr(exact_search, "BLOCK", 16)
    assert {tuple(r) for r in top_matches(df, queries).collect()} == want


def test_few_and_no_candidates(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, 0])], "vec_id bigint, weights array<bigint>")
    assert {tuple(r) for r in top_matches(df, df).collect()} == {(0, 1, 1, 3), (1, 1, 0, 3)}
    assert top_matches(df.limit(0), df).count() == 0
    assert top_matches(df, df.limit(0)).count() == 0


def test_repeated_queries_get_all_their_ranks(spark, monkeypatch):
    rows = [(i, [i, 1]) for i in range(9)]
    df = spark.createDataFrame(rows, "vec_id bigint, weights array<bigint>")
    queries = spark.createDataFrame([(0, [1, 0]), (0, [1, 0]), (0, [-1, 0]), (3, [1, 0])], df.schema).repartition(3)
    up, down = [8, 7, 6, 5, 4], [1, 2, 3, 4, 5]
    want = sorted([(0, n, v, v) for n, v in enumerate(up, 1)] + [(0, n, v, -v) for n, v in enumerate(down, 1)] + [(3, n, v, v) for n, v in enumerate(up, 1)])
    assert sorted(tuple(r) for r in top_matches(df, queries).collect()) == want
    monkeypatch.setattr(exact_search, "PASS_QUERIES", 1)
    assert sorted(tuple(r) for r in top_matches(df, queries).collect()) == want


def test_all_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert {tuple(r) for r in nearest_embeddings(spark, folder).collect()} == brute_force(rows, 50)
