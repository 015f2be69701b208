import random

from pyspark.sql import functions as F

from codegauge.llm.toxicity import document_toxicity, learn_toxicity, score_toxicity


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    got = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").cache()
    counts = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    found, missed, false = counts.get((1, 1), 0), counts.get((1, 0), 0), counts.get((0, 1), 0)
    assert found / (found + missed) > 0.93 and found / (found + false) > 0.97
    assert got.where("not score between 0 and 1").count() == 0


def test_odd_rows(spark):
    rng = random.Random(6)
    # made-up texts: every toxic one holds an insult
    rows = [(i, " ".join(rng.choice(["house", "garden", "tree", "river"]) for _ in range(rng.randrange(60))) + (" you idiot" if i % 3 == 0 else ""), i % 3 == 0)
            for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic boolean").withColumn("toxic", F.col("toxic").cast("int"))
    labels = df.select("doc_id", "toxic").union(df.where("doc_id < 3").select("doc_id", 1 - F.col("toxic"))).union(df.select(F.lit(None), F.lit(1)).limit(2))
    model = learn_toxicity(df, labels)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "the house"), (4, "what an 1D10T, you are"), (None, "tree " * 30_000), (3, "the house")],
                                "doc_id bigint, text string").withColumn("score", F.lit("x"))
    got = sorted((r.doc_id or 0, r.score > 0.5) for r in score_toxicity(odd, model).collect())
    assert got == [(0, False), (1, False), (2, False), (3, False), (3, False), (4, True)]
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_nothing_to_learn(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "doc_id bigint, text string, toxic int")
    assert {r.score for r in score_toxicity(df, learn_toxicity(df, df.limit(0))).collect()} == {0.0}
    assert score_toxicity(df, learn_toxicity(df, df)).count() == 2
