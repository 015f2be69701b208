from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_stages_keep_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}
    for name, stage in STAGES[1:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        kept = {r.doc_id: r.text for r in after.collect()}
        assert kept.keys() <= before.keys() and len(kept) > len(before) // 2, name
        assert name == "line_dedup" or all(before[i] == t for i, t in kept.items())


def test_whole_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = run(spark, folder)
    assert got.where(~F.col("restored") | (F.size("ids") != F.col("n_tokens"))).count() == 0
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert n // 2 < got.count() < n
