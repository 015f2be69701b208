from pyspark.sql import functions as F

from codegauge.llm.language_id import DICTIONARY_BYTES, document_languages, identify_languages, learn_dictionaries


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, folder).join(truth, "doc_id").where("lang is not null").cache()
    assert got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert got.where("not score between 0 and 1").count() == 0
    assert got.where("not rejected").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_few_long_texts_fill_the_dictionary_from_all_their_parts(spark):
    part = lambda word: f"{word} " * (150_000 // len(word))
    text = part("preamble") + part("middle") + part("é") + part("closing")
    df = spark.createDataFrame([(1, text, "xx"), (2, text, "xx"), (3, "short", "xx"), (4, "only this", "yy")], "doc_id bigint, text string, lang string")
    learnt = learn_dictionaries(df)
    assert len(learnt["xx"]) == DICTIONARY_BYTES and learnt["yy"] == b"only this"
    assert all(learnt["xx"].count(word.encode()) > 5_000 for word in ("preamble", "middle", "é", "closing"))


def test_odd_rows(spark):
    texts = [("en", "the house and the garden of the man"), ("de", "das Haus und der Garten des Mannes"), (None, "nada"), ("en", None)]
    df = spark.createDataFrame([(i, t, lang, 9) for i, (lang, t) in enumerate(texts * 5)], "doc_id bigint, text string, lang string, score int")
    dictionaries = learn_dictionaries(df)
    assert list(dictionaries) == ["de", "en"]
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- 3_"), (4, "the garden of the man"), (4, "the garden of the man"),
                                 (None, "der Garten des Mannes " * 2000)], "doc_id bigint, text string")
    got = sorted(((r.doc_id or 0, r.lang_pred) for r in identify_languages(odd, dictionaries).collect()))
    assert got == [(0, "de"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert learn_dictionaries(df.limit(0)) == {}
    assert {r.lang_pred for r in identify_languages(odd, {}).collect()} == {"und"}
    assert identify_languages(odd.limit(0), dictionaries).count() == 0
