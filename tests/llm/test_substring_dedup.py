import hashlib
import random
import re

import pytest

from codegauge.llm.substring_dedup import remove_repeated_passages, substring_dedup


def brute_force(texts, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    spans = lambda w: [(i, tuple(w[i:i + window])) for i in range(len(w) - window + 1)]
    owner = {}
    for i in sorted(words):
        for _, span in spans(words[i]):
            owner.setdefault(span, i)
    out = {}
    for i, w in words.items():
        gone = {k for at, span in spans(w) if owner[span] < i for k in range(at, at + window)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("window,vocabulary", [(13, 40), (4, 3), (5, 2), (2, 6)])
def test_matches_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    passages = [[f"w{rng.randrange(vocabulary)}é" for _ in range(rng.randrange(1, 40))] for _ in range(12)]
    texts = {i: rng.choice([" ", "\n", "  "]).join(w for _ in range(rng.randrange(5)) for w in rng.choice(passages))
             for i in range(120)}
    texts |= {200: None, 201: "", 202: "one", 203: " \t\n", 204: "a b " * 3000, 205: "b a " * 3000, 206: texts[3]}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(df, window).collect()}
    assert got == brute_force(texts, window)


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "x", "p", 1)], "doc_id bigint, text string, place string, c0 int")
    assert remove_repeated_passages(df).collect()[0].kept_text == "x"
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_rows_with_one_id_keep_their_words(spark):
    text = " ".join(map(str, range(20)))
    df = spark.createDataFrame([(1, text), (1, text), (None, "y")], "doc_id bigint, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(df).collect()) == [0, 0, 0]


def test_texts_with_one_id_lose_only_their_own_words(spark):
    words = lambda name, n=20: " ".join(f"{name}{i}" for i in range(n))
    df = spark.createDataFrame([(1, words("a")), (2, words("b") + " " + words("a")), (2, words("c", 60))], "doc_id bigint, text string")
    got = {r.kept_text for r in remove_repeated_passages(df).collect()}
    assert got == {words("a"), words("b"), words("c", 60)}


def test_digest_over_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substring_dedup(spark, folder).collect()}
    assert got == {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest())
                   for i, (n, gone, kept) in brute_force(texts, 13).items()}
    assert any(gone for _, gone, _ in got.values())
