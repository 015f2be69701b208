import os
import random

import pytest
import sentencepiece

from codegauge.llm.sentencepiece_codec import PieceTransducer, encode_texts, sentencepiece_codes

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = ["", " ", "  ", "\n", "a", " a  b ", "Hello   world\n\n\tfoo", "é日本\U0001F600x", "...,,!? a.b,c", "aaaaaaaaaaaaaaaaaaaaaa" * 40,
       "x" + " " * 50 + "y", "<s> </s> <0x41> <unk>", "http://a.example/b?c=d&e=f;", "\x00\x1f﻿ ", "ſ İ ẞ", "0123456789" * 5]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    with open(MODEL, "rb") as file:
        return PieceTransducer(file.read())


def test_equals_library_and_restores_odd_texts(codec, library):
    rng = random.Random(8)
    letters = "aeinrst  .,!?()\n-'\"éßñ日0aAb▁"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(3000)]
    for text in texts:
        assert codec.encode(text).tolist() == library.encode(text), text
        assert codec.decode(codec.encode(text)) == text.replace("▁", " ")


def test_all_documents(spark, data_root, library):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in sentencepiece_codes(spark, folder).collect():
        assert r.ids == library.encode(texts[r.doc_id]) and r.n_tokens == len(r.ids) and r.restored


def test_null_text_and_empty_table(spark):
    df = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "", 0), (None, "▁", 0)], "doc_id bigint, text string, ids int")
    got = sorted(tuple(r)[1:] for r in encode_texts(df, MODEL).where("ids is null or n_tokens = 0").collect() if r.ids is not None)
    assert got == [([], 0, True)] * 2
    assert [tuple(r) for r in encode_texts(df, MODEL).where("doc_id = 1").collect()] == [(1, None, 0, True)]
    assert [r.restored for r in encode_texts(df, MODEL).where("doc_id is null").collect()] == [False]
    assert encode_texts(df.limit(0), MODEL).count() == 0
