"""Tell a text's language by how well each language's sample helps to compress it."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codegauge.llm.storage import stored
from codegauge.llm.texts import text_slices

#: Texts sampled for each language, how many places of each are used, and the size of a dictionary at most.
SAMPLED_TEXTS = 400
EXCERPTS = 8
DICTIONARY_BYTES = 1 << 19
#: A text is compressed in pieces of this many bytes, so that the dictionary matters throughout.
PIECE = 4_096
#: Matches from four bytes on: syllables tell languages apart, whole words are too rare in short texts.
SETTINGS = {"compression_level": 3, "strategy": zstandard.STRATEGY_GREEDY, "min_match": 4, "search_log": 3, "window_log": 20, "hash_log": 17,
            "chain_log": 17, "write_content_size": False, "write_dict_id": False}

_OTHER = re.compile(r"[\W\d_]+").sub

PREDICTED = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("lang_pred", T.StringType()),
                          T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])


def plain_letters(text: str) -> bytes:
    """Words in lower case, without digits and marks, which say little about a language."""
    return _OTHER(" ", text.lower()).encode()


def equal_share(sizes: list[int], total: int) -> int:
    """How much to take of each text at most, so that all together give ``total`` if they hold it."""
    for i, size in enumerate(sorted(sizes)):
        share = -(-total // (len(sizes) - i))
        if size >= share:
            return share
        total -= size
    return max(sizes)


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw-content dictionary of each language in ``labelled`` (doc_id, text, lang).

    Holds excerpts of at most ``SAMPLED_TEXTS`` texts for each language, chosen
    by a hash of doc_id; only these reach the driver.  Excerpts come from places
    spread over the whole text, and are longer where a language has few or short
    texts, until the dictionary is full.  Rows with a null lang, text or doc_id
    are ignored.
    """
    labelled = labelled.where("lang is not null and text is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= SAMPLED_TEXTS)
    letters = stored(labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).select(
        "lang", "nth", F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " ").alias("text")))
    sizes: dict[str, list[int]] = {}
    for lang, size in letters.select("lang", F.octet_length("text")).collect():
        sizes.setdefault(lang, []).append(size)
    shares = letters.sparkSession.createDataFrame([(lang, equal_share(s, DICTIONARY_BYTES)) for lang, s in sizes.items()], "lang string, share bigint")
    length = F.length("text")
    wanted = F.ceil(F.col("share") * length / F.octet_length("text"))
    spread = F.transform(F.sequence(F.lit(0), F.lit(EXCERPTS - 1)), lambda i: F.substring(
        "text", F.floor(i * length / EXCERPTS).cast("int") + 1, F.ceil(wanted / EXCERPTS).cast("int")))
    excerpts = letters.join(F.broadcast(shares), "lang").select(
        "lang", "nth", F.when(wanted >= length, F.col("text")).otherwise(F.concat_ws(" ", spread)).alias("text")).where("text != ''").collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(excerpts):
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: plain_letters(" ".join(t))[:DICTIONARY_BYTES] for lang, t in sorted(texts.items())}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) of every row of ``docs`` (doc_id, text).

    The whole text is compressed once with each dictionary; the smallest result
    names the language, the first in alphabetical order among equals.  score is
    the weight of that language when each saved byte counts e-fold.  rejected
    marks texts whose two best sizes differ by less than ``least_margin`` of the
    size, and those without a language: null texts and texts without a letter,
    which get ``und`` and score 0, as all texts do if there is no dictionary.
    """
    tables = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(tables.value)
        compress, settings = [], zstandard.ZstdCompressionParameters(**SETTINGS)
        for content in tables.value.values():
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            compress.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = []
                for text in part["text"].to_pylist():
                    data = plain_letters(text or "")
                    if not names or not data.strip():
                        found.append(("und", 0.0, True))
                        continue
                    pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
                    sizes = np.array([sum(len(c(p)) for p in pieces) for c in compress])
                    best = int(sizes.argmin())
                    margin = np.partition(sizes, 1)[1] - sizes[best] if len(sizes) > 1 else sizes[best]
                    found.append((names[best], float(1 / np.exp(np.maximum(sizes[best] - sizes, -700.0)).sum()),
                                  bool(margin < least_margin * sizes[best])))
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), *map(pa.array, zip(*found))], names=PREDICTED.names)

    return docs.select("doc_id", "text").mapInArrow(run, PREDICTED)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them, by doc_id, is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
