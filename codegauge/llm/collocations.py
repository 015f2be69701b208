"""Phrases whose words occur together more often than their parts suggest, for each language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codegauge.llm.storage import stored
from codegauge.llm.texts import LOWER, join_hashes, range_hashes, split_words, text_bytes, text_slices, word_strings

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, 0x09]] = True
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True

#: Bits of the filter of frequent phrases (8 MB).  A filter that fills up lets more phrases through to be counted, never fewer.
FILTER_BITS = 1 << 26
#: Texts whose words a task holds at once, in bytes.
SLICE = 1 << 20
#: Parts in which a language's phrases are ranked before its best ones meet.
RANKED_PARTS = 8

COUNTED = T.StructType([T.StructField("lang", T.StringType()), T.StructField("phrase", T.StringType()), T.StructField("n", T.LongType())])


def _spots(langs: pa.Array, phrases: pa.Array, bits: int) -> np.ndarray:
    """The filter bit of each phrase of a language."""
    hashes = [range_hashes(data, bounds[:-1], bounds[1:]) for data, bounds in (text_bytes(langs), text_bytes(phrases))]
    return (join_hashes(*hashes) % np.uint64(bits)).astype(np.int64)


def _phrases(batch: pa.RecordBatch, sizes: tuple[int, ...], frequent: np.ndarray | None, bits: int) -> Iterator[pa.RecordBatch]:
    """Distinct phrases of each size with their counts; size 0 counts all words under the empty phrase."""
    data, bounds = text_bytes(batch["text"])
    data = LOWER[data]
    words = split_words(data, bounds, BLANKS | BREAKS)
    if not len(words.row):
        return
    text = word_strings(words, BLANKS | BREAKS).dictionary_encode()
    langs = batch["lang"].dictionary_encode()
    lang = langs.indices.to_numpy()[words.row]
    piece = np.concatenate([[0], np.cumsum(BREAKS[data])])[words.start]
    joined = (piece[1:] == piece[:-1]) & (words.row[1:] == words.row[:-1])
    word = np.unique(text.indices.to_numpy().astype(np.int64) * len(langs.dictionary) + lang, return_inverse=True)[1]

    def strings(first: np.ndarray, size: int) -> tuple[pa.Array, pa.Array]:
        parts = [text.dictionary.take(text.indices.take(pa.array(first + i))) for i in range(size)]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if parts else pa.array([""] * len(first), pa.large_string())
        return langs.dictionary.take(pa.array(lang[first])), phrases.cast(pa.string())

    def rows(first: np.ndarray, size: int, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*strings(first, size), pa.array(n, pa.int64())], names=COUNTED.names)

    if 0 in sizes:
        _, first, n = np.unique(lang, return_index=True, return_counts=True)
        yield rows(first, 0, n)
    starts, code = np.arange(len(word)), word
    for size in range(1, max(sizes) + 1):
        if size > 1:
            # A phrase goes on where its next word is in the same piece; with a filter, where both of its parts are frequent.
            whole = np.zeros(len(word), bool)
            whole[starts] = True
            ids = np.zeros(len(word), np.int64)
            ids[starts] = code
            starts = starts[starts + size <= len(word)]
            starts = starts[whole[starts + 1] & joined[starts]]
            code = ids[starts] * len(word) + word[starts + size - 1]
        _, first, code, n = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
        if size in sizes:
            yield rows(starts[first], size, n)
        elif frequent is not None and size == min(sizes) - 1:
            spots = _spots(*strings(starts[first], size), bits)
            keep = (frequent[spots >> 3] >> (spots & 7) & 1).astype(bool)[code]
            starts, code = starts[keep], code[keep]


def _counts(texts: DataFrame, sizes: tuple[int, ...], frequent: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, n): the occurrences of phrases of ``sizes`` words."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                yield from _phrases(part, sizes, shared.value, FILTER_BITS)

    return texts.mapInArrow(run, COUNTED).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _filter(phrases: DataFrame) -> np.ndarray:
    """One bit for each phrase, in ``FILTER_BITS`` bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_spots(batch["lang"], batch["phrase"], FILTER_BITS))], names=["spot"])

    maps = (phrases.select("lang", "phrase").mapInArrow(run, "spot bigint")
            .groupBy((F.col("spot") / 32768).cast("int").alias("part"))
            .agg(F.bitmap_construct_agg(F.col("spot") % 32768).alias("bits")))
    out = np.zeros(-(-FILTER_BITS // 32768) * 4096, np.uint8)
    for row in maps.toLocalIterator():
        out[row.part * 4096:(row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return out


def frequent_phrases(documents: DataFrame, most_words: int = 3, least: int = 10) -> list[DataFrame]:
    """(lang, phrase, n) for each size from 0 to ``most_words`` words: the phrases that occur ``least`` times.

    Only phrases whose shorter parts are all frequent can be frequent, so each
    size beyond two is counted in a pass of its own behind a filter of the size
    before.  The empty phrase stands for all words of its language.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.length("text") > 0)
    short = stored(_counts(texts, (0, 1, 2)).where((F.col("n") >= least) | (F.col("phrase") == "")))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    levels = [short.where(size == i) for i in range(3)]
    while len(levels) <= most_words:
        longer = _counts(texts, (len(levels),), _filter(levels[-1]))
        levels.append(stored(longer.where(F.col("n") >= least)))
    return levels[:most_words + 1]


def collocations(documents: DataFrame, most_words: int = 3, least: int = 10, best: int = 2000, covered_percent: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``best`` phrases of 2 to ``most_words`` words.

    ``a`` is how often the phrase occurs; it is cut where its two parts, which
    occur ``l`` and ``r`` times, explain it best, and ``score`` is a million
    times a*a/(l*r), rounded down.  A phrase inside a longer one that has
    ``covered_percent`` of its occurrences is left to the longer one.  ``n`` is
    the number of words in the language.

    The counts of each size are a stream in the order of their first words and
    another in the order of their last words.  Merge joins walk each stream next
    to that of the size below, which hands on the counts of all shorter left or
    right parts, and the size below learns the count of its best extension.

    Null texts hold no words, null languages count as ``und``, every row counts
    (repeated ones too), and other columns are not read.  Without a frequent
    phrase the result is empty.
    """
    levels = frequent_phrases(documents, most_words, least)
    none = F.array().cast("array<bigint>")
    below = levels[1].select("lang", "phrase", "n", none.alias("lefts"), none.alias("rights"))
    scored = []
    for size, level in enumerate(levels[2:], 2):
        cut = level.select("lang", "phrase", "n", F.substring_index("phrase", " ", size - 1).alias("head"),
                           F.substring_index("phrase", " ", 1 - size).alias("tail"))
        left = below.select("lang", F.col("phrase").alias("head"), F.array_append("lefts", F.col("n")).alias("lefts")).hint("merge")
        right = below.select("lang", F.col("phrase").alias("tail"), F.array_prepend("rights", F.col("n")).alias("rights")).hint("merge")
        below = cut.join(left, ["lang", "head"]).join(right, ["lang", "tail"]).select("lang", "phrase", "n", "lefts", "rights")
        if scored:
            longer = (cut.select("lang", F.explode(F.array("head", "tail")).alias("phrase"), "n")
                      .groupBy("lang", "phrase").agg(F.max("n").alias("longer")).hint("merge"))
            scored[-1] = (scored[-1].join(longer, ["lang", "phrase"], "left")
                          .where(f"longer is null or 100 * longer < {covered_percent} * n").drop("longer"))
        scored.append(below)
    found = scored[0]
    for more in scored[1:]:
        found = found.union(more)
    # Products of three counts pass 64 bits, so they are taken in decimals.
    lowest = F.expr("""array_min(transform(lefts, (l, i) -> named_struct(
        'score', 1000000 * cast(n as decimal(38, 0)) * n div (cast(l as decimal(38, 0)) * rights[i]), 'cut', i, 'l', l, 'r', rights[i])))""")
    found = found.select("lang", "phrase", F.col("n").alias("a"), lowest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    for keys in (["lang", part], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return found.join(levels[0].select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in every language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
