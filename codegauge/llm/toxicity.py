"""Score texts for toxicity with gradient-boosted trees over a few dense features."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegauge.llm.storage import stored
from codegauge.llm.texts import Words, mix, range_hashes, split_words, text_bytes, text_slices

#: Labelled texts that are learned from, about; chosen by a hash of doc_id.
LEARNED_TEXTS = 40_000
#: Terms of the learned lexicon at most.
LEXICON_SIZE = 5_000

#: Common insults in English, German, French and Spanish; the labels add to them.
INSULTS = """
idiot idiots stupid moron morons loser losers trash scum clown pathetic worthless disgusting dumb fool retard imbecile
idiotisch dumm dummkopf trottel abschaum versager wertlos ekelhaft arschloch widerlich
stupide imbécile crétin ordure minable dégoûtant connard abruti débile
estúpido idiota imbécil basura escoria patético asqueroso tonto payaso
""".split()
#: Words that address the reader, in the same languages.
ADDRESSES = "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre tú ti tus usted ustedes vosotros".split()

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[*range(0x21), *b".,;:?\"'()[]{}<>/|\\-_+=&%#~`^", 0x7F]] = True
#: Signs that stand in for letters: 0 o, 1 i, 3 e, 4 a, 5 s, 7 t, @ a, $ s, ! i; A-Z in lower case.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[ord("A"):ord("Z") + 1] += 32
PLAIN[list(b"013457@$!")] = list(b"oieastasi")
SIGNS = np.zeros(256, bool)
SIGNS[list(b"013457@$!*")] = True
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
MARKS = np.zeros(256, bool)
MARKS[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True

#: A word is looked up whole and by its beginnings of these many bytes, which catches inflected forms.
BEGINNINGS = (4, 5, 6, 8)

FEATURES = ["log_words", "known_insults", "lexicon_hits", "lexicon_density", "lexicon_weight", "strongest_term", "hits_near_address",
            "addresses", "capitals", "capital_words", "marks", "exclamations", "disguised_words", "distinct_words"]


def _terms(words: Words, plain: np.ndarray) -> list[np.ndarray]:
    """Hashes of each word and of its beginnings; zero where the word is shorter."""
    size = words.end - words.start
    out = [np.where(size >= 3, range_hashes(plain, words.start, words.end), np.uint64(0))]
    for n in BEGINNINGS:
        out.append(np.where(size > n, range_hashes(plain, words.start, np.minimum(words.start + n, words.end)), np.uint64(0)))
    return out


def _hashes_of(words: list[str]) -> np.ndarray:
    data = pa.array([" ".join(words)])
    plain, bounds = text_bytes(data)
    split = split_words(plain, bounds, SEPARATORS)
    return np.sort(range_hashes(PLAIN[plain], split.start, split.end))


def _within(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of terms that mark toxic texts in ``labelled`` (text, toxic), in order, and their weights.

    A term's weight is the logarithm of how much likelier a toxic text is to
    hold it.  Kept are terms of at least five toxic texts that are 20 times as
    likely there.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, bounds = text_bytes(part["text"])
                words, toxic = split_words(data, bounds, SEPARATORS), part["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
                terms = np.concatenate(_terms(words, PLAIN[data]))
                row = np.tile(words.row, len(BEGINNINGS) + 1)[terms > 0]
                terms = terms[terms > 0]
                _, first = np.unique(mix(terms) + row.astype(np.uint64), return_index=True)
                term, group = np.unique(terms[first], return_inverse=True)
                hits = np.bincount(group, toxic[row[first]], len(term)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(hits), pa.array(np.bincount(group, minlength=len(term)) - hits)],
                                                 names=["term", "toxic", "clean"])

    texts = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counts = labelled.select("text", "toxic").mapInArrow(count, "term bigint, toxic bigint, clean bigint").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    weight = F.log((F.col("toxic") + 0.5) / (texts[0] or 1)) - F.log((F.col("clean") + 0.5) / (texts[1] or 1))
    found = counts.where("toxic >= 5").select("term", weight.alias("weight")).where(F.col("weight") >= float(np.log(20))).orderBy(
        F.desc("weight"), "term").limit(LEXICON_SIZE).collect()
    terms = np.array([r.term for r in found], np.int64).view(np.uint64)
    order = np.argsort(terms)
    return terms[order], np.array([r.weight for r in found], float)[order]


def measure(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, features) of every row of ``docs`` (doc_id, text): the numbers that ``FEATURES`` names."""
    insults, addresses = _hashes_of(INSULTS), _hashes_of(ADDRESSES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, bounds = text_bytes(part["text"])
                words = split_words(data, bounds, SEPARATORS)
                rows = len(words.count)
                by_row = lambda values: np.bincount(words.row, values, rows)
                upto = lambda flags: np.concatenate([[0], np.cumsum(flags)])
                in_text = lambda flags: np.diff(upto(flags)[bounds])
                in_word = lambda flags: upto(flags)[words.end] - upto(flags)[words.start]
                terms = _terms(words, PLAIN[data])
                weight = np.zeros(len(words.row))
                for term in terms:
                    known, at = _within(term, lexicon[0])
                    weight[known] = np.maximum(weight[known], lexicon[1][at[known]])
                insult, address = _within(terms[0], insults)[0], _within(range_hashes(PLAIN[data], words.start, words.end), addresses)[0]
                hit = insult | (weight > 0)
                nearby = upto(address)
                index = np.arange(len(words.row))
                low = np.maximum(index - 5, words.first[words.row])
                high = np.minimum(index + 6, (words.first + words.count)[words.row])
                letters, signs = in_word(LETTERS[data]), in_word(SIGNS[data[:]] & np.append(LETTERS[data[1:]], False)[:len(data)])
                upper = (data >= 0x41) & (data <= 0x5A)
                strongest = np.zeros(rows)
                np.maximum.at(strongest, words.row, weight)
                _, first = np.unique(mix(terms[0]) + words.row.astype(np.uint64), return_index=True)
                n = np.maximum(words.count, 1)
                size = np.maximum(np.diff(bounds), 1)
                columns = [np.log1p(words.count), by_row(insult), by_row(hit), by_row(hit) / n, by_row(weight), strongest,
                           by_row(hit & (nearby[high] > nearby[low])), by_row(address) / n, in_text(upper) / size,
                           by_row(in_word(upper) >= np.maximum(letters, 2)) / n, in_text(MARKS[data]) / size, in_text(data == 0x21) / size,
                           by_row((signs > 0) & (letters > 0)) / n, np.bincount(words.row[first], minlength=rows) / n]
                values = np.stack(columns, axis=1).astype(float)
                offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * len(columns))
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                                                 names=["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, features array<double>")


class ToxicityModel(NamedTuple):
    """A fitted lexicon, its trees and the curve that turns their output into a probability; without trees, one score for all."""

    lexicon: tuple[np.ndarray, np.ndarray]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    constant: float


def _raw(trees: GBTClassificationModel, measured: DataFrame) -> DataFrame:
    scored = trees.transform(measured.withColumn("features", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def learn_toxicity(docs: DataFrame, labels: DataFrame, learned_texts: int = LEARNED_TEXTS) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, toxic 0 or 1) and the texts of ``docs`` (doc_id, text) with these ids.

    About ``learned_texts`` labels are used at most.  The trees see each half of
    the texts through the lexicon of the other half, so they learn how far a
    lexicon can be trusted on new texts; a fifth of the texts calibrates them.  Labels that are null,
    contradict each other or have no text are ignored; if one class is left
    without texts, every text gets the share of toxic ones, or 0.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most")
    share = min(1.0, learned_texts / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    texts = stored(texts)
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(10))
    halves = [texts.where(fold % 2 == i) for i in (0, 1)]
    measured = measure(halves[0], learn_lexicon(halves[1])).union(measure(halves[1], learn_lexicon(halves[0])))
    measured = stored(measured.join(F.broadcast(labels), "doc_id").withColumn("fold", fold).coalesce(4))
    lexicon = learn_lexicon(texts)
    classes = measured.groupBy("toxic", (F.col("fold") < 8).alias("trees")).count().collect()
    if len(classes) < 4:
        total = sum(r["count"] for r in classes)
        return ToxicityModel(lexicon, None, None, sum(r["count"] for r in classes if r.toxic) / total if total else 0.0)
    trees = GBTClassifier(labelCol="toxic", maxIter=8, maxDepth=3, stepSize=0.5, seed=1).fit(
        measured.where("fold < 8").withColumn("features", array_to_vector("features")))
    curve = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(_raw(trees, measured.where("fold >= 8")))
    return ToxicityModel(lexicon, trees, curve, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text): the probability, 0 to 1, that the text is toxic.

    A null text scores like an empty one; other columns are ignored.
    """
    if model.trees is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(model.constant).alias("score"))
    score = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    return model.curve.transform(_raw(model.trees, measure(docs, model.lexicon))).select("doc_id", score.alias("score"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by doc_id, is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
