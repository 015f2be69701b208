"""Prepare a training corpus: filter, deduplicate, decontaminate and encode all documents.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept and returns documents with the same columns; the last returns
token ids.  Results are written between steps, so a lost executor or a stopped
run costs one step at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegauge.llm.decontamination import drop_contaminated
from codegauge.llm.line_dedup import remove_repeated_lines
from codegauge.llm.sentencepiece_codec import encode_texts
from codegauge.llm.simhash_dedup import keep_one_of_each_group
from codegauge.llm.storage import stored
from codegauge.llm.toxicity import learn_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is likelier clean than toxic, as all labels of the corpus teach it."""
    model = learn_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    toxic = stored(score_toxicity(docs, model).where("score >= 0.5").select("doc_id").distinct())
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of three lines seen before; a document of which nothing is left goes."""
    left = remove_repeated_lines(docs).where("n_removed = 0 or length(trim(text)) > 0")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group with close fingerprints."""
    return keep_one_of_each_group(docs, shingle_words=3, most_bits=2)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document under the model in the folder that TOKENIZER_DIR names."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_texts),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
