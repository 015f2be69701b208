"""Near-duplicate texts by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegauge.llm.components import connected_components
from codegauge.llm.repeats import text_ids
from codegauge.llm.storage import stored
from codegauge.llm.texts import LOWER, WHITE_SPACE, join_kept, split_words, text_bytes, text_slices

#: Seed of the shingles' XXH64.
SEED = 42
#: Fingerprints that may share a block before the block is split finer.
CROWDED = 200


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, bounds = text_bytes(texts)
    words = split_words(LOWER[data], bounds, WHITE_SPACE)
    joined, _, _ = join_kept(words, np.ones(len(words.row), bool))
    end = np.cumsum(words.end - words.start + 1) - 1
    start = np.concatenate([[0], end[:-1] + 1])[:len(end)]
    last = np.minimum(np.arange(len(end)) + shingle_words, (words.first + words.count)[words.row]) - 1
    at = np.flatnonzero((words.position == 0) | (last - np.arange(len(end)) == shingle_words - 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(start[at].tolist(), end[last[at]].tolist())], np.uint64)
    size = np.bincount(words.row[at], minlength=len(words.count))
    out = np.zeros(len(size), np.uint64)
    full = np.flatnonzero(size)
    if len(full):
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones = np.add.reduceat(bits, np.cumsum(size[full]) - size[full], axis=0, dtype=np.int32)
        out[full] = np.packbits(ones * 2 > size[full, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprint_texts(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, bits): the 64-bit SimHash of each text's word shingles, as a signed number.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    text of fewer words than a shingle is one shingle; null, empty and blank
    texts get zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_column):
                bits = _fingerprints(part[text_column], shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([part[id_column].cast(pa.int64()), pa.array(bits)], names=["doc_id", "bits"])

    return docs.select(id_column, text_column).mapInArrow(run, "doc_id bigint, bits bigint")


def _keyed(prints: DataFrame, blocks: int, differing: int) -> DataFrame:
    """Each fingerprint once for every way to leave out ``differing`` of its blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    masks = [~sum(out) & (2**64 - 1) for out in combinations(block, differing)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("way"), F.col("bits").bitwiseAND(F.lit(m).cast("long")).alias("key"))
                     for i, m in enumerate(signed)))
    return prints.select("bits", F.explode(keys).alias("k")).select("bits", "k.way", "k.key")


def _verified(keyed: DataFrame, most_bits: int) -> DataFrame:
    a, b = keyed.alias("a"), keyed.alias("b")
    return a.join(b, (F.col("a.way") == F.col("b.way")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.bits") < F.col("b.bits"))
                  & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= most_bits)).select(
        F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def close_fingerprints(prints: DataFrame, most_bits: int = 2) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints ``bits`` that differ in at most ``most_bits`` bits; none is missed.

    A fingerprint is cut into three blocks more than bits may differ, so a close
    pair agrees on at least three whole blocks.  Where more than ``CROWDED``
    fingerprints agree, they are cut into 16 blocks instead; then a group shares
    all but ``most_bits`` blocks of four bits and cannot hold more than
    ``16 ** most_bits`` fingerprints.
    """
    keyed = _keyed(prints, most_bits + 3, most_bits)
    shared = keyed.groupBy("way", "key").agg(F.count("*").alias("n")).where("n > 1")
    sized = keyed.join(shared, ["way", "key"])
    crowded = sized.where(F.col("n") > CROWDED).select("bits").distinct()
    return _verified(sized.where(F.col("n") <= CROWDED).drop("n"), most_bits).union(
        _verified(_keyed(crowded, 16, most_bits), most_bits)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, most_bits: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Texts are linked when their fingerprints differ in at most ``most_bits``
    bits; component_id is the smallest id reachable over links, the text's own
    included.  Copies of a text share a fingerprint and are handled as one.
    Texts without words have fingerprint zero and link like any other.  A row
    with a null id gets the component of its fingerprint, or null if no row
    there has an id.
    """
    texts = stored(fingerprint_texts(docs, shingle_words, id_column, text_column))
    prints = stored(texts.groupBy("bits").agg(F.min("doc_id").alias("id")))
    pairs = close_fingerprints(prints.select("bits"), most_bits)
    ends = pairs.join(prints.select(F.col("bits").alias("a"), F.col("id").alias("first")), "a").join(
        prints.select(F.col("bits").alias("b"), F.col("id").alias("second")), "b")
    components = connected_components(ends.select(F.col("first").alias("a"), F.col("second").alias("b")))
    prints = prints.join(components, prints["id"] == components["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return texts.join(prints, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, most_bits: int = 2) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, ...) without those that link to a smaller doc_id; rows without an id stay."""
    groups = near_duplicates(docs, shingle_words, most_bits)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, fingerprints at most two bits apart."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
