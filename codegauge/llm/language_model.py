"""How likely a byte-context model and a word-frequency baseline find whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codegauge.llm.storage import stored
from codegauge.llm.texts import LOWER, WHITE_SPACE, Words, split_words, text_bytes, text_slices, word_strings

#: Bytes of context.
ORDER = 5
#: Ends every text; no UTF-8 text holds this byte.  Contexts that reach before a text see zero bytes.
END = 0xFF
#: Tasks hold the contexts that make up one in so many bytes of the corpus, and the words that make up one in so many
#: tokens.  So they hold no more contexts of each length and no more words than that, however large the corpus; joins
#: look up the others.
CONTEXT_SHARE = 1 << 25
WORD_SHARE = 1 << 22
#: Bytes that a task looks at together.
SLICE = 2 << 20
#: Distinct contexts that a task holds before it passes their counts on.
HELD = 1 << 20


def _framed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased texts, each after ``ORDER`` zero bytes and before ``END``; which places count; where each text starts."""
    data, bounds = text_bytes(texts)
    starts = bounds[:-1] + np.arange(len(texts)) * (ORDER + 1) + ORDER
    counts = np.ones(len(data) + len(texts) * (ORDER + 1), bool)
    for i in range(1, ORDER + 1):
        counts[starts - i] = False
    ends = np.append(starts[1:] - ORDER, len(counts))[:len(starts)] - 1
    letters = counts.copy()
    letters[ends] = False
    out = np.zeros(len(counts), np.uint8)
    out[letters] = LOWER[data]
    out[ends] = END
    return out, counts, starts


def _grams(framed: np.ndarray, start: int, end: int) -> np.ndarray:
    """For each place from ``start`` to ``end``, its byte and the ``ORDER`` before it as one number, the latest lowest."""
    part = framed[start - ORDER:end].astype(np.int64)
    out = part[ORDER:].copy()
    for i in range(1, ORDER + 1):
        out |= part[ORDER - i:len(part) - i] << (8 * i)
    return out


def _parts(framed: np.ndarray) -> Iterator[tuple[int, int]]:
    for start in range(ORDER, len(framed), SLICE):
        yield start, min(start + SLICE, len(framed))


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in the sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _pick(values: np.ndarray, at: np.ndarray, there: np.ndarray) -> np.ndarray:
    out = np.zeros(len(at), np.int64)
    out[there] = values[at[there]]
    return out


class Level(NamedTuple):
    """Contexts of one length: what followed them, and how often."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    #: Of each context: all its counts, its different followers, and the counts that these have after the next shorter context.
    total: np.ndarray
    kinds: np.ndarray
    shorter: np.ndarray

    def facts(self, grams: np.ndarray) -> np.ndarray:
        """Total, kinds and shorter of each gram's context, and the gram's own count; 0 where unknown."""
        context = _find(self.contexts, grams >> 8)
        return np.stack([*(_pick(x, *context) for x in (self.total, self.kinds, self.shorter)), _pick(self.counts, *_find(self.grams, grams))])


class ByteModel(NamedTuple):
    """A trie of byte contexts, by length."""

    levels: list[Level]
    #: log10 of the probability of each of the longest grams.
    longest: np.ndarray

    @staticmethod
    def of(counts: list[tuple[np.ndarray, np.ndarray]], beside: ByteModel | None = None) -> ByteModel:
        """From (grams, counts) for each length of context from 0 up; shorter contexts may also be in the model ``beside``."""
        levels = []
        for order, (grams, n) in enumerate(counts):
            by_gram = np.argsort(grams)
            grams, n = grams[by_gram], n[by_gram]
            contexts, first = np.unique(grams >> 8, return_index=True)
            known = [levels[-1], *([beside.levels[order - 1]] if beside else [])] if order else []
            below = sum((_pick(x.counts, *_find(x.grams, grams % 256 ** order)) for x in known), np.zeros(len(n), np.int64))
            sums = [np.add.reduceat(x, first) if len(first) else x for x in (n, below)]
            levels.append(Level(grams, n, contexts, sums[0], np.diff(np.append(first, len(grams))), sums[1]))
        longest = levels[-1]
        return ByteModel(levels, np.log10((2 * longest.counts - 1) / (2 * np.repeat(longest.total, longest.kinds))))

    def holds(self, grams: np.ndarray) -> np.ndarray:
        """Whether the whole context of each gram is in the trie; then all shorter ones are, too."""
        held = _find(self.levels[-1].grams, grams)[1]
        held[~held] = _find(self.levels[-1].contexts, grams[~held] >> 8)[1]
        return held

    def log10(self, grams: np.ndarray, rare: ByteModel | None = None) -> np.ndarray:
        """log10 of the probability of each gram's last byte after the bytes before it.

        The longest known context predicts.  Half a count of each of its
        followers is kept back for the bytes it has not seen; these are left to
        the next shorter context, where the followers already ruled out no
        longer count.  What no context has seen is equally likely.  Each context
        is in this trie or in ``rare``.
        """
        at, known = _find(self.levels[-1].grams, grams)
        out, left = np.zeros(len(grams)), np.flatnonzero(~known)
        out[known] = self.longest[at[known]]
        ruled_out = kinds_out = np.zeros(len(left), np.int64)
        for order in range(len(self.levels) - 1, -1, -1):
            gram = grams[left] % 256 ** (order + 1)
            all_total, all_kinds, shorter, n = sum(model.levels[order].facts(gram) for model in (self, rare) if model)
            total, kinds = all_total - ruled_out, all_kinds - kinds_out
            hit = n > 0
            out[left[hit]] += np.log10((2 * n[hit] - 1) / (2 * total[hit]))
            escape = ~hit & (total > 0)
            out[left[escape]] += np.log10(kinds[escape] / (2 * total[escape]))
            ruled_out, kinds_out, left = shorter[~hit], all_kinds[~hit], left[~hit]
        out[left] -= np.log10(256 - kinds_out)
        return out


class ContextCounts(NamedTuple):
    """The ``followers`` (order, gram, n) of each context of ``order`` bytes, and their ``total``."""

    contexts: DataFrame
    size: int

    @property
    def is_common(self) -> Column:
        return F.col("total") * CONTEXT_SHARE >= self.size

    @property
    def all_common(self) -> bool:
        return self.size <= CONTEXT_SHARE

    def trie(self) -> ByteModel:
        """The common contexts, each with all its followers."""
        kept = self.contexts.where(self.is_common).select(F.inline("followers")).toArrow()
        order, gram, n = (kept[c].to_numpy() for c in ("order", "gram", "n"))
        return ByteModel.of([(gram[order == i], n[order == i]) for i in range(ORDER + 1)])

    def log10(self, grams: DataFrame, trie: Broadcast) -> DataFrame:
        """``grams`` (a column ``gram``, no value twice) with their ``score``, for which the rare contexts of each are joined."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                order, gram, n = (x.to_numpy() for x in batch["followers"].flatten().flatten())
                rare = []
                for i in range(ORDER + 1):
                    of_order = order == i
                    found, at = np.unique(gram[of_order], return_index=True)
                    rare.append((found, n[of_order][at]))
                scores = trie.value[0].log10(batch["gram"].to_numpy(), ByteModel.of(rare, trie.value[0]))
                yield pa.RecordBatch.from_arrays([batch["gram"], pa.array(scores)], names=["gram", "score"])

        ends = F.explode(F.array(*[F.struct(F.lit(i).alias("order"), (F.shiftright("gram", 8) % 256 ** i).alias("context"))
                                   for i in range(1, ORDER + 1)]))
        return (grams.select("gram", ends.alias("end")).select("gram", "end.*")
                .join(self.contexts.where(~self.is_common), ["order", "context"], "left")
                .groupBy("gram").agg(F.flatten(F.collect_list("followers")).alias("followers"))
                .mapInArrow(run, "gram bigint, score double"))


def count_contexts(texts: DataFrame) -> ContextCounts:
    """What follows each context of all texts (a column ``text``; null is empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            grams, at = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
            return grams, np.bincount(at, weights=np.concatenate([h[1] for h in held])).astype(np.int64)

        for batch in batches:
            for some in text_slices(batch, "text", SLICE):
                framed, counts, _ = _framed(some["text"])
                for start, end in _parts(framed):
                    held.append(np.unique(_grams(framed, start, end)[counts[start:end]], return_counts=True))
                    size += len(held[-1][0])
                    if size > 2 * HELD:
                        held = [merged()]
                        size = len(held[0][0])
                    if size > HELD:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, merged())), names=["gram", "n"])
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, merged())), names=["gram", "n"])

    grams = stored(texts.select("text").mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")))
    size = grams.agg(F.sum("n")).first()[0] or 0
    # A shorter context was followed by a byte as often as all longer ones that end in it.
    ends = F.array(*[F.struct(F.lit(i).alias("order"), (F.col("gram") % 256 ** (i + 1)).alias("gram")) for i in range(ORDER + 1)])
    counts = grams.select(F.explode(ends).alias("end"), "n").groupBy("end.order", "end.gram").agg(F.sum("n").alias("n"))
    return ContextCounts(stored(counts.groupBy("order", F.shiftright("gram", 8).alias("context")).agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("order", "gram", "n")).alias("followers"))), size)


def learn_bytes(texts: DataFrame) -> ByteModel:
    """The trie of the common contexts of all texts (a column ``text``; null is empty)."""
    return count_contexts(texts).trie()


class WordCounts(NamedTuple):
    """How often each word (column ``word``, its count ``n``) and the end of a text occur."""

    counts: DataFrame
    ends: int
    tokens: int
    distinct: int

    def log10(self, n: Column) -> Column:
        """log10 of the smoothed share of a token that occurs ``n`` times."""
        return F.log10((n + 0.5) / self.scale)

    @property
    def scale(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)


def _words(texts: pa.Array) -> tuple[Words, pa.Array]:
    data, bounds = text_bytes(texts)
    words = split_words(LOWER[data], bounds, WHITE_SPACE)
    return words, word_strings(words, WHITE_SPACE)


def count_words(texts: DataFrame) -> WordCounts:
    """Counts of all words of all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "text", SLICE):
                found = _words(some["text"])[1].value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], names=["word", "n"])

    counts = stored(texts.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = texts.count()
    return WordCounts(counts, ends, words + ends, distinct + (ends > 0))


SCORED = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, rare array<string>, \
rare_grams array<bigint>"


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    Both models learn from all documents that are not ``held_out``.  ``score`` is
    log10 of the byte model's probability of the lower-cased text, its end
    included.  ``base_score`` sums the log10 shares of the text's words and its
    end among all tokens learned from, ``n_known`` of which occur there.

    Tasks hold the common contexts and words.  The other words of each text, and
    the bytes after other contexts, are looked up by joins; each is rare, so no
    key of them is hot.

    Null texts are empty: they have one token, the end.  Each row counts and is
    scored, repeated ones too; a null ``held_out`` means no.  With nothing to learn
    from, all bytes are equally likely.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = texts.where(~F.col("held_out"))
    words = count_words(learned)
    common = words.counts.where((F.col("n") * WORD_SHARE >= words.tokens) & (F.octet_length("word") <= 64)).toArrow()
    shares = np.log10((common["n"].to_numpy() + 0.5) / words.scale)
    end_share, end_known = float(np.log10((words.ends + 0.5) / words.scale)), int(words.ends > 0)
    contexts = count_contexts(learned)
    all_common = contexts.all_common
    shared = documents.sparkSession.sparkContext.broadcast(
        (contexts.trie(), common["word"].cast(pa.large_string()).combine_chunks(), shares))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, common, shares = shared.value
        for batch in batches:
            for some in text_slices(batch, "text", SLICE):
                size = some.num_rows
                found, strings = _words(some["text"])
                coded = strings.dictionary_encode()
                known = pc.index_in(coded.dictionary, value_set=common).fill_null(-1).to_numpy()[coded.indices.to_numpy()]
                at, row = known[known >= 0], found.row[known >= 0]
                rare = np.bincount(found.row[known < 0], minlength=size)
                scores, rare_grams, rare_of_text = _text_scores(model, some["text"], all_common)
                yield pa.RecordBatch.from_arrays([
                    some["doc_id"], some["held_out"], pa.array(found.count + 1),
                    pa.array(np.bincount(row, minlength=size) + end_known),
                    pa.array(np.bincount(row, weights=shares[at], minlength=size) + end_share),
                    pa.array(scores),
                    _lists(rare, strings.filter(pa.array(known < 0)).cast(pa.string())), _lists(rare_of_text, pa.array(rare_grams)),
                ], names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare", "rare_grams"])

    scored = stored(texts.mapInArrow(run, SCORED).withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words.counts, "word", "left").groupBy("row")
            .agg(F.count("n").alias("known"), F.sum(words.log10(F.coalesce("n", F.lit(0)))).alias("shares")))
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    out = scored.join(rare, "row", "left")
    if not all_common:
        asked = scored.select("row", F.explode("rare_grams").alias("gram"))
        after_rare = (asked.join(contexts.log10(asked.select("gram").distinct(), shared), "gram")
                      .groupBy("row").agg(F.sum("score").alias("after_rare")))
        out = out.join(after_rare, "row", "left").withColumn("score", added("score", "after_rare"))
    return out.select(
        "doc_id", "held_out", "n_tokens", added("n_known", "known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
        added("base_score", "shares"), "score")


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def _text_scores(model: ByteModel, texts: pa.Array, all_common: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """log10 of the probability of each text without its bytes after rare contexts; the grams of these; how many each text has."""
    framed, counts, starts = _framed(texts)
    ends, out = np.append(starts[1:] - ORDER, len(framed))[:len(starts)], np.zeros(len(starts))
    rare, rare_of_text = [np.zeros(0, np.int64)], np.zeros(len(starts), np.int64)
    for start, end in _parts(framed):
        grams, at = np.unique(_grams(framed, start, end), return_inverse=True)
        held = np.ones(len(grams), bool) if all_common else model.holds(grams)
        scores = np.zeros(len(grams))
        scores[held] = model.log10(grams[held])
        lengths = np.concatenate([[0], np.cumsum(np.where(counts[start:end], scores[at], 0))])
        out += lengths[np.clip(ends, start, end) - start] - lengths[np.clip(starts, start, end) - start]
        if not held.all():
            places = np.flatnonzero(counts[start:end] & ~held[at])
            rare.append(grams[at[places]])
            rare_of_text += np.bincount(np.searchsorted(starts, places + start, "right") - 1, minlength=len(starts))
    return out, np.concatenate(rare), rare_of_text


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents under models of four in five of them, chosen by a checksum of the id."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
