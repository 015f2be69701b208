"""Find equal windows anywhere in a corpus and report them back to their texts.

A window travels as a few bytes: tasks pack the windows of many texts into
binary blocks, one per receiving partition.  Occurrences that a task can settle
among its own texts are settled there, so a passage that a third of all texts
share costs one entry per task and not one per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codegauge.llm.texts import mix, range_hashes, spark_long_hash, text_bytes, text_slices

#: Windows that a task gathers before it settles and sends them; bounds its memory.
GATHERED = 3_000_000

SENT = T.StructType([T.StructField("place", T.IntegerType()), T.StructField("found", T.BooleanType()),
                     T.StructField("block", T.BinaryType())])


def in_other_texts(doc: np.ndarray, text: np.ndarray, position: np.ndarray, heads: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Occurrences of a window that two or more texts hold."""
    return (np.minimum.reduceat(doc, heads) != np.maximum.reduceat(doc, heads))[group]


def in_earlier_texts(doc: np.ndarray, text: np.ndarray, position: np.ndarray, heads: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Occurrences of a window that a text with a smaller id holds too."""
    return doc > np.minimum.reduceat(doc, heads)[group]


def all_but_first(doc: np.ndarray, text: np.ndarray, position: np.ndarray, heads: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Every occurrence of a window but the first, by text id, then by the text's hash and then by position."""
    first = doc == np.minimum.reduceat(doc, heads)[group]
    for values in (text, position):
        first &= values == np.minimum.reduceat(np.where(first, values, np.iinfo(np.int64).max), heads)[group]
    return ~first


def _settle(rule: Callable, key: np.ndarray, *occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which occurrences ``rule`` finds among these, and which must still be compared with those of other tasks."""
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(key))))
    hit = rule(*(c[order] for c in occurrences), heads, group)
    found, ask = np.zeros(len(key), bool), np.zeros(len(key), bool)
    found[order] = hit
    ask[order] = ~hit
    ask[order[heads]] |= hit[heads] & (np.logical_and.reduceat(hit, heads))  # one stands for a group found whole
    return found, ask


def _planes(values: np.ndarray) -> bytes:
    """Differences of neighbours byte by byte: long runs of zeros, which shuffles compress away."""
    return np.diff(values, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel())


def _pack(*columns: np.ndarray) -> bytes:
    """Whole numbers as planes; hashes, which are unsigned, as they are."""
    return b"".join(c.tobytes() if c.dtype == np.uint64 else _planes(c) for c in columns)


def _unpack(block: bytes, keyed: bool) -> tuple[np.ndarray, ...]:
    """(text id, text hash, position, window hash) if ``keyed``, else (row key, position)."""
    numbers = 3 if keyed else 2
    n = len(block) // (numbers + keyed)
    parts = tuple(_from_planes(block[i * n:(i + 1) * n]) for i in range(numbers))
    return (*parts, np.frombuffer(block[numbers * n:], np.uint64)) if keyed else parts


def _row_keys(doc: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One number for each text id and text hash; the id itself if the hash is 0."""
    return doc ^ mix(text.view(np.uint64)).view(np.int64)


def _blocks(place: np.ndarray, found: bool, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One packed row for each receiving place."""
    if len(place):
        order = np.argsort(place, kind="stable")
        places, starts = np.unique(place[order], return_index=True)
        columns = [c[order] for c in columns]
        packed = [_pack(*(c[a:b] for c in columns)) for a, b in zip(starts, [*starts[1:], len(place)])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(places.astype(np.int32)), pa.array([found] * len(places)), pa.array(packed, pa.binary())],
            names=["place", "found", "block"])


class WindowSender:
    """Gathers a task's windows and yields them as rows of ``SENT``."""

    def __init__(self, rule: Callable, places: int) -> None:
        self.rule, self.places = rule, places
        self.gathered: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, doc: np.ndarray, text: np.ndarray, position: np.ndarray, key: np.ndarray, second: np.ndarray) -> Iterator[pa.RecordBatch]:
        """``doc`` and ``text`` are from ``text_ids``; ``key`` and ``second`` are independent hashes of each window; the second chooses where it is compared."""
        self.gathered.append((doc, text, position, key, (second % np.uint64(self.places)).astype(np.int32)))
        self.size += len(key)
        if self.size >= GATHERED:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            doc, text, position, key, place = map(np.concatenate, zip(*self.gathered))
            self.gathered, self.size = [], 0
            found, ask = _settle(self.rule, key, doc, text, position)
            yield from _blocks(place[ask], False, doc[ask], text[ask], position[ask], key[ask])
            home = (spark_long_hash(doc[found]) % self.places).astype(np.int32)
            yield from _blocks(home, True, _row_keys(doc[found], text[found]), position[found])


def places_of(df: DataFrame) -> int:
    """How many partitions windows and texts are spread over."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compare(sent: DataFrame, rule: Callable, places: int) -> DataFrame:
    """Apply ``rule`` to all occurrences of each window; rows of ``SENT`` addressed to the texts' places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for batch in batches:
            found = batch["found"].to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(found))
            asked += [_unpack(b, True) for b in batch["block"].filter(pa.array(~found)).to_pylist()]
        if asked:
            doc, text, position, key = map(np.concatenate, zip(*asked))
            del asked
            hit, _ = _settle(rule, key, doc, text, position)
            doc, row, position = doc[hit], _row_keys(doc[hit], text[hit]), position[hit]
            order = np.lexsort((position, row))
            yield from _blocks((spark_long_hash(doc[order]) % places).astype(np.int32), True, row[order], position[order])

    return sent.repartitionById(places, F.col("place")).mapInArrow(run, SENT)


class Marks:
    """The found windows of one partition's texts."""

    def __init__(self, blocks: list[bytes]) -> None:
        parts = [_unpack(b, False) for b in blocks] or [(np.zeros(0, np.int64),) * 2]
        row, position = map(np.concatenate, zip(*parts))
        order = np.argsort(row, kind="stable")
        self.row, self.position = row[order], position[order]

    def of(self, doc: np.ndarray, text: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Indices of found windows, when text i's windows start at ``first[i]``."""
        rows = _row_keys(doc, text)
        low, high = np.searchsorted(self.row, rows), np.searchsorted(self.row, rows, "right")
        size = high - low
        after = np.cumsum(size)
        source = np.repeat(low - (after - size), size) + np.arange(after[-1] if len(after) else 0)
        position = self.position[source]
        return (position + np.repeat(first, size))[position < np.repeat(count, size)]


def ids_repeat(docs: DataFrame, id_column: str) -> bool:
    """Whether rows share an id; null counts as one."""
    return not docs.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.count("*").alias("n")).where("n > 1").isEmpty()


def text_ids(batch: pa.RecordBatch, id_column: str, text_column: str, shared: bool) -> tuple[np.ndarray, np.ndarray]:
    """Id and text hash of each row, which tell rows apart where ids are ``shared``; else the hashes are 0.

    A null id counts as the smallest number.
    """
    ids = batch[id_column].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
    if not shared:
        return ids, np.zeros(len(ids), np.int64)
    data, bounds = text_bytes(batch[text_column])
    return ids, range_hashes(data, bounds[:-1], bounds[1:]).view(np.int64)


def deliver(docs: DataFrame, id_column: str, text_column: str, found: DataFrame, places: int,
            use: Callable[[Iterator[tuple[pa.RecordBatch, Marks]]], Iterator[pa.RecordBatch]],
            schema: T.StructType) -> DataFrame:
    """Bring found windows and whole rows of ``docs`` together; ``use`` gets slices of rows with their marks.

    Texts and marks meet in one shuffle on the text's id.  Inside a slice the
    columns are named ``c0``, ``c1``, ... in the order of ``docs``.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = f"c{docs.columns.index(text_column)}"
    rows = docs.toDF(*names)
    place: Column = F.pmod(F.xxhash64(F.coalesce(F.col(f"c{docs.columns.index(id_column)}").cast("long"),
                                                 F.lit(-2**63))), F.lit(places)).cast("int")
    rows = rows.select(place.alias("place"), F.lit(None).cast("binary").alias("block"), *names)
    marks = found.select("place", "block", *(F.lit(None).cast(f.dataType).alias(n)
                                             for n, f in zip(names, docs.schema.fields)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def slices() -> Iterator[tuple[pa.RecordBatch, Marks]]:
            blocks, marks = [], None
            for batch in batches:
                is_text = batch["block"].is_null()
                if marks is None:
                    blocks += batch["block"].drop_null().to_pylist()
                batch = batch.filter(is_text)
                if batch.num_rows:
                    if marks is None:
                        marks, blocks = Marks(blocks), []
                    for part in text_slices(batch, text):
                        yield part, marks
        return use(slices())

    met = rows.unionByName(marks).repartitionById(places, F.col("place"))
    return met.sortWithinPartitions(F.col("block").isNull()).drop("place").mapInArrow(run, schema)
