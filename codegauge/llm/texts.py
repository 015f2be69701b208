"""Whole columns of text as numpy arrays: words, their hashes and their windows.

Functions here run inside Spark tasks on Arrow batches.  They work on the UTF-8
bytes of many texts at once, so the cost per word is a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LINE_ENDS = np.zeros(256, bool)
LINE_ENDS[[0x0A, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of the pair (a, b), order included."""
    return mix(a * np.uint64(0xC2B2AE3D27D4EB4F) + mix(b))


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold ``most_bytes`` together; a longer text comes alone."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a column, and where each text starts (one more entry than texts); null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


class Words(NamedTuple):
    """Words of several texts, in order: their text's index, byte range and position in that text."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: Of each text: how many words it has, and the index of its first.
    count: np.ndarray
    first: np.ndarray

    @property
    def position(self) -> np.ndarray:
        return np.arange(len(self.row)) - self.first[self.row]


def split_words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> Words:
    """Longest runs of bytes that are not separators; no run crosses from one text into the next."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = inside.copy()
    starts[1:] &= edge[1:-1] | ~inside[:-1]
    ends = inside
    ends[:-1] &= edge[1:-1] | ~inside[1:]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, bounds)
    count = np.diff(first)
    return Words(data, np.repeat(np.arange(len(count)), count), start, end, count, first[:-1])


def word_strings(words: Words, separators: np.ndarray) -> pa.Array:
    """The words themselves, in order."""
    ends = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int64)
    letters = words.data[~separators[words.data]]
    return pa.LargeStringArray.from_buffers(len(words.row), pa.py_buffer(ends), pa.py_buffer(letters))


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of byte values times growing powers, and the inverse powers that undo a start position."""
    global _powers
    n = len(data) + 1
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        steps = [np.full(size, m, np.uint64) for m in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64))]
        for step in steps:
            step[0] = 1
        _powers = tuple(np.multiply.accumulate(step) for step in steps)
    sums = np.zeros(n, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[0][:len(data)], out=sums[1:])
    return sums, _powers[1]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal ranges have equal hashes in every task."""
    sums, inverse = _prefix_sums(data)
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive entries, built by doubling; one per possible start."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total, covered, power, width = None, 0, hashes, 1
    while True:
        if size & width:
            last = len(hashes) - size + 1
            part = power[covered:covered + last]
            total = part if total is None else join_hashes(total, part)
            covered += width
        if covered == size:
            return total
        power, width = join_hashes(power[:-width], power[width:]), 2 * width


def join_kept(words: Words, keep: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The kept words of each text joined by one space, and each result's byte range."""
    start, size = words.start[keep], (words.end - words.start)[keep] + 1
    after = np.cumsum(size)
    source = np.repeat(start - (after - size), size) + np.arange(after[-1] if len(after) else 0)
    out = np.append(words.data, np.uint8(32))[source]
    out[after - 1] = 32
    kept = np.bincount(words.row[keep], minlength=len(words.count))
    upto = np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(kept)])]
    return out.tobytes(), upto[:-1], np.maximum(upto[1:] - 1, upto[:-1])


def spark_long_hash(values: np.ndarray) -> np.ndarray:
    """``xxhash64`` of Spark SQL for a column of bigints, so that tasks and plans send a key to the same place."""
    p1, p2, p3, p4, p5 = (np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                                 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turn = lambda x, n: (x << np.uint64(n)) | (x >> np.uint64(64 - n))
    h = turn((p5 + np.uint64(42 + 8)) ^ (turn(values.astype(np.int64).view(np.uint64) * p2, 31) * p1), 27) * p1 + p4
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return (h ^ (h >> np.uint64(32))).view(np.int64)
