"""Cut Ada sources into lexical elements, on Arrow batches.

Comments, string literals (with doubled-quote escapes) and character literals are
found first, because nothing else counts within them.  Of the rest, words are runs
of letters, digits and underscores that start with a letter, and delimiters single
characters or known pairs; both are told apart for a whole text at once.  Only
numbers that are more than digits (with points, bases, underscores or exponents) are
read one by one.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 73 reserved words of Ada 2012, in alphabetical order.
RESERVED_WORDS = (
    "abort", "abs", "abstract", "accept", "access", "aliased", "all", "and", "array", "at",
    "begin", "body", "case", "constant", "declare", "delay", "delta", "digits", "do", "else",
    "elsif", "end", "entry", "exception", "exit", "for", "function", "generic", "goto", "if",
    "in", "interface", "is", "limited", "loop", "mod", "new", "not", "null", "of", "or",
    "others", "out", "overriding", "package", "pragma", "private", "procedure", "protected",
    "raise", "range", "record", "rem", "renames", "requeue", "return", "reverse", "select",
    "separate", "some", "subtype", "synchronized", "tagged", "task", "terminate", "then",
    "type", "until", "use", "when", "while", "with", "xor",
)

_DIGITS = r"[0-9](?:_?[0-9])*"
_XDIGITS = r"[0-9A-Fa-f](?:_?[0-9A-Fa-f])*"
_EXPONENT = r"(?:[Ee][+-]?[0-9](?:_?[0-9])*)?"
_NUMBER = rf"{_DIGITS}(?:#{_XDIGITS}(?:\.{_XDIGITS})?#|(?:\.{_DIGITS})?){_EXPONENT}"
_COMPOUNDS = (b"=>", b"..", b"**", b":=", b"/=", b">=", b"<=", b"<<", b">>", b"<>")


_QUOTED = re.compile("|".join([
    r"--[^\n]*+",                        # comment to the end of the line
    r'"(?:[^"\n]++|"")*+"',             # string literal, "" is an escaped quote
    # A tick right after a word character, ')' or ']' is an attribute tick, so a
    # character literal may only start elsewhere.
    r"'(?<![A-Za-z0-9_)\]]')[^\n]'",
]))
# What follows from a digit or an underscore on.
_NUMERIC = re.compile(rf"{_NUMBER}|[A-Za-z][A-Za-z0-9_]*+|_")
_NOT_ASCII = re.compile(r"[^\x00-\x7F]")


@cache
def _stand_in(character: str) -> str:
    """An ASCII character that plays the part of ``character`` in a token."""
    category = unicodedata.category(character)
    if category in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nl"):
        return "A"
    return "_" if category in ("Mn", "Mc", "Nd", "Pc") else "?"


KINDS = pa.array(["blank", "word", "number", "comment", "string", "char", "delimiter"])
BLANK, WORD, NUMBER, COMMENT, STRING, CHAR, DELIMITER = range(len(KINDS))
_KIND_BY_BYTE = np.full(256, DELIMITER, np.int8)
_KIND_BY_BYTE[[*b" \t\n"]] = BLANK
_KIND_BY_BYTE[[*b"0123456789"]] = NUMBER
_KIND_BY_BYTE[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = WORD


_IN_WORD = np.isin(_KIND_BY_BYTE, [NUMBER, WORD])
_IN_WORD[ord("_")] = True
_IS_COMPOUND = np.zeros(1 << 16, bool)
_IS_COMPOUND[[first << 8 | second for first, second in _COMPOUNDS]] = True

# Sources are lexed in portions of about so many bytes.
PORTION = 1 << 19


class Tokens(NamedTuple):
    row: np.ndarray    # which line holds the token
    start: np.ndarray  # UTF-16 offsets within the line
    end: np.ndarray
    kind: np.ndarray   # index into KINDS
    text: pa.Array


class Lines(NamedTuple):
    """UTF-16 offsets within each line; -1 where there is none."""
    width: np.ndarray
    tab_at: np.ndarray   # the first tab
    tail_at: np.ndarray  # where blanks at the end start


def _shifted(flags: np.ndarray) -> np.ndarray:
    return np.append(False, flags[:-1])[:len(flags)]


def _cut(shape: str, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each token of an ASCII text starts and ends; ``data`` are its bytes."""
    starts, ends = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)

    def take(spans: list[tuple[int, int]]) -> np.ndarray:
        """Note tokens, and tell which characters lie within them."""
        bounds, edges = np.array(spans, np.int64).reshape(-1, 2), np.zeros(len(data), np.int8)
        starts[bounds[:, 0]] = ends[bounds[:, 1]] = True
        edges[bounds[:, 0]] += 1
        edges[bounds[:, 1]] -= 1
        return np.cumsum(edges, dtype=np.int8).view(bool)

    free = ~take([found.span() for found in _QUOTED.finditer(shape)])
    in_word = _IN_WORD[data] & free
    opens = in_word & ~_shifted(in_word)
    # Runs of nothing but digits are read as words are.
    digit = free & (_KIND_BY_BYTE[data] == NUMBER)
    digits_end = np.flatnonzero(_shifted(digit) & ~digit)
    others = np.flatnonzero(opens & (_KIND_BY_BYTE[data] != WORD))
    beyond = data[np.append(digits_end, 0)[np.searchsorted(digits_end, others, "right")]]
    others = others[~digit[others] | _IN_WORD[beyond] | (beyond == ord("#")) | (beyond == ord("."))]
    numbers, at = [], 0
    for start in others.tolist():
        if start < at:  # a later part of the last number
            continue
        at = start
        while at == start or (in_word[at] and in_word[at - 1]):
            end = _NUMERIC.match(shape, at).end()
            numbers.append((at, end))
            at = end
    free &= ~take(numbers)
    in_word &= free
    starts[:-1] |= opens & free
    ends[:-1] |= _shifted(in_word) & ~in_word

    single = np.flatnonzero(free & ~in_word & (_KIND_BY_BYTE[data] == DELIMITER))
    pairs = _IS_COMPOUND[data[single].astype(np.uint16) << 8 | data[single + 1]]
    # Of overlapping pairs, every other one counts.
    index = np.arange(len(single))
    pairs &= (index - np.maximum.accumulate(np.where(pairs & ~_shifted(pairs), index, 0))) % 2 == 0
    first = ~_shifted(pairs)
    starts[single[first]] = True
    ends[(single + 1 + pairs)[first]] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def lex(text: str) -> tuple[Tokens, Lines]:
    """The tokens of a text in order, without blanks, and what its lines measure; each line ends with a line feed."""
    shape = text if text.isascii() else _NOT_ASCII.sub(lambda found: _stand_in(found[0]), text)
    data = np.frombuffer(shape.encode(), np.uint8)
    starts, ends = _cut(shape, data)
    # Positions in UTF-16 units and in UTF-8 bytes; only characters beyond ASCII take more than one.
    units = places = lambda at: at
    if shape is not text:
        characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        wide = np.flatnonzero(characters > 0x7F)
        of_wide = characters[wide]
        more_units, more_bytes = (np.append(0, np.cumsum(more)) for more in (of_wide > 0xFFFF, 1 + (of_wide > 0x7FF) + (of_wide > 0xFFFF)))
        units = lambda at: at + more_units[np.searchsorted(wide, at)]
        places = lambda at: at + more_bytes[np.searchsorted(wide, at)]

    breaks = np.flatnonzero(data == ord("\n"))
    line_start = units(np.append(0, breaks[:-1] + 1)[:len(breaks)])
    row = np.repeat(np.arange(len(breaks)), np.diff(np.searchsorted(starts, breaks), prepend=0))
    bounds = places(np.column_stack([starts, ends]).ravel())
    pieces = pa.StringArray.from_buffers(max(len(bounds) - 1, 0), pa.py_buffer(np.append(bounds, 0).astype(np.int32)), pa.py_buffer(text.encode()))
    first, size = data[starts], ends - starts
    kind = _KIND_BY_BYTE[first]
    for mark, long_kind in ((b"-", COMMENT), (b'"', STRING), (b"'", CHAR)):
        kind[(first == ord(mark)) & (size > 1)] = long_kind
    tokens = Tokens(row, units(starts) - line_start[row], units(ends) - line_start[row], kind, pieces.take(pa.array(np.arange(0, len(bounds), 2))))

    tab_at = np.full(len(breaks), -1)
    tabs = np.flatnonzero(data == ord("\t"))[::-1]
    of_tabs = np.searchsorted(breaks, tabs)
    tab_at[of_tabs] = units(tabs) - line_start[of_tabs]  # the first tab of a line comes last
    filled = np.flatnonzero((data != ord(" ")) & (data != ord("\t")))
    tail = np.append(-1, filled)[np.searchsorted(filled, breaks)] + 1
    return tokens, Lines(units(breaks) - line_start, tab_at, np.where(tail < breaks, units(tail) - line_start, -1))


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with a text, in batches of about ``PORTION`` bytes of text."""
    for batch in batches:
        # Dropped here, as a filter in Spark would compute every text twice.
        batch = batch.filter(batch.column("text").is_valid())
        size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(size // PORTION)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]))


def whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that cut no file in two."""
    held = []  # the last file as far as it came
    for batch in batches:
        if not batch.num_rows:
            continue
        file = number_files(pa.concat_batches([*[b.slice(b.num_rows - 1) for b in held[-1:]], batch]))[-batch.num_rows:]
        cut = int(np.searchsorted(file, file[-1]))
        if file[-1] > 0:
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def number_files(batch: pa.RecordBatch) -> np.ndarray:
    """Number the files of consecutive rows from 0."""
    changes = np.zeros(batch.num_rows, bool)
    for name in ("project_id", "path"):
        column = batch.column(name)
        changes[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).fill_null(False).to_numpy(zero_copy_only=False)
    return np.cumsum(changes)
