"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The normaliser, the pieces and the byte fallback of a model are compiled into
one transducer.  Composed with a text, it is a lattice: an arc for each piece
that fits at a place, and for each character without a piece an arc that emits
its bytes.  In a model built by merges, two neighbouring pieces belong together
only if merging their joined characters brings back just these two; such a step
weighs zero, any other infinity.  The shortest path in the tropical semiring is
then the one path of finite weight, and it is what the merges produce.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from codegauge.llm.texts import mix, text_slices

SPACE = "▁"
#: Words whose codes a task remembers; bounds its memory.
REMEMBERED = 100_000
#: Steps between pieces whose weight a task finds again at once, as a power of two.
KNOWN_STEPS = 20
#: Longer words are not remembered.
LONGEST = 40
#: Characters that the tables for many words at once cover.
COMMON = 192

ENCODED = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType())),
                        T.StructField("n_tokens", T.LongType()), T.StructField("restored", T.BooleanType())])


class PieceTransducer(dict):
    """A compiled model; as a mapping, it holds the codes of the words met so far."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        trainer, normaliser = proto.trainer_spec, proto.normalizer_spec
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or normaliser.precompiled_charsmap
                or normaliser.remove_extra_whitespaces or not normaliser.escape_whitespaces or trainer.treat_whitespace_as_suffix):
            raise ValueError("only merge-based models with byte fallback that keep every character are supported")
        kinds = type(proto.pieces[0])
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.bytes = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
        self.prefix = SPACE if normaliser.add_dummy_prefix else ""
        self.beginnings = {piece[:n] for piece in self.ids for n in range(1, len(piece) + 1)}
        self.weights: dict[tuple[str | None, str], float] = {}
        # a text may be cut where no piece spans the cut: before spaces, around line ends, between a letter and a mark
        inner = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        marks = "".join(m for m in ".,:;!?" if not any(a.isalpha() and b == m for a, b in inner))
        safe = all(a == SPACE or b != SPACE for a, b in inner) and not any("\n" in pair for pair in inner)
        whole = f"{SPACE}*[A-Za-zÀ-ÖØ-öø-ɏ]+(?![^{SPACE}\n{marks}])|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"
        self.cut = re.compile(whole if safe else "(?s:.+)").findall
        self._tabulate()
        # what each id stands for, joined; ids without a text stand for nothing
        text = [b""] * len(proto.pieces)
        for piece, i in self.ids.items():
            text[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(self.bytes):
            text[i] = bytes([byte])
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.text_ends = np.concatenate([[0], np.cumsum([len(t) for t in text])])

    def _merged(self, text: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until nothing can be joined."""
        parts = list(text)
        while True:
            best, at = -np.inf, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and score > best:
                    best, at = score, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _weight(self, left: str | None, right: str) -> float:
        weight = self.weights.get((left, right))
        if weight is None:
            if len(self.weights) >= 4 * REMEMBERED:
                self.weights.clear()
            weight = self.weights[left, right] = 0.0 if self._merged((left or "") + right) == [x for x in (left, right) if x] else np.inf
        return weight

    def _shortest_path(self, text: str) -> list[str]:
        """Pieces and single characters on the path of least weight; each state is a place and the arc that led to it."""
        reached: list[str | None] = [None] * (len(text) + 1)
        for start in range(len(text)):
            before = reached[start]
            for end in range(start + 1, len(text) + 1):
                arc = text[start:end]
                if arc not in self.beginnings and end > start + 1:
                    break
                if reached[end] is None and (end == start + 1 or arc in self.ids) and self._weight(before, arc) == 0:
                    reached[end] = arc
        path, end = [], len(text)
        while end:
            path.append(reached[end])
            end -= len(path[-1])
        return path[::-1]

    def _tabulate(self) -> None:
        """Tables that search the lattices of many words at once; they cover the characters that most pieces use."""
        common = [c for c, _ in Counter("".join(self.ids)).most_common(COMMON - 1) if c in self.ids]
        self.classes = np.zeros(0x3000, np.uint8)
        for i, c in enumerate(common, 1):
            if ord(c) < len(self.classes):
                self.classes[ord(c)] = i
        # Whole pieces that begin no longer one come last; they share one empty row.
        going_on = {b[:-1] for b in self.beginnings}
        nodes = {"": 0} | {b: i for i, b in enumerate(sorted(self.beginnings, key=lambda b: (b not in going_on, b)), 1)}
        self.last_row = len(going_on)
        self.next = np.zeros((self.last_row + 1, COMMON), np.int32)
        self.emits = np.zeros(len(nodes), np.int32)
        for beginning, node in nodes.items():
            if beginning and ord(beginning[-1]) < len(self.classes) and (c := self.classes[ord(beginning[-1])]):
                self.next[nodes[beginning[:-1]], c] = node
            self.emits[node] = self.ids.get(beginning, 0)
        self.names: list[str | None] = [None] * (max(self.ids.values()) + 1)
        for piece, i in self.ids.items():
            self.names[i] = piece
        self.sizes = np.array([len(n or "") for n in self.names])
        self.known_pairs = np.full(1 << KNOWN_STEPS, -1, np.int64)
        self.known_free = np.zeros(1 << KNOWN_STEPS, bool)

    def _free(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which steps weigh zero; id 0 on the left is the start of a word."""
        pairs = left.astype(np.int64) * len(self.names) + right
        slots = (mix(pairs.view(np.uint64)) >> np.uint64(64 - KNOWN_STEPS)).astype(np.int64)
        new = np.flatnonzero(self.known_pairs[slots] != pairs)
        free = self.known_free[slots]
        if len(new):
            ask, at, back = np.unique(pairs[new], return_index=True, return_inverse=True)
            weights = [self._weight(self.names[p // len(self.names)], self.names[p % len(self.names)]) for p in ask.tolist()]
            answer = np.array(weights) == 0
            self.known_pairs[slots[new][at]], self.known_free[slots[new][at]] = ask, answer
            free[new] = answer[back.ravel()]
        return free

    def _remember(self, words: list[str]) -> None:
        """Encode words of one length, all of common characters, in step."""
        size = len(words[0])
        classes = self.classes[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, size)]
        reached = np.zeros((len(words), size + 1), np.int32)
        for start in range(size):
            rows, node = np.arange(len(words)), np.zeros(len(words), np.int32)
            for end in range(start + 1, size + 1):
                node = self.next[np.minimum(node, self.last_row), classes[rows, end - 1]]
                rows, node = rows[node > 0], node[node > 0]
                if not len(rows):
                    break
                arc = self.emits[node]
                open_ = np.flatnonzero((arc > 0) & (reached[rows, end] == 0))
                open_ = open_[self._free(reached[rows[open_], start], arc[open_])]
                reached[rows[open_], end] = arc[open_]
        path, place = np.zeros((len(words), size), "<i4"), np.full(len(words), size)
        column = np.full(len(words), size)
        rows = np.arange(len(words))
        while len(rows):
            arc = reached[rows, place[rows]]
            column[rows] -= 1
            path[rows, column[rows]] = arc
            place[rows] -= self.sizes[arc]
            rows = rows[place[rows] > 0]
        packed = path.tobytes()
        for i, (word, first) in enumerate(zip(words, column.tolist())):
            self[word] = packed[4 * (i * size + first):4 * (i + 1) * size]

    def __missing__(self, word: str) -> bytes:
        """Codes of a word as 32-bit numbers."""
        codes: list[int] = []
        for arc in self._shortest_path(word):
            code = self.ids.get(arc)
            codes += [code] if code is not None else [self.bytes[b] for b in arc.encode()]
        packed = np.array(codes, "<i4").tobytes()
        if len(word) <= LONGEST:
            self[word] = packed
        return packed

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(self) > REMEMBERED:
            self.clear()
        words = [self.cut(self.prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = [word for word in set().union(*words) if word not in self]
        by_size: dict[int, list[str]] = {}
        for word in new:
            if len(word) <= LONGEST:
                by_size.setdefault(len(word), []).append(word)
        for same_size in by_size.values():
            points = np.frombuffer("".join(same_size).encode("utf-32-le"), np.uint32).reshape(len(same_size), -1)
            usual = (self.classes[np.minimum(points, len(self.classes) - 1)] > 0).all(axis=1)
            if usual.any():
                self._remember([w for w, u in zip(same_size, usual) if u])
        return [np.frombuffer(b"".join(map(self.__getitem__, w)), "<i4") for w in words]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode_all(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """UTF-8 of several texts, given their joined ids and how many belong to each."""
        size = self.text_ends[ids + 1] - self.text_ends[ids]
        after = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(self.text_ends[ids] - after[:-1], size) + np.arange(after[-1])
        joined = self.text[source].tobytes()
        upto = after[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        lead = len(self.prefix)
        return [joined[a + lead * joined.startswith(b" ", a, b):b] for a, b in zip(upto, upto[1:])]

    def decode(self, ids: np.ndarray) -> str:
        return self.decode_all(np.asarray(ids, np.int64), np.array([len(ids)]))[0].decode("utf-8", "replace")


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, n_tokens, restored) of every row of ``docs`` (doc_id, text).

    ``model_file`` is a SentencePiece model that the session can read on the
    driver; its content goes to the tasks.  ids are those of the model's own
    library.  restored says whether decoding the ids gives the text back; a text
    that itself holds U+2581, the model's sign for a space, is not restored.  A
    null text has null ids, no tokens and counts as restored; an empty one has
    no ids.  Repeated rows are encoded alike, other columns ignored.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceTransducer(model.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = part["text"].to_pylist()
                ids = codec.encode_all([t or "" for t in texts])
                sizes = np.array([len(i) for i in ids], np.int64)
                restored = [d == (t or "").encode() for d, t in zip(codec.decode_all(np.concatenate(ids), sizes), texts)]
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)), mask=part["text"].is_null())
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), lists, pa.array(sizes), pa.array(restored)], names=ENCODED.names)

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)


def sentencepiece_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document under the model piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
