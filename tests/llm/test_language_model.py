import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from codegauge.llm import language_model as M

ORDER = 5


def symbols(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [0] * ORDER + list(lowered.encode()) + [255]


def plain_model(texts):
    """Followers of each context of 0 to 5 symbols, counted one by one."""
    followers = defaultdict(Counter)
    for text in texts:
        s = symbols(text)
        for i in range(ORDER, len(s)):
            for k in range(ORDER + 1):
                followers[tuple(s[i - k:i])][s[i]] += 1
    return followers


def plain_score(followers, text):
    s, out = symbols(text), 0.0
    for i in range(ORDER, len(s)):
        excluded = set()
        for k in range(ORDER, -1, -1):
            seen = {b: n for b, n in followers.get(tuple(s[i - k:i]), {}).items() if b not in excluded}
            total = sum(seen.values())
            if s[i] in seen:
                out += math.log10((2 * seen[s[i]] - 1) / (2 * total))
                break
            if total:
                out += math.log10(len(seen) / (2 * total))
            excluded |= set(seen)
        else:
            out -= math.log10(256 - len(excluded))
    return out


def brute_force(rows):
    learned = [t for i, t in rows if i is None or zlib.crc32(str(i).encode()) % 5 != 1]
    split = lambda t: re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for t in learned for w in split(t))
    size = sum(counts.values())
    share = lambda w: math.log10((counts[w] + 0.5) / (size + 0.5 * (len(counts) + 1)))
    model = plain_model(learned)
    return [(i, i is not None and zlib.crc32(str(i).encode()) % 5 == 1, len(split(t)), sum(counts[w] > 0 for w in split(t)), size,
             sum(map(share, split(t))), plain_score(model, t)) for i, t in rows]


def assert_same(got, want):
    order = lambda r: (r[0] is None, r[0] or 0, r[2], r[6])
    got, want = sorted(map(tuple, got), key=order), sorted(want, key=order)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert np.allclose([r[5:] for r in got], [r[5:] for r in want], rtol=1e-9)


def scored(spark, rows):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, row int, word string").repartition(4)
    return M.score_texts(df, F.crc32(F.col("doc_id").cast("string")) % 5 == 1).collect()


@pytest.mark.parametrize("word_share", [1 << 22, 8])
def test_matches_brute_force(spark, monkeypatch, word_share):
    rng = random.Random(word_share)
    words = ["the", "The", "then", "café", "日本", "\x00\x00", "q" * 80, "aaaaaaaa"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 5, 40])))) for i in range(80)]
    rows += [(100 + i, f"only{i} Œuvre ~{i}\n") for i in range(20)] + [(7, "again again")] * 2 + [(None, "no id"), (None, None), (200, None), (201, "")]
    monkeypatch.setattr(M, "SLICE", 300)
    monkeypatch.setattr(M, "HELD", 50)
    monkeypatch.setattr(M, "WORD_SHARE", word_share)
    assert_same(scored(spark, rows), brute_force(rows))


@pytest.mark.parametrize("context_share", [1, 30, 400])
def test_rare_contexts_count(spark, monkeypatch, context_share):
    rng = random.Random(context_share)
    words = ["the", "then", "that", "Théo", "\x00\x00", "aaaaaaaa"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 5, 40])))) for i in range(60)]
    rows += [(100 + i, f"only{i} ~{i * i}\n") for i in range(30)] + [(7, "again again")] * 2 + [(None, "no id"), (200, None)]
    monkeypatch.setattr(M, "SLICE", 300)
    monkeypatch.setattr(M, "CONTEXT_SHARE", context_share)
    assert_same(scored(spark, rows), brute_force(rows))


def test_probabilities_add_up(spark, monkeypatch):
    texts = ["the cat sat on the mat", "the cat ate", "a cat naps on a mat"] * 3
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for share in (1 << 25, 60):  # the second leaves out rare contexts
        monkeypatch.setattr(M, "CONTEXT_SHARE", share)
        model = M.learn_bytes(df)
        for context in (b"e cat", b"xx ca", b"zzzzz", b"\0\0\0\0\0"):
            grams = int.from_bytes(context, "big") * 256 + np.arange(256)
            assert math.isclose((10 ** model.log10(grams)).sum(), 1)


def test_nothing_to_learn_from(spark):
    assert scored(spark, []) == []
    held = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 5 == 1)
    (row,) = scored(spark, [(held, "ab")])
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0) and math.isclose(row.score, -3 * math.log10(256))


def test_held_out_documents(spark, data_root):
    found = M.document_likelihoods(spark, f"{data_root}/sf0.1").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > found[1]
