import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from codegauge.llm import importance_resampling as R


def features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def brute_force(documents, target, percent=5, least_words=20):
    docs = [(i, *features(t)) for i, t in documents]
    s, t = Counter(b for d in docs for b in d[2]), Counter(b for x in target for b in features(x)[1])
    total = [sum(c.values()) + 10000 for c in (s, t)]
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total[0] / ((s[b] + 1) * total[1])))
    out = []
    for i, n_words, found in docs:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    able = sorted((r for r in out if r[5] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=repr)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, 1) for i, t in rows], "doc_id bigint, text string, rank int, row int").repartition(5)


def sample_rows(count):
    rng = random.Random(7)
    words = ["The", "of", "café", "Éa", "x1", "b" * 64, "c" * 65, "d" * 300, "日本語", "ÿ", "end"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", ", ", "-", "\n", "'"]) for _ in range(rng.choice([0, 1, 2, 19, 20, 21, 60])))
    return [(i, text()) for i in range(count)]


@pytest.mark.parametrize("percent", [0, 5, 50, 100])
def test_matches_brute_force(spark, monkeypatch, percent):
    rows = sample_rows(400) + [(900, None), (901, ""), (902, "...")]
    target = ["The café of the end", "x1 x1 日本語", None]
    monkeypatch.setattr(R, "SLICE", 2000)
    monkeypatch.setattr(R, "MEDIAN_OF", 7)
    monkeypatch.setattr(R, "SORTED_AT_ONCE", 3)
    got = R.resample(frame(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(rows, target, percent)


def test_repeated_rows_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(R, "SORTED_AT_ONCE", 2)
    text = "one two three four five " * 5
    rows = [(1, text)] * 30 + [(None, text)] * 10
    got = R.resample(frame(spark, rows), spark.createDataFrame([(text,)], "text string"), 25)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(rows, [text], 25)


def test_empty_tables(spark):
    nothing = frame(spark, [])
    assert R.resample(nothing, nothing).count() == 0
    rows = sample_rows(50)
    assert sorted((tuple(r) for r in R.resample(frame(spark, rows), nothing).collect()), key=repr) == brute_force(rows, [])


def test_all_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    want = brute_force([(r.doc_id, r.text) for r in read("documents")], [r.text for r in read("benchmark")])
    assert sorted((tuple(r) for r in R.documents_like_benchmark(spark, folder).collect()), key=repr) == want
