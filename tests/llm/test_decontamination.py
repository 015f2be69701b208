import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from codegauge.llm import decontamination
from codegauge.llm.decontamination import benchmark_decontamination, drop_contaminated, find_benchmark_passages


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(texts, items, window):
    patterns = {}
    for item, text in items:
        w = words(text)
        for at in range(max(1, len(w) - window + 1) if w else 0):
            patterns.setdefault(tuple(w[at:at + window]), set()).add(str(item))
    out = {}
    for i, text in texts.items():
        w, hit, held = words(text), set(), set()
        for size in {len(p) for p in patterns}:
            for at in range(len(w) - size + 1):
                if items := patterns.get(tuple(w[at:at + size])):
                    hit |= set(range(at, at + size))
                    held |= items
        out[i] = (len(w), sorted(hit), sorted(held))
    return out


def found(df):
    return {r.doc_id: (r.n_words, r.hit_words, r.items) for r in df.collect()}


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    phrase = lambda n: " ".join(rng.choice(["Über", "the", "a-b", "X9", "of", "Zoo"]) for _ in range(n))
    items = [(i, phrase(rng.choice([1, 2, 4, 9, 10, 11, 30]))) for i in range(30) if i != 7]
    items += [(3, "Again, item THREE"), (50, None), (51, "..."), (None, "of the zoo")]
    texts = {i: phrase(rng.randrange(60)) for i in range(60)} | {
        100: None, 101: "", 102: "!?", 103: "the " * 3000, 104: phrase(700) + items[3][1] + phrase(700), 105: "again item\nthree"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").withColumn("items", F.lit(1))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = brute_force(texts, [i for i in items if i[0] is not None], 10)
    assert found(find_benchmark_passages(docs, benchmark)) == want
    monkeypatch.setattr(decontamination, "PASS_BYTES", 400)
    assert found(find_benchmark_passages(docs, benchmark)) == want
    clean = drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, _, held) in want.items() if not held}
    assert clean.columns == docs.columns


def test_every_row_has_its_own_result_in_any_number_of_passes(spark, monkeypatch):
    docs = spark.createDataFrame([(None, "x a b"), (None, "c d y y"), (None, None), (4, "a b c d"), (4, "a b c d"), (4, "z")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(["a b", "c d", "b c", "q r", "s t", "u v"])], "item_id bigint, text string")
    want = sorted([(3, [1, 2], ["0"]), (4, [0, 1], ["1"]), (0, [], []), (4, [0, 1, 2, 3], ["0", "1", "2"]), (4, [0, 1, 2, 3], ["0", "1", "2"]), (1, [], [])])
    for size in (1 << 20, 4):
        monkeypatch.setattr(decontamination, "PASS_BYTES", size)
        assert sorted((r.n_words, r.hit_words, r.items) for r in find_benchmark_passages(docs, benchmark).collect()) == want


def test_words_with_equal_hashes_are_no_match(monkeypatch):
    monkeypatch.setattr(decontamination, "range_hashes", lambda data, start, end: (end > start).astype(np.uint64))
    benchmark = pa.table({"item_id": ["1", "2"], "text": ["red fox", "old owl"]})
    words, hashes = decontamination.lower_words(pa.array(["a red fox", "old oak, old owl"]))
    (patterns,) = decontamination.compile_patterns(benchmark, 10)
    start, which = decontamination.search(patterns, words, hashes)
    assert sorted((s, patterns.items[w]) for s, w in zip(start.tolist(), which)) == [(1, ("1",)), (5, ("2",))]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert found(find_benchmark_passages(docs, benchmark.limit(0))) == {1: (3, [], [])}


def test_all_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    digest = lambda held: hashlib.sha256(",".join(held).encode()).hexdigest()
    want = {(i, n, len(hit), len(held), digest(held), bool(hit)) for i, (n, hit, held) in brute_force(texts, items, 10).items()}
    assert {tuple(r) for r in benchmark_decontamination(spark, folder).collect()} == want
    assert any(w[-1] for w in want)
