import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import pytest

from codegauge.llm import collocations as C


def brute_force(rows, most_words, least, best, covered_percent=50):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"][()] += len(words)
            for size in range(1, most_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        phrases = {p for p in f if len(p) >= 2 and f[p] >= least}
        covered = set()
        for p in phrases:
            for size in range(2, len(p)):
                covered |= {q for q in (p[i:i + size] for i in range(len(p) - size + 1)) if 100 * f[p] >= covered_percent * f[q]}
        scored = []
        for p in phrases - covered:
            a = f[p]
            score, cut = min((floor(Fraction(1000000 * a * a, f[p[:k]] * f[p[k:]])), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out |= {(lang, rank, p.decode(), -a, l, r, f[()], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1)}
    return out


def table(spark, rows):
    return spark.createDataFrame([(t, l, "x", 1) for t, l in rows], "text string, lang string, phrase string, n int").repartition(5)


@pytest.mark.parametrize("most_words, best", [(2, 2000), (3, 2000), (3, 7), (4, 2000)])
def test_matches_brute_force(spark, monkeypatch, most_words, best):
    rng = random.Random(most_words * best)
    words = ["the", "The", "of", "new", "york", "city", "café", "Éa", "\x00", "a" * 300, "x-y", "日本", "\xa0"]
    ends = [" "] * 12 + ["\t ", ", ", "\n", ". ", ":", "\x0b"]
    rows = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.choice([0, 1, 3, 60]))), rng.choice(["en", "en", "en", "fr", None]))
            for _ in range(200)]
    rows += [("New York City hall", "en")] * 30 + [(None, "en"), ("", None), (" \t\n.,", "de"), ("only once here", "it"), (None, None)]
    monkeypatch.setattr(C, "SLICE", 500)
    got = C.collocations(table(spark, rows), most_words, 3, best).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(rows, most_words, 3, best)


def test_full_filter_changes_nothing(spark, monkeypatch):
    rows = [("a b c d, a b c. b c a", "en"), ("c a b", "fr")] * 12
    monkeypatch.setattr(C, "FILTER_BITS", 2)
    assert {tuple(r) for r in C.collocations(table(spark, rows)).collect()} == brute_force(rows, 3, 10, 2000)


def test_counts_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000
    level = lambda rows: spark.createDataFrame([("en", *r) for r in rows], C.COUNTED)
    levels = [level([("", 9 * big)]), level([("a", big + 1), ("b", big)]), level([("a b", big - 1)])]
    monkeypatch.setattr(C, "frequent_phrases", lambda *_: levels)
    (row,) = C.collocations(None, most_words=2).collect()
    assert row.score == 1000000 * (big - 1) ** 2 // ((big + 1) * big)


def test_no_frequent_phrase(spark):
    assert C.collocations(table(spark, [])).count() == 0
    assert C.collocations(table(spark, [("one two", "en")])).count() == 0


def test_all_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert {tuple(r) for r in C.document_collocations(spark, folder).collect()} == brute_force(rows, 3, 10, 2000)
