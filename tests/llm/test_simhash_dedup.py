import random
import re

import xxhash
from pyspark.sql import functions as F

from codegauge.llm import simhash_dedup
from codegauge.llm.components import connected_components
from codegauge.llm.simhash_dedup import close_fingerprints, keep_one_of_each_group, near_duplicates, simhash_near_dedup


def fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def check(spark, texts, got):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    parts = grouped(texts, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got.collect()} == {
        i: (f"{prints[i]:016x}", parts[i]) for i in texts}
    return parts


def test_matches_brute_force(spark):
    rng = random.Random(5)
    base = [f"Wort{rng.randrange(300)}Ü" for _ in range(400)]
    texts = {3: None, 4: "", 5: " \n", 6: "one", 7: "One", 8: "two words", 9: "É é", 10: "x " * 5000}
    for i in range(20, 90):
        words = base[:]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(400)] = "edit"
        texts[i] = " ".join(words if i % 3 else words[:rng.randrange(1, 400)])
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    parts = check(spark, texts, near_duplicates(df))
    assert sum(i != p for i, p in parts.items()) > 10
    wide = df.withColumn("component_id", F.lit(1)).withColumn("bits", F.lit(2))
    assert {r.doc_id for r in keep_one_of_each_group(wide).collect()} == set(parts.values())


def test_crowded_blocks_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "CROWDED", 3)
    rng = random.Random(1)
    start = rng.getrandbits(63)
    prints = {start ^ sum(1 << rng.randrange(63) for _ in range(rng.randrange(3))) for _ in range(150)} | {0, 1, -1, -2}
    got = close_fingerprints(spark.createDataFrame([(p,) for p in prints], "bits bigint")).collect()
    mask = 2**64 - 1
    assert {(r.a, r.b) for r in got} == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & mask).bit_count() <= 2}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(900, 999)] + [(7, 7), (None, 3)]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)]
    rng.shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    links = {frozenset(e) for e in edges if None not in e and e[0] != e[1]}
    assert got == grouped(sorted({n for e in links for n in e}), lambda a, b: frozenset((a, b)) in links)


def test_empty_table_and_missing_ids(spark):
    df = spark.createDataFrame([(None, "a b c d"), (None, "other words here"), (2, "a b c d")], "doc_id bigint, text string")
    assert near_duplicates(df.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(df).collect()) == [(0, 0), (0, 2), (2, 2)]
    assert keep_one_of_each_group(df).count() == 3


def test_all_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    check(spark, texts, simhash_near_dedup(spark, folder))
