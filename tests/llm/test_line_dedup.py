import random
import re

from pyspark.sql import functions as F

from codegauge.llm.line_dedup import line_dedup, remove_repeated_lines


def brute_force(texts, window=3):
    seen, out = set(), {}
    for i in sorted(texts):
        pieces = re.findall(r"[^\r\n]+[\r\n]*", texts[i] or "")
        lines = [p.rstrip("\r\n") for p in pieces]
        gone = set()
        for at in range(len(lines) - window + 1):
            key = tuple(lines[at:at + window])
            if key in seen:
                gone |= set(range(at, at + window))
            seen.add(key)
        lead = re.match(r"[\r\n]*", texts[i] or "")[0]
        left = lead + "".join(p for k, p in enumerate(pieces) if k not in gone)
        out[i] = (None if texts[i] is None else left.rstrip("\r\n") if len(lines) - 1 in gone else left, len(lines), len(gone))
    return out


def collected(df):
    return {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in df.collect()}


def test_matches_brute_force(spark):
    rng = random.Random(9)
    texts = {i: rng.choice(["\n", "\r\n", "\n\n"]).join(f"línea {rng.randrange(4)}" for _ in range(rng.randrange(12)))
             for i in range(80)}
    texts |= {100: None, 101: "", 102: "\n\n", 103: "\na\nb\nc\n", 104: "a\nb\nc\n\nd\n", 105: "x\n" * 4000, 106: "a\nb\nc"}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    assert collected(remove_repeated_lines(df)) == brute_force(texts)


def test_other_columns_stay_and_clashing_ones_are_replaced(spark):
    df = spark.createDataFrame([(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (None, "z")], "doc_id bigint, text string")
    df = df.select(F.lit("p").alias("place"), "text", F.array("doc_id").alias("c0"), "doc_id", F.lit(5).alias("n_lines"))
    got = remove_repeated_lines(df)
    assert got.columns == ["place", "text", "c0", "doc_id", "n_lines", "n_removed"]
    assert {(r.place, r.text, r.c0[0], r.doc_id) for r in got.collect()} == {("p", "a\nb\nc", 1, 1), ("p", "d", 2, 2), ("p", "z", None, None)}
    assert remove_repeated_lines(df.limit(0)).count() == 0


def test_texts_without_an_id_or_with_one_id_lose_only_their_own_lines(spark):
    lines = lambda name, n=12: "\n".join(f"{name}{i}" for i in range(n))
    for i in (None, 7):
        df = spark.createDataFrame([(i, lines("a") + "\nx\ny\nz"), (i, lines("b")), (i, lines("c", 20)), (9, "x\ny\nz"), (i, "x\ny\nz\n" + lines("d"))],
                                   "doc_id bigint, text string").repartition(3)
        got = {r.text[0] if r.text else "": (r.text, r.n_removed) for r in remove_repeated_lines(df).collect()}
        assert got["b"] == (lines("b"), 0) and got["c"] == (lines("c", 20), 0) and got[""] == ("", 3)
        first = [t.count("x\ny\nz") for t, _ in got.values()]
        assert sum(first) == 1 and sum(n for _, n in got.values()) == 6


def test_all_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert collected(line_dedup(spark, folder)) == brute_force(texts)
