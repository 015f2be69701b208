import os
from collections import Counter

from pyspark.sql import functions as F

from codegauge.operators.duplicates import duplicate_blocks
from codegauge.sources.tables import SCHEMAS
from tests.conftest import rows


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def copy_tables(spark, src_dir, dst_dir, **replace):
    for name, schema in SCHEMAS.items():
        df = replace.get(name)
        if df is None:
            df = spark.read.schema(schema).parquet(f"{src_dir}/{name}.parquet")
        df.write.parquet(f"{dst_dir}/{name}.parquet")


def brute_force_duplicates(tokens, k):
    by_file = {}
    for r in sorted(tokens, key=lambda r: (r[0], r[1], r[2], r[3])):
        by_file.setdefault((r[0], r[1]), []).append(r)
    seen = Counter()
    for (pid, path), toks in by_file.items():
        for i in range(len(toks) - k + 1):
            seen[(pid, tuple(t[4] for t in toks[i:i + k]))] += 1
    ranges = {}
    for (pid, path), toks in by_file.items():
        for i in range(len(toks) - k + 1):
            if seen[(pid, tuple(t[4] for t in toks[i:i + k]))] > 1:
                ranges.setdefault((pid, path), []).append((toks[i][2], toks[i + k - 1][2]))
    out = []
    for (pid, path), rs in ranges.items():
        rs.sort()
        cur = list(rs[0])
        for s, e in rs[1:]:
            if s <= cur[1] + 1:
                cur[1] = max(cur[1], e)
            else:
                out.append((pid, path, cur[0], cur[1]))
                cur = [s, e]
        out.append((pid, path, cur[0], cur[1]))
    return sorted(out)


def test_duplicate_blocks_match_brute_force(spark):
    words = "a b c d e f g h".split()
    tokens = []
    # Made-up token streams: file x repeats a run of y; z has a run repeated inside itself.
    streams = {(1, "x"): words * 3, (1, "y"): ["q"] + words + ["r"], (1, "z"): ["s", "t", "s", "t", "s", "t"],
               (2, "w"): words}
    for (pid, path), images in streams.items():
        for i, img in enumerate(images):
            line = i // 3 + 1
            tokens.append((pid, path, line, (i % 3) * 2, img))
    df = spark.createDataFrame(tokens, "project_id long, path string, line int, start_offset int, image string") \
        .withColumn("end_offset", F.col("start_offset") + 1)
    for k in (2, 4, 8):
        got = rows(duplicate_blocks(df, k), "project_id", "path", "start_line", "end_line")
        assert got == brute_force_duplicates(tokens, k), k


def test_duplicate_blocks_in_a_very_long_file(spark):
    # One made-up file of 200,000 tokens, ten per line: the images 0..149 open it, the
    # images 50..149 then 0..49 close it, every other token is unique.  Only the run
    # 50..149 (exactly 100 tokens) repeats; the weighted running sums of such a file
    # exceed 64 bits.
    n = 200_000
    ids = F.col("id")
    image = (F.when(ids < 150, (ids % 150).cast("string"))
             .when(ids >= n - 150, (ids % 150).cast("string"))
             .otherwise(F.concat(F.lit("w"), ids.cast("string"))))
    tokens = spark.range(n).select(
        F.lit(1).cast("long").alias("project_id"), F.lit("big.adb").alias("path"),
        (ids / 10 + 1).cast("int").alias("line"), ((ids % 10) * 3).cast("int").alias("start_offset"),
        image.alias("image"))
    got = rows(duplicate_blocks(tokens, 100), "project_id", "path", "start_line", "end_line")
    assert got == [(1, "big.adb", 6, 15), (1, "big.adb", 19986, 19995)]
