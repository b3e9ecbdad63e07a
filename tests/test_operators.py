"""Operators on small rows built here, including hot keys and large groups of copies."""

import random

from pyspark.sql import functions as F

from cadenza.operators.latest import latest_per_key
from cadenza.operators.numbering import number_rows
from cadenza.operators.runs import number_runs
from cadenza.operators.sketches import heavy_hitters


def test_numbering_splits_a_hot_copy_group(spark):
    # One tuple repeated 500 times (a third of the rows), plus distinct rows and nulls.
    rows = [("hot", 1)] * 500 + [(f"k{i:04d}", i % 7) for i in range(900)] + [(None, 3)] * 50 + [("k0001", None)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, v int")
    out = number_rows(df, ["k", "v"], "id", start=10, partitions=6, chunk_rows=7).collect()
    assert sorted(r.id for r in out) == list(range(10, 10 + len(rows)))
    by_id = sorted(out, key=lambda r: r.id)
    keys = [(r.k is not None, r.k or "", r.v is not None, r.v or 0) for r in by_id]
    assert keys == sorted(keys)
    hot = [r.id for r in out if r.k == "hot"]
    assert max(hot) - min(hot) == 499


def test_numbering_spreads_hot_group_over_partitions(spark):
    df = spark.createDataFrame([("hot",)] * 400 + [("a",)] * 3, "k string")
    numbered = number_rows(df, ["k"], "id", partitions=4, chunk_rows=50)
    sizes = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in sizes) <= 250
    assert sorted(r.id for r in numbered.collect()) == list(range(403))


def test_latest_per_key_matches_sorting(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(600):
        user = rng.choice([1, 1, 1, 2, 3, 4])  # user 1 holds half of the rows
        ts = rng.choice([None, 1, 2, 3, 3, 4])
        rows.append((user, ts, rng.choice(["free", "paid", None]), rng.choice(["A", "B", None]), rng.choice(["x", None])))
    df = spark.createDataFrame(rows, "user_id long, ts long, level string, first string, last string")
    got = {r.user_id: tuple(r) for r in latest_per_key(df, "user_id", "ts", desc=["level"], asc=["first", "last"]).collect()}

    def key(r):
        _, ts, level, first, last = r
        return (ts is None, -(ts or 0), level is None, [-ord(c) for c in (level or "")], first is None, first or "", last is None, last or "")

    for user in {r[0] for r in rows}:
        best = sorted([r for r in rows if r[0] == user], key=key)[0]
        assert got[user] == (best[0], best[1], best[2], best[3], best[4])


def test_runs_match_a_sequential_scan(spark):
    rng = random.Random(11)
    rows = [(rng.choice([1, 2, 2, 2]), rng.randrange(0, 40_000_000)) for _ in range(800)]
    df = spark.createDataFrame(rows, "user_id long, ms long").distinct()
    gap = 1_800_000
    out = number_runs(df, "user_id", "ms", ["ms"], lambda p, c: c["ms"] - p["ms"] > gap, bucket_ms=3_600_000).collect()
    got = {(r.user_id, r.ms): r.run for r in out}
    for user in {u for u, _ in rows}:
        times = sorted({m for u, m in rows if u == user})
        run, prev = 0, None
        for m in times:
            if prev is None or m - prev > gap:
                run += 1
            assert got[(user, m)] == run
            prev = m


def test_heavy_hitters_bound_on_skewed_items(spark):
    rows = [("hot", "a")] * 3000 + [(f"s{i % 400}", None) for i in range(6000)]
    df = spark.createDataFrame(rows, "song string, artist string").repartition(5)
    est = {(r.song, r.artist): r.estimate for r in heavy_hitters(df, ["song", "artist"], 20).collect()}
    n = len(rows)
    assert n / 3 - n / 21 <= est[("hot", "a")] <= n / 3
    assert all(v <= 15 for k, v in est.items() if k != ("hot", "a"))


def test_inverted_strings_reverse_code_point_order(spark):
    from cadenza.operators.latest import inverted
    from pyspark.sql import types as T

    # Made-up strings: empty, prefixes, upper and lower case, accents, symbols beyond the BMP.
    words = ["", "a", "ab", "abc", "abd", "b", "A", "Z", "é", "é", "€", "\U0001F600", "a b", "a b"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.w for r in df.orderBy(inverted(F.col("w"), T.StringType()).desc()).collect()]
    assert got == sorted(words)


def test_stored_rows_are_numbered_as_they_lie(spark):
    from cadenza.operators.numbering import number_stored
    from cadenza.storage import checkpointed

    rows = checkpointed(spark.range(0, 100, 1, 7)).where("id % 3 = 0")
    found = [tuple(row) for row in number_stored(rows, "n", start=5).orderBy("n").collect()]
    assert found == [(5 + i, 3 * i) for i in range(34)]
