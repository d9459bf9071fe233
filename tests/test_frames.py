"""Shared DataFrame helpers against straightforward equivalents."""

import random

import pytest
from pyspark.sql import functions as F

from cargoscope.functions.frames import exact_median, page, top_per_group


def test_exact_median_equals_percentile_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randrange(40)}", float(rng.randrange(500)) / 4)
            for _ in range(3000)] + [("single", 2.5), ("pair", 1.0), ("pair", 4.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r.k: r.median for r in exact_median(df, "k", "v").collect()}
    want = {r.k: r.m for r in df.groupBy("k").agg(F.percentile("v", 0.5).alias("m")).collect()
            if r.m is not None}
    assert got == pytest.approx(want)
    assert got["pair"] == 2.5 and got["single"] == 2.5 and "nulls" not in got


def test_top_per_group_and_page(spark):
    df = spark.createDataFrame([(g, i) for g in ("a", "b") for i in range(10)], "g string, i int")
    top = top_per_group(df, ["g"], [F.col("i").desc()], 3).collect()
    assert sorted((r.g, r.i, r.rank) for r in top) == [
        ("a", 7, 3), ("a", 8, 2), ("a", 9, 1), ("b", 7, 3), ("b", 8, 2), ("b", 9, 1)]
    p = page(df, [F.col("i").desc(), F.col("g").asc()], limit=3, offset=2).collect()
    assert [(r.g, r.i, r.total_count) for r in p] == [("a", 8, 20), ("b", 8, 20), ("a", 7, 20)]
    with pytest.raises(ValueError):
        page(df, [F.col("i")], limit=0)


def test_probe_unique_matches_sequential_linear_probing(spark):
    from cargoscope.functions.frames import probe_unique
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.7 else "cold", rng.randrange(40), f"id{i:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "k string, c long, t string").repartition(5)
    got = {(r.k, r.t): r.code for r in probe_unique(df, "k", "c", "t", "code").collect()}
    want = {}
    for k in ("hot", "cold"):
        last = None
        for c, t in sorted((c, t) for kk, c, t in rows if kk == k):
            code = c if last is None else max(c, last + 1)
            want[(k, t)] = last = code
    assert got == want


def test_probe_unique_keeps_every_row_and_column(spark):
    from cargoscope.functions.frames import probe_unique
    df = spark.range(60_000).selectExpr("'k' k", "pmod(xxhash64(id), 50000) c", "id t", "repeat('x', 50) more").repartition(11)
    out = probe_unique(df, "k", "c", "t", "code").agg(F.count("*"), F.countDistinct("code"), F.count("more")).first()
    assert tuple(out) == (60_000,) * 3


@pytest.mark.parametrize("bucket", [4, 4096])
def test_probe_free_keeps_clear_of_used_codes(spark, bucket):
    from cargoscope.functions.frames import probe_free
    rng = random.Random(5)
    used = {"a": {rng.randrange(60) for _ in range(30)}, "b": set()}
    rows = [(k, rng.randrange(40), i) for i, k in enumerate("aabab" * 8)]
    df = spark.createDataFrame(rows, "k string, c long, t long")
    taken = spark.createDataFrame([(k, c) for k in used for c in [*used[k], *used[k]]], "k string, c long")
    got = {(r.k, r.t): r.code for r in probe_free(df, taken, "k", "c", "t", "code", 1000, bucket).collect()}
    want = {}
    for k, c, t in sorted(rows):
        while c in used[k]:
            c += 1
        used[k].add(c)
        want[k, t] = c
    assert got.keys() == want.keys() and all(got[k, t] >= c for k, c, t in rows)
    assert sorted((k, c) for (k, _), c in got.items()) == sorted((k, c) for (k, _), c in want.items())


def test_probe_unique_stays_below_its_capacity(spark):
    from cargoscope.functions.frames import probe_unique
    rows = [("k", c, i) for i, c in enumerate([9, 9, 8, 0, 9, 1, 9])]
    df = spark.createDataFrame(rows, "k string, c long, t long")
    assert sorted(r.code for r in probe_unique(df, "k", "c", "t", "code", capacity=10, bucket=4).collect()) == [0, 1, 5, 6, 7, 8, 9]


def test_instants_are_read_as_utc():
    import datetime as dt
    from cargoscope.functions.columns import as_date, as_datetime
    assert as_datetime("2027-01-01T00:00:00Z") == dt.datetime(2027, 1, 1)
    assert as_datetime("2027-01-01T02:00:00+02:00") == dt.datetime(2027, 1, 1)
    assert as_datetime("2027-01-01 05:30:00") == dt.datetime(2027, 1, 1, 5, 30)
    assert as_datetime(dt.date(2026, 7, 1)) == dt.datetime(2026, 7, 1)
    assert as_date("2026-12-31T23:00:00Z") == dt.date(2026, 12, 31)


def test_cluster_conf_sizes_shuffle_partitions():
    from cargoscope.session import cluster_conf
    assert cluster_conf(10 * 1024 ** 3)["spark.sql.shuffle.partitions"] == "200"
    assert cluster_conf(2 * 1024 ** 4)["spark.sql.shuffle.partitions"] == "8192"
    assert cluster_conf(100 * 1024 ** 4)["spark.sql.shuffle.partitions"] == "409600"
