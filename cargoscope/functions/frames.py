"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of ``totals`` (a global aggregate: exactly one row) to every row.

    A global aggregate always has exactly one row, so broadcasting it is
    bounded by construction; this is the DataFrame form of a scalar subquery
    and plans as a broadcast nested-loop join against that single row, so it
    never pairs rows of two data-sized inputs.
    """
    return df.join(F.broadcast(totals), how="cross")


def top_per_group(df: DataFrame, keys, order, n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per group by ``order``, numbered from 1.

    ``row_number() <= n`` is planned as a window group limit, which keeps
    only the top rows of each group before the shuffle, so a hot group does
    not move all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def page(df: DataFrame, order, limit: int | None = 20, offset: int = 0) -> DataFrame:
    """One page of ``df`` in ``order`` plus ``total_count``, the unpaged row count.

    The page is a distributed top-k (``limit + offset`` rows per partition)
    and the count a one-row aggregate, so neither funnels the table through
    one task.
    """
    if limit is not None and not 0 < limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    if offset < 0:
        raise ValueError("offset must be >= 0")
    total = df.agg(F.count(F.lit(1)).alias("total_count"))
    rows = df.orderBy(*order)
    if offset:
        rows = rows.offset(offset)
    if limit is not None:
        rows = rows.limit(limit)
    return attach_totals(rows, total)


def exact_percentile(df: DataFrame, key: str, value: str, p: float, out: str = "percentile") -> DataFrame:
    """Interpolated percentile ``p`` of ``value`` per ``key`` (as ``percentile_cont``), skew-proof.

    Equal values are counted before they are shuffled, and values fall into
    buckets about 1.5 percent wide. A value's rank is what lies in lower
    buckets plus its place in its own, so no key's values are gathered in one
    buffer or sorted in one task.
    """
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must be within [0, 1]")
    v = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    v = v.withColumn("_bucket", F.floor(F.signum(value) * F.log1p(F.abs(value)) * 64))
    inside = Window.partitionBy(key, "_bucket").orderBy(value)
    v = v.withColumn("_upto", F.sum("_c").over(inside))
    below = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    b = v.groupBy(key, "_bucket").agg(F.sum("_c").alias("_n")).select(
        key, "_bucket", F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_below"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_total"))
    pos = F.lit(float(p)) * (F.col("_total") - 1)
    last = F.col("_below") + F.col("_upto") - 1
    first = last - F.col("_c") + 1
    mid = v.join(b, [key, "_bucket"]).filter((first <= F.ceil(pos)) & (last >= F.floor(pos)))
    g = mid.groupBy(key).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"), F.first(pos).alias("_pos"))
    frac = F.col("_pos") - F.floor("_pos")
    return g.select(key, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).alias(out))


def probe_unique(df: DataFrame, key: str, code: str, tiebreak: str, out: str = "_unique",
                 capacity: int | Column | None = None, bucket: int = 4096) -> DataFrame:
    """Unique integer codes per ``key``: each row keeps its ``code`` unless taken, else the next free.

    Linear probing in (code, tiebreak) order, exact and without a per-key
    sort in one task: rows are numbered within buckets of ``bucket`` codes,
    and a small row per bucket says how many rows lie below it and how far
    they push into it. Codes pushed beyond ``capacity`` move down to the
    highest free ones instead, so all stay unique and below it as long as a key
    has no more rows than that.
    """
    r = df.withColumn("_bucket", F.floor(F.col(code) / bucket))
    w = Window.partitionBy(key, "_bucket").orderBy(code, tiebreak)
    r = r.withColumn("_i", F.row_number().over(w) - 1)
    r = r.withColumn("_push", F.max(F.col(code) - F.col("_i")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    b = r.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.max("_push").alias("_last"))
    lower = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_below", F.coalesce(F.sum("_n").over(lower), F.lit(0)))
    b = b.select(key, "_bucket", "_below", F.max(F.col("_last") - F.col("_below")).over(lower).alias("_from"),
                 F.sum("_n").over(Window.partitionBy(key)).alias("_total"))
    free = F.col("_i") + F.greatest("_push", F.col("_below") + F.col("_from"))
    if capacity is not None:
        free = F.least(free, F.lit(capacity) - F.col("_total") + F.col("_below") + F.col("_i"))
    return r.join(b, [key, "_bucket"]).withColumn(out, free).drop("_bucket", "_i", "_push", "_below", "_from", "_total")


def _used_upto(rows: DataFrame, key: str, value: str, distance: int, bucket: int) -> DataFrame:
    """``rows`` with ``_n``: how many ``_used`` rows of their key have a value of at most their own plus ``distance``.

    Counts within buckets of values, plus a small row per bucket for the lower ones.
    ``distance`` is 0 or -1.
    """
    r = rows.withColumn("_bucket", F.floor(F.col(value) / bucket))
    inside = Window.partitionBy(key, "_bucket").orderBy(value).rangeBetween(Window.unboundedPreceding, distance)
    lower = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    b = r.groupBy(key, "_bucket").agg(F.count_if("_used").alias("_n")).select(key, "_bucket", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_below"))
    return r.withColumn("_n", F.count_if("_used").over(inside)).join(b, [key, "_bucket"]).withColumn(
        "_n", F.col("_n") + F.col("_below")).drop("_bucket", "_below")


def probe_free(df: DataFrame, taken: DataFrame, key: str, code: str, tiebreak: str, out: str, capacity: int, bucket: int = 4096) -> DataFrame:
    """``probe_unique`` where the codes in ``taken`` (``key``, ``code``) are in use already.

    The free codes are numbered, rows are probed among those numbers, and the
    numbers turned back into codes, so a row still gets its own code or the next
    free one.
    """
    used = taken.select(key, code).distinct().withColumn("_used", F.lit(True))
    room = used.groupBy(key).agg((capacity - F.count(F.lit(1))).alias("_room"))
    rows = _used_upto(df.withColumn("_used", F.lit(False)).unionByName(used, True), key, code, -1, bucket)
    rows = rows.withColumn("_free", F.col(code) - F.col("_n")).drop("_n")
    new = rows.filter("not _used").join(room, key, "left").withColumn("_room", F.coalesce("_room", F.lit(capacity)))
    new = probe_unique(new, key, "_free", tiebreak, "_free_code", F.col("_room"), bucket).drop("_room")
    both = new.unionByName(rows.filter("_used").withColumn("_free_code", F.col("_free")))
    return _used_upto(both, key, "_free_code", 0, bucket).filter("not _used").withColumn(
        out, F.col("_free_code") + F.col("_n")).drop("_n", "_used", "_free", "_free_code")


def exact_median(df: DataFrame, key: str, value: str, out: str = "median") -> DataFrame:
    """Interpolated median of ``value`` per ``key``; see ``exact_percentile``."""
    return exact_percentile(df, key, value, 0.5, out)
