"""Balanced shards by histogram sort, in DataFrame operations only.

Rows are ordered by a hash of their group, then by a hash of their key; where many
rows are alike, also by a number of their own. Exact
counts of bytes and rows between candidate boundaries are refined wherever a
range is still too heavy, until shards can be cut with little error; then the
rows move once, each straight to its place.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoscope.llm.common import stored

FIRST_BITS = 12  # the first histogram has 4,096 ranges of the group hash
KEYS = ["k1", "k2", "k3"]
PROBES = 64      # new ranges inside each one that is too heavy


@dataclass(frozen=True)
class Range:
    """A range of keys with what lies in it; ``path`` sorts ranges as their keys sort."""

    leaf: int
    path: tuple[int, ...]
    low: tuple[int, ...]
    high: tuple[int, ...]
    bytes: int
    rows: int

    @property
    def single(self) -> bool:
        return self.low == self.high


def _small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema.replace(' ', ': ').replace(',:', ',')}>>")))


def _counted(keys: DataFrame) -> list:
    """One row per range that holds any rows."""
    found = keys.groupBy("leaf").agg(F.array(*map(F.min, KEYS)), F.array(*map(F.max, KEYS)), F.sum("size"), F.count("*")).collect()
    return [(r[0], tuple(r[1]), tuple(r[2]), *r[3:]) for r in found]


def _refined(keys: DataFrame, cuts: list[tuple]) -> DataFrame:
    """``keys`` with the rows of some ranges dealt to new ranges inside them.

    A cut is (range, number of the hash to go by, its lowest value, width of a new
    range, number of the first new range).
    """
    new = _small_table(keys.sparkSession, cuts, "leaf long, nth int, low long, width long, base long")
    inside = F.expr(f"base + (element_at(array({', '.join(KEYS)}), nth) - low) div width")
    return keys.join(F.broadcast(new), "leaf", "left").withColumn(
        "leaf", F.coalesce(inside, "leaf")).drop("nth", "low", "width", "base")


def shard_by_bytes(docs: DataFrame, shards: int, *, size: Column, group: Column, key: str = "doc_id",
                   tolerance: float = 0.01, range_bytes: int = 1 << 30) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, gapless from 0).

    The shards' sums of ``size`` differ from an equal share by about
    ``tolerance`` of it at most, or by the largest row. Rows of equal ``group``
    lie next to each other; they are parted only where the group weighs more
    than the tolerance and a boundary falls into it. The same rows get the same
    shards however they are partitioned; only rows equal in group and ``key``
    (null is a value like any other) may swap slots. An empty table stays empty.
    Columns already named shard or slot are replaced.

    No range weighs more than ``range_bytes``, so none burdens the task that
    numbers its rows. Where equal rows alone weigh more, all rows are stored with
    numbers of their own first, by which they can be parted. The driver sees the ranges alone: at most 4,096 and
    ``PROBES`` for each range heavier than allowed.
    """
    mask = (1 << 63) - 1  # hashes without their sign, so that differences can't overflow
    docs = docs.drop("shard", "slot")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(group).bitwiseAND(F.lit(mask)).alias("k1"),
                       F.xxhash64(F.col(key)).bitwiseAND(F.lit(mask)).alias("k2"), F.lit(0).cast("long").alias("k3"), size.cast("long").alias("size"))
    ranges, rounds, allowed = _ranges(rows, shards, tolerance, range_bytes)
    if any(r.single and r.rows > 1 and r.bytes > allowed for r in ranges):
        rows = stored(rows.withColumn("k3", F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(mask))), "numbered-rows")
        ranges, rounds, _ = _ranges(rows, shards, tolerance, range_bytes)
    return _dealt(rows, ranges, rounds, shards)


def _ranges(rows: DataFrame, shards: int, tolerance: float, range_bytes: int) -> tuple[list[Range], list[list[tuple]], float]:
    """Ranges light enough to be dealt whole, the cuts that lead to them, and what they may weigh."""
    narrow = stored(rows.select(*KEYS, "size"), "shard-keys")
    ranges = {r[0]: Range(r[0], (r[0],), *r[1:]) for r in _counted(narrow.withColumn("leaf", _first_range()))}
    allowed = min(tolerance * sum(r.bytes for r in ranges.values()) / shards, range_bytes)
    rounds: list[list[tuple]] = []
    base = 1 << FIRST_BITS
    while heavy := [r for r in ranges.values() if r.bytes > allowed and not r.single]:
        first, cuts = base, []
        for r in heavy:
            nth = next(i for i, (low, high) in enumerate(zip(r.low, r.high)) if low < high)
            cuts.append((r.leaf, nth + 1, r.low[nth], (r.high[nth] - r.low[nth]) // PROBES + 1, base))
            base += PROBES
            del ranges[r.leaf]
        rounds.append(cuts)
        keys = narrow.withColumn("leaf", _first_range())
        for done in rounds:
            keys = _refined(keys, done)
        for leaf, *counts in _counted(keys.filter(F.col("leaf") >= first)):
            outer, place = divmod(leaf - first, PROBES)
            ranges[leaf] = Range(leaf, (*heavy[outer].path, place), *counts)
    return list(ranges.values()), rounds, allowed


def _first_range() -> Column:
    return F.shiftright("k1", 63 - FIRST_BITS)


def _dealt(rows: DataFrame, ranges: list[Range], rounds: list[list[tuple]], shards: int) -> DataFrame:
    """The rows with their shard and slot."""
    total = sum(r.bytes for r in ranges)
    places, before, filled = [], 0, [0] * shards
    for r in sorted(ranges, key=lambda r: r.path):
        shard = min(shards - 1, int((before + r.bytes / 2) * shards / total)) if total else 0
        places.append((r.leaf, shard, filled[shard]))
        before += r.bytes
        filled[shard] += r.rows
    dealt = rows.withColumn("leaf", _first_range())
    for cuts in rounds:
        dealt = _refined(dealt, cuts)
    within = Window.partitionBy("leaf").orderBy(*KEYS)
    return dealt.join(F.broadcast(_small_table(rows.sparkSession, places, "leaf long, shard int, before long")), "leaf").select(
        "row.*", "shard", (F.col("before") + F.row_number().over(within) - 1).alias("slot"))
