"""Sinks: keyed upserts of daily rollups, snapshot and append writes, report exports.

No sink deletes or overwrites existing files. Plain Parquet has no MERGE,
so an upsert by date appends the new rows as a new ``version`` partition and
readers take the newest row per date: stored dates outside the run keep
their rows, and rerunning the same rows (or retrying a write) yields the
same table. Snapshots and exports go to new folders only.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.functions.columns import as_date


def upsert_by_date(df: DataFrame, path: str, version: int | None = None) -> None:
    """Insert or replace rows by date: append them as ``version`` (default: now, in ms).

    ``read_rollup`` then returns the newest version of each date.
    """
    v = int(time.time() * 1000) if version is None else int(version)
    df.withColumn("version", F.lit(v).cast("long")).write.mode("append").partitionBy("version").parquet(path)


def read_rollup(spark: SparkSession, path: str, *key: str) -> DataFrame:
    """The current rows of a table written by ``upsert_by_date``: the newest version per ``key`` (by default date)."""
    df = spark.read.parquet(path)
    key = key or ("date",)
    cols = [c for c in df.columns if c not in (*key, "version")]
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*cols), "version").alias("_r"))
    return latest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def compact_rollup(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the current rows of a rollup as the only version of a new one.

    A stream adds a version per batch; once readers and writers use
    ``new_path``, the old folder can go.
    """
    rows = read_rollup(spark, path)
    write_snapshot(rows.withColumn("version", F.lit(int(time.time() * 1000)).cast("long")), new_path, ["version"])


def newest_rows(df: DataFrame, key: list[str], by: list[str]) -> DataFrame:
    """One row per ``key``: the one with the greatest ``by``."""
    rest = [c for c in df.columns if c not in key]
    return df.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct(*by)).alias("_r")).select(*key, "_r.*").select(*df.columns)


def compact_keyed(spark: SparkSession, path: str, new_path: str, key: list[str], by: list[str], buckets: int = 64) -> None:
    """Write the ``newest_rows`` of an append-only table to a new one, sorted by key in ``buckets`` files.

    Updates are appended with ``append`` in any order and as often as one likes; the
    newest row per key is the same before and after. Sorted files let readers of single keys skip most of the data.
    """
    rows = newest_rows(spark.read.parquet(path), key, by)
    write_snapshot(rows.repartitionByRange(buckets, *key).sortWithinPartitions(*key), new_path)


def append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows (new shipments, ledger entries, audit records, outbox rows)."""
    df.write.mode("append").format(fmt).save(path)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new snapshot folder; fails rather than replace an existing one."""
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)


# Fixed column order of each exported rollup section.
REPORT_COLUMNS = {
    "sales": ("date", "total_orders", "total_revenue", "avg_order_size"),
    "inventory": ("date", "total_products", "total_quantity", "total_reserved", "total_available",
                  "low_stock_count"),
    "logistics": ("date", "total_shipments", "delivered_count", "failed_count", "avg_delivery_hours",
                  "on_time_rate"),
}
MONEY_OR_RATE = {"total_revenue", "avg_order_size", "avg_delivery_hours", "on_time_rate"}


def report_rows(rollups: dict[str, DataFrame], kind: str, start=None, end=None) -> dict[str, DataFrame]:
    """Rollup rows per section in fixed column order, decimals as two-place text.

    ``kind`` is ``sales``, ``inventory``, ``logistics`` or ``full`` (all three).
    """
    sections = list(REPORT_COLUMNS) if kind == "full" else [kind]
    if any(s not in REPORT_COLUMNS for s in sections):
        raise ValueError(f"unknown report kind {kind!r}")
    out = {}
    for s in sections:
        df = rollups[s]
        if start is not None:
            df = df.filter(F.col("date") >= F.lit(as_date(start)))
        if end is not None:
            df = df.filter(F.col("date") <= F.lit(as_date(end)))
        cols = [F.col(c).cast("decimal(22,2)").cast("string").alias(c) if c in MONEY_OR_RATE
                else F.date_format(c, "yyyy-MM-dd").alias(c) if c == "date" else F.col(c)
                for c in REPORT_COLUMNS[s]]
        out[s] = df.select(*cols)
    return out


def export_report(rollups: dict[str, DataFrame], kind: str, out_dir: str, fmt: str = "csv",
                  start=None, end=None) -> None:
    """Write each section as its own CSV (with header) or JSON-lines dataset under ``out_dir``.

    ``out_dir`` must not hold the sections yet; nothing is replaced.
    """
    if fmt not in ("csv", "json"):
        raise ValueError("format must be 'csv' or 'json'")
    for section, df in report_rows(rollups, kind, start, end).items():
        w = df.orderBy("date").write.mode("errorifexists")
        if fmt == "csv":
            w.option("header", "true").csv(f"{out_dir.rstrip('/')}/{section}")
        else:
            w.json(f"{out_dir.rstrip('/')}/{section}")
