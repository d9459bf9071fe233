"""Writes: upserts keep other dates and are idempotent; exports read back exactly."""

import os
import tempfile

from pyspark.sql import functions as F

from cargoscope.operators import inventory, sales
from cargoscope.sources.sinks import export_report, read_rollup, report_rows, upsert_by_date
from cargoscope.sources.tables import read_table


def test_upsert_by_date_replaces_only_touched_days(spark, sf001):
    """Appended versions: the newest row per date wins; a retried write changes nothing."""
    daily = sales.sales_daily(read_table(spark, sf001, "customer_order"))
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "sales_daily")
    first = daily.filter(F.col("date") < F.lit("2026-01-01"))
    upsert_by_date(first, path, version=1)
    changed = daily.filter(F.col("date") >= F.lit("2025-12-01")).withColumn("total_orders", F.lit(7).cast("long"))
    upsert_by_date(changed, path, version=2)
    upsert_by_date(changed, path, version=2)
    got = {r.date: r.total_orders for r in read_rollup(spark, path).collect()}
    want = {r.date: r.total_orders for r in first.collect()}
    want.update({r.date: 7 for r in changed.collect()})
    assert got == want


def test_report_export_round_trip(spark, sf001):
    orders, ships = read_table(spark, sf001, "customer_order"), read_table(spark, sf001, "shipment")
    roll = sales.daily_rollup(orders, ships)
    rollups = {"sales": sales.sales_part(roll), "logistics": sales.logistics_part(roll),
               "inventory": inventory.inventory_snapshot(read_table(spark, sf001, "stock"), "2027-01-01")}
    out = tempfile.mkdtemp(prefix="export-")
    for fmt in ("csv", "json"):
        export_report(rollups, "full", os.path.join(out, fmt), fmt, "2026-01-01", "2026-12-31")
        for section, df in report_rows(rollups, "full", "2026-01-01", "2026-12-31").items():
            path = os.path.join(out, fmt, section)
            back = (spark.read.option("header", "true").schema(df.schema).csv(path) if fmt == "csv"
                    else spark.read.schema(df.schema).json(path))
            assert back.columns == df.columns
            assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
            assert df.count() > 0
