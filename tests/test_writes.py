"""The write pipelines store what their jobs compute, and never replace files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cargoscope.operators import events
from cargoscope.plans import changes as change_jobs
from cargoscope.plans import sales as sales_jobs
from cargoscope.plans.writes import WRITERS
from cargoscope.sources.sinks import read_rollup
from tests.oracle import norm


def rows(df):
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_rollup_refresh_twice_leaves_the_same_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="writes-")
    WRITERS["refresh_rollups"](spark, sf001, out, version=1)
    WRITERS["refresh_rollups"](spark, sf001, out, version=2)
    roll = sales_jobs.rollup_refresh(spark, sf001)
    got = read_rollup(spark, os.path.join(out, "sales_daily"))
    assert rows(got.select("date", "total_orders", "total_revenue", "avg_order_size")) == rows(
        roll.select("date", "total_orders", "total_revenue", "avg_order_size"))


@pytest.mark.parametrize("name", ["snapshot_inventory", "export_reports", "quarantine_tables", "intake_orders",
                                  "reconcile_totals", "replay_stock", "bulk_dispatch", "record_attempts",
                                  "reassign_busiest_carrier", "repair_shipments", "complete_stock",
                                  "replay_orders", "quarantine_events", "fill_inbox", "deliver_notifications",
                                  "work_off_shipments", "publish_missing_events"])
def test_pipelines_write_and_refuse_to_replace(spark, sf001, name):
    out = tempfile.mkdtemp(prefix="writes-")
    WRITERS[name](spark, sf001, out)
    assert os.listdir(out)
    if name != "snapshot_inventory":
        with pytest.raises(Exception):
            WRITERS[name](spark, sf001, out)


def test_event_writers_store_statuses_rejects_and_pending_messages(spark, sf001):
    out = tempfile.mkdtemp(prefix="writes-")
    for name in ("replay_orders", "quarantine_events", "fill_inbox"):
        WRITERS[name](spark, sf001, out)
    read = lambda name: spark.read.parquet(os.path.join(out, name))
    status, outcomes = read("order_status"), read("outcomes")
    assert status.count() == outcomes.filter("status_after is not null").select("order_id").distinct().count() > 0
    bus = spark.read.parquet(os.path.join(sf001, "bus_event.parquet"))
    assert read("rejected_events").count() == events.decode_events(bus).filter("not valid").count() > 0
    assert [r.status for r in read("inbox").select("status").distinct().collect()] == ["pending"]


def test_published_events_are_no_longer_missing(spark, sf001):
    from cargoscope.sources.tables import Tables
    out = tempfile.mkdtemp(prefix="writes-")
    WRITERS["publish_missing_events"](spark, sf001, out)
    t = Tables(spark, sf001)
    bus = t.bus_event().unionByName(spark.read.parquet(os.path.join(out, "bus_event")))
    assert events.missing_events(events.decode_events(t.bus_event()), t.customer_order(), t.shipment()).count() > 0
    assert events.missing_events(events.decode_events(bus), t.customer_order(), t.shipment()).count() == 0


def test_shipment_commands_leave_consistent_outputs(spark, sf001):
    out = tempfile.mkdtemp(prefix="writes-")
    WRITERS["work_off_shipments"](spark, sf001, out)
    read = lambda name: spark.read.parquet(os.path.join(out, name))
    outcomes = read("outcomes")
    done, moved = outcomes.filter("accepted").count(), outcomes.filter("accepted and previous_status <> new_status").count()
    assert read("shipment_event").count() == read("audit").count() == done > 0
    decoded = events.decode_events(read("events"))
    assert decoded.filter("valid and event_type = 'logistics.shipment_status_changed'").count() == moved > 0
    assert decoded.filter("not valid").count() == 0 and read("rejected_commands").count() > 0


def test_refresh_and_stream_replace_each_other(spark, sf001):
    from cargoscope.sources.sinks import compact_rollup, upsert_by_date
    out = tempfile.mkdtemp(prefix="writes-")
    path = os.path.join(out, "rollup")
    for total in (1, 2, 3):  # a refresh, a live batch, a refresh
        upsert_by_date(spark.createDataFrame([("2026-01-01", total)], "date string, total int"), path)
    assert read_rollup(spark, path).first().total == 3
    compact_rollup(spark, path, path + "-new")
    assert os.listdir(path + "-new") and read_rollup(spark, path + "-new").collect() == read_rollup(spark, path).collect()


def test_intake_writes_match_outcomes(spark, sf001):
    out = tempfile.mkdtemp(prefix="writes-")
    WRITERS["intake_orders"](spark, sf001, out)
    outcomes = change_jobs.order_intake(spark, sf001)
    n_ok = outcomes.filter("accepted").count()
    assert spark.read.parquet(os.path.join(out, "orders")).count() == n_ok
    evs = events.decode_events(spark.read.parquet(os.path.join(out, "events")))
    assert evs.filter(F.col("valid")).count() == n_ok
    audit = spark.read.parquet(os.path.join(out, "audit")).collect()[0]
    assert audit.success_count == n_ok and audit.result_status in ("partial", "success")


def test_snapshot_writers_apply_their_outcomes(spark, sf001):
    from cargoscope.sources.tables import read_table
    out = tempfile.mkdtemp(prefix="writes-")
    WRITERS["bulk_dispatch"](spark, sf001, out)
    ok = spark.read.parquet(os.path.join(out, "outcomes")).filter(F.col("outcome") == "success")
    orders = spark.read.parquet(os.path.join(out, "customer_order"))
    shipped = orders.join(ok.select(F.col("order_id").alias("id")), "id", "left_semi")
    assert shipped.filter(F.col("status") != "shipped").count() == 0
    assert orders.count() == read_table(spark, sf001, "customer_order").count()
    WRITERS["reassign_busiest_carrier"](spark, sf001, out + "/r")
    moved = spark.read.parquet(os.path.join(out, "r", "moved"))
    ships = spark.read.parquet(os.path.join(out, "r", "shipment"))
    to = moved.select("to_carrier_id").distinct().collect()
    assert moved.count() > 0 and len(to) == 1
    assert ships.join(moved.select(F.col("shipment_id").alias("id")), "id", "left_semi").filter(
        F.col("carrier_id") != to[0].to_carrier_id).count() == 0
    WRITERS["complete_stock"](spark, sf001, out + "/s")
    stock = spark.read.parquet(os.path.join(out, "s", "stock"))
    assert stock.groupBy("product_id", "warehouse_id").count().filter("count > 1").count() == 0


def test_threshold_replay_writes_stock_and_rejected_changes(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="thresholds-"), "run")
    WRITERS["replay_thresholds"](spark, sf001, out)
    before = spark.read.parquet(os.path.join(sf001, "stock.parquet"))
    after = spark.read.parquet(os.path.join(out, "stock"))
    assert after.columns == before.columns and after.count() == before.count() == after.join(before, "id", "left_semi").count()
    rejected = spark.read.parquet(os.path.join(out, "rejected_thresholds"))
    reasons = {r.reject_reason for r in rejected.select("reject_reason").distinct().collect()}
    assert reasons and reasons <= {"unknown_stock", "negative_threshold"}
