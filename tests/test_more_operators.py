"""Listings of dimensions, key lookups, shipment commands, change events, automatic forecasts
and file-format round trips, on small rows made up here or on the test tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cargoscope.operators import changes, events, forecast
from cargoscope.sources.tables import read_table, write_table
from tests.test_golden import D0, frame, series


def test_forecast_auto_switches_on_poor_linear_fit(spark):
    steady = series(spark, [100 + (i % 2) for i in range(20)]).withColumn("k", F.lit("steady"))
    jumpy = series(spark, [100 if i % 4 else 5 for i in range(20)]).withColumn("k", F.lit("jumpy"))
    out = forecast.forecast_auto(steady.unionByName(jumpy), 3, by=("k",)).collect()
    chosen = {r.k: r.method for r in out}
    assert chosen["steady"] == "linear" and len(out) == 6
    bt = {(r.k, r.method): r for r in forecast.backtest(steady.unionByName(jumpy), by=("k",)).collect()}
    if bt[("jumpy", "linear")].mape > 30:
        best = min(("linear", "rolling", "holt"), key=lambda m: bt[("jumpy", m)].mape)
        assert chosen["jumpy"] == best
    else:
        assert chosen["jumpy"] == "linear"


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_read_table_other_formats_round_trip(spark, sf001, fmt):
    d = tempfile.mkdtemp(prefix="formats-")
    for name in ("carrier", "stock", "order_line"):
        df = read_table(spark, sf001, name)
        write_table(df, d, name, fmt)
        back = read_table(spark, d, name, fmt)
        assert back.schema == df.schema
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_status_drift_agrees_with_the_replay(spark, sf001):
    from cargoscope.plans import logistics as plans_logistics
    drift = plans_logistics.shipment_status_drift(spark, sf001)
    rep = plans_logistics.replay_shipment_commands(spark, sf001)
    ship = read_table(spark, sf001, "shipment").filter(F.col("deleted_at").isNull())
    last = {}
    events_at = {r.id: r.occurred_at for r in read_table(spark, sf001, "shipment_event").collect()}
    for r in rep.collect():
        if r.status_after is not None:
            key = (events_at[r.event_id], r.event_id)
            if r.shipment_id not in last or key > last[r.shipment_id][0]:
                last[r.shipment_id] = (key, r.status_after)
    want = {s.id for s in ship.collect() if s.id in last and last[s.id][1] != s.status}
    got = {r.shipment_id for r in drift.collect()}
    assert got == want and len(got) > 0


def test_create_shipments_checks_and_picks_carriers(spark):
    carriers = frame(spark, "carrier", [{"id": c, "name": c, "type": "air", "cost_per_km": 1,
                                         "is_active": c != "off", "created_at": D0, "updated_at": D0}
                                        for c in ("c1", "c2", "off")])
    req = spark.createDataFrame([("r1", "o1", "off", D0), ("r2", "o2", None, D0), ("r3", "o3", "ghost", D0)]
                                + [(f"x{i}", f"o{i}", None, D0) for i in range(4, 40)],
                                "request_id string, order_id string, carrier_id string, at timestamp")
    out = {r.request_id: r for r in events.create_shipments(req, carriers).collect()}
    assert out["r1"].accepted and out["r1"].carrier_id == "off"
    assert out["r2"].accepted and out["r2"].carrier_id in ("c1", "c2")
    assert out["r3"].reject_reason == "unknown_carrier" and out["r3"].tracking_number is None
    codes = [r.tracking_number for r in out.values() if r.accepted]
    assert len(codes) == len(set(codes)) == 38 and all(c.startswith("CO-2026-") for c in codes)


def test_intake_outputs(spark, sf001):
    orders, lines = read_table(spark, sf001, "customer_order"), read_table(spark, sf001, "order_line")
    out = changes.order_intake(orders, lines, read_table(spark, sf001, "product"))
    items = changes.accepted_items(lines, out)
    bad = changes.rejected_orders(orders, out)
    assert items.filter(F.col("subtotal") != F.col("quantity") * F.col("unit_price")).count() == 0
    assert bad.count() == out.filter(~F.col("accepted")).count() > 0
    totals = {r.order_id: r.total_amount for r in out.filter("accepted").collect()}
    sums = {r.order_id: r.s for r in items.groupBy("order_id").agg(F.sum("subtotal").alias("s")).collect()}
    assert totals == sums
