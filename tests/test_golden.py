"""Worked examples and boundary cases on small rows built here (all made up for the tests)."""

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cargoscope.operators import (anomalies, changes, customers, events, forecast, inventory,
                                  sales)
from cargoscope.sources.tables import SCHEMAS

D0 = dt.datetime(2026, 4, 1)


def _cell(value, field):
    if value is not None and isinstance(field.dataType, DecimalType):
        return decimal.Decimal(str(value))
    return value


def frame(spark, name, rows):
    """A table with its fixed schema from dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(_cell(r.get(f.name), f) for f in schema.fields) for r in rows],
                                 schema)


def series(spark, values, start=dt.date(2026, 4, 1)):
    return spark.createDataFrame([(start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)],
                                 "date date, value double")


def test_linear_rolling_and_holt_examples(spark):
    s = series(spark, [10, 12, 15, 13])
    lin = forecast.forecast_linear(s, 1).collect()[0]
    assert lin.value == pytest.approx(15.5)
    assert lin.confidence_high - lin.value == pytest.approx(1.806239, abs=1e-6)
    roll = forecast.forecast_rolling(s, 1, 7).collect()[0]
    assert roll.value == pytest.approx(12.5) and roll.confidence_high == pytest.approx(12.5)
    holt = forecast.forecast_holt(s, 1, 0.3, 0.2).collect()[0]
    assert holt.value == pytest.approx(17.2104)
    assert holt.confidence_high - holt.value == pytest.approx(2.797284, abs=1e-6)


def test_keyed_forecast_equals_separate_runs(spark):
    a, b = [10, 12, 15, 13, 9, 11], [3, 0, 4, 8, 1, 7]
    keyed = (series(spark, a).withColumn("k", F.lit("a"))
             .unionByName(series(spark, b).withColumn("k", F.lit("b"))))
    for fn in (forecast.forecast_linear, forecast.forecast_rolling, forecast.forecast_holt):
        both = {(r.k, r.date): r.value for r in fn(keyed, 3, by=("k",)).collect()}
        for k, vals in (("a", a), ("b", b)):
            alone = {(k, r.date): r.value for r in fn(series(spark, vals), 3).collect()}
            assert alone == pytest.approx({key: v for key, v in both.items() if key[0] == k})


def test_backtest_skips_short_series(spark):
    out = forecast.backtest(series(spark, range(1, 14))).collect()
    assert {(r.method, r.mape, r.confidence, r.backtested) for r in out} == {
        (m, 0.0, "high", False) for m in ("linear", "rolling", "holt")}
    long = forecast.backtest(series(spark, [100 + (i % 3) for i in range(20)])).collect()
    assert all(r.backtested and r.mape < 15 for r in long)


def test_churn_median_gap_and_score(spark):
    orders = frame(spark, "customer_order", [
        {"id": f"o{i}", "customer_name": "Ada", "status": "delivered", "total_amount": 10,
         "created_at": D0 + dt.timedelta(days=d), "updated_at": D0} for i, d in enumerate([0, 10, 20])]
        + [{"id": "x", "customer_name": "Bo", "status": "confirmed", "total_amount": 5,
            "created_at": D0, "updated_at": D0},
           {"id": "y", "customer_name": "Bo", "status": "cancelled", "total_amount": 5,
            "created_at": D0 + dt.timedelta(days=3), "updated_at": D0}])
    out = {r.customer_name: r for r in customers.customer_churn(orders, D0 + dt.timedelta(days=40)).collect()}
    assert out["Ada"].median_gap_days == 10 and out["Ada"].days_since_last == 20
    assert out["Ada"].churn_risk_score == pytest.approx(0.632121, abs=1e-6)
    assert out["Bo"].churn_risk_score == 0 and out["Bo"].order_count == 1


def test_rebalance_example(spark):
    prod = frame(spark, "product", [{"id": "p", "sku": "S", "name": "n", "category": "c",
                                     "unit_price": 200, "created_at": D0, "updated_at": D0}])
    stock = frame(spark, "stock", [
        {"id": "donor", "product_id": "p", "warehouse_id": "w1", "quantity": 400, "reserved": 0,
         "min_threshold": 50, "updated_at": D0},
        {"id": "acc", "product_id": "p", "warehouse_id": "w2", "quantity": 10, "reserved": 0,
         "min_threshold": 50, "updated_at": D0}])
    r = inventory.rebalance(stock, prod).collect()[0]
    assert (r.transfer_qty, r.holding_savings, r.transfer_cost, r.net_benefit) == (90, 270.0, 185.0, 85.0)
    assert r.donor_overcommitted is False


def test_reorder_plan_examples(spark):
    c = spark.createDataFrame([("a", 5, 50, 60), ("b", 0, 30, 30)],
                              "stock_id string, available int, min_threshold int, outbound_qty bigint")
    out = {r.stock_id: r for r in inventory.reorder_plan(c).collect()}
    a = out["a"]
    assert (a.daily_demand, a.reorder_point, a.recommended_order, a.days_until_stockout, a.urgency) == (
        2.0, 50, 98, 2.5, "critical")
    assert out["b"].urgency == "critical" and out["b"].recommended_order == 62
    assert out["b"].reason == "stock_out" and a.reason == "depleting"


def test_reorder_candidates_ranked_by_hand(spark):
    # Made-up positions of one product: healthy, out of stock, two equally short ones with different demand, no threshold.
    level = {"ok": (20, 0, 10), "out": (4, 4, 10), "a": (5, 0, 10), "b": (6, 1, 10), "c": (5, 0, 10), "free": (0, 0, 0)}
    stock = frame(spark, "stock", [{"id": k, "product_id": "p", "warehouse_id": f"w-{k}", "quantity": q, "reserved": r,
                                    "min_threshold": m, "updated_at": D0} for k, (q, r, m) in level.items()])
    products = frame(spark, "product", [{"id": "p", "sku": "s", "name": "n", "category": "c", "unit_price": 1, "created_at": D0, "updated_at": D0}])
    places = frame(spark, "warehouse", [{"id": f"w-{k}", "name": k, "address": "a", "is_active": True, "created_at": D0, "updated_at": D0} for k in level])
    now = dt.datetime(2027, 1, 1)
    moves = frame(spark, "stock_movement", [
        {"id": str(i), "stock_id": k, "product_id": "p", "warehouse_id": f"w-{k}", "type": kind, "quantity": n, "reference": "", "created_at": now - dt.timedelta(days=d)}
        for i, (k, kind, n, d) in enumerate([("b", "outbound", 7, 1), ("b", "reserve", 2, 2), ("b", "inbound", 50, 2), ("b", "outbound", 90, 45), ("out", "outbound", 1, 3)])])
    got = inventory.reorder_candidates(stock, moves, products, places, "2027-01-01T00:00:00Z").orderBy("rank").collect()
    assert [(r.stock_id, r.available, r.outbound_qty, r["rank"]) for r in got] == [("out", 0, 1, 1), ("b", 5, 9, 2), ("a", 5, 0, 3), ("c", 5, 0, 4)]


def test_shares_are_rounded_after_multiplying(spark):
    from cargoscope.functions.columns import percent
    assert [r.p for r in spark.sql("select 23L a, 160L b union all select 1L, 0L").select(percent("a", "b").alias("p")).collect()] == [14.38, 0.0]


def test_outliers_exact_three_sigma_is_a_warning(spark):
    d = spark.createDataFrame([(dt.date(2026, 4, i + 1), 100.0 if i < 9 else 1000.0) for i in range(10)],
                              "date date, total_revenue double")
    out = anomalies.revenue_outliers(d).collect()
    assert len(out) == 1 and out[0].severity == "warning"
    assert out[0].threshold == pytest.approx(730.0)


def test_zero_order_days_fill_calendar_gaps(spark):
    d = spark.createDataFrame([(dt.date(2026, 4, 1), 10), (dt.date(2026, 4, 4), 0)],
                              "date date, total_orders bigint")
    days = sorted(r.date.day for r in anomalies.zero_order_days(d).collect())
    assert days == [2, 3, 4]


def test_weekly_trends_use_iso_years(spark):
    dec = decimal.Decimal
    d = spark.createDataFrame([(dt.date(2021, 1, 1), 3, dec(30)), (dt.date(2026, 4, 6), 10, dec(500)),
                               (dt.date(2026, 4, 7), 15, dec(750)), (dt.date(2026, 4, 13), 8, dec(320))],
                              "date date, total_orders bigint, total_revenue decimal(22,2)")
    out = {r.period: r for r in sales.sales_trends(d, "week").collect()}
    assert set(out) == {"2020-W53", "2026-W15", "2026-W16"}
    assert out["2026-W15"].total_orders == 25 and float(out["2026-W15"].avg_order_size) == 50.0


def test_customer_name_rules(spark):
    names = ["O'Brien", "Café Müller", "St. John", "A", " Leading", "Иван", "John;Doe", "Ab\n"]
    orders = frame(spark, "customer_order", [
        {"id": str(i), "customer_name": n, "status": "pending", "total_amount": 1,
         "created_at": D0, "updated_at": D0} for i, n in enumerate(names)])
    prod = frame(spark, "product", [{"id": "p", "sku": "s", "name": "n", "category": "c",
                                     "unit_price": 1, "created_at": D0, "updated_at": D0}])
    lines = frame(spark, "order_line", [
        {"id": f"l{i}", "order_id": str(i), "product_id": "p", "name": "x", "quantity": 2,
         "unit_price": 10.5, "subtotal": 0} for i in range(len(names))])
    out = {r.order_id: r for r in changes.order_intake(orders, lines, prod).collect()}
    assert [out[str(i)].accepted for i in range(len(names))] == [True, True, True] + [False] * 5
    assert float(out["0"].total_amount) == 21.0


def test_bulk_status_sees_the_batch_before(spark):
    orders = frame(spark, "customer_order", [
        {"id": "a", "customer_name": "n", "status": "processing", "total_amount": 1,
         "created_at": D0, "updated_at": D0},
        {"id": "b", "customer_name": "n", "status": "pending", "total_amount": 1,
         "created_at": D0, "updated_at": D0},
        {"id": "c", "customer_name": "n", "status": "processing", "total_amount": 1,
         "created_at": D0, "updated_at": D0, "deleted_at": D0}])
    ids = spark.createDataFrame([("a",), ("b",), ("c",), ("zz",)], "order_id string")
    out = {r.order_id: r for r in changes.bulk_order_status(orders, ids, "shipped", "go").collect()}
    assert {k: v.outcome for k, v in out.items()} == {
        "a": "success", "b": "invalid_transition", "c": "not_found", "zz": "not_found"}
    assert out["a"].cancel_reason == "go" and out["b"].new_status == "pending"
    audit = changes.audit_record(spark.createDataFrame(list(out.values())), "orders.bulk", "order").collect()[0]
    assert (audit.result_status, audit.success_count, audit.failure_count) == ("partial", 1, 3)


def _envelope(eid, kind, ts, data):
    return json.dumps({"id": eid, "type": kind, "source": "test", "timestamp": ts, "data": data})


def test_decode_reasons_and_auto_shipments(spark):
    # Made-up bus messages, including malformed ones.
    rows = [
        ("order.status_changed", _envelope("e1", "order.status_changed", "2026-05-01T10:00:00Z",
                                           {"order_id": "o1", "new_status": "confirmed"})),
        ("order.status_changed", _envelope("e1", "order.status_changed", "2026-05-01T10:00:00Z",
                                           {"order_id": "o1", "new_status": "confirmed"})),
        ("order.status_changed", _envelope("e2", "order.status_changed", "2026-05-02T10:00:00+02:00",
                                           {"order_id": "o1", "new_status": "confirmed"})),
        ("order.status_changed", _envelope("e3", "order.status_changed", "2026-05-02T10:00:00Z",
                                           {"order_id": "o2", "new_status": "confirmed"})),
        ("order.created", '{"id": "bad", "type": "order.created"'),
        ("order.created", json.dumps({"type": "order.created", "timestamp": "2026-05-01T10:00:00Z",
                                      "data": {}})),
        ("order.created", _envelope("e4", "order.created", "2026-05-01 10:00", {})),
        ("order.created", json.dumps({"id": "e5", "type": "order.created",
                                      "timestamp": "2026-05-01T10:00:00Z", "data": "x"})),
        ("x.y", _envelope("e6", "x.y", "2026-05-01T10:00:00Z", {})),
    ]
    raw = spark.createDataFrame([(s, D0, b) for s, b in rows], "subject string, received_at timestamp, body string")
    dec = events.decode_events(raw, with_body=True)
    reasons = [r.reject_reason for r in dec.collect()]
    assert reasons == [None, None, None, None, "not_json", "missing_field", "bad_timestamp", "bad_data",
                       "unknown_type"]
    carriers = frame(spark, "carrier", [{"id": c, "name": c, "type": "air", "cost_per_km": 1,
                                         "is_active": c != "off", "created_at": D0, "updated_at": D0}
                                        for c in ("c1", "c2", "off")])
    orders = frame(spark, "customer_order", [{"id": "o1", "customer_name": "Ann", "status": "confirmed",
                                              "total_amount": 1, "created_at": D0, "updated_at": D0}])
    ship = frame(spark, "shipment", [{"id": "s", "order_id": "o2", "warehouse_id": "w", "carrier_id": "c1",
                                      "status": "label_created", "tracking_number": "t", "address": "",
                                      "delivery_attempts": 0, "created_at": D0, "updated_at": D0}])
    out = events.auto_shipments(dec, ship, orders, carriers).collect()
    assert len(out) == 1 and out[0].order_id == "o1" and out[0].recipient_name == "Ann"
    assert out[0].carrier_id in ("c1", "c2") and out[0].status == "label_created"
    assert out[0].tracking_number.startswith("CO-2026-") and len(out[0].tracking_number) == 14


def test_inventory_snapshot_and_summary(spark):
    stock = frame(spark, "stock", [
        {"id": "1", "product_id": "p", "warehouse_id": "w", "quantity": 100, "reserved": 20,
         "min_threshold": 0, "updated_at": D0},
        {"id": "2", "product_id": "q", "warehouse_id": "w", "quantity": 50, "reserved": 10,
         "min_threshold": 60, "updated_at": D0}])
    snaps = inventory.inventory_snapshot(stock, "2027-01-01", 91)
    assert snaps.count() == 91
    s = inventory.inventory_summary(snaps).collect()[0]
    assert (s.total_quantity, s.total_reserved, s.total_available, s.low_stock_count) == (150, 30, 120, 1)
    assert s.turnover_rate == pytest.approx(0.2)


def test_emitted_envelopes_decode_back_exactly(spark):
    # Made-up accepted orders and low-stock alerts.
    orders = spark.createDataFrame(
        [("o1", "Ann", "pending", decimal.Decimal("12.50"), 2, D0), ("o2", "Bo", "pending", decimal.Decimal("3.00"), 1, D0)],
        "id string, customer_name string, status string, total_amount decimal(12,2), item_count long, "
        "created_at timestamp")
    alerts = spark.createDataFrame([("m1", "p1", "w1", 3, 10, D0)],
                                   "movement_id string, product_id string, warehouse_id string, available int, "
                                   "min_threshold int, at timestamp")
    raw = events.order_created_events(orders).unionByName(events.low_stock_events(alerts))
    raw = raw.unionByName(events.order_created_events(orders.limit(1)))
    dec = events.decode_events(raw, with_body=True)
    rows = dec.collect()
    assert all(r.valid for r in rows) and len({r.event_id for r in rows}) == 3
    live = {r.date: (r.total_orders, float(r.total_revenue)) for r in events.live_sales_daily(dec).collect()}
    assert live == {D0.date(): (2, 15.5)}
    notes = sorted((r.type, r.entity_id) for r in events.event_notifications(dec).collect())
    assert notes == [("low_stock", "p1"), ("order_created", "o1"), ("order_created", "o2")]
