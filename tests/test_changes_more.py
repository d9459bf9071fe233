"""Address patches, dimension change sets, lane quotes and read receipts on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from cargoscope.operators import changes, dimensions
from cargoscope.sources.tables import Tables
from tests.test_golden import D0, frame


def test_patch_addresses_keeps_clears_and_checks(spark):
    # Made-up shipments and contact patches.
    ship = frame(spark, "shipment", [
        {"id": s, "order_id": "o", "warehouse_id": "w", "carrier_id": "c", "status": "in_transit",
         "tracking_number": s, "address": "", "delivery_attempts": 0, "created_at": D0, "updated_at": D0,
         "recipient": {"full_name": "Ann Lee", "phone": "+1555000", "email": "ann@x.org", "city": "Oslo"},
         "deleted_at": D0 if s == "gone" else None} for s in ("s1", "gone")])
    patches = spark.createDataFrame([
        ("p1", "s1", D0, "+4712345", None, ""),
        ("p2", "s1", D0 + dt.timedelta(hours=1), None, "new@x.org", None),
        ("p3", "s1", D0 + dt.timedelta(hours=2), "12345", None, None),
        ("p4", "gone", D0, "+4712345", None, None)],
        "patch_id string, shipment_id string, at timestamp, phone string, email string, city string")
    out, patched = changes.patch_addresses(ship, patches, "recipient")
    got = {r.patch_id: r.reject_reason for r in out.collect()}
    assert got == {"p1": None, "p2": None, "p3": "invalid_phone", "p4": "not_found"}
    r = {x.id: x.recipient for x in patched.collect()}["s1"]
    assert (r.phone, r.email, r.city, r.full_name) == ("+4712345", "new@x.org", None, "Ann Lee")


def test_dimension_changes_unique_sku_and_soft_delete(spark):
    cur = frame(spark, "product", [{"id": "a", "sku": "S1", "name": "A", "category": "c", "unit_price": 5,
                                    "created_at": D0, "updated_at": D0}])
    rows = [("c1", D0 + dt.timedelta(hours=1), "create", "b", "S1", 3.0),
            ("c2", D0 + dt.timedelta(hours=2), "delete", "a", None, None),
            ("c3", D0 + dt.timedelta(hours=3), "create", "b", "S1", 3.0),
            ("c4", D0 + dt.timedelta(hours=4), "update", "b", "S2", None),
            ("c5", D0 + dt.timedelta(hours=5), "update", "zz", None, 4.0),
            ("c6", D0 + dt.timedelta(hours=6), "update", "b", None, -1.0),
            ("c7", D0 + dt.timedelta(hours=7), "update", "b", None, 9.0)]
    ch = spark.createDataFrame(rows, "change_id string, at timestamp, op string, id string, sku string, "
                                     "unit_price double")
    out = {r.change_id: r.reason for r in dimensions.apply_dimension_changes("product", cur, ch).collect()}
    assert out == {"c1": "duplicate_sku", "c2": None, "c3": None, "c4": "immutable_sku",
                   "c5": "not_found", "c6": "bad_price", "c7": None}
    snap = {r.id: r for r in dimensions.changed_snapshot(
        cur, ch.withColumn("unit_price", F.col("unit_price").cast("decimal(12,2)")),
        dimensions.apply_dimension_changes("product", cur, ch)).collect()}
    assert snap["a"].deleted_at is not None and float(snap["b"].unit_price) == 9.0


def test_carrier_changes_checks(spark):
    cur = frame(spark, "carrier", [{"id": "c", "name": "C", "type": "air", "cost_per_km": 1,
                                    "is_active": True, "created_at": D0, "updated_at": D0}])
    ch = spark.createDataFrame([("1", D0, "update", "c", "boat", None), ("2", D0, "update", "c", None, 0.0),
                                ("3", D0, "delete", "c", None, None), ("4", D0, "create", "d", "rail", 2.0)],
                               "change_id string, at timestamp, op string, id string, type string, "
                               "cost_per_km double")
    out = {r.change_id: r.reason for r in dimensions.apply_dimension_changes("carrier", cur, ch).collect()}
    assert out == {"1": "bad_type", "2": "bad_cost", "3": "not_deletable", "4": None}


def test_dimension_changes_follow_the_rules(spark, sf001):
    from cargoscope.plans import changes as jobs
    t = Tables(spark, sf001)
    rows = jobs.apply_dimension_changes(spark, sf001).join(t.dimension_change().withColumnRenamed("id", "change_id"), "change_id").collect()
    reasons = {r.reason for r in rows}
    assert len(rows) == t.dimension_change().filter("table_name <> 'stock'").count() and {None, "not_found"} <= reasons
    for r in rows:
        if r["values"] is not None and r["values"].unit_price is not None and r["values"].unit_price <= 0:
            assert r.reason == "bad_price"
        if r.table in ("carrier", "warehouse") and r[2] == "delete":
            assert not r.accepted
    created = [r["values"].sku for r in rows if r.table == "product" and r.accepted and r[2] == "create"]
    deleted = {r.key for r in rows if r.table == "product" and r.accepted and r[2] == "delete"}
    assert created and (len(set(created)) == len(created) or deleted)


def test_shipments_after_commands_by_hand(spark):
    # Made-up shipments and commands.
    from cargoscope.operators import shipment_commands as sc
    hour = lambda h: D0 + dt.timedelta(hours=h)
    ship = frame(spark, "shipment", [
        {"id": s, "order_id": "o", "warehouse_id": "w", "carrier_id": "c", "status": status, "tracking_number": s, "address": "old", "delivery_attempts": 0,
         "created_at": D0, "updated_at": D0, "recipient": {"full_name": "Ann Lee", "country": "NO", "city": "Oslo"}, "deleted_at": gone}
        for s, status, gone in (("a", "in_transit", None), ("b", "out_for_delivery", None), ("c", "created", D0), ("d", "created", None))])
    commands = frame(spark, "service_command", [
        {"id": str(i), "kind": kind, "shipment_id": s, "at": hour(i), "issued_by": "u", **more} for i, (s, kind, more) in enumerate([
            ("a", "redirect", {"contact": {"street": "Main 1", "city": "Rome", "postcode": ""}}), ("a", "redirect", {"contact": {"street": "Side 2"}}),
            ("a", "deliver", {"signature": ""}), ("a", "deliver", {"photo_url": "p"}), ("a", "hold", {}), ("b", "attempt", {}), ("b", "attempt", {}),
            ("b", "reschedule", {"eta": hour(1)}), ("b", "reschedule", {"eta": hour(99)}), ("c", "hold", {}), ("b", "mark_read", {}), ("b", "reschedule", {})])])
    tried = frame(spark, "delivery_attempt", [{"id": "1", "shipment_id": "b", "attempt_number": 1, "reason": "r", "occurred_at": D0}])
    outcomes = sc.command_outcomes(ship, commands, tried)
    assert {r.command_id: r.reason for r in outcomes.collect()} == {
        "0": None, "1": "missing_address", "2": "missing_proof", "3": None, "4": None, "5": None, "6": None, "7": "eta_in_past", "8": None, "9": "not_found", "11": "eta_in_past"}
    after = {r.id: (r.status, r.address, r.delivered_at, r.estimated_delivery_at) for r in sc.shipments_after(ship, commands, outcomes).collect()}
    assert after == {"a": ("held_at_office", "Main 1, Rome, NO, ", hour(3), None), "b": ("returned_to_sender", "old", None, hour(99)),
                     "c": ("created", "old", None, None), "d": ("created", "old", None, None)}
