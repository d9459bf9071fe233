"""Tracking requests, bulk update audits, contact corrections and stored preferences."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from cargoscope.operators import changes, events
from cargoscope.plans.changes import patched_shipment_contacts
from cargoscope.plans.writes import  WRITERS
from cargoscope.sources.tables import read_table

DAY = dt.datetime(2026, 4, 1)
EMPTY = dict.fromkeys(("full_name", "phone", "email", "company", "street", "city", "region", "postcode", "country", "delivery_notes"))


def test_bulk_updates_move_each_order_once(spark, sf001):
    log, orders = read_table(spark, sf001, "action_log"), read_table(spark, sf001, "customer_order")
    found = {r.batch_id: r for r in changes.bulk_update_audit(log, orders).collect()}
    waiting = {r.id for r in orders.filter("deleted_at is null and status = 'processing'").collect()}
    batches = sorted((r.created_at, r.id, r.entity_ids or []) for r in log.filter("action = 'orders.bulk_update_status'").collect())
    assert len(found) == len(batches) > 0
    for _, batch, ids in batches:
        updated = sorted(waiting.intersection(ids))
        waiting -= set(updated)
        row = found[batch]
        assert row.entity_ids == updated and row.success_count == len(updated) and row.failure_count == len({i for i in ids if i is not None}) - len(updated)


def test_audit_parameters_are_cut_after_500_bytes(spark):
    texts = ["short", "x" * 500, "é" * 251, None]
    found = [r.t for r in spark.createDataFrame([(t,) for t in texts], "t string").select(changes.cut_text(F.col("t")).alias("t")).collect()]
    assert found == [texts[0], texts[1], "é" * 250 + "...[cut]", None]


def test_contact_corrections_leave_snapshot_timeline_audit_and_rejects(spark, sf001):
    out = tempfile.mkdtemp(prefix="contacts-")
    WRITERS["correct_contacts"](spark, sf001, out)
    stored = {name: spark.read.parquet(os.path.join(out, name)) for name in ("shipment", "shipment_event", "audit", "rejected_commands")}
    expected = patched_shipment_contacts(spark, sf001).collect()
    assert stored["shipment"].count() == read_table(spark, sf001, "shipment").count()
    after = {r.id: r for r in stored["shipment"].select("id", "recipient", "sender").collect()}
    assert expected and all((after[r.shipment_id].recipient or None) == r.recipient for r in expected if r.recipient)
    accepted = Counter({r.shipment_id: r.accepted for r in expected})
    assert Counter(r.shipment_id for r in stored["shipment_event"].collect()) == accepted
    assert Counter(r.entity_ids[0] for r in stored["audit"].collect()) == accepted
    assert stored["rejected_commands"].filter("reject_reason is null").count() == 0 < stored["rejected_commands"].count()


def test_published_stock_changes_and_order_moves_decode(spark, sf001):
    out = tempfile.mkdtemp(prefix="published-")
    for writer in ("publish_stock_changes", "audit_bulk_updates"):
        WRITERS[writer](spark, sf001, os.path.join(out, writer))
        decoded = events.decode_events(spark.read.parquet(os.path.join(out, writer, "bus_event")))
        assert decoded.filter("not valid").count() == 0 < decoded.count()
