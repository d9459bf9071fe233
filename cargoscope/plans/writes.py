"""Standard write pipelines: each runs its job and stores the results under ``out_dir``.

Writes never replace files: rollups are upserted as appended versions
(``sources.sinks.upsert_by_date``), everything else goes to folders that must
not exist yet, so rerunning a pipeline needs a new ``out_dir`` (or, for
rollups, simply appends another version with the same values).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cargoscope.operators import changes, dimensions, events, inventory, ledger, logistics, notifications, quality, shipment_commands
from cargoscope.operators import sales as sl
from cargoscope.plans import changes as change_jobs
from cargoscope.plans import inventory as inventory_jobs
from cargoscope.plans import ledger as ledger_jobs
from cargoscope.plans import notifications as notification_jobs
from cargoscope.plans.common import AS_OF, tables
from cargoscope.sources.sinks import append, export_report, upsert_by_date, write_snapshot


def _path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def refresh_rollups(spark: SparkSession, tables_dir: str, out_dir: str, version: int | None = None) -> None:
    """Rebuild the daily sales and logistics rollups and upsert them by date."""
    t = tables(spark, tables_dir)
    roll = sl.daily_rollup(t.customer_order(), t.shipment())
    upsert_by_date(sl.sales_part(roll), _path(out_dir, "sales_daily"), version)
    upsert_by_date(sl.logistics_part(roll), _path(out_dir, "logistics_daily"), version)


def snapshot_inventory(spark: SparkSession, tables_dir: str, out_dir: str, version: int | None = None) -> None:
    """Upsert the 91-day inventory snapshot rollup by date."""
    snaps = inventory.inventory_snapshot(tables(spark, tables_dir).stock(), AS_OF, 91)
    upsert_by_date(snaps, _path(out_dir, "inventory_snapshot"), version)


def export_reports(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "csv") -> None:
    """Write the full 2026 rollup report (sales, inventory, logistics) as CSV or JSON datasets."""
    t = tables(spark, tables_dir)
    roll = sl.daily_rollup(t.customer_order(), t.shipment())
    rollups = {"sales": sl.sales_part(roll), "logistics": sl.logistics_part(roll),
               "inventory": inventory.inventory_snapshot(t.stock(), AS_OF, 91)}
    export_report(rollups, "full", _path(out_dir, "report"), fmt, "2026-01-01", "2026-12-31")


def quarantine_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write clean rows and quarantined rows (with their rule names) per checked table."""
    t = tables(spark, tables_dir)
    for name, df in quality.clean(t).items():
        write_snapshot(df, _path(out_dir, f"clean/{name}"))
    for name, df in quality.quarantine(t).items():
        write_snapshot(df, _path(out_dir, f"quarantine/{name}"))


def intake_orders(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Validate submitted orders; write accepted orders and items, rejects, events and one audit row."""
    t = tables(spark, tables_dir)
    orders, lines = t.customer_order(), t.order_line()
    outcomes = changes.order_intake(orders, lines, t.product())
    accepted = changes.accepted_orders(orders, outcomes)
    write_snapshot(accepted, _path(out_dir, "orders"))
    write_snapshot(changes.accepted_items(lines, outcomes), _path(out_dir, "order_items"))
    write_snapshot(changes.rejected_orders(orders, outcomes), _path(out_dir, "rejected_orders"))
    counted = accepted.join(outcomes.select(F.col("order_id").alias("id"), "item_count"), "id")
    write_snapshot(events.order_created_events(counted), _path(out_dir, "events"))
    write_snapshot(changes.audit_record(outcomes.withColumn("outcome", F.when(F.col("accepted"), "success")
                                                                 .otherwise("failed")),
                                        "orders.create", "order"), _path(out_dir, "audit"))


def reconcile_totals(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Rewrite line subtotals and order totals from quantities and unit prices."""
    t = tables(spark, tables_dir)
    write_snapshot(changes.reconciled_lines(t.order_line()), _path(out_dir, "order_line"))
    write_snapshot(changes.reconciled_orders(t.customer_order(), t.order_line()), _path(out_dir, "customer_order"))


def replay_stock(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Replay the stock ledger: the new stock snapshot, outcomes, ledger entries and low-stock events.

    The replay runs once: its outcomes are written first and the other
    outputs are derived from that written table, which also cuts the lineage.
    """
    t = tables(spark, tables_dir)
    stock, moves = t.stock(), t.stock_movement()
    write_snapshot(ledger.replay_stock(stock, moves), _path(out_dir, "outcomes"))
    replayed = spark.read.parquet(_path(out_dir, "outcomes"))
    write_snapshot(ledger.stock_after_replay(stock, replayed, moves), _path(out_dir, "stock"))
    write_snapshot(moves.join(replayed.filter("accepted").select(F.col("movement_id").alias("id")), "id",
                              "left_semi"), _path(out_dir, "stock_movement"))
    alerts = ledger.low_stock_alerts(replayed).join(
        moves.select(F.col("id").alias("movement_id"), F.col("created_at").alias("at")), "movement_id")
    write_snapshot(events.low_stock_events(alerts), _path(out_dir, "events"))


def replay_thresholds(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Replay the stock ledger together with threshold changes: time spent low, the new stock snapshot, rejected changes."""
    t = tables(spark, tables_dir)
    keys, levels = ["product_id", "warehouse_id"], ["quantity", "reserved", "min_threshold"]
    write_snapshot(ledger_jobs.low_stock_time(spark, tables_dir), _path(out_dir, "low_stock_time"))
    after = spark.read.parquet(_path(out_dir, "low_stock_time")).select(*keys, *levels)
    stock = t.stock()
    write_snapshot(stock.drop(*levels).join(after, keys).select(*stock.columns), _path(out_dir, "stock"))
    write_snapshot(ledger.threshold_changes(stock, t.dimension_change()).filter("reject_reason is not null"), _path(out_dir, "rejected_thresholds"))


def bulk_dispatch(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Move the audited bulk-update ids to shipped: new order snapshot, outcomes, one audit row."""
    t = tables(spark, tables_dir)
    write_snapshot(change_jobs.bulk_order_status(spark, tables_dir), _path(out_dir, "outcomes"))
    outcomes = spark.read.parquet(_path(out_dir, "outcomes"))
    write_snapshot(changes.apply_order_outcomes(t.customer_order(), outcomes), _path(out_dir, "customer_order"))
    write_snapshot(changes.audit_record(outcomes, "orders.bulk_update_status", "order"), _path(out_dir, "audit"))


def record_attempts(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Number delivery attempts and write the shipments' resulting status and attempt counts."""
    t = tables(spark, tables_dir)
    write_snapshot(changes.apply_delivery_attempts(t.delivery_attempt(), t.shipment()), _path(out_dir, "outcomes"))
    outcomes = spark.read.parquet(_path(out_dir, "outcomes"))
    write_snapshot(changes.shipments_after_attempts(t.shipment(), outcomes), _path(out_dir, "shipment"))


def reassign_busiest_carrier(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Move open shipments off the busiest carrier: moves, new shipment snapshot, one audit row."""
    t = tables(spark, tables_dir)
    moved = changes.reassign_carrier(t.shipment(), changes.busiest_carrier_move(t.shipment(), t.carrier()))
    write_snapshot(moved, _path(out_dir, "moved"))
    moved = spark.read.parquet(_path(out_dir, "moved"))
    write_snapshot(changes.apply_reassignment(t.shipment(), moved), _path(out_dir, "shipment"))
    write_snapshot(changes.audit_record(moved.withColumn("outcome", F.lit("success")), "shipments.reassign_carrier",
                                        "shipment"), _path(out_dir, "audit"))


def repair_shipments(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the shipment snapshot with current locations from tracking and backfilled contacts."""
    t = tables(spark, tables_dir)
    ships = t.shipment()
    located = changes.apply_shipment_columns(
        ships, logistics.current_locations(ships, t.shipment_event()),
        ["current_location_city", "current_location_hub"])
    filled = changes.backfill_shipments(ships, t.customer_order(), t.warehouse())
    write_snapshot(changes.apply_shipment_columns(located, filled, ["recipient", "sender"]),
                   _path(out_dir, "shipment"))


def complete_stock(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Append zero rows for the missing live product and warehouse pairs to a new stock snapshot."""
    t = tables(spark, tables_dir)
    stock = t.stock()
    missing = inventory.complete_stock_grid(stock, t.product(), t.warehouse())
    new_rows = missing.select(
        F.md5(F.concat_ws("|", F.lit("stock"), "product_id", "warehouse_id")).alias("id"), "product_id",
        "warehouse_id", "quantity", "reserved", "min_threshold", F.lit(None).cast("timestamp").alias("updated_at"))
    write_snapshot(stock.unionByName(new_rows), _path(out_dir, "stock"))


def replay_orders(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Replay order commands from the bus: their outcomes and every order's rebuilt status."""
    decoded = events.decode_events(tables(spark, tables_dir).bus_event(), with_body=True)
    write_snapshot(ledger.replay_orders(decoded), _path(out_dir, "outcomes"))
    replayed = spark.read.parquet(_path(out_dir, "outcomes"))
    write_snapshot(ledger.orders_after_replay(replayed), _path(out_dir, "order_status"))


def quarantine_events(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Set aside bus messages that don't decode, with the reason and their raw text."""
    write_snapshot(events.rejected_events(tables(spark, tables_dir).bus_event()), _path(out_dir, "rejected_events"))


def fill_inbox(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the messages that bus events call for as inbox rows with status ``pending``."""
    decoded = events.decode_events(tables(spark, tables_dir).bus_event(), with_body=True)
    write_snapshot(events.inbox_rows(events.event_notifications(decoded)), _path(out_dir, "inbox"))


def deliver_notifications(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the inbox with read statuses, an outbox row per message and channel, and rejected receipts."""
    t = tables(spark, tables_dir)
    write_snapshot(notification_jobs.receipt_outcomes(t), _path(out_dir, "receipts"))
    receipts = spark.read.parquet(_path(out_dir, "receipts"))
    inbox = events.inbox_rows(events.event_notifications(events.decode_events(t.bus_event(), with_body=True)))
    write_snapshot(notifications.delivered_messages(inbox, t.service_command(), receipts), _path(out_dir, "inbox"))
    messages = spark.read.parquet(_path(out_dir, "inbox"))
    channels = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in notifications.CHANNELS]))
    write_snapshot(messages.select("id", "user_id", "type", "title", "message", F.explode(channels).alias("channel"), "created_at"), _path(out_dir, "outbox"))
    write_snapshot(receipts.filter("not accepted"), _path(out_dir, "rejected_receipts"))


def work_off_shipments(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Apply shipment commands: snapshot, timeline, bus events, audit records and rejected commands."""
    t = tables(spark, tables_dir)
    ships, commands = t.shipment(), t.service_command()
    write_snapshot(shipment_commands.command_outcomes(ships, commands, t.delivery_attempt()), _path(out_dir, "outcomes"))
    outcomes = spark.read.parquet(_path(out_dir, "outcomes"))
    done = shipment_commands.applied(commands, outcomes)
    write_snapshot(shipment_commands.shipments_after(ships, commands, outcomes), _path(out_dir, "shipment"))
    write_snapshot(shipment_commands.timeline_events(done), _path(out_dir, "shipment_event"))
    write_snapshot(shipment_commands.status_events(done, ships), _path(out_dir, "events"))
    write_snapshot(shipment_commands.audit_records(done), _path(out_dir, "audit"))
    write_snapshot(outcomes.filter("not accepted"), _path(out_dir, "rejected_commands"))


def publish_missing_events(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write bus messages for the events that the tables imply but the bus lacks."""
    t = tables(spark, tables_dir)
    missing = events.missing_events(events.decode_events(t.bus_event()), t.customer_order(), t.shipment())
    write_snapshot(events.republished(missing, t.customer_order(), t.shipment()), _path(out_dir, "bus_event"))


def correct_contacts(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Apply contact corrections: shipment snapshot, timeline, audit records and rejected commands with their reason."""
    t = tables(spark, tables_dir)
    commands = t.service_command()
    outcomes, after = changes.patched_contacts(t.shipment(), commands)
    write_snapshot(outcomes, _path(out_dir, "outcomes"))
    outcomes = spark.read.parquet(_path(out_dir, "outcomes"))
    changed = changes.contact_changes(commands, outcomes)
    write_snapshot(after, _path(out_dir, "shipment"))
    write_snapshot(changes.contact_timeline(changed), _path(out_dir, "shipment_event"))
    write_snapshot(changes.contact_audit(changed), _path(out_dir, "audit"))
    write_snapshot(outcomes.filter("not accepted"), _path(out_dir, "rejected_commands"))


def store_preferences(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Append the latest channel choices to the preference table; read it with ``newest_rows`` by PREFERENCE_KEY and PREFERENCE_ORDER."""
    append(notifications.preference_requests(tables(spark, tables_dir).service_command()), _path(out_dir, "preferences"))


def publish_stock_changes(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write a bus message for every accepted stock movement."""
    write_snapshot(events.stock_changed_events(ledger_jobs.stock_changed_events(spark, tables_dir)), _path(out_dir, "bus_event"))


def audit_bulk_updates(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Work off the logged bulk updates: audit records, the new order snapshot and a status event per updated order."""
    t = tables(spark, tables_dir)
    write_snapshot(change_jobs.bulk_update_audit(spark, tables_dir), _path(out_dir, "audit"))
    audit = spark.read.parquet(_path(out_dir, "audit"))
    at = t.action_log().select(F.col("id").alias("batch_id"), F.col("created_at").alias("at")).dropDuplicates(["batch_id"])
    moved = audit.join(at, "batch_id").select(F.explode("entity_ids").alias("order_id"), "at").select(
        "order_id", "at", F.lit("success").alias("outcome"), F.lit("processing").alias("previous_status"), F.lit("shipped").alias("new_status"),
        F.lit("Bulk dispatch").alias("cancel_reason"))
    write_snapshot(changes.apply_order_outcomes(t.customer_order(), moved), _path(out_dir, "customer_order"))
    write_snapshot(events.order_status_events(moved), _path(out_dir, "bus_event"))


def rebuild_inventory_history(spark: SparkSession, tables_dir: str, out_dir: str, version: int | None = None) -> None:
    """Upsert the inventory rollup by date with the levels that stock events report."""
    upsert_by_date(inventory_jobs.inventory_history(spark, tables_dir), _path(out_dir, "inventory_snapshot"), version)


def keep_product_history(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write every product version, and the rejected product changes with their reason."""
    write_snapshot(change_jobs.catalogue_changes(spark, tables_dir), _path(out_dir, "product_changes"))
    replayed = spark.read.parquet(_path(out_dir, "product_changes"))
    write_snapshot(dimensions.product_history(tables(spark, tables_dir).product(), replayed), _path(out_dir, "product_history"))
    write_snapshot(replayed.filter("reason is not null"), _path(out_dir, "rejected_changes"))


PREFERENCE_KEY, PREFERENCE_ORDER = ["user_id", "type"], ["updated_at", "request_id"]

WRITERS = {
    "rebuild_inventory_history": rebuild_inventory_history,
    "keep_product_history": keep_product_history,
    "correct_contacts": correct_contacts,
    "store_preferences": store_preferences,
    "publish_stock_changes": publish_stock_changes,
    "audit_bulk_updates": audit_bulk_updates,
    "refresh_rollups": refresh_rollups,
    "snapshot_inventory": snapshot_inventory,
    "export_reports": export_reports,
    "quarantine_tables": quarantine_tables,
    "intake_orders": intake_orders,
    "reconcile_totals": reconcile_totals,
    "replay_stock": replay_stock,
    "replay_thresholds": replay_thresholds,
    "bulk_dispatch": bulk_dispatch,
    "record_attempts": record_attempts,
    "reassign_busiest_carrier": reassign_busiest_carrier,
    "repair_shipments": repair_shipments,
    "complete_stock": complete_stock,
    "replay_orders": replay_orders,
    "quarantine_events": quarantine_events,
    "fill_inbox": fill_inbox,
    "deliver_notifications": deliver_notifications,
    "work_off_shipments": work_off_shipments,
    "publish_missing_events": publish_missing_events,
}
