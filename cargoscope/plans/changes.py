"""Standard change jobs: validated intake, bulk moves, reconciliation, shipment repairs, quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.operators import changes as ch
from cargoscope.operators import dimensions
from cargoscope.operators import quality as qa
from cargoscope.operators import shipment_commands as sc
from cargoscope.plans.common import tables
from cargoscope.sources.tables import ADDRESS_FIELDS

BULK_ACTION = "orders.bulk_update_status"


def reconcile_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's stored total against the total recomputed from its lines."""
    t = tables(spark, tables_dir)
    return ch.reconcile_order_totals(t.customer_order(), t.order_line())


def bulk_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch (move to shipped) every order named by the audited bulk status updates."""
    t = tables(spark, tables_dir)
    ids = (t.action_log().filter(F.col("action") == BULK_ACTION)
           .select(F.explode("entity_ids").alias("order_id")).filter(F.col("order_id").isNotNull()))
    return ch.bulk_order_status(t.customer_order(), ids, "shipped", "Bulk dispatch")


def order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submitted order with its lines, validated and accepted or rejected whole."""
    t = tables(spark, tables_dir)
    return ch.order_intake(t.customer_order(), t.order_line(), t.product())


def reassign_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open shipments of the busiest carrier moved to the first other active carrier."""
    t = tables(spark, tables_dir)
    return ch.reassign_carrier(t.shipment(), ch.busiest_carrier_move(t.shipment(), t.carrier()))


def backfill_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing recipients and senders filled from addresses, customers and warehouses."""
    t = tables(spark, tables_dir)
    return ch.backfill_shipments(t.shipment(), t.customer_order(), t.warehouse())


def apply_delivery_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery attempts numbered per shipment with the status each leaves."""
    t = tables(spark, tables_dir)
    return ch.apply_delivery_attempts(t.delivery_attempt(), t.shipment())


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per key and constraint rule over the raw tables."""
    return qa.data_quality_report(tables(spark, tables_dir))


def apply_dimension_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded changes to products, warehouses, carriers and users: accepted, or rejected with a reason."""
    t = tables(spark, tables_dir)
    people = t.action_log().filter("actor_user_id is not null").groupBy(F.col("actor_user_id").alias("id")).agg(F.min("actor_email").alias("email"))
    parts = []
    for name, table, current, fields in (
            ("product", "product", t.product(), ("sku", "name", "category", "unit_price")),
            ("warehouse", "warehouse", t.warehouse(), ("name", "address", "is_active")),
            ("carrier", "carrier", t.carrier(), ("name", "type", "cost_per_km", "is_active")),
            ("app_user", "users", people, ("email", "role"))):
        wanted = t.dimension_change().filter(F.col("table_name") == name).select(
            F.col("id").alias("change_id"), "at", "op", F.col("key").alias("id"), *[F.col(f"values.{f}").alias(f) for f in fields])
        parts.append(dimensions.apply_dimension_changes(table, current, wanted).select(F.lit(name).alias("table"), "*"))
    return reduce(DataFrame.unionByName, parts)


def shipments_after_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each live shipment stands after its commands."""
    t = tables(spark, tables_dir)
    outcomes = sc.command_outcomes(t.shipment(), t.service_command(), t.delivery_attempt())
    after = sc.shipments_after(t.shipment(), t.service_command(), outcomes)
    return after.filter("deleted_at is null").select(F.col("id").alias("shipment_id"), "status", "address", "estimated_delivery_at", "delivered_at")


def patched_shipment_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipient and sender of every shipment that a correction changed."""
    t = tables(spark, tables_dir)
    outcomes, after = ch.patched_contacts(t.shipment().filter("deleted_at is null"), t.service_command())
    counts = outcomes.groupBy("shipment_id").agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))

    def known(party: str) -> Column:
        fields = [F.col(f"{party}.{f}") for f in ADDRESS_FIELDS]
        return F.when(F.coalesce(*fields).isNotNull(), F.col(party)).alias(party)

    return after.withColumnRenamed("id", "shipment_id").join(counts.filter("accepted > 0"), "shipment_id").select(
        "shipment_id", known("recipient"), known("sender"), "accepted", "rejected")


def bulk_update_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit record of every logged bulk order update, with the orders it changed."""
    t = tables(spark, tables_dir)
    return ch.bulk_update_audit(t.action_log(), t.customer_order())


def catalogue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded product changes replayed onto the catalogue, each with the reason if it was rejected."""
    t = tables(spark, tables_dir)
    wanted = t.dimension_change().filter("table_name = 'product'").select(
        F.col("id").alias("change_id"), "at", "op", F.col("key").alias("id"), *[F.col(f"values.{f}").alias(f) for f in ("sku", "name", "category", "unit_price")])
    return dimensions.replay_catalogue(t.product(), wanted)


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each product with the time it was valid."""
    return dimensions.product_history(tables(spark, tables_dir).product(), catalogue_changes(spark, tables_dir))
