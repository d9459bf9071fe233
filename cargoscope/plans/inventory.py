"""Standard inventory jobs over stock, products, warehouses and the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoscope.operators import events as ev
from cargoscope.operators import inventory as inv
from cargoscope.plans.common import AS_OF, tables


def inventory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock totals stamped on the 91 days ending at the reporting date."""
    return inv.inventory_snapshot(tables(spark, tables_dir).stock(), AS_OF, 91)


def inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest snapshot totals and the turnover rate over all snapshot dates."""
    snaps = inv.inventory_snapshot(tables(spark, tables_dir).stock(), AS_OF, 91)
    return inv.inventory_summary(snaps)


def low_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock position below its threshold, lowest available first."""
    t = tables(spark, tables_dir)
    return inv.low_stock(t.stock(), t.product(), t.warehouse())


def inventory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock totals overall, per warehouse and per category."""
    t = tables(spark, tables_dir)
    return inv.inventory_report(t.stock(), t.product(), t.warehouse())


def reorder_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low positions ranked by urgency with 30-day outbound demand."""
    t = tables(spark, tables_dir)
    return inv.reorder_candidates(t.stock(), t.stock_movement(), t.product(), t.warehouse(), AS_OF)


def reorder_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder point, quantity, days to stock-out and urgency per reorder candidate."""
    t = tables(spark, tables_dir)
    cands = inv.reorder_candidates(t.stock(), t.stock_movement(), t.product(), t.warehouse(), AS_OF)
    return inv.reorder_plan(cands)


def rebalance_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profitable stock transfers from overstocked to understocked warehouses."""
    t = tables(spark, tables_dir)
    return inv.rebalance(t.stock(), t.product())


def stockout_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions that run out within 30 days at the product's recent pace."""
    t = tables(spark, tables_dir)
    return inv.stockout_risk(t.stock(), t.customer_order(), t.order_line(), AS_OF)


def complete_stock_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero rows for live product and warehouse pairs without a stock position."""
    t = tables(spark, tables_dir)
    return inv.complete_stock_grid(t.stock(), t.product(), t.warehouse())


def inventory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily inventory rollup of 2025 and 2026 with the levels each day really ended on."""
    t = tables(spark, tables_dir)
    reports = ev.unique_events(ev.decode_events(t.bus_event(), with_body=True), ["inventory.stock_changed"])
    return inv.inventory_history(ev.reported_stock_levels(reports), t.stock(), "2025-01-01", "2026-12-31")
