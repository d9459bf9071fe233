"""Standard anomaly jobs over the rebuilt daily rollups and inventory snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoscope.operators import anomalies as an
from cargoscope.operators import inventory as inv
from cargoscope.operators import sales as sl
from cargoscope.plans.common import AS_OF, tables


def _rollup(spark, tables_dir):
    t = tables(spark, tables_dir)
    return sl.daily_rollup(t.customer_order(), t.shipment())


def revenue_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose revenue lies more than two standard deviations from the mean."""
    return an.revenue_outliers(sl.sales_part(_rollup(spark, tables_dir)))


def zero_order_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days without a net order inside the rollup's span."""
    return an.zero_order_days(sl.sales_part(_rollup(spark, tables_dir)))


def aov_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose average order value drops more than two deviations below the mean."""
    return an.aov_drops(sl.sales_part(_rollup(spark, tables_dir)))


def logistics_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with too many failed shipments or too few on-time deliveries."""
    return an.logistics_breaches(sl.logistics_part(_rollup(spark, tables_dir)))


def low_stock_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot days where low-stock positions exceed ten percent of products."""
    snaps = inv.inventory_snapshot(tables(spark, tables_dir).stock(), AS_OF, 91)
    return an.low_stock_breaches(snaps)


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five anomaly rules over the whole range, in one schema."""
    t = tables(spark, tables_dir)
    roll = sl.daily_rollup(t.customer_order(), t.shipment())
    snaps = inv.inventory_snapshot(t.stock(), AS_OF, 91)
    return an.detect_anomalies(sl.sales_part(roll), sl.logistics_part(roll), snaps)


def product_revenue_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, days whose revenue lies more than two deviations from its mean day."""
    t = tables(spark, tables_dir)
    return an.product_revenue_outliers(t.customer_order(), t.order_line())
