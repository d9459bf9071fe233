"""Standard sales jobs: daily rollups, summaries, product and category sales, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from cargoscope.operators import inventory as inv
from cargoscope.operators import sales as sl
from cargoscope.plans.common import AS_OF, YEAR, tables
from cargoscope.sources.sinks import REPORT_COLUMNS, report_rows


def rollup_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales and logistics rollup rebuilt from the order and shipment snapshots."""
    t = tables(spark, tables_dir)
    return sl.daily_rollup(t.customer_order(), t.shipment())


def logistics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment counts, delivery-weighted mean hours and on-time rate over the whole rollup."""
    return sl.logistics_summary(sl.logistics_daily(tables(spark, tables_dir).shipment()))


def sales_rollup_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily net sales for 2026-04-01 .. 2026-06-30 in date order."""
    daily = sl.sales_daily(tables(spark, tables_dir).customer_order())
    return sl.rollup_range(daily, "2026-04-01", "2026-06-30")


def sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, order count and average order value for 2025-01-01 .. 2026-12-31."""
    daily = sl.sales_daily(tables(spark, tables_dir).customer_order())
    return sl.sales_summary(daily, "2025-01-01", "2026-12-31")


def sales_trends_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sales rollup summed by ISO week."""
    daily = sl.sales_daily(tables(spark, tables_dir).customer_order())
    return sl.sales_trends(daily, "week")


def order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and revenue per status plus the grand total."""
    return sl.order_stats(tables(spark, tables_dir).customer_order())


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue, orders and daily demand per product over 2026."""
    t = tables(spark, tables_dir)
    return sl.sales_by_product(t.customer_order(), t.order_line(),
                               f"{YEAR}-01-01", f"{YEAR}-12-31")


def sales_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and distinct net orders by product category and month."""
    t = tables(spark, tables_dir)
    return sl.sales_breakdown(t.customer_order(), t.order_line(), t.product(),
                              by=("category", "month"))


def metric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven business metrics for each month of 2026."""
    t = tables(spark, tables_dir)
    return sl.metric_values(t.customer_order(), t.shipment(), t.stock(), sl.month_periods(YEAR))


def compare_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven metrics in Q4 2026 against Q3 2026."""
    t = tables(spark, tables_dir)
    return sl.compare_periods(t.customer_order(), t.shipment(), t.stock(),
                              ("2026-10-01", "2026-12-31"), ("2026-07-01", "2026-09-30"))


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full rollup report for 2026 as export lines: one CSV line per section row."""
    t = tables(spark, tables_dir)
    roll = sl.daily_rollup(t.customer_order(), t.shipment())
    rollups = {"sales": sl.sales_part(roll), "logistics": sl.logistics_part(roll),
               "inventory": inv.inventory_snapshot(t.stock(), AS_OF, 91)}
    parts = [df.select(F.lit(section).alias("section"), F.col("date"),
                       F.concat_ws(",", *[F.col(c).cast("string") for c in REPORT_COLUMNS[section]])
                       .alias("line"))
             for section, df in report_rows(rollups, "full", f"{YEAR}-01-01", f"{YEAR}-12-31").items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def discount_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each product sold for against its catalogue price at the time."""
    t = tables(spark, tables_dir)
    return sl.discount_by_product(t.customer_order(), t.order_line(), t.product(), t.dimension_change())


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product the five others that most often share an order with it."""
    t = tables(spark, tables_dir)
    return sl.bought_together(t.customer_order(), t.order_line(), t.product())
