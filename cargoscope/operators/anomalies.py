"""Anomaly rules over daily rollups, one shared output schema.

Rows are ``(category, type, metric, value, threshold, date, severity,
message)``. Statistics use the population standard deviation. Every rule
takes optional series keys ``by`` so one job can scan every product or
carrier at once; per-series statistics are a grouped aggregate joined back
to the series rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.functions.columns import is_net_order
from cargoscope.functions.frames import attach_totals
from cargoscope.operators.sales import date_filter

OUTPUT = ("category", "type", "metric", "value", "threshold", "date", "severity", "message")


def _with_stats(df: DataFrame, value: str, by=()) -> DataFrame:
    """Attach per-series row count, mean and population sigma of ``value``."""
    stats = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.avg(value).alias("_mean"),
                                F.stddev_pop(value).alias("_sigma"))
    return df.join(stats, list(by), "inner") if by else attach_totals(df, stats)


def sigma_outliers(df: DataFrame, value: str, by=(), min_rows: int = 2) -> DataFrame:
    """Rows more than 2 sigma from their series mean (3 sigma: critical).

    Needs ``min_rows`` rows and sigma > 0 per series; the threshold reported
    is ``mean + 2 sigma`` also for drops.
    """
    s = _with_stats(df.withColumn("_v", F.col(value).cast("double")), "_v", by)
    dev = F.abs(F.col("_v") - F.col("_mean"))
    s = s.filter((F.col("_n") >= min_rows) & (F.col("_sigma") > 0)
                 & (dev > F.lit(2.0) * F.col("_sigma")))
    return s.select(*by, "date", F.col("_v").alias("value"),
                    (F.col("_mean") + F.lit(2.0) * F.col("_sigma")).alias("threshold"),
                    F.when(dev > F.lit(3.0) * F.col("_sigma"), "critical").otherwise("warning")
                    .alias("severity"), "_mean", "_sigma")


def revenue_outliers(sales_daily: DataFrame) -> DataFrame:
    """Days whose total revenue lies more than 2 sigma from the mean day."""
    o = sigma_outliers(sales_daily, "total_revenue")
    return o.select(F.lit("sales").alias("category"), F.lit("sales").alias("type"),
                    F.lit("total_revenue").alias("metric"), "value", "threshold", "date",
                    "severity",
                    F.format_string("Revenue %.2f is %.1f standard deviations from the mean %.2f",
                                    F.col("value"), F.abs(F.col("value") - F.col("_mean")) / F.col("_sigma"),
                                    F.col("_mean")).alias("message"))


def product_revenue_outliers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product, days whose revenue lies more than 2 sigma from that product's mean day."""
    o = orders.filter(is_net_order()).select(F.col("id").alias("order_id"),
                                             F.to_date("created_at").alias("date"))
    daily = (lines.select("order_id", "product_id", "subtotal").join(o, "order_id", "inner")
             .groupBy("product_id", "date").agg(F.sum("subtotal").cast("double").alias("revenue")))
    out = sigma_outliers(daily, "revenue", by=("product_id",))
    return out.select("product_id", "date", "value", "threshold", "severity")


def zero_order_days(sales_daily: DataFrame, min_rows: int = 2) -> DataFrame:
    """Calendar days without a net order between the first and last rollup date.

    Dates absent from the rollup count as zero-order days.
    """
    span = sales_daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"),
                           F.count(F.lit(1)).alias("n"))
    cal = span.filter(F.col("n") >= min_rows).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))
    j = cal.join(sales_daily.select("date", "total_orders"), "date", "left")
    z = j.filter(F.coalesce("total_orders", F.lit(0)) == 0)
    return z.select(F.lit("sales").alias("category"), F.lit("sales").alias("type"),
                    F.lit("total_orders").alias("metric"), F.lit(0.0).alias("value"),
                    F.lit(1.0).alias("threshold"), "date", F.lit("warning").alias("severity"),
                    F.lit("No net orders on this day").alias("message"))


def aov_drops(sales_daily: DataFrame, min_rows: int = 7, min_order_days: int = 5) -> DataFrame:
    """Days whose average order value is more than 2 sigma below the mean (3 sigma: critical)."""
    counts = sales_daily.agg(F.count(F.lit(1)).alias("_rows"),
                             F.count_if(F.col("total_orders") > 0).alias("_with"))
    d = (sales_daily.filter(F.col("total_orders") > 0)
         .withColumn("aov", F.col("total_revenue").cast("double") / F.col("total_orders")))
    s = attach_totals(_with_stats(d, "aov"), counts)
    s = s.filter((F.col("_rows") >= min_rows) & (F.col("_with") >= min_order_days)
                 & (F.col("_sigma") > 0)
                 & (F.col("aov") < F.col("_mean") - F.lit(2.0) * F.col("_sigma")))
    return s.select(F.lit("business").alias("category"), F.lit("aov_drop").alias("type"),
                    F.lit("avg_order_value").alias("metric"), F.col("aov").alias("value"),
                    (F.col("_mean") - F.lit(2.0) * F.col("_sigma")).alias("threshold"), "date",
                    F.when(F.col("aov") < F.col("_mean") - F.lit(3.0) * F.col("_sigma"), "critical")
                    .otherwise("warning").alias("severity"),
                    F.format_string("Average order value %.2f against a mean of %.2f",
                                    F.col("aov"), F.col("_mean")).alias("message"))


def logistics_breaches(logistics_daily: DataFrame, max_failure_pct: float = 20.0,
                       min_on_time_pct: float = 80.0) -> DataFrame:
    """Days with a failure rate above 20% (critical) or an on-time rate in (0, 80) (warning)."""
    d = logistics_daily.filter(F.col("total_shipments") > 0).withColumn(
        "failure_rate", F.lit(100.0) * F.col("failed_count") / F.col("total_shipments"))
    fail = d.filter(F.col("failure_rate") > max_failure_pct).select(
        F.lit("failure_rate").alias("metric"), F.col("failure_rate").alias("value"),
        F.lit(max_failure_pct).alias("threshold"), "date", F.lit("critical").alias("severity"))
    late = d.filter((F.col("on_time_rate") > 0) & (F.col("on_time_rate") < min_on_time_pct)).select(
        F.lit("on_time_rate").alias("metric"), F.col("on_time_rate").cast("double").alias("value"),
        F.lit(min_on_time_pct).alias("threshold"), "date", F.lit("warning").alias("severity"))
    u = fail.unionByName(late)
    return u.select(F.lit("logistics").alias("category"), F.lit("logistics").alias("type"),
                    "metric", "value", "threshold", "date", "severity",
                    F.format_string("%s at %.2f against a limit of %.0f", F.col("metric"),
                                    F.col("value"), F.col("threshold")).alias("message"))


def low_stock_breaches(snapshots: DataFrame, max_pct: float = 10.0) -> DataFrame:
    """Snapshot days where low-stock positions exceed ``max_pct`` percent of products."""
    d = snapshots.filter(F.col("total_products") > 0).withColumn(
        "pct", F.lit(100.0) * F.col("low_stock_count") / F.col("total_products"))
    d = d.filter(F.col("pct") > max_pct)
    return d.select(F.lit("inventory").alias("category"), F.lit("inventory").alias("type"),
                    F.lit("low_stock_percentage").alias("metric"), F.col("pct").alias("value"),
                    F.lit(max_pct).alias("threshold"), "date", F.lit("warning").alias("severity"),
                    F.format_string("%.1f%% of products are low on stock", F.col("pct"))
                    .alias("message"))


CATEGORIES = ("sales", "business", "logistics", "inventory")


def detect_anomalies(sales_daily: DataFrame, logistics_daily: DataFrame, snapshots: DataFrame,
                     start=None, end=None, category: str = "all") -> DataFrame:
    """All five rules over one date range, in one schema; ``category`` keeps one kind."""
    if category != "all" and category not in CATEGORIES:
        raise ValueError(f"unknown anomaly category {category!r}")
    s = date_filter(sales_daily, start, end)
    lg = date_filter(logistics_daily, start, end)
    sn = date_filter(snapshots, start, end)
    parts = [revenue_outliers(s), zero_order_days(s), aov_drops(s), logistics_breaches(lg),
             low_stock_breaches(sn)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if category != "all":
        out = out.filter(F.col("category") == category)
    return out.select(*OUTPUT)
