"""Daily rollups, sales summaries and business metrics.

Fact tables are aggregated with map-side partial aggregation before any
shuffle; date-range filters are plain comparisons on ``created_at`` so they
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.functions.frames import attach_totals, top_per_group
from cargoscope.functions.columns import (
    FAILED_SHIPMENT_STATES, as_date, hours_between, is_live, is_net_order, percent, ratio,
    transit_hours, utc_ts, within_days)

DEC = "decimal(22,2)"
NET_PRODUCT_STATUSES = ("confirmed", "processing", "shipped", "delivered", "completed")


def _avg_money(total, count):
    """``total / count`` rounded half-up to cents, 0 when ``count`` is 0."""
    return F.coalesce(F.round(F.try_divide(total, count), 2), F.lit(0)).cast(DEC)


def sales_daily(orders: DataFrame) -> DataFrame:
    """Per UTC day of net orders: count, revenue and average order size."""
    g = (orders.filter(is_net_order())
         .groupBy(F.to_date("created_at").alias("date"))
         .agg(F.count(F.lit(1)).alias("total_orders"),
              F.sum("total_amount").cast(DEC).alias("total_revenue")))
    return g.withColumn("avg_order_size", _avg_money(F.col("total_revenue"), F.col("total_orders")))


def logistics_daily(shipments: DataFrame) -> DataFrame:
    """Per UTC day of live shipments: totals, deliveries, failures, hours and on-time rate."""
    hours = hours_between("created_at", "delivered_at")
    g = (shipments.filter(is_live())
         .groupBy(F.to_date("created_at").alias("date"))
         .agg(F.count(F.lit(1)).alias("total_shipments"),
              F.count_if(F.col("status") == "delivered").alias("delivered_count"),
              F.count_if(F.col("status").isin(*FAILED_SHIPMENT_STATES)).alias("failed_count"),
              F.avg(F.when(F.col("delivered_at").isNotNull(), hours)).alias("_h")))
    return g.select(
        "date", "total_shipments", "delivered_count", "failed_count",
        F.round(F.coalesce("_h", F.lit(0.0)), 2).alias("avg_delivery_hours"),
        percent("delivered_count", "total_shipments").alias("on_time_rate"))


SALES_COLUMNS = ("total_orders", "total_revenue", "avg_order_size")
LOGISTICS_COLUMNS = ("total_shipments", "delivered_count", "failed_count",
                     "avg_delivery_hours", "on_time_rate")


def daily_rollup(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Sales and logistics per day that has a net order or a live shipment.

    A side without rows on a date shows zeros. Both sides are aggregated to
    one row per day before the full outer join, so the join is tiny.
    """
    s, lg = sales_daily(orders), logistics_daily(shipments)
    j = s.join(lg, "date", "full_outer")
    zeros = {"total_orders": F.lit(0).cast("long"), "total_revenue": F.lit(0).cast(DEC),
             "avg_order_size": F.lit(0).cast(DEC), "total_shipments": F.lit(0).cast("long"),
             "delivered_count": F.lit(0).cast("long"), "failed_count": F.lit(0).cast("long"),
             "avg_delivery_hours": F.lit(0.0), "on_time_rate": F.lit(0.0)}
    return j.select("date", *[F.coalesce(F.col(c), z).alias(c) for c, z in zeros.items()])


def sales_part(rollup: DataFrame) -> DataFrame:
    """The sales columns of the daily rollup."""
    return rollup.select("date", *SALES_COLUMNS)


def logistics_part(rollup: DataFrame) -> DataFrame:
    """The logistics columns of the daily rollup."""
    return rollup.select("date", *LOGISTICS_COLUMNS)


def date_filter(rollup: DataFrame, start=None, end=None) -> DataFrame:
    """Rows of a daily rollup with ``start <= date <= end``."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(as_date(end)))
    return rollup.filter(cond)


def rollup_range(rollup: DataFrame, start=None, end=None) -> DataFrame:
    """Rows of a daily rollup with ``start <= date <= end``, in date order."""
    return date_filter(rollup, start, end).orderBy("date")


def sales_summary(daily: DataFrame, start=None, end=None) -> DataFrame:
    """One row: revenue, order count and average order value over the rollup range."""
    r = date_filter(daily, start, end)
    agg = r.agg(F.sum("total_revenue").alias("rev"), F.sum("total_orders").alias("n"))
    return agg.select(F.coalesce("rev", F.lit(0)).cast(DEC).alias("total_revenue"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("order_count"),
                      ratio(F.col("rev"), F.col("n")).alias("avg_order_value"))


def sales_trends(daily: DataFrame, granularity: str = "day") -> DataFrame:
    """Rollup rows by day, or summed by ISO week (``YYYY-Www``) with a recomputed average."""
    if granularity == "day":
        return daily.select(F.date_format("date", "yyyy-MM-dd").alias("period"), *SALES_COLUMNS)
    if granularity != "week":
        raise ValueError("granularity must be 'day' or 'week'")
    period = F.format_string("%d-W%02d", F.expr("extract(YEAROFWEEK FROM date)"),
                             F.weekofyear("date"))
    g = daily.groupBy(period.alias("period")).agg(
        F.sum("total_orders").cast("long").alias("total_orders"),
        F.sum("total_revenue").cast(DEC).alias("total_revenue"))
    return g.withColumn("avg_order_size", _avg_money(F.col("total_revenue"), F.col("total_orders")))


def order_stats(orders: DataFrame) -> DataFrame:
    """Count and revenue per status plus a grand total (status NULL) over live orders.

    The grand total is summed from the per-status rows, so the fact table is
    scanned once, and it is present (as zeros) even for empty input.
    """
    per = (orders.filter(is_live()).groupBy("status")
           .agg(F.count(F.lit(1)).alias("order_count"),
                F.sum("total_amount").cast(DEC).alias("revenue")))
    total = per.agg(F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("order_count"),
                    F.coalesce(F.sum("revenue"), F.lit(0)).cast(DEC).alias("revenue"))
    return per.unionByName(total.select(F.lit(None).cast("string").alias("status"),
                                        "order_count", "revenue"))


def sales_by_product(orders: DataFrame, lines: DataFrame, start=None, end=None,
                     statuses=NET_PRODUCT_STATUSES) -> DataFrame:
    """Units, revenue, distinct orders and daily demand per product.

    ``daily_demand`` divides by the whole days in the range (at least 1).
    """
    o = orders.filter(is_live() & F.col("status").isin(*statuses)
                      & within_days("created_at", start, end)).select(F.col("id").alias("order_id"))
    days = 1
    if start is not None and end is not None:
        days = max((as_date(end) - as_date(start)).days + 1, 1)
    ln = lines.join(o, "order_id", "left_semi")
    g = ln.groupBy("product_id").agg(
        F.max("name").alias("name"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum("subtotal").cast(DEC).alias("revenue"),
        F.countDistinct("order_id").alias("order_count"))
    return g.withColumn("daily_demand", F.col("units_sold") / F.lit(float(days)))


def product_category(category: str = "category"):
    """Category of a line's product; a missing product or empty category is Uncategorized."""
    c = F.col(category)
    return F.when(c.isNull() | (c == ""), F.lit("Uncategorized")).otherwise(c)


def net_lines(orders: DataFrame, lines: DataFrame, products: DataFrame,
              order_cols=("customer_name", "created_at")) -> DataFrame:
    """Lines of net orders with their order's columns and the product category."""
    o = orders.filter(is_net_order()).select(F.col("id").alias("order_id"), *order_cols)
    p = products.select(F.col("id").alias("product_id"), F.col("category").alias("_cat"))
    return (lines.select("order_id", "product_id", "quantity", "subtotal")
            .join(o, "order_id", "inner")
            .join(p, "product_id", "left")
            .withColumn("category", product_category("_cat")).drop("_cat"))


def sales_breakdown(orders: DataFrame, lines: DataFrame, products: DataFrame,
                    by=("category", "month"), start=None, end=None) -> DataFrame:
    """Revenue, units and distinct orders of net orders by category, month, customer or product."""
    ln = net_lines(orders, lines, products).filter(within_days("created_at", start, end))
    keys = {"category": F.col("category"),
            "month": F.trunc(F.to_date("created_at"), "month"),
            "customer": F.col("customer_name"),
            "product": F.col("product_id")}
    g = ln.groupBy(*[keys[k].alias(k) for k in by]).agg(
        F.sum("subtotal").cast(DEC).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("order_id").alias("orders"))
    return g


METRICS = ("revenue", "order_count", "aov", "cancellation_rate", "shipment_count",
           "on_time_rate", "low_stock_count")


def month_periods(year: int) -> list[tuple[_dt.date, _dt.date]]:
    """The calendar months of ``year`` as inclusive (start, end) dates."""
    out = []
    for m in range(1, 13):
        start = _dt.date(year, m, 1)
        nxt = _dt.date(year + (m == 12), m % 12 + 1, 1)
        out.append((start, nxt - _dt.timedelta(days=1)))
    return out


def _tag_periods(df: DataFrame, periods) -> DataFrame:
    """Pair each row with every period (whole UTC days) containing its ``created_at``.

    Periods are a short literal list from the caller, so this is a range join
    evaluated row by row without a shuffle or a broadcast of data.
    """
    arr = F.array(*[F.struct(F.lit(as_date(s)).alias("ps"),
                             utc_ts(as_date(s)).alias("lo"),
                             utc_ts(as_date(e) + _dt.timedelta(days=1)).alias("hi"))
                    for s, e in periods])
    hits = F.filter(arr, lambda p: (F.col("created_at") >= p["lo"]) & (F.col("created_at") < p["hi"]))
    lo = min(as_date(s) for s, _ in periods)
    hi = max(as_date(e) for _, e in periods)
    return (df.filter(within_days("created_at", lo, hi))
            .select("*", F.explode(hits).alias("_p"))
            .withColumn("period_start", F.col("_p.ps")).drop("_p"))


def discount_by_product(orders: DataFrame, lines: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """Per product sold in net orders: units, their value at catalogue prices and as sold, and the discount.

    A line's catalogue price is the latest change to its product's price up to
    the order's time, or the stored price if there is none. A product's price
    changes are gathered into one short array, so a best-seller's lines are
    never sorted.
    """
    price = F.col("values.unit_price")
    moved = changes.filter((F.col("table_name") == "product") & (F.col("op") == "update") & (price > 0)).groupBy(
        F.col("key").alias("product_id")).agg(F.array_sort(F.collect_list(F.struct("at", "id", price.alias("price")))).alias("_moves"))
    p = products.select(F.col("id").alias("product_id"), F.col("unit_price").alias("_stored")).join(moved, "product_id", "left")
    o = orders.filter(is_net_order()).select(F.col("id").alias("order_id"), "created_at")
    sold = lines.select("order_id", "product_id", "quantity", "unit_price").join(o, "order_id").join(p, "product_id")
    latest = F.try_element_at(F.filter("_moves", lambda m: m["at"] <= F.col("created_at")), F.lit(-1))
    listed = F.coalesce(latest["price"], "_stored")
    g = sold.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"), F.sum(F.col("quantity") * listed).cast(DEC).alias("list_value"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast(DEC).alias("sold_value"))
    return g.withColumn("discount", (F.col("list_value") - F.col("sold_value")).cast(DEC))


def metric_values(orders: DataFrame, shipments: DataFrame, stock: DataFrame, periods,
                  sla_hours: float = 168.0) -> DataFrame:
    """Seven business metrics per period, one row per (period_start, metric).

    revenue, order_count and aov cover net orders; cancellation_rate is the
    percent of live orders cancelled; shipment_count and on_time_rate cover
    live shipments; low_stock_count ignores the period.
    """
    cal = orders.sparkSession.createDataFrame(
        [(as_date(s),) for s, _ in periods], "period_start date").distinct()
    o = _tag_periods(orders.filter(is_live()).select("status", "total_amount", "created_at",
                                                    "deleted_at"), periods)
    net = is_net_order()
    om = o.groupBy("period_start").agg(
        F.sum(F.when(net, F.col("total_amount"))).alias("rev"),
        F.count_if(net).alias("n"),
        F.count(F.lit(1)).alias("live"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"))
    s = _tag_periods(shipments.filter(is_live()).select("status", "created_at", "updated_at"),
                     periods)
    delivered = F.col("status") == "delivered"
    sm = s.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & (transit_hours() <= sla_hours)).alias("on_time"))
    low = stock.agg(F.count_if((F.col("min_threshold") > 0)
                               & (F.col("quantity") < F.col("min_threshold"))).alias("low"))
    wide = attach_totals(cal.join(om, "period_start", "left").join(sm, "period_start", "left"), low)
    vals = wide.select(
        "period_start",
        F.coalesce(F.col("rev").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("order_count"),
        ratio("rev", "n").alias("aov"),
        (F.lit(100.0) * ratio("cancelled", "live")).alias("cancellation_rate"),
        F.coalesce(F.col("shipments"), F.lit(0)).cast("double").alias("shipment_count"),
        (F.lit(100.0) * ratio("on_time", "delivered")).alias("on_time_rate"),
        F.col("low").cast("double").alias("low_stock_count"))
    return vals.unpivot("period_start", list(METRICS), "metric", "value")


def compare_periods(orders: DataFrame, shipments: DataFrame, stock: DataFrame,
                    period_a, period_b, major: float = 15.0, minor: float = 5.0) -> DataFrame:
    """Each metric in period A against baseline period B: change, direction, significance."""
    a_start, b_start = as_date(period_a[0]), as_date(period_b[0])
    mv = metric_values(orders, shipments, stock, [period_a, period_b])
    wide = mv.groupBy("metric").agg(
        F.max(F.when(F.col("period_start") == F.lit(a_start), F.col("value"))).alias("value_a"),
        F.max(F.when(F.col("period_start") == F.lit(b_start), F.col("value"))).alias("value_b"))
    delta = F.col("value_a") - F.col("value_b")
    pct = F.when(F.col("value_b") == 0, F.lit(0.0)).otherwise(delta / F.col("value_b") * 100)
    out = wide.select("metric", "value_a", "value_b", delta.alias("absolute_delta"),
                      pct.alias("percent_change"))
    return out.select(
        "*",
        F.when(F.col("absolute_delta") > 0, "up").when(F.col("absolute_delta") < 0, "down")
        .otherwise("flat").alias("direction"),
        F.when(F.abs("percent_change") >= major, "major")
        .when(F.abs("percent_change") >= minor, "minor").otherwise("noise").alias("significance"))


def logistics_summary(daily: DataFrame, start=None, end=None) -> DataFrame:
    """One row over the logistics rollup range: summed counts, delivery-weighted hours, on-time rate.

    Hours are weighted by each day's deliveries using the stored (rounded)
    daily means.
    """
    r = date_filter(daily, start, end)
    agg = r.agg(F.sum("total_shipments").alias("t"), F.sum("delivered_count").alias("d"),
                F.sum("failed_count").alias("f"),
                F.sum(F.col("avg_delivery_hours") * F.col("delivered_count")).alias("hd"))
    return agg.select(F.coalesce("t", F.lit(0)).cast("long").alias("total_shipments"),
                      F.coalesce("d", F.lit(0)).cast("long").alias("delivered_count"),
                      F.coalesce("f", F.lit(0)).cast("long").alias("failed_count"),
                      ratio("hd", "d").alias("avg_delivery_hours"),
                      (ratio("d", "t") * F.lit(100.0)).alias("on_time_rate"))


def bought_together(orders: DataFrame, lines: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """For every live product the ``n`` others most like it by the net orders that hold both.

    ``similarity`` is the share of orders with both among those with either. Orders
    are joined with themselves product by product, so work grows with the square of an order's products only.
    """
    net = orders.filter(is_net_order()).select(F.col("id").alias("order_id"))
    live = products.filter(is_live()).select(F.col("id").alias("product_id"))
    held = lines.select("order_id", "product_id").join(net, "order_id", "left_semi").join(live, "product_id", "left_semi").distinct()
    other = held.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = held.join(other, "order_id").filter("product_id < companion_id").groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("shared_orders"))
    many = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    pairs = pairs.join(many, "product_id").join(many.select(F.col("product_id").alias("companion_id"), F.col("_n").alias("_m")), "companion_id")
    ends = F.array(F.struct("product_id", "companion_id"), F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")))
    both = pairs.select(F.inline(ends), "shared_orders", (F.col("shared_orders") / (F.col("_n") + F.col("_m") - F.col("shared_orders"))).alias("similarity"))
    top = top_per_group(both, ["product_id"], [F.desc("similarity"), F.desc("shared_orders"), "companion_id"], n)
    return top.select("product_id", "companion_id", "rank", "shared_orders", "similarity")
