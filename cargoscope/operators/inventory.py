"""Stock positions: snapshots, low stock, reorder planning, rebalancing, stock-out risk.

``stock`` has one row per (product, warehouse), so it is bounded by the
product and warehouse dimensions; the stock ledger and order lines are the
fact tables here and are always aggregated per position or product before
they meet ``stock``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoscope.functions.columns import (
    as_date, as_datetime, is_live, within_instants)
from cargoscope.functions.frames import attach_totals
from cargoscope.operators.sales import NET_PRODUCT_STATUSES

SNAPSHOT_TOTALS = ("total_products", "total_quantity", "total_reserved", "total_available",
                   "low_stock_count")


def _available():
    return F.col("quantity") - F.col("reserved")


def stock_totals(stock: DataFrame) -> DataFrame:
    """One row of current totals; low stock here compares quantity with the threshold."""
    return stock.agg(
        F.countDistinct("product_id").alias("total_products"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce(F.sum("reserved"), F.lit(0)).cast("long").alias("total_reserved"),
        F.coalesce(F.sum(_available()), F.lit(0)).cast("long").alias("total_available"),
        F.count_if(F.col("quantity") < F.col("min_threshold")).alias("low_stock_count"))


def inventory_snapshot(stock: DataFrame, as_of, days: int = 91) -> DataFrame:
    """Current stock totals stamped on each of the ``days`` dates ending at ``as_of``.

    History is not rebuilt: every date carries today's totals, as the daily
    inventory rollup does.
    """
    end = as_date(as_of)
    start = end - _dt.timedelta(days=days - 1)
    tot = stock_totals(stock)
    return tot.select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"),
                      *SNAPSHOT_TOTALS)


def inventory_summary(snapshots: DataFrame, start=None, end=None) -> DataFrame:
    """Totals of the latest snapshot in range plus mean(reserved) / mean(quantity)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(as_date(end)))
    s = snapshots.filter(cond)
    agg = s.agg(F.max_by(F.struct(*SNAPSHOT_TOTALS), F.col("date")).alias("latest"),
                F.avg("total_reserved").alias("r"), F.avg("total_quantity").alias("q"))
    return agg.select(*[F.col(f"latest.{c}").alias(c) for c in SNAPSHOT_TOTALS],
                      F.when(F.coalesce(F.col("q"), F.lit(0)) == 0, F.lit(0.0))
                      .otherwise(F.col("r") / F.col("q")).alias("turnover_rate"))


def low_positions(stock: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock rows of live products below a positive threshold, in an existing warehouse."""
    p = products.filter(is_live()).select(F.col("id").alias("product_id"),
                                          F.col("name").alias("product_name"), "sku")
    w = warehouses.select(F.col("id").alias("warehouse_id"), F.col("name").alias("warehouse_name"))
    s = stock.filter((F.col("min_threshold") > 0) & (_available() < F.col("min_threshold")))
    return (s.join(p, "product_id", "inner").join(w, "warehouse_id", "inner")
            .withColumn("available", _available()))


def low_stock(stock: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every low position with product and warehouse names, lowest available first.

    ``rank`` numbers the positions in that order; the ranked set is bounded
    by the stock dimension (products x warehouses).
    """
    low = low_positions(stock, products, warehouses)
    order = Window.orderBy(F.col("available").asc(), F.col("id").asc())
    return low.select(
        F.col("id").alias("stock_id"), "product_id", "product_name", "sku", "warehouse_id",
        "warehouse_name", "quantity", "reserved", "available", "min_threshold",
        F.row_number().over(order).cast("long").alias("rank"))


def inventory_report(stock: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Quantity, reserved and available at total, per-warehouse and per-category level.

    Only the category level drops stock of deleted products.
    """
    sums = [F.sum("quantity").cast("long").alias("sum_quantity"),
            F.sum("reserved").cast("long").alias("sum_reserved"),
            F.sum(_available()).cast("long").alias("sum_available")]
    null_long = F.lit(None).cast("long")
    live_products = products.filter(is_live())
    counts = attach_totals(attach_totals(
        stock.agg(*sums, F.count_if((F.col("min_threshold") > 0)
                                    & (_available() < F.col("min_threshold"))).alias("low_count")),
        live_products.agg(F.count(F.lit(1)).alias("product_count"))),
        warehouses.agg(F.count(F.lit(1)).alias("warehouse_count")))
    total = counts.select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("group_key"),
                          "sum_quantity", "sum_reserved", "sum_available",
                          F.col("product_count").cast("long"), F.col("warehouse_count").cast("long"),
                          F.col("low_count").cast("long"))
    by_wh = (stock.join(warehouses.select(F.col("id").alias("warehouse_id")), "warehouse_id", "left_semi")
             .groupBy("warehouse_id").agg(*sums, F.countDistinct("product_id").alias("product_count"))
             .select(F.lit("warehouse").alias("level"), F.col("warehouse_id").alias("group_key"),
                     "sum_quantity", "sum_reserved", "sum_available", "product_count",
                     null_long.alias("warehouse_count"), null_long.alias("low_count")))
    by_cat = (stock.join(live_products.select(F.col("id").alias("product_id"), "category"),
                         "product_id", "inner")
              .groupBy("category").agg(*sums, F.countDistinct("product_id").alias("product_count"))
              .select(F.lit("category").alias("level"), F.col("category").alias("group_key"),
                      "sum_quantity", "sum_reserved", "sum_available", "product_count",
                      null_long.alias("warehouse_count"), null_long.alias("low_count")))
    return total.unionByName(by_wh).unionByName(by_cat)


def recent_outbound(movements: DataFrame, as_of, lookback_days: int = 30) -> DataFrame:
    """Outbound and reserve quantities per position over ``[as_of - lookback, as_of)``."""
    end = as_datetime(as_of)
    start = end - _dt.timedelta(days=lookback_days)
    return (movements.filter(F.col("type").isin("outbound", "reserve")
                             & within_instants("created_at", start, end))
            .groupBy("product_id", "warehouse_id")
            .agg(F.sum("quantity").cast("long").alias("outbound_qty")))


def reorder_candidates(stock: DataFrame, movements: DataFrame, products: DataFrame,
                       warehouses: DataFrame, as_of, lookback_days: int = 30) -> DataFrame:
    """Low positions ranked by urgency, with recent outbound demand from the ledger.

    Stock-outs come first, then the larger shortfall share, then more demand.
    The ledger is pre-aggregated per position before it meets the positions.
    """
    low = low_positions(stock, products, warehouses)
    out = recent_outbound(movements, as_of, lookback_days)
    j = (low.join(out, ["product_id", "warehouse_id"], "left")
         .select(F.col("id").alias("stock_id"), "product_id", "warehouse_id",
                 F.greatest(F.col("available"), F.lit(0)).alias("available"), "min_threshold",
                 F.coalesce("outbound_qty", F.lit(0).cast("long")).alias("outbound_qty")))
    short = (F.col("min_threshold") - F.col("available")) / F.col("min_threshold")
    order = Window.orderBy(F.when(F.col("available") == 0, 0).otherwise(1), short.desc(),
                           F.col("outbound_qty").desc(), F.col("stock_id").asc())
    return j.withColumn("rank", F.row_number().over(order).cast("long"))


def reorder_plan(candidates: DataFrame, lookback_days: int = 30, lead_days: int = 7,
                 safety_factor: float = 1.5) -> DataFrame:
    """Reorder point, order quantity, days to stock-out, urgency and reason per candidate.

    Computed in doubles in a fixed order, since ``ceil`` magnifies last-bit
    differences; demand and days are rounded only at the end.
    """
    avail = F.col("available").cast("double")
    thr = F.col("min_threshold").cast("double")
    demand = F.greatest(F.col("outbound_qty") / F.lit(float(lookback_days)), F.lit(0.0))
    c = candidates.withColumn("_d", demand)
    safety = F.ceil(F.col("_d") * F.lit(float(safety_factor)))
    c = c.withColumn("_s", safety)
    rp = F.greatest(F.ceil(F.col("_d") * F.lit(float(lead_days))) + F.col("_s"),
                    F.col("min_threshold").cast("long"))
    c = c.withColumn("_rp", rp)
    rec = F.greatest(F.lit(2.0) * F.col("_rp") + F.col("_s") - avail, thr, F.lit(1.0))
    days = F.when(F.col("_d") == 0, F.lit(999.0)).otherwise(F.least(avail / F.col("_d"), F.lit(999.0)))
    c = c.withColumn("_days", days)
    urgency = (F.when(avail <= 0, "critical").when(F.col("_days") < lead_days, "critical")
               .when(F.lit(2.0) * avail < thr, "warning")
               .when(F.col("_days") < 2 * lead_days, "warning").otherwise("info"))
    reason = (F.when(avail <= 0, "stock_out").when(F.col("_d") == 0, "no_demand")
              .otherwise("depleting"))
    return c.select(
        "stock_id", "available", "min_threshold",
        (F.round(F.col("_d") * 100) / 100).alias("daily_demand"),
        F.col("_s").cast("long").alias("safety_stock"),
        F.col("_rp").cast("long").alias("reorder_point"),
        F.ceil(rec).cast("long").alias("recommended_order"),
        (F.round(F.col("_days") * 10) / 10).alias("days_until_stockout"),
        urgency.alias("urgency"), reason.alias("reason"))


def rebalance(stock: DataFrame, products: DataFrame, overstock: float = 3.0,
              holding_rate: float = 0.0005, horizon_days: int = 30, base_fee: float = 50.0,
              per_unit: float = 1.5, only_positive: bool = True) -> DataFrame:
    """Best donor warehouse for each understocked position, with the transfer economics.

    Donors hold more than ``overstock`` times their threshold; acceptors are
    below it. Candidate pairs share a product, so their number per product is
    bounded by the warehouse dimension squared. Recommendations are
    independent: ``donor_overcommitted`` marks a donor chosen by several acceptors.
    """
    p = products.filter(is_live()).select(F.col("id").alias("product_id"), "unit_price")
    s = stock.filter(F.col("min_threshold") > 0).join(p, "product_id", "inner")
    donors = s.filter(F.col("quantity") > F.col("min_threshold") * F.lit(overstock)).select(
        "product_id", F.col("id").alias("from_stock_id"), F.col("warehouse_id").alias("dw"),
        F.col("quantity").alias("dq"), F.col("min_threshold").alias("dthr"))
    acceptors = s.filter(F.col("quantity") < F.col("min_threshold")).select(
        "product_id", F.col("id").alias("to_stock_id"), F.col("warehouse_id").alias("aw"),
        F.col("quantity").alias("aq"), F.col("min_threshold").alias("athr"), "unit_price")
    pairs = acceptors.join(donors, "product_id", "inner").filter(F.col("dw") != F.col("aw"))
    tq = F.least(F.greatest(F.col("dq").cast("double") - 2.0 * F.col("dthr"), F.lit(0.0)),
                 F.greatest(2.0 * F.col("athr") - F.col("aq").cast("double"), F.lit(0.0)))
    pairs = pairs.withColumn("tq", tq).filter(F.col("tq") > 0)
    savings = (F.col("tq") * F.col("unit_price").cast("double") * F.lit(holding_rate)
               * F.lit(float(horizon_days)))
    cost = F.lit(base_fee) + F.col("tq") * F.lit(per_unit)
    pairs = (pairs.withColumn("holding_savings", savings).withColumn("transfer_cost", cost)
             .withColumn("net_benefit", F.col("holding_savings") - F.col("transfer_cost"))
             .withColumn("roi_pct", F.col("net_benefit") / F.col("transfer_cost") * 100))
    w = Window.partitionBy("product_id", "to_stock_id").orderBy(
        F.col("net_benefit").desc(), F.col("dq").desc(), F.col("from_stock_id").asc())
    best = pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    if only_positive:
        best = best.filter(F.col("net_benefit") > 0)
    over = Window.partitionBy("from_stock_id")
    return best.select(
        "product_id", "to_stock_id", "from_stock_id", F.col("tq").cast("long").alias("transfer_qty"),
        "holding_savings", "transfer_cost", "net_benefit", "roi_pct",
        (F.count(F.lit(1)).over(over) > 1).alias("donor_overcommitted"))


def product_demand(orders: DataFrame, lines: DataFrame, as_of, lookback_days: int = 30,
                   statuses=NET_PRODUCT_STATUSES) -> DataFrame:
    """Units per product over ``[as_of - lookback, as_of)`` and the daily pace."""
    end = as_datetime(as_of)
    start = end - _dt.timedelta(days=lookback_days)
    o = orders.filter(is_live() & F.col("status").isin(*statuses)
                      & within_instants("created_at", start, end)).select(F.col("id").alias("order_id"))
    return (lines.join(o, "order_id", "left_semi").groupBy("product_id")
            .agg(F.sum("quantity").cast("long").alias("units"))
            .withColumn("daily_demand", F.col("units") / F.lit(float(lookback_days))))


def stockout_risk(stock: DataFrame, orders: DataFrame, lines: DataFrame, as_of,
                  horizon_days: int = 30, safety_pct: float = 0.2, lead_days: int = 7,
                  lookback_days: int = 30) -> DataFrame:
    """Positions whose available stock covers less than ``horizon_days`` at the product's pace.

    Demand is the product's figure, repeated on each of its warehouses, so it
    must not be summed across warehouses.
    """
    d = product_demand(orders, lines, as_of, lookback_days).select("product_id", "daily_demand")
    j = stock.join(d, "product_id", "left").withColumn(
        "daily_demand", F.coalesce("daily_demand", F.lit(0.0)))
    avail = _available()
    cover = avail / F.greatest(F.col("daily_demand"), F.lit(0.01))
    out = j.select(F.col("id").alias("stock_id"), "product_id", "warehouse_id",
                   avail.alias("available"), "daily_demand", cover.alias("days_of_cover"))
    return (out.filter(F.col("days_of_cover") < horizon_days)
            .withColumn("suggested_qty", F.ceil(F.col("daily_demand") * F.lit(float(lead_days + horizon_days))
                                                * F.lit(1.0 + safety_pct)).cast("long")))


def complete_stock_grid(stock: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """A zero stock row for every live product and warehouse pair that has none.

    The grid is products x warehouses by definition; the warehouse side is a
    bounded dimension (tens of rows), gathered into one array and exploded
    next to each product, and existing positions are removed by an anti-join.
    """
    wh = warehouses.agg(F.array_sort(F.collect_set("id")).alias("_wh"))
    grid = (attach_totals(products.filter(is_live()).select(F.col("id").alias("product_id")), wh)
            .select("product_id", F.explode("_wh").alias("warehouse_id")))
    missing = grid.join(stock.select("product_id", "warehouse_id"),
                        ["product_id", "warehouse_id"], "left_anti")
    zero = F.lit(0).cast("int")
    return missing.select("product_id", "warehouse_id", zero.alias("quantity"),
                          zero.alias("reserved"), zero.alias("min_threshold")).distinct()


def inventory_history(levels: DataFrame, stock: DataFrame, start, end) -> DataFrame:
    """The daily inventory rollup from ``start`` to ``end`` with the levels each UTC day really ended on.

    ``levels`` comes from ``reported_stock_levels``. A position counts from its
    first report on. Positions aren't repeated for every day: each day only adds
    what it changed, and running sums over the days give the totals.
    """
    start, end = as_date(start), as_date(end)
    pair = ["product_id", "warehouse_id"]
    day = F.greatest(F.to_date("levels.changed_at"), F.lit(start))
    closing = levels.withColumn("date", day).filter(F.col("date") <= F.lit(end)).groupBy(*pair, "date").agg(
        F.max_by("levels", F.struct("levels.changed_at", "event_id")).alias("levels"))
    limits = stock.groupBy(*pair).agg(F.min_by("min_threshold", "id").alias("min_threshold"))
    held = closing.join(limits, pair, "left").select(
        *pair, "date", *[F.coalesce(F.col(f"levels.{c}"), F.lit(0)).cast("long").alias(c) for c in ("quantity", "reserved")],
        F.coalesce(F.col("levels.quantity") < F.col("min_threshold"), F.lit(False)).cast("long").alias("low"))
    before = Window.partitionBy(*pair).orderBy("date")
    first = F.row_number().over(Window.partitionBy("product_id").orderBy("date", "warehouse_id")) == 1
    added = held.select("date", *[(F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in ("quantity", "reserved", "low")],
                        first.cast("long").alias("products"))
    zero = F.lit(0).cast("long")
    days = start_to_end(levels.sparkSession, start, end).select("date", *[zero.alias(c) for c in ("quantity", "reserved", "low", "products")])
    parts = added.unionByName(days).groupBy("date").agg(*[F.sum(c).alias(c) for c in ("quantity", "reserved", "low", "products")])
    # One row per day of the range, so a single ordered window is small.
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    total = parts.select("date", *[F.sum(c).over(upto).alias(c) for c in ("quantity", "reserved", "low", "products")])
    return total.select("date", F.col("products").alias("total_products"), F.col("quantity").alias("total_quantity"), F.col("reserved").alias("total_reserved"),
                        (F.col("quantity") - F.col("reserved")).alias("total_available"), F.col("low").alias("low_stock_count"))


def start_to_end(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per date from ``start`` to ``end``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
