"""What-if projections: carrier removal, category price changes, promotions.

Each scenario is a row of a result computed from one aggregate pass over
the facts; scenario parameters are short literal lists from the caller.
Rows carry ``baseline``, ``projected``, ``delta`` and ``delta_percent``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.functions.columns import as_datetime, is_live, is_net_order, transit_hours, \
    within_instants
from cargoscope.functions.frames import attach_totals
from cargoscope.operators.sales import product_category


def _deltas(df: DataFrame) -> DataFrame:
    delta = F.col("projected") - F.col("baseline")
    return df.withColumn("delta", delta).withColumn(
        "delta_percent", F.when(F.col("baseline") == 0, F.lit(0.0))
        .otherwise(F.col("delta") / F.col("baseline") * 100))


def carrier_drop_impact(shipments: DataFrame, carriers: DataFrame, as_of, days: int = 60,
                        sla_hours: float = 168.0) -> DataFrame:
    """For every carrier, the network on-time rate if its deliveries were removed.

    Leave-one-out over one aggregate: network totals minus the carrier's own.
    """
    end = as_datetime(as_of)
    s = shipments.filter(is_live() & within_instants("created_at", end - _dt.timedelta(days=days), end)
                         & (F.col("status") == "delivered"))
    per = s.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("_d"),
        F.count_if(transit_hours() <= sla_hours).alias("_t"))
    c = carriers.select(F.col("id").alias("carrier_id")).join(per, "carrier_id", "left").select(
        "carrier_id", F.coalesce("_d", F.lit(0)).cast("long").alias("delivered"),
        F.coalesce("_t", F.lit(0)).cast("long").alias("on_time"))
    tot = c.agg(F.sum("delivered").alias("D"), F.sum("on_time").alias("T"))
    j = attach_totals(c, tot)
    base = F.when(F.col("D") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("T") / F.col("D"))
    rest = F.col("D") - F.col("delivered")
    proj = F.when(rest == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.col("T") - F.col("on_time")) / rest)
    out = _deltas(j.select("carrier_id", "delivered", base.alias("baseline"), proj.alias("projected")))
    return out.withColumn("confidence", F.lit("medium"))


def recent_net_revenue(orders: DataFrame, as_of, days: int = 30) -> DataFrame:
    """One row: net-order revenue R over ``[as_of - days, as_of)``."""
    end = as_datetime(as_of)
    o = orders.filter(is_net_order() & within_instants("created_at", end - _dt.timedelta(days=days), end))
    return o.agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("R"))


def price_change_impact(orders: DataFrame, lines: DataFrame, products: DataFrame, as_of,
                        pct: float = 10.0, elasticity: float = -1.0, days: int = 30) -> DataFrame:
    """One scenario per category: that category's prices rise ``pct`` percent.

    With ``p = pct / 100`` the category's share of R becomes
    ``share * (1 + p) * max(1 + elasticity * p, 0)``; the rest is unchanged.
    """
    end = as_datetime(as_of)
    elasticity = elasticity or -1.0
    p = pct / 100.0
    o = orders.filter(is_net_order() & within_instants("created_at", end - _dt.timedelta(days=days), end))
    rev = o.agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("R"))
    ln = (lines.select("order_id", "product_id", "subtotal")
          .join(o.select(F.col("id").alias("order_id")), "order_id", "left_semi")
          .join(products.select(F.col("id").alias("product_id"), F.col("category").alias("_cat")),
                "product_id", "left")
          .withColumn("category", product_category("_cat")))
    cat = ln.groupBy("category").agg(F.sum("subtotal").alias("_c"))
    tot = cat.agg(F.sum("_c").alias("_all"))
    j = attach_totals(attach_totals(cat, tot), rev)
    share = F.when(F.col("_all") == 0, F.lit(0.0)).otherwise(
        F.col("_c").cast("double") / F.col("_all").cast("double"))
    projected = (F.col("R") - F.col("R") * share
                 + F.col("R") * share * F.lit(1 + p) * F.lit(max(1 + elasticity * p, 0.0)))
    out = _deltas(j.select("category", F.col("R").alias("baseline"), projected.alias("projected")))
    return out.withColumn("confidence", F.lit("low"))


def promo_impact(orders: DataFrame, as_of, multipliers=(1.1, 1.25, 1.5), duration_days: int = 7,
                 days: int = 30) -> DataFrame:
    """Revenue over a promotion of ``duration_days`` at each uplift multiplier."""
    if any(m <= 0 for m in multipliers):
        raise ValueError("multipliers must be positive")
    rev = recent_net_revenue(orders, as_of, days)
    base = F.col("R") / F.lit(float(days)) * F.lit(float(duration_days))
    rows = rev.select(F.explode(F.array(*[F.lit(float(m)) for m in multipliers])).alias("multiplier"),
                      base.alias("baseline"))
    out = _deltas(rows.withColumn("projected", F.col("baseline") * F.col("multiplier")))
    return out.withColumn("confidence", F.lit("low"))
