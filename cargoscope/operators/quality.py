"""Data-quality rules: the source's keys and constraints checked over the raw tables.

Each rule is a predicate over one table, possibly after a lookup join
(orphans, unknown products) or a per-key count (duplicate live SKUs). The
report counts violations per rule; ``quarantine`` returns the violating rows
tagged with their rule so they can be written aside, and ``clean`` the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions.columns import ORDER_STATES, is_live

MOVEMENT_TYPES = ("reserve", "release", "inbound", "outbound", "adjustment")

# Rule names in report order.
RULES = ("order_line_bad_quantity", "order_line_bad_price", "order_line_unknown_product",
         "order_line_orphan", "order_bad_status", "product_duplicate_live_sku",
         "stock_bad_levels", "movement_negative_quantity", "movement_bad_type",
         "shipment_orphan_order", "shipment_bad_phone", "shipment_bad_email",
         "shipment_delivered_without_time")


def _exists(df: DataFrame, key: str, ref: DataFrame, ref_key: str = "id", flag: str = "_ref") -> DataFrame:
    """``df`` with a boolean ``flag``: its ``key`` appears in ``ref``."""
    keys = ref.select(F.col(ref_key).alias(key)).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flagged_tables(t) -> dict[str, DataFrame]:
    """Each checked table with one boolean column per rule that applies to it."""
    lines = _exists(_exists(t.order_line(), "product_id", t.product(), flag="_product"),
                    "order_id", t.customer_order(), flag="_order")
    lines = lines.select(*t.order_line().columns,
                         (F.col("quantity") <= 0).alias("order_line_bad_quantity"),
                         (F.col("unit_price") <= 0).alias("order_line_bad_price"),
                         (~F.col("_product")).alias("order_line_unknown_product"),
                         (~F.col("_order")).alias("order_line_orphan"))
    orders = t.customer_order().withColumn(
        "order_bad_status", ~F.coalesce(F.col("status").isin(*ORDER_STATES), F.lit(False)))
    live_sku = Window.partitionBy("sku")
    products = t.product().withColumn(
        "_n", F.when(is_live(), F.count_if(is_live()).over(live_sku))).withColumn(
        "product_duplicate_live_sku", F.coalesce(F.col("_n") > 1, F.lit(False))).drop("_n")
    stock = t.stock().withColumn(
        "stock_bad_levels", (F.col("reserved") < 0) | (F.col("reserved") > F.col("quantity")))
    moves = t.stock_movement().select(
        "*", (F.col("quantity") < 0).alias("movement_negative_quantity"),
        (~F.coalesce(F.col("type").isin(*MOVEMENT_TYPES), F.lit(False))).alias("movement_bad_type"))
    ship = _exists(t.shipment(), "order_id", t.customer_order(), flag="_order")
    phone, email = F.col("recipient.phone"), F.col("recipient.email")
    ship = ship.select(
        *t.shipment().columns,
        (~F.col("_order")).alias("shipment_orphan_order"),
        F.coalesce((phone != "") & ~(phone.startswith("+") & (F.length(phone) >= 6)), F.lit(False))
        .alias("shipment_bad_phone"),
        F.coalesce((email != "") & ~(email.contains("@") & email.contains(".")), F.lit(False))
        .alias("shipment_bad_email"),
        ((F.col("status") == "delivered") & F.col("delivered_at").isNull())
        .alias("shipment_delivered_without_time"))
    return {"order_line": lines, "customer_order": orders, "product": products, "stock": stock,
            "stock_movement": moves, "shipment": ship}


def _rules_of(df: DataFrame) -> list[str]:
    return [r for r in RULES if r in df.columns]


def data_quality_report(t) -> DataFrame:
    """Violations per rule (0 when none), one aggregate pass per table."""
    parts = []
    for df in flagged_tables(t).values():
        rules = _rules_of(df)
        agg = df.agg(*[F.count_if(F.col(r)).alias(r) for r in rules])
        parts.append(agg.unpivot([], rules, "rule", "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.col("violations").cast("long"))


def quarantine(t) -> dict[str, DataFrame]:
    """Per table, the violating rows with the names of the rules they break."""
    out = {}
    for name, df in flagged_tables(t).items():
        rules = _rules_of(df)
        broken = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]), lambda x: x.isNotNull())
        out[name] = (df.withColumn("rules", broken).filter(F.size("rules") > 0).drop(*rules))
    return out


def clean(t) -> dict[str, DataFrame]:
    """Per table, the rows that break no rule."""
    out = {}
    for name, df in flagged_tables(t).items():
        rules = _rules_of(df)
        ok = ~F.greatest(*[F.col(r) for r in rules]) if len(rules) > 1 else ~F.col(rules[0])
        out[name] = df.filter(ok).drop(*rules)
    return out
