"""Standard what-if jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoscope.operators import scenarios as sc
from cargoscope.plans.common import AS_OF, tables


def carrier_drop_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network on-time rate without each carrier, over the last 60 days."""
    t = tables(spark, tables_dir)
    return sc.carrier_drop_impact(t.shipment(), t.carrier(), AS_OF)


def price_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day revenue if one category's prices rose ten percent, for each category."""
    t = tables(spark, tables_dir)
    return sc.price_change_impact(t.customer_order(), t.order_line(), t.product(), AS_OF)


def promo_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day promotion revenue at uplifts of 1.1, 1.25 and 1.5."""
    return sc.promo_impact(tables(spark, tables_dir).customer_order(), AS_OF)
