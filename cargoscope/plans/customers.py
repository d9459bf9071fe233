"""Standard customer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoscope.operators import customers as cu
from cargoscope.plans.common import AS_OF, tables

WINDOW = ("2026-07-01", "2026-12-31")


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers active in the second half of 2026 with their history and window totals."""
    return cu.customer_summary(tables(spark, tables_dir).customer_order(), *WINDOW)


def customer_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's churn risk as of the reporting instant."""
    return cu.customer_churn(tables(spark, tables_dir).customer_order(), AS_OF)


def customer_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's five best categories by net revenue."""
    t = tables(spark, tables_dir)
    return cu.customer_top_categories(t.customer_order(), t.order_line(), t.product())


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-half 2026 orders and revenue of new versus returning customers."""
    return cu.customer_cohorts(tables(spark, tables_dir).customer_order(), *WINDOW)


def inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers without a net order in the 180 days before the reporting instant."""
    return cu.inactive_customers(tables(spark, tables_dir).customer_order(), AS_OF, 180)


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested profile per customer: churn, top categories, status counts, latest orders."""
    t = tables(spark, tables_dir)
    return cu.customer_profiles(t.customer_order(), t.order_line(), t.product(), AS_OF)


def customer_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names that share an e-mail address or phone, with their account's orders and revenue."""
    t = tables(spark, tables_dir)
    return cu.customer_accounts(t.customer_order(), t.shipment())
