"""Standard forecasting jobs: net revenue history, three methods, backtests, product demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoscope.operators import forecast as fc
from cargoscope.plans.common import AS_OF, tables

HISTORY_DAYS = 30
HORIZON = 14


def _revenue(spark, tables_dir):
    return fc.revenue_series(tables(spark, tables_dir).customer_order(), AS_OF, HISTORY_DAYS)


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zero-filled 31-day net revenue history that forecasts start from."""
    return _revenue(spark, tables_dir)


def forecast_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-day revenue forecast from a least-squares trend."""
    return fc.forecast_linear(_revenue(spark, tables_dir), HORIZON)


def forecast_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-day revenue forecast as the mean of the last seven days."""
    return fc.forecast_rolling(_revenue(spark, tables_dir), HORIZON, 7)


def forecast_holt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-day revenue forecast by Holt's linear trend smoothing."""
    return fc.forecast_holt(_revenue(spark, tables_dir), HORIZON, 0.3, 0.2)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of each forecasting method on the revenue history."""
    return fc.backtest(_revenue(spark, tables_dir))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-day unit forecasts for every product at once."""
    t = tables(spark, tables_dir)
    series = fc.product_units_series(t.customer_order(), t.order_line(), AS_OF, HISTORY_DAYS)
    return fc.forecast_linear(series, HORIZON, by=("product_id",))


def volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily order and shipment counts for the next 14 days."""
    t = tables(spark, tables_dir)
    return fc.forecast_linear(fc.volume_series(t.customer_order(), t.shipment(), AS_OF), by=("metric",))
