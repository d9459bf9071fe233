"""Shared parameters of the standard jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cargoscope.session import ensure_utc
from cargoscope.sources.tables import Tables

# Reporting instant and calendar anchors used by the standard reports.
AS_OF = "2027-01-01T00:00:00Z"
YEAR = 2026


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Tables under ``tables_dir``; day rules need a UTC session, so pin it first."""
    ensure_utc(spark)
    return Tables(spark, tables_dir)
