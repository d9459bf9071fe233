"""Standard logistics jobs over the shipment, carrier and tracking tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoscope.operators import ledger
from cargoscope.operators import logistics as lg
from cargoscope.plans.common import tables


def carrier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every carrier's volume, on-time share within 168 h, cancellations and returns."""
    t = tables(spark, tables_dir)
    return lg.carrier_scorecard(t.shipment(), t.carrier())


def carrier_worst_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier, the five cities with the worst late-delivery share."""
    t = tables(spark, tables_dir)
    return lg.carrier_worst_cities(t.shipment(), t.carrier())


def carrier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which carriers miss their SLA, and in which cities: scorecard with worst cities nested."""
    t = tables(spark, tables_dir)
    return lg.carrier_report(t.shipment(), t.carrier())


def delivery_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of delivered shipments that arrived within 72 hours."""
    return lg.delivery_sla(tables(spark, tables_dir).shipment(), sla_hours=72)


def quick_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders cancelled within an hour of their shipment's creation, by carrier and city."""
    t = tables(spark, tables_dir)
    return lg.quick_cancellations(t.customer_order(), t.shipment(), t.carrier())


def in_transit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments still moving on 2026-12-31: totals, busiest carriers and hubs, ETAs due."""
    return lg.in_transit_summary(tables(spark, tables_dir).shipment(), as_of="2026-12-31")


def shipment_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live shipment with its tracking events and delivery attempts in order."""
    t = tables(spark, tables_dir)
    return lg.shipment_timelines(t.shipment(), t.shipment_event(), t.delivery_attempt())


def masked_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public tracking view of every live shipment with the recipient name masked."""
    t = tables(spark, tables_dir)
    return lg.masked_tracking(t.shipment(), t.shipment_event())


def current_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shipment's current city and hub from its latest located tracking event."""
    t = tables(spark, tables_dir)
    return lg.current_locations(t.shipment(), t.shipment_event())


def replay_shipment_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking events replayed as commands on each shipment under the shipment state machine."""
    t = tables(spark, tables_dir)
    return ledger.replay_shipments(t.shipment(), ledger.tracking_commands(t.shipment_event()))


def shipment_status_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live shipments whose stored status disagrees with the replay of their tracking events."""
    t = tables(spark, tables_dir)
    cmds = ledger.tracking_commands(t.shipment_event())
    return ledger.shipment_status_drift(t.shipment(), ledger.replay_shipments(t.shipment(), cmds), cmds)


def carrier_lane_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and travel time of every surveyed lane with every active carrier."""
    t = tables(spark, tables_dir)
    return lg.lane_quotes(t.lane(), t.carrier())


def lane_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same with every carrier, active or not."""
    t = tables(spark, tables_dir)
    return lg.lane_quotes(t.lane(), t.carrier(), active_only=False)


def stage_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long shipments stay in each stage, per carrier."""
    t = tables(spark, tables_dir)
    return lg.stage_dwell_times(t.shipment(), t.shipment_event())


def tracking_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public tracking requests, answered for those who know the recipient's last four phone digits."""
    t = tables(spark, tables_dir)
    ships = t.shipment()
    return lg.tracking_answers(lg.tracking_requests(t.service_command(), ships), ships, t.shipment_event())


def carrier_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shipments each carrier had open on every day of 2025 and 2026."""
    t = tables(spark, tables_dir)
    return lg.carrier_load(t.carrier(), t.shipment(), "2025-01-01", "2026-12-31")


def warehouse_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest route from every active warehouse to every place it can reach."""
    t = tables(spark, tables_dir)
    return lg.warehouse_routes(t.warehouse(), t.lane())
