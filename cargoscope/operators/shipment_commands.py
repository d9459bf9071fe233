"""Commands on shipments: their outcomes, and everything that follows from the applied ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoscope.functions.columns import is_live
from cargoscope.functions.fold import ordered_fold
from cargoscope.operators.events import MILESTONES, STATUS_MILESTONES, envelopes
from cargoscope.operators.ledger import is_missing, shipment_command
from cargoscope.sources.tables import ADDRESS_FIELDS

KINDS = ("status", "attempt", "deliver", "redirect", "hold", "reschedule")
OUTCOME_SCHEMA = T.StructType([
    T.StructField("command_id", T.StringType()), T.StructField("shipment_id", T.StringType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType()),
    T.StructField("previous_status", T.StringType()), T.StructField("new_status", T.StringType())])


def command_outcomes(shipments: DataFrame, commands: DataFrame, attempts: DataFrame) -> DataFrame:
    """Work off each live shipment's commands by time, then id: accepted or the reason, and the status before and after.

    Statuses start from the shipment and attempts from its highest recorded
    number. Commands for unknown or deleted shipments are rejected.
    """
    tried = attempts.groupBy("shipment_id").agg(F.max("attempt_number").alias("tried"))
    known = shipments.filter(is_live()).select(F.col("id").alias("shipment_id"), F.col("status").alias("status0")).join(tried, "shipment_id", "left")

    def given(c: str) -> Column:
        return F.when(F.col(c) != "", "given")

    on_time = (F.col("kind") == "reschedule") & (F.col("eta") >= F.col("at"))
    c = commands.filter(F.col("kind").isin(*KINDS)).select(
        F.col("id").alias("command_id"), "shipment_id", "at", F.when(on_time, "note").otherwise(F.col("kind")).alias("kind"), F.col("status").alias("target"),
        given("signature").alias("signature"), given("photo_url").alias("photo_url"), given("contact.street").alias("street"), given("contact.city").alias("city"))

    def init(row):
        return None if is_missing(row.status0) else [row.status0, 0 if is_missing(row.tried) else int(row.tried)]

    def step(state, row):
        before = state and state[0]
        reason = "not_found" if state is None else shipment_command(state, row.kind, row.target, row)
        return state, {"command_id": row.command_id, "shipment_id": row.shipment_id, "accepted": reason is None, "reason": reason,
                       "previous_status": before, "new_status": state and state[0]}

    return ordered_fold(c.join(known, "shipment_id", "left"), ["shipment_id"], ["at", "command_id"], init, step, OUTCOME_SCHEMA)


def applied(commands: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Accepted commands with the status before and after."""
    ok = outcomes.filter("accepted").select(F.col("command_id").alias("id"), "previous_status", "new_status")
    return commands.join(ok, "id")


def shipments_after(shipments: DataFrame, commands: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The shipment snapshot after the accepted commands.

    A redirect's non-empty contact fields replace the recipient's, and the
    address line is made from the recipient that results.
    """
    order = F.struct("at", "id")

    def latest(value: str | Column, where: Column) -> Column:
        return F.max_by(value, F.when(where, order))

    redirect = F.col("kind") == "redirect"
    fields = [latest(f"contact.{f}", redirect & (F.col(f"contact.{f}") != "")).alias(f"_{f}") for f in ADDRESS_FIELDS]
    last = applied(commands, outcomes).groupBy(F.col("shipment_id").alias("id")).agg(
        latest("new_status", F.lit(True)).alias("_status"), latest("eta", F.col("kind") == "reschedule").alias("_eta"),
        latest("at", (F.col("new_status") == "delivered") & (F.col("previous_status") != "delivered")).alias("_delivered"),
        F.max("at").alias("_at"), F.max(redirect).alias("_moved"), *fields)
    j = shipments.join(last, "id", "left")
    merged = {f: F.coalesce(F.col(f"_{f}"), F.col(f"recipient.{f}")) for f in ADDRESS_FIELDS}
    line = F.concat_ws(", ", *[F.coalesce(merged[f], F.lit("")) for f in ("street", "city", "country", "postcode")])
    new = {"status": F.coalesce("_status", "status"), "estimated_delivery_at": F.coalesce("_eta", "estimated_delivery_at"),
           "delivered_at": F.coalesce("_delivered", "delivered_at"), "updated_at": F.coalesce("_at", "updated_at"),
           "address": F.when(F.col("_moved"), line).otherwise(F.col("address")),
           "recipient": F.when(F.col("_moved"), F.struct(*[v.alias(f) for f, v in merged.items()])).otherwise(F.col("recipient"))}
    return j.select(*[new.get(c, F.col(c)).alias(c) for c in shipments.columns])


def timeline_events(done: DataFrame) -> DataFrame:
    """One tracking event per applied command."""
    return done.select("id", "shipment_id", F.when(F.col("kind") == "reschedule", "rescheduled").otherwise(F.col("new_status")).alias("event_type"),
                       F.col("contact.city").alias("location_city"), F.col("note").alias("notes"), F.col("at").alias("occurred_at"),
                       F.col("issued_by").alias("recorded_by"), parameters().alias("payload"))


def parameters() -> Column:
    """What a command asked for, as JSON text."""
    return F.to_json(F.struct("status", "signature", "photo_url", "eta", "note", F.col("contact.street").alias("street"), F.col("contact.city").alias("city")))


def audit_records(done: DataFrame) -> DataFrame:
    """One audit record per applied command, with its shipment and parameters."""
    return done.select("id", F.col("issued_by").alias("actor_user_id"), F.concat(F.lit("shipments."), "kind").alias("action"),
                       F.lit("shipment").alias("entity_type"), F.array("shipment_id").alias("entity_ids"), parameters().alias("params_snip"),
                       F.lit("success").alias("result_status"), F.col("at").alias("created_at"))


def status_events(done: DataFrame, shipments: DataFrame) -> DataFrame:
    """``logistics.shipment_status_changed`` for every change of status, and the new status's milestone event if it has one."""
    order = shipments.select(F.col("id").alias("shipment_id"), "order_id", "tracking_number")
    moved = done.filter("previous_status <> new_status").join(order, "shipment_id")
    out = envelopes(moved, "logistics.shipment_status_changed", ["id"], ["shipment_id", "order_id", "previous_status", "new_status"], "at", "logistics-service")
    for milestone in MILESTONES:
        reached = moved.filter(F.col("new_status").isin(*[s for s, m in STATUS_MILESTONES.items() if m == milestone])).select(
            "id", "shipment_id", "order_id", "tracking_number", F.lit(milestone).alias("milestone"), F.col("new_status").alias("status"), "at")
        out = out.unionByName(envelopes(reached, f"logistics.shipment_{milestone}", ["id"],
                                        ["shipment_id", "order_id", "tracking_number", "milestone", "status"], "at", "logistics-service"))
    return out
