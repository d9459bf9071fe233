"""Stock commands from a streamed ledger, with low-stock alerts and their bus events.

Each ledger row is a command on its (product, warehouse) position. The
position's levels live in streaming state keyed by the position, seeded from
the stock snapshot (a stream-static join); each micro-batch applies its
commands per position in (created_at, id) order with the same rule as the
batch replay, and emits an alert after every accepted command but a release
that leaves the position below its threshold. Commands of one batch are
ordered among themselves; a command that arrives in a later batch with an
earlier time is applied when it arrives, and the batch replay over the
whole ledger repairs that.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from cargoscope.operators.events import decode_events, low_stock_events, newest_stock_levels
from cargoscope.operators.ledger import is_missing, stock_command
from cargoscope.sources.sinks import upsert_by_date

ALERT_SCHEMA = T.StructType([
    T.StructField("movement_id", T.StringType()), T.StructField("product_id", T.StringType()),
    T.StructField("warehouse_id", T.StringType()), T.StructField("available", T.IntegerType()),
    T.StructField("min_threshold", T.IntegerType()), T.StructField("at", T.TimestampType())])
STATE_SCHEMA = "quantity long, reserved long, min_threshold long, known boolean"


def _apply(key, batches, state):
    rows = pd.concat(list(batches)).sort_values(["created_at", "id"])
    if state.exists:
        q, r, thr, known = state.get
    else:
        first = rows.iloc[0]
        known = not is_missing(first["q0"])
        q, r, thr = (int(first["q0"]), int(first["r0"]), int(first["thr"])) if known else (0, 0, 0)
    out = []
    for row in rows.itertuples(index=False):
        if not known:
            continue
        qty = None if is_missing(row.quantity) else int(row.quantity)
        reason, q, r = stock_command(q, r, row.type, qty, row.reference)
        if reason is None and row.type != "release" and thr > 0 and q - r < thr:
            out.append((row.id, key[0], key[1], q - r, thr, row.created_at))
    state.update((q, r, thr, known))
    yield pd.DataFrame(out, columns=[f.name for f in ALERT_SCHEMA.fields])


def low_stock_alert_stream(movements: DataFrame, stock: DataFrame) -> DataFrame:
    """Alerts from a streaming ledger (``stock_movement`` rows) against a stock snapshot."""
    pos = stock.groupBy("product_id", "warehouse_id").agg(
        F.min_by(F.struct("quantity", "reserved", "min_threshold"), "id").alias("_p"))
    m = movements.join(pos, ["product_id", "warehouse_id"], "left").select(
        "id", "product_id", "warehouse_id", "type", "quantity", "reference", "created_at",
        F.col("_p.quantity").alias("q0"), F.col("_p.reserved").alias("r0"),
        F.col("_p.min_threshold").alias("thr"))
    return m.groupBy("product_id", "warehouse_id").applyInPandasWithState(
        _apply, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_low_stock_alerts(movements: DataFrame, stock: DataFrame, out_path: str,
                           checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Append alerts to ``out_path`` through Spark's exactly-once file sink."""
    from cargoscope.streaming.feeds import shared_checkpoint
    w = (low_stock_alert_stream(movements, stock).writeStream.format("parquet").outputMode("append")
         .option("path", out_path)
         .option("checkpointLocation", shared_checkpoint(movements, "low_stock_alerts", checkpoint)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_alert_events(spark, alerts_path: str, events_path: str, checkpoint: str | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Stream the alert table into ``inventory.low_stock`` bus messages (one per alert)."""
    from cargoscope.streaming.feeds import shared_checkpoint
    alerts = spark.readStream.schema(ALERT_SCHEMA).parquet(alerts_path)
    w = (low_stock_events(alerts).writeStream.format("parquet").outputMode("append")
         .option("path", events_path)
         .option("checkpointLocation", shared_checkpoint(alerts, "low_stock_events", checkpoint)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_stock_levels(raw: DataFrame, table_path: str, checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the current levels of every position that raw bus messages report in ``table_path``.

    Read them with ``read_rollup(spark, table_path, "product_id", "warehouse_id")``.
    Streaming state holds each position's newest envelope, so one that arrives
    late changes nothing, and a batch adds the positions that it changed.
    """
    from cargoscope.streaming.feeds import shared_checkpoint
    fresh = decode_events(raw).filter(F.col("valid") & (F.col("event_type") == "inventory.stock_changed")).dropDuplicates(["event_id"])
    w = (newest_stock_levels(fresh).writeStream.outputMode("update")
         .option("checkpointLocation", shared_checkpoint(raw, "stock_levels", checkpoint))
         .foreachBatch(lambda batch, epoch: upsert_by_date(batch, table_path)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
