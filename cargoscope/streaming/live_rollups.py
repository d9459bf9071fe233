"""Live daily rollups maintained from the event bus with Structured Streaming.

The raw capture is read as a stream of files. Each micro-batch is decoded
with the batch decoder, kept to valid envelopes of the counted subjects,
deduplicated by envelope id (streaming state keyed by id, so a repeat is
dropped however late it arrives), and aggregated per UTC day of the
envelope time in update mode. Each batch's changed days carry their running
totals and are appended as the newest version of those days
(``upsert_by_date``, read back with ``read_rollup``). Versions are times, for
streams and batch refreshes alike, so whichever wrote a day last counts. A
retried batch adds the same values again and a restart from the checkpoint
resumes without double counting; nothing is overwritten.

The id state grows with the number of distinct envelopes; on a cluster use
the RocksDB state store provider so it lives on local disk with checkpointed
snapshots rather than on the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargoscope.operators.events import LOGISTICS_COUNTED, decode_events, payload
from cargoscope.sources.sinks import upsert_by_date
from cargoscope.sources.tables import SCHEMAS

KINDS = {"sales": ("order.created",), "logistics": LOGISTICS_COUNTED}


def bus_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
               pattern: str = "*.parquet") -> DataFrame:
    """The raw bus capture (``subject, received_at, body``) as a stream of Parquet files."""
    reader = spark.readStream.schema(SCHEMAS["bus_event"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _running_totals(raw: DataFrame, kind: str) -> DataFrame:
    d = decode_events(raw)
    d = d.filter(F.col("valid") & F.col("event_type").isin(*KINDS[kind])).dropDuplicates(["event_id"])
    day = F.to_date("event_time").alias("date")
    if kind == "sales":
        amount = F.coalesce(payload("$.total_amount", "decimal(22,2)"), F.lit(0).cast("decimal(22,2)"))
        return d.groupBy(day).agg(F.count(F.lit(1)).alias("total_orders"),
                                  F.sum(amount).cast("decimal(22,2)").alias("total_revenue"))
    et = F.col("event_type")
    return d.groupBy(day).agg(
        F.count_if(et == "logistics.shipment_created").alias("total_shipments"),
        F.count_if(et == "logistics.shipment_delivered").alias("delivered_count"),
        F.count_if(et == "logistics.shipment_returned").alias("failed_count"))


def finish_rows(totals: DataFrame, kind: str) -> DataFrame:
    """Derived columns of the stored rollup row from the running totals."""
    if kind == "sales":
        return totals.withColumn("avg_order_size", F.round(F.col("total_revenue") / F.col("total_orders"), 2)
                                 .cast("decimal(22,2)"))
    return totals.select("date", "total_shipments", "delivered_count", "failed_count",
                         F.lit(0.0).alias("avg_delivery_hours"),
                         F.when(F.col("total_shipments") == 0, F.lit(0.0)).otherwise(
                             F.round(F.lit(100.0) * F.col("delivered_count") / F.col("total_shipments"), 2))
                         .alias("on_time_rate"))


def start_live_rollup(raw: DataFrame, kind: str, rollup_path: str, checkpoint: str | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start the live ``sales`` or ``logistics`` rollup, upserting changed days into ``rollup_path``.

    Without an explicit ``checkpoint`` the stream keeps its progress and
    state under the cluster's shared ``spark.checkpoint.dir``.
    """
    if kind not in KINDS:
        raise ValueError("kind must be 'sales' or 'logistics'")
    if checkpoint is None:
        shared = raw.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not shared:
            raise ValueError("pass a checkpoint folder or set spark.checkpoint.dir")
        checkpoint = f"{shared.rstrip('/')}/live_{kind}_daily"

    def write(batch: DataFrame, epoch: int) -> None:
        upsert_by_date(finish_rows(batch, kind), rollup_path)

    w = (_running_totals(raw, kind).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(write))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
