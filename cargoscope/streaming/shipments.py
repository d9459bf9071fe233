"""New shipments for orders confirmed on the bus, as a stream.

Each micro-batch takes the confirmations it brings (envelope ids already seen
are dropped by streaming state), leaves out orders that have a live shipment
or got one from an earlier batch, gives the others tracking numbers that no
shipment has yet, and appends the new shipments and their
``logistics.shipment_created`` envelopes as the ``epoch=<batch id>`` partition
of the sinks. A retried batch writes only to the sinks that lack its
partition, so a stop and restart never creates a second shipment and never
leaves out its event; nothing is overwritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargoscope.operators import events as ev

CREATED_COLUMNS = ("order_id", "status", "carrier_id", "tracking_number", "recipient_name")


def start_auto_shipments(raw: DataFrame, shipments: DataFrame, orders: DataFrame, carriers: DataFrame,
                         out_path: str, events_path: str | None = None, checkpoint: str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream over raw bus messages; ``shipments`` is the shipment snapshot."""
    spark = raw.sparkSession
    if checkpoint is None:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared:
            raise ValueError("pass a checkpoint folder or set spark.checkpoint.dir")
        checkpoint = f"{shared.rstrip('/')}/auto_shipments"
    fresh = (ev.decode_events(raw, with_body=True)
             .filter(F.col("valid") & (F.col("event_type") == "order.status_changed"))
             .dropDuplicates(["event_id"]))

    def stored(path: str) -> DataFrame | None:
        """What earlier batches wrote, or None before the first; any file system will do."""
        try:
            return spark.read.parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def written(path: str, epoch: int) -> bool:
        rows = stored(path)
        return rows is not None and not rows.filter(F.col("epoch") == epoch).isEmpty()

    def write(batch: DataFrame, epoch: int) -> None:
        if not written(out_path, epoch):
            taken, earlier = shipments.select("order_id", "deleted_at", "tracking_number"), stored(out_path)
            if earlier is not None:
                live = F.lit(None).cast("timestamp").alias("deleted_at")
                taken = taken.unionByName(earlier.filter(F.col("epoch") < epoch).select("order_id", live, "tracking_number"))
            batch.persist()  # several steps read it
            new = ev.auto_shipments(batch, taken, orders, carriers, taken)
            confirmed = ev.confirmed_orders(batch)
            new = new.join(confirmed, "order_id").select(*CREATED_COLUMNS, F.col("confirmed_at").alias("created_at"))
            new.withColumn("epoch", F.lit(epoch)).write.mode("append").partitionBy("epoch").parquet(out_path)
            batch.unpersist()
        if events_path and written(out_path, epoch) and not written(events_path, epoch):
            (ev.shipment_created_events(spark.read.parquet(out_path).filter(F.col("epoch") == epoch))
             .withColumn("epoch", F.lit(epoch)).write.mode("append").partitionBy("epoch").parquet(events_path))

    w = fresh.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
