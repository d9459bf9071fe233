"""Live rollups: the stream, stopped and restarted from its checkpoint, equals the batch job."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cargoscope.operators import events
from cargoscope.sources.sinks import read_rollup
from cargoscope.sources.tables import read_table
from cargoscope.streaming.live_rollups import bus_stream, start_live_rollup
from tests.oracle import norm


def split_capture(src: str, dst: str, parts: int) -> list[str]:
    """Write the capture as ``parts`` files in arrival order, the first file repeated at the end."""
    t = pq.read_table(os.path.join(src, "bus_event.parquet")).sort_by("received_at")
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(chunk, p)
        paths.append(p)
    pq.write_table(t.slice(0, n // parts), os.path.join(dst, "staged-repeat.parquet"))
    return paths


@pytest.mark.parametrize("kind", ["sales", "logistics"])
def test_stream_with_restart_equals_batch(spark, kind):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    work = tempfile.mkdtemp(prefix="live-rollup-")
    staged = os.path.join(work, "staged")
    inbox = os.path.join(work, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    files = split_capture(src, staged, 4)
    ckpt, out = os.path.join(work, "checkpoint"), os.path.join(work, "rollup")

    def deliver(names):
        for name in names:
            os.link(name, os.path.join(inbox, os.path.basename(name)))

    def run():
        q = start_live_rollup(bus_stream(spark, inbox, files_per_batch=1), kind, out, ckpt)
        q.awaitTermination()

    deliver(files[:2])
    run()
    deliver(files[2:] + [os.path.join(staged, "staged-repeat.parquet")])
    run()

    raw = read_table(spark, src, "bus_event")
    batch = (events.live_sales_daily if kind == "sales" else events.live_logistics_daily)(
        events.decode_events(raw, with_body=True))
    cols = batch.columns
    got = sorted(tuple(norm(v) for v in r) for r in read_rollup(spark, out).select(*cols).collect())
    want = sorted(tuple(norm(v) for v in r) for r in batch.collect())
    assert len(want) > 0 and got == want


def test_stock_levels_stream_with_late_events_equals_batch(spark):
    from cargoscope.streaming.stock import start_stock_levels
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    work = tempfile.mkdtemp(prefix="stock-levels-")
    staged, inbox = os.path.join(work, "staged"), os.path.join(work, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    files = split_capture(src, staged, 3)
    ckpt, out = os.path.join(work, "checkpoint"), os.path.join(work, "levels")
    for late in (files[1:], [files[0], os.path.join(staged, "staged-repeat.parquet")]):  # the oldest events come last
        for name in late:
            os.link(name, os.path.join(inbox, os.path.basename(name)))
        start_stock_levels(bus_stream(spark, inbox, files_per_batch=1), out, ckpt).awaitTermination()
    batch = events.live_stock_levels(events.decode_events(read_table(spark, src, "bus_event"), with_body=True))
    got = sorted(tuple(r) for r in read_rollup(spark, out, "product_id", "warehouse_id").select(*batch.columns).collect())
    assert len(got) > 0 and got == sorted(tuple(r) for r in batch.collect())


def rows_of(df):
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_auto_shipment_stream_creates_each_shipment_once(spark):
    from cargoscope.streaming.shipments import start_auto_shipments
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    work = tempfile.mkdtemp(prefix="auto-ship-")
    staged, inbox = os.path.join(work, "staged"), os.path.join(work, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    files = split_capture(src, staged, 3)
    # Keep half of the stored shipments so that some confirmed orders lack one.
    ships = read_table(spark, src, "shipment").filter(F.col("order_id") < "8")
    orders, carriers = read_table(spark, src, "customer_order"), read_table(spark, src, "carrier")
    out, evs, ckpt = (os.path.join(work, x) for x in ("new", "events", "checkpoint"))
    for batch in (files[:1], files[1:] + [os.path.join(staged, "staged-repeat.parquet")], []):
        for name in batch:
            os.link(name, os.path.join(inbox, os.path.basename(name)))
        start_auto_shipments(bus_stream(spark, inbox, files_per_batch=1), ships, orders, carriers,
                             out, evs, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    want = events.auto_shipments(events.decode_events(read_table(spark, src, "bus_event"), with_body=True),
                                 ships, orders, carriers)
    assert got.count() == got.select("order_id").distinct().count() > 0
    numbers = got.select("tracking_number").union(ships.select("tracking_number"))
    assert numbers.count() == numbers.distinct().count()
    assert rows_of(got.select("order_id", "carrier_id", "recipient_name")) == rows_of(
        want.select("order_id", "carrier_id", "recipient_name"))
    assert spark.read.parquet(evs).count() == got.count()
