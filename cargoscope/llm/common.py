"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_BITS = 28  # a filter of 2^28 slots takes 32 MB, whatever the input
PART_BITS = 16    # of a slot, these tell its place within a part; the slots of a part are counted together


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path below ``spark.checkpoint.dir``, which driver and executors share.

    Only a local session may leave that setting empty; it then gets a
    temporary folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read again.

    Later steps then neither repeat the work nor depend on any executor.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``max_bytes`` at most (or one row)."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def slot_filter(slots: DataFrame) -> np.ndarray:
    """A filter of the slots in the long column ``slot`` (below 2^28), for ``passing``.

    Things are dealt to slots by a hash. A filter says for sure what is not among
    them; it lets about one in 64 others pass too, and more once most slots are
    taken, so callers must come to the same result then, only with more work. It
    takes 32 MB at most.
    """
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return _narrowed(bits)


def _narrowed(bits: np.ndarray) -> np.ndarray:
    taken = int(np.bitwise_count(bits).sum(dtype=np.int64))
    while len(bits) > max(1, 2 * taken):
        bits = bits[:len(bits) // 2] | bits[len(bits) // 2:]
    return bits


def busy_slots(rows: DataFrame, find: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]], least: int) -> np.ndarray:
    """A ``slot_filter`` of the slots that are found ``least`` times or more in all ``rows``.

    ``find`` gives slots and how often each was found. They are shuffled in
    parts, many slots to a row, which takes a few bytes for each of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for found in find(batches):
            held.append(found)
            size += len(found[0])
            if size >= 1 << 19:
                yield _parts(held)
                held, size = [], 0
        if size:
            yield _parts(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, np.zeros(1 << PART_BITS, np.int64)
        for batch in batches:
            for part, slots, counts in zip(*batch.columns):
                if part.as_py() != last:
                    if last is not None:
                        yield _busy(last, total >= least)
                    last = part.as_py()
                    total[:] = 0
                total[np.frombuffer(slots.as_buffer(), np.uint16)] += np.frombuffer(counts.as_buffer(), np.uint32)
        if last is not None:
            yield _busy(last, total >= least)

    parts = rows.mapInArrow(count, "part int, slots binary, counts binary").repartition("part").sortWithinPartitions("part")
    found = parts.mapInArrow(add, "part int, bits binary").toArrow()
    bits = np.zeros((1 << (FILTER_BITS - PART_BITS), 1 << (PART_BITS - 6)), np.int64)
    for part, own in zip(*found.columns):
        bits[part.as_py()] = np.frombuffer(own.as_buffer(), np.int64)
    return _narrowed(bits.ravel())


def _parts(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    slots, counts = map(np.concatenate, zip(*found))
    slots, at = np.unique(slots, return_inverse=True)
    counts = np.bincount(at, counts)
    parts, first = np.unique(slots >> PART_BITS, return_index=True)
    ends = np.r_[first, len(slots)]
    columns = [pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer((ends * kind().itemsize).astype(np.int32)), pa.py_buffer(values.astype(kind))])
               for values, kind in ((slots & ((1 << PART_BITS) - 1), np.uint16), (counts, np.uint32))]
    return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *columns], names=["part", "slots", "counts"])


def _busy(part: int, busy: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(busy, bitorder="little").tobytes()], pa.binary())], names=["part", "bits"])


def passing(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which of ``slots`` have their bit in a ``slot_filter``."""
    return (bits[slots >> 6 & (len(bits) - 1)] >> (slots & 63) & 1).astype(bool)
