"""Near duplicates by SimHash: fingerprints within a few bits of each other are linked."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cargoscope.llm.common import slices, stored
from cargoscope.llm.components import connected_components, local_components

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SPACE = re.compile(rb"[ \t-\r]")
SEED = 42


def simhash(text: bytes, shingle: int = 3, chunk: int = 1 << 20) -> int:
    """The 64-bit SimHash of a text: each bit as in over half of its shingles' hashes.

    Works through ``chunk`` bytes at a time, so a very long text needs little memory.
    """
    ones, total, at, words = np.zeros(64, np.int64), 0, 0, []
    while at < len(text):
        cut = SPACE.search(text, at + chunk)
        end = cut.start() if cut else len(text)
        words += text[at:end].translate(LOWER).split()
        at = end
        if len(words) < shingle:
            continue
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), np.uint64, len(words) - shingle + 1)
        for part in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
        words = words[len(words) - shingle + 1:]
    if not total and words:
        return xxh64_intdigest(b" ".join(words), SEED)
    return sum(1 << i for i in np.flatnonzero(2 * ones > total).tolist())


def fingerprints(docs: DataFrame, shingle: int = 3, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fp`` (the SimHash as a signed long) of every row; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([simhash(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fp"])

    return docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
                       ).mapInArrow(hashed, "id long, fp long")


def trie_pairs(fps: np.ndarray, groups: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``budget`` bits inside each group.

    ``fps`` is sorted within each group and holds no value twice there. A node
    of the binary trie is a range of the sorted values. All pairs of nodes go
    down together, bit by bit; a pair is dropped once its paths differ in more
    than ``budget`` bits, and compared directly once both nodes hold one value.
    """
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(groups)]
    a0, a1 = first, last
    b0, b1, err = a0, a1, np.zeros(len(a0), np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in range(63, -1, -1):
        keep = (a0 < a1) & (b0 < b1) & (err <= budget) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, err = (x[keep] for x in (a0, a1, b0, b1, err))
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single], b0[single]
        near = np.bitwise_count(fps[x] ^ fps[y]) <= budget
        found.append((x[near], y[near]))
        a0, a1, b0, b1, err = (v[~single] for v in (a0, a1, b0, b1, err))
        if not len(a0):
            break
        ones = np.r_[0, np.cumsum((fps >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        cross = a0 != b0
        nodes = [(a0, am, b0, bm, err), (am, a1, bm, b1, err), (a0, am, bm, b1, err + 1)]
        nodes.append(tuple(v[cross] for v in (am, a1, b0, bm, err + 1)))
        a0, a1, b0, b1, err = (np.concatenate(v) for v in zip(*nodes))
    else:
        keep = (a0 < a1) & (b0 < b1) & (err <= budget) & (a0 != b0)
        found.append((a0[keep], b0[keep]))
    return tuple(np.concatenate(v) for v in zip(*found)) if found else (first, first)


def linked(fps: DataFrame, max_bits: int = 2, *, max_bucket: int = 200_000, split_bits: int = 12) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``id`` whose ``fp`` differ in ``max_bits`` bits or fewer.

    Takes each fingerprint once. Of ``max_bits + 1`` blocks of bits, two such
    fingerprints share at least one, so the trie is cut into subtrees below each
    value of each block, and a subtree joins itself in one task. A subtree of
    over ``max_bucket`` values is cut again into pairs of its nodes
    ``split_bits`` further down whose paths are near enough. Each task returns
    only what ties its groups together, never all pairs of a group.
    """
    blocks = max_bits + 1
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    turned = F.array(*[F.struct(F.lit(i).alias("block"), (
        F.shiftleft("fp", bounds[i]).bitwiseOR(F.shiftrightunsigned("fp", 64 - bounds[i])) if i else F.col("fp")).alias("turn"),
        F.lit(bounds[i + 1] - bounds[i]).alias("width")) for i in range(blocks)])
    rows = fps.select("id", F.explode(turned).alias("t")).select("id", "t.*")
    rows = rows.withColumn("head", F.expr("shiftrightunsigned(turn, 64 - width)"))
    big = rows.groupBy("block", "head").count().filter(F.col("count") > max_bucket).select("block", "head", F.lit(True).alias("big"))
    masks = [m for m in range(1 << split_bits) if m.bit_count() <= max_bits]
    below = F.expr(f"shiftrightunsigned(shiftleft(turn, width), {64 - split_bits})")
    other = F.transform(F.array(*map(F.lit, masks)), lambda m: below.bitwiseXOR(m.cast("long")))
    nodes = F.transform(other, lambda o: F.least(below, o) * (1 << split_bits) + F.greatest(below, o))
    rows = rows.join(big, ["block", "head"], "left").withColumn(
        "node", F.explode(F.when(F.col("big"), nodes).otherwise(F.array(F.lit(-1).cast("long")))))
    rows = rows.select(F.xxhash64("block", "head", "node").alias("bucket"), "turn", "id").repartition("bucket").sortWithinPartitions("bucket")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, turn, ids in _whole_groups(batches):
            x, y = trie_pairs(turn.view(np.uint64), bucket, max_bits)
            label = local_components(len(ids), x, y)
            tied = np.flatnonzero(label != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[label[tied]])], names=["a", "b"])

    return rows.mapInArrow(join, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 1 << 18) -> Iterator[tuple[np.ndarray, ...]]:
    """Sorted rows (bucket, value, id) in portions that end with a bucket, each value in unsigned order."""
    held: list[np.ndarray] = []

    def portion(data: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((data[1].view(np.uint64), data[0]))
        return tuple(np.ascontiguousarray(c[order]) for c in data)

    for batch in batches:
        held.append(np.stack([batch.column(i).to_numpy() for i in range(3)]))
        if sum(h.shape[1] for h in held) >= rows:
            data = np.concatenate(held, axis=1)
            cut = int(np.searchsorted(data[0], data[0][-1]))
            if cut:
                yield portion(data[:, :cut])
            held = [data[:, cut:]]
    if held:
        yield portion(np.concatenate(held, axis=1))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Rows whose fingerprints differ in ``max_bits`` bits or fewer are linked;
    ``component_id`` is the smallest key that links reach, the row's own
    included. A text with fewer words than a shingle is hashed whole; an empty
    or null one has fingerprint zero and is linked like any other. Rows with a
    null key get the component of their fingerprint, null if no row has one.
    """
    signed = stored(fingerprints(docs, shingle, key=key, text=text), "simhash")
    unique = stored(signed.groupBy("fp").agg(F.min("id").alias("id")), "simhash-unique")
    roots = connected_components(linked(unique.filter(F.col("id").isNotNull()), max_bits))
    found = unique.join(roots, F.col("id") == F.col("node"), "left").select("fp", F.coalesce("root", "id").alias("component_id"))
    return signed.join(found, "fp").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
