"""Benchmark passages in documents, also reordered ones, by greedy string tiling."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.llm.common import slices, stored

WIDE = "\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af"  # Chinese, Japanese and Korean letters, each a word of its own
WORD = re.compile(rf"[{WIDE}]|[^\W{WIDE}]+")
BASE = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier for hashes of word ids, modulo 2^64
RESULT = "_times long, coverage double, tiles array<struct<item_start: int, doc_start: int, words: int>>"


def rolling(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``size`` ids."""
    total = np.zeros(max(0, len(ids) - size + 1), np.uint64)
    for i in range(size):
        total = total * BASE + ids[i:len(total) + i]
    return total


def tiles(item: np.ndarray, doc: np.ndarray, seeds: list[tuple[int, int]], least: int) -> list[tuple[int, int, int]]:
    """Tiles (item start, doc start, words): the longest match first, none overlapping another on either side.

    ``seeds`` are the places (item, doc) where ``least`` words agree. Seeds in a row
    make one match. A match that marked words cut into is split, and its parts of
    at least ``least`` words wait for their turn.
    """
    runs: dict[int, list[list[int]]] = defaultdict(list)
    for i, j in sorted(seeds):
        if np.array_equal(item[i:i + least], doc[j:j + least]):
            own = runs[j - i]
            if own and own[-1][1] >= i:
                own[-1][1] = i + least
            else:
                own.append([i, i + least])
    waiting = [(start - end, start, start + shift) for shift, own in runs.items() for start, end in own]
    heapify(waiting)
    in_item, in_doc, found = np.zeros(len(item), bool), set(), []
    while waiting:
        size, i, j = heappop(waiting)
        free = [not in_item[i + k] and j + k not in in_doc for k in range(-size)]
        if all(free):
            found.append((i, j, -size))
            in_item[i:i - size] = True
            in_doc.update(range(j, j - size))
            continue
        start = 0
        for k, ok in enumerate([*free, False]):
            if not ok:
                if k - start >= least:
                    heappush(waiting, (start - k, i + start, j + start))
                start = k + 1
    return sorted(found)


class _Items:
    """Benchmark items as word ids, and where each run of ``least`` words occurs in them, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[object, str]], least: int):
        self.vocabulary: dict[str, int] = {}
        self.keys, self.words = [], []
        places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))  # by size of the run
        for key, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in WORD.findall(text.lower())], np.uint64)
            size = min(least, len(ids))
            for at, seed in enumerate(rolling(ids, size).tolist() if size else []):
                places[size][seed].append((len(self.words), at))
            self.keys.append(key)
            self.words.append(ids)
        self.places = {size: (found, np.array(sorted(found), np.uint64)) for size, found in places.items()}

    def matches(self, text: str, coverage: float) -> Iterator[tuple[object, float, list[tuple[int, int, int]]]]:
        doc = np.fromiter(map(self.vocabulary.get, WORD.findall(text.lower()), repeat(0)), np.uint64)
        unknown = np.r_[0, np.cumsum(doc == 0)]
        for size, (places, seeds) in self.places.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            hashes = rolling(doc, size)[starts]
            near = seeds[np.minimum(np.searchsorted(seeds, hashes), len(seeds) - 1)] == hashes
            shared: dict[int, list[tuple[int, int]]] = defaultdict(list)
            for at, seed in zip(starts[near].tolist(), hashes[near].tolist()):
                for item, i in places[seed]:
                    shared[item].append((i, at))
            yield from self._tiled(doc, shared, size, coverage)

    def _tiled(self, doc: np.ndarray, shared: dict[int, list[tuple[int, int]]], least: int, coverage: float) -> Iterator[tuple[object, float, list[tuple[int, int, int]]]]:
        for item, seeds in shared.items():
            words = self.words[item]
            reach = np.zeros(len(words) + 1, np.int64)  # no tiling covers more than what the seeds cover
            np.add.at(reach, [i for i, _ in seeds], 1)
            np.add.at(reach, [i + least for i, _ in seeds], -1)
            if np.count_nonzero(np.cumsum(reach)) >= coverage * len(words):
                found = tiles(words, doc, seeds, least)
                share = sum(n for _, _, n in found) / len(words)
                if share >= coverage:
                    yield self.keys[item], share, found


def find_passages(docs: DataFrame, benchmark: DataFrame, *, least_words: int = 5, coverage: float = 0.5, key: str = "doc_id",
                  text: str = "text", item: str = "item_id", block_bytes: int = 32 << 20) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least the share ``coverage``.

    Columns: ``key``, ``item``, ``coverage`` (the share of the item's words in tiles)
    and ``tiles``. Tiles are runs of at least ``least_words`` equal words, compared
    without case and punctuation; they may come in any order in the document.
    Items with fewer words must occur whole. Null and empty texts match nothing.
    Repeated rows give repeated pairs.

    Tasks get the benchmark in blocks of about ``block_bytes``, equal rows once, one pass over the
    documents for each, whose pairs are stored before the next; so neither tasks
    nor the driver hold more of it, and documents aren't shuffled.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).filter("text is not null")
    items = stored(items.groupBy("item", "text").agg(F.count("*").alias("times")), "benchmark")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    kinds = [docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()]
    found = None
    for block in range(blocks):
        part = [((r["item"], r["times"]), r["text"]) for r in items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]

        def match(batches: Iterator[pa.RecordBatch], part: list[tuple[tuple[object, int], str]] = part) -> Iterator[pa.RecordBatch]:
            known = _Items(part, least_words)
            for batch in slices(batches, "text"):
                rows = [(k, *m) for k, t in zip(*(c.to_pylist() for c in batch.columns)) for m in known.matches(t, coverage)]
                if rows:
                    keys, matched, shares, found_tiles = zip(*rows)
                    item_keys, times = zip(*matched)
                    tile = pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("words", pa.int32())])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, batch.column(0).type), pa.array(item_keys), pa.array(times), pa.array(shares),
                         pa.array([[dict(zip(("item_start", "doc_start", "words"), t)) for t in ts] for ts in found_tiles], pa.list_(tile))],
                        names=[key, item, "_times", "coverage", "tiles"])

        pairs = docs.filter(F.col(text).isNotNull()).select(key, F.col(text).alias("text")).mapInArrow(
            match, f"`{key}` {kinds[0]}, `{item}` {kinds[1]}, {RESULT}")
        pairs = stored(pairs, "passages")
        found = pairs if found is None else found.union(pairs)
    again = found.withColumn("_times", F.explode(F.sequence(F.lit(1).cast("long"), "_times")))
    return again.drop("_times")
