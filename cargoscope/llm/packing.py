"""Packs token ids into sequences of fixed length, in order, by dynamic programming."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.llm.common import slices
from cargoscope.llm.tokens import text_tokenizer

# What a cut costs, in tokens of padding: between documents, after a sentence, anywhere else.
DOCUMENT, SENTENCE, ANYWHERE = 0, 2, 24
GRID = 32            # tokens between the places inside a sentence where it may be cut
WINDOW = 256         # sequences that are planned together
SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cheapest_cuts(points: list[int], costs: list[int], length: int) -> tuple[list[int], list[int]]:
    """For every point the total cost of packing up to it, and the point before it on the best way.

    A sequence may run from one point to any other within ``length``; it costs
    its padding and its last cut. The best start within reach is the head of a
    queue that holds only points no later one beats, so each point enters and
    leaves it once.
    """
    cost, back, queue = [0] * len(points), [0] * len(points), deque([0])
    for i in range(1, len(points)):
        while points[i] - points[queue[0]] > length:
            queue.popleft()
        back[i] = queue[0]
        cost[i] = cost[back[i]] + length + costs[i]  # with the tokens packed so far, which all ways share
        while queue and cost[queue[-1]] >= cost[i]:
            queue.pop()
        queue.append(i)
    return [c - p for c, p in zip(cost, points)], back


def plan(cut_cost: np.ndarray, length: int, last: bool) -> list[int]:
    """Where to cut a row of tokens; ``cut_cost[i]`` is the cost of a cut after token i (or -1: no cut).

    Unless it is the ``last`` of its kind, the end of the row is left for later. At
    the end, what is left over is cut into powers of two, which need no padding.
    """
    n = len(cut_cost)
    points = [0, *(np.flatnonzero(cut_cost >= 0) + 1).tolist()]
    costs = [0, *cut_cost[cut_cost >= 0].tolist()]
    total, back = cheapest_cuts(points, costs, length)
    if last:
        near = [i for i in range(len(points)) if n - points[i] < length]
        at = min(near, key=lambda i: total[i] + ANYWHERE * (n - points[i]).bit_count())
    else:
        at = min((i for i in range(len(points)) if n - points[i] < length), key=total.__getitem__)
    tail, ends = points[at], []
    while at:
        ends.append(points[at])
        at = back[at]
    ends.reverse()
    if not last:
        return ends[:-4]
    for bit in reversed(range(length.bit_length())):
        if (n - tail) >> bit & 1:
            ends.append((ends[-1] if ends else 0) + (1 << bit))
    return ends


class _Packer:
    """Takes documents one after the other and gives out their pieces as soon as cuts are settled."""

    def __init__(self, length: int, ends_sentence: np.ndarray, first_sequence: int):
        self.length, self.ends_sentence, self.sequence = length, ends_sentence, first_sequence
        self.ids, self.costs, self.docs = [], [], deque()  # docs: [key, ids given out, ids held here, all ids]
        self.held = 0

    def add(self, key: object, ids: np.ndarray) -> Iterator[tuple]:
        for at in range(0, len(ids), self.length * WINDOW):
            part = ids[at:at + self.length * WINDOW]
            cost = np.where(self.ends_sentence[part], SENTENCE, -1)
            cost[GRID - 1::GRID] = np.where(cost[GRID - 1::GRID] < 0, ANYWHERE, cost[GRID - 1::GRID])
            cost[-1] = DOCUMENT if at + len(part) == len(ids) else ANYWHERE
            self.ids.append(part)
            self.costs.append(cost)
            self.docs.append([key, at, len(part), len(ids)])
            self.held += len(part)
            if self.held >= self.length * WINDOW:
                yield from self.give(last=False)

    def give(self, last: bool) -> Iterator[tuple]:
        if not self.held:
            return
        ids, costs = np.concatenate(self.ids), np.concatenate(self.costs)
        start = 0
        for end in plan(costs, self.length, last):
            at = start
            while at < end:
                doc = self.docs[0]
                size = min(end - at, doc[2])
                yield doc[0], doc[1], size, ids[at:at + size].tobytes(), doc[3], self.sequence, at - start
                doc[1] += size
                doc[2] -= size
                at += size
                if not doc[2]:
                    self.docs.popleft()
            self.sequence += 1
            start = end
        self.ids, self.costs, self.held = [ids[start:]], [costs[start:]], len(ids) - start


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Sequences of at most ``length`` tokens over all documents: one row per piece of a document.

    ``tokenizer`` is the text of a tokenizer's JSON file; ``end_id`` follows each
    document. A piece has ``key``, ``start`` (its document's ids before it),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` (its place in the sequence). Documents keep the order in
    which they are stored, and each id is in exactly one piece. Cuts fall
    between documents or sentences wherever that costs little padding.

    Each partition is packed by itself, straight from the scan, a window of
    sequences at a time, so nothing is shuffled and memory stays bounded. A null
    or empty text is ``end_id`` alone; repeated rows are packed one by one.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = text_tokenizer(tokenizer)
        packer = _Packer(length, coder.ends_sentence, TaskContext.get().partitionId() << 40)
        kind = None

        def rows(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            if pieces:
                keys, *rest = zip(*pieces)
                types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, kind), *map(pa.array, rest, types)],
                    names=[key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in slices(batches, "text", 2 << 20):
            kind = batch.column(0).type
            for name, ids in zip(batch.column(0).to_pylist(), coder.encode(batch.column(1).to_pylist())):
                yield from rows(list(packer.add(name, np.append(ids, np.uint32(end_id)))))
        yield from rows(list(packer.give(last=True)))

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(packed, f"`{key}` {kind}, {SCHEMA}")
