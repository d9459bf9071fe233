"""Long passages that occur more than once in a corpus, by suffix intervals on a Burrows-Wheeler transform.

Every window of ``least`` bytes belongs to the smallest hash of the short strings
in it, its anchor. Equal windows have equal anchors, so stretches of text meet by
anchor and each task looks for repeats in a small text of its own. Stretches that
are equal as a whole are told by their hashes; only where an anchor has different
ones does their text go to another task, once for all copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cargoscope.llm.common import FILTER_BITS, busy_slots, passing, slices, slot_filter, stored

BASE = 0x9E3779B97F4A7C15  # an odd multiplier for hashes modulo 2^64
ANCHOR = 16                # bytes of a string that can be an anchor
PLACE_BITS = np.uint64(20)  # of a hash, these make room for its place in a chunk of text
STRETCH = 1 << 12          # most windows in a stretch
PIECE = ["whole_anchor", "whole_hash", "times", "start", "anchor", "text"]  # a part of a stretch, which the first two name
SPAN = pa.struct([("begin", pa.int64()), ("end", pa.int64())])


def anchor_size(least: int) -> int:
    return min(ANCHOR, 1 << (least.bit_length() - 1))


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Well mixed hashes of all strings of ``size`` bytes; ``size`` is a power of two."""
    found, length = data.astype(np.uint64) + np.uint64(1), 1
    while length < size:
        found = found[:-length] * np.uint64(pow(BASE, length, 1 << 64)) + found[length:]
        length *= 2
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    length = 1
    while 2 * length <= width:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = width - length
    return np.minimum(values[:len(values) - rest], values[rest:])


def anchor_places(text: bytes, least: int) -> np.ndarray:
    """Where the anchor of a stretch stands in it."""
    hashes = string_hashes(np.frombuffer(text, np.uint8), anchor_size(least)) >> PLACE_BITS
    return np.flatnonzero(hashes == hashes.min())


def core_hashes(data: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """Hashes, never 0, of the strings of ``size`` bytes that begin at ``start``."""
    if not len(start):
        return np.zeros(0, np.uint64)
    power = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, BASE, np.uint64)])
    found = np.lib.stride_tricks.sliding_window_view(data, size)[start].astype(np.uint64) @ power
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32)) | np.uint64(1)


def stretches(text: bytes, least: int, chunk: int = 1 << 15) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First windows, ends and anchors of the runs of windows with one anchor, and a row for each place of an anchor.

    Every window is in one run. A window's anchor stands where the smallest hash
    comes first in it; text that repeats itself has the same anchor in several places.
    A place's row has the number of its run and the hashes of two strings (or 0): all windows
    in which the anchor lies far back hold the first, all others the second.
    """
    size = anchor_size(least)
    half = (least - size + 1) // 2
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - least + 1, chunk):
        hashes = string_hashes(data[at:at + chunk + least - 1], size) >> PLACE_BITS << PLACE_BITS
        found = window_minima(hashes | np.arange(len(hashes), dtype=np.uint64), least - size + 1)
        moved = np.r_[True, found[1:] != found[:-1]]
        anchors = found >> PLACE_BITS
        new = np.r_[True, anchors[1:] != anchors[:-1]]
        new[::STRETCH] = True
        first, low = np.flatnonzero(new), np.flatnonzero(moved | new)
        high = np.r_[low[1:], len(anchors)]
        place = (found[low] & np.uint64((1 << 20) - 1)).astype(np.int64)
        places = np.zeros((len(low), 3), np.uint64)
        places[:, 0] = np.searchsorted(first, low, side="right") - 1
        back, front = place - low >= half, place - high + 1 < half
        places[back, 1] = core_hashes(data[at:], place[back] - half, half + size)
        places[front, 2] = core_hashes(data[at:], place[front], least - half + 1)
        yield at + first, at + np.r_[first[1:], len(anchors)], anchors[first], places


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` (symbols below 512), ordered by at least ``depth`` symbols from there on."""
    n, length = len(data), 7
    padded = np.r_[data, np.zeros(length, data.dtype)].astype(np.int64)
    key = sum(padded[i:n + i] << (9 * (length - 1 - i)) for i in range(length))
    order = np.argsort(key)
    ranked = key[order]
    rank = np.empty(n, np.int64)
    while True:
        same = np.r_[False, ranked[1:] == ranked[:-1]]
        first = np.maximum.accumulate(np.where(same, 0, np.arange(n)))
        rank[order] = first
        tied = np.flatnonzero(same | np.r_[same[1:], False])
        if length >= depth or not len(tied):
            return order
        at = order[tied]
        later = at + length
        key = np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0) + first[tied] * (n + 1)
        again = np.argsort(key)
        order[tied] = at[again]
        ranked = np.arange(n) * -1 - 1
        ranked[tied] = key[again]
        length *= 2


def shared_prefixes(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each whether it shares ``least`` symbols with the one before it.

    Intervals of suffixes with a common prefix grow by one symbol at the front
    through the Burrows-Wheeler transform, all intervals of one length at a time.
    The end of an interval that is seen for the first time with prefixes of n + 1
    symbols parts suffixes that share n. After ``least`` rounds all shorter
    common prefixes are known, and places without one share more.
    """
    n = len(data)
    order = suffix_order(data, least + 1)
    symbols = data[order - 1]
    by_symbol = np.argsort(symbols, kind="stable")
    front = np.empty(n, np.int64)  # where the suffix goes once its preceding symbol is put before it
    front[by_symbol] = np.arange(n)
    same = symbols[by_symbol[1:]] == symbols[by_symbol[:-1]]
    before, after = np.full(n, -1), np.full(n, n)  # the nearest equal symbol on either side
    before[by_symbol[1:][same]] = by_symbol[:-1][same]
    after[by_symbol[:-1][same]] = by_symbol[1:][same]
    known = np.zeros(n + 1, bool)
    known[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        size = high - low
        at = np.arange(size.sum()) + np.repeat(low - np.r_[0, np.cumsum(size[:-1])], size)
        start = np.sort(front[at[before[at] < np.repeat(low, size)]])
        end = np.sort(front[at[after[at] >= np.repeat(high, size)]]) + 1
        new = ~known[end]
        low, high = start[new], end[new]
        if not len(low):
            break
        known[high] = True
    return order, ~known[:n]


def repeated_windows(texts: list[bytes], times: np.ndarray, least: int) -> np.ndarray:
    """For every place in the joined ``texts`` whether its window of ``least`` bytes occurs more than once.

    ``texts`` differ from each other; ``times`` says how often each one occurs. Each text is
    followed by a separator, which no window holds.
    """
    size = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    end = np.cumsum(size)
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.uint16) + np.uint16(1)
    data[end - 1] = 0
    order, joined = shared_prefixes(data, least)
    found = np.zeros(len(data), bool)
    found[order] = joined | np.r_[joined[1:], False]
    found |= np.repeat(times > 1, size)
    return found & (np.arange(len(data)) + least < np.repeat(end, size))


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return edges[::2], edges[1::2]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def repeated_cores(docs: DataFrame, least: int) -> np.ndarray:
    """Bits of the slots of strings around anchors that stand in two places or more.

    No repeat is without its bit. In a huge corpus strings share slots by chance,
    so that more stretches are compared than need be, with the same result.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in slices(batches, "text", 2 << 20):
            found = [places[:, 1:].ravel() for text in batch.column(0).to_pylist() for *_, places in stretches(text, least)]
            if found:
                hashes = np.concatenate(found)
                yield np.unique(_slots(hashes[hashes > 0]), return_counts=True)

    return busy_slots(docs.select("text"), find, 2)


def cut_stretches(docs: DataFrame, least: int) -> DataFrame:
    """All stretches that may hold a repeat: ``digest`` of the document's text, ``start``, ``anchor``, ``text`` and whether the anchor has ``several`` places."""
    known = docs.sparkSession.sparkContext.broadcast(repeated_cores(docs, least))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            rows = []
            for digest, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for first, end, anchors, places in stretches(text, least):
                    run, hashes = places[:, 0].astype(np.int64), places[:, 1:]
                    kept = np.unique(run[((hashes > 0) & passing(known.value, _slots(hashes))).any(axis=1)])
                    several = np.bincount(run)[kept] > 1
                    rows += [(digest, a, h, text[a:b + least - 1], n) for a, b, h, n in zip(
                        first[kept].tolist(), end[kept].tolist(), anchors[kept].view(np.int64).tolist(), several.tolist())]
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], names=["digest", "start", "anchor", "text", "several"])

    return docs.mapInArrow(cut, "digest binary, start long, anchor long, text binary, several boolean")


def different_texts(found: DataFrame, kinds: DataFrame) -> DataFrame:
    """``anchor``, ``text`` and ``times`` of the stretches that must be compared byte by byte.

    These are all stretches of an anchor, if one of them occurs once and may still
    share a part with another or with itself. Others are repeated as a whole or not at all.
    """
    unsettled = kinds.groupBy("anchor").agg(F.min("times").alias("least"), F.count("*").alias("n"), F.max("several").alias("several")).filter(
        "least = 1 and (n > 1 or several)")
    known = found.sparkSession.sparkContext.broadcast(slot_filter(unsettled.select(F.shiftright("anchor", 64 - FILTER_BITS - int(PLACE_BITS)).alias("slot"))))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch.column(0).to_numpy()
            yield batch.filter(pa.array(passing(known.value, anchors >> 64 - FILTER_BITS - int(PLACE_BITS))))

    return found.select("anchor", "text").mapInArrow(choose, "anchor long, text binary").groupBy("anchor", "text").agg(F.count("*").alias("times"))


def part_stretches(hot: DataFrame, least: int, step: int) -> DataFrame:
    """Stretches of crowded anchors, cut finer: up to ``step`` windows that share all but their outer bytes.

    Windows are told apart by how far into them their anchor lies and by the bytes
    that all windows of a piece have in common; these give the piece its new anchor.
    With a step of 1 only equal windows still meet.
    """
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", (1 << 20) * step // least + 1):
            rows = []
            for *kind, times, start, anchor, text in zip(*(c.to_pylist() for c in batch.columns)):
                places = anchor_places(text, least)
                windows = np.arange(len(text) - least + 1)
                place = places[np.searchsorted(places, windows)]
                group = (place - windows) // step
                first = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (place[1:] != place[:-1])])
                for a, b, p, g in zip(first.tolist(), [*first[1:].tolist(), len(windows)], place[first].tolist(), group[first].tolist()):
                    core = text[p - g * step:p - (g + 1) * step + 1 + least]
                    rows.append((*kind, times, start + a, xxh64_intdigest(b"%d %d " % (anchor, g) + core) - (1 << 63), text[a:b + least - 1]))
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], names=PIECE)

    return hot.select(PIECE).mapInArrow(part, ", ".join(f"{c} {'binary' if c == 'text' else 'long'}" for c in PIECE))


def repeated_parts(texts: DataFrame, least: int, portion: int = 1 << 18) -> DataFrame:
    """``anchor``, ``hash`` and repeated byte ranges of stretches ``text`` that occur ``times`` times and meet by ``anchor``.

    Equal rows add up. A hash tells apart the different stretches of one anchor.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _portions(batches, portion):
            anchors, hashes, texts, times = group
            changes = anchors[1:] != anchors[:-1]
            alone = np.r_[True, changes] & np.r_[changes, True]
            # A text alone with its anchor, which it holds once, is repeated as a whole or not at all.
            plain = [one and (n > 1 or len(anchor_places(t, least)) == 1) for one, t, n in zip(alone, texts, times)]
            names = list(zip(anchors.tolist(), hashes))
            rows = [(name, [(0, len(t))]) for name, t, n, one in zip(names, texts, times, plain) if one and n > 1]
            names, several, times = ([v for v, one in zip(values, plain) if not one] for values in (names, texts, times))
            if several:
                begin, end = _runs(repeated_windows(several, np.array(times), least))
                offset = np.cumsum([0, *(len(t) + 1 for t in several)])
                of = np.searchsorted(offset, begin, side="right") - 1
                spans: dict[int, list[tuple[int, int]]] = {}
                for i, a, b in zip(of.tolist(), (begin - offset[of]).tolist(), (end - offset[of]).tolist()):
                    spans.setdefault(i, []).append((a, b + least - 1))
                rows += [(names[i], s) for i, s in spans.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([*(pa.array([r[0][i] for r in rows], pa.int64()) for i in range(2)), pa.array(
                    [[{"begin": a, "end": b} for a, b in r[1]] for r in rows], pa.list_(SPAN))], names=["anchor", "hash", "parts"])

    rows = texts.select("anchor", F.xxhash64("text").alias("hash"), "text", "times")
    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "anchor long, hash long, parts array<struct<begin: long, end: long>>")


def _portions(batches: Iterator[pa.RecordBatch], least_bytes: int) -> Iterator[tuple[np.ndarray, list[int], list[bytes], list[int]]]:
    """Sorted rows (anchor, hash, text, times) in portions that end with an anchor, equal ones added up."""
    held: dict[tuple[int, int, bytes], int] = {}
    size, last = 0, None

    def portion() -> tuple[np.ndarray, list[int], list[bytes], list[int]]:
        anchors, hashes, texts = zip(*held)
        return np.array(anchors), list(hashes), list(texts), list(held.values())

    for batch in slices(batches, "text", 1 << 20):
        for anchor, code, text, times in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= least_bytes and anchor != last:
                yield portion()
                held, size = {}, 0
            last, before = anchor, held.get((anchor, code, text), 0)
            held[anchor, code, text] = before + times
            size += 0 if before else len(text)
    if held:
        yield portion()


def _moved(parts: str) -> Column:
    """Byte ranges of a stretch, counted from where its ``start`` is counted from."""
    return F.transform(parts, lambda p: F.struct((F.col("start") + p["begin"]).alias("begin"), (F.col("start") + p["end"]).alias("end")))


def remove_repeats(docs: DataFrame, least: int = 200, *, key: str = "doc_id", text: str = "text", crowd_bytes: int = 4 << 20) -> DataFrame:
    """``key``, ``n_bytes``, ``removed`` and ``kept`` for every row of ``docs``.

    Texts count as UTF-8 bytes, a null one as empty. Every byte goes that lies in
    a string of ``least`` bytes which also starts anywhere else, in the same row
    or another; repeated rows repeat each other. ``removed`` lists the ranges
    that go, as an array of (begin, end), and ``kept`` has the other bytes, which
    may end within a character. No match spans two rows. Rows with equal texts get
    equal results, whatever their keys.

    Anchors with over ``crowd_bytes`` of different text are parted by what surrounds
    them, until no task gets more than that at once.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("key"), F.unhex(F.md5(body)).alias("digest"), body.alias("text"))
    code = F.xxhash64("text")
    found = stored(cut_stretches(rows.select("digest", "text"), least).withColumns({"hash": code, "size": F.octet_length("text").cast("long")}), "stretches")
    kinds = stored(found.groupBy("anchor", "hash").agg(F.count("*").alias("times"), F.max("size").alias("size"), F.max("several").alias("several")), "stretch-kinds")
    pieces = stored(different_texts(found, kinds).select(
        F.col("anchor").alias("whole_anchor"), code.alias("whole_hash"), "times", F.lit(0).cast("long").alias("start"), "anchor", "text"), "different-stretches")
    for step in (16, 1):
        different = pieces.select("anchor", code.alias("hash"), F.octet_length("text").alias("size")).distinct()
        crowded = stored(different.groupBy("anchor").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).filter(
            (F.col("bytes") > crowd_bytes) & (F.col("n") > 1)).select("anchor"), "crowded-anchors")
        if crowded.isEmpty():
            break
        pieces = stored(pieces.join(crowded, "anchor", "left_anti").select(PIECE).union(
            part_stretches(pieces.join(crowded, "anchor", "left_semi"), least, step)), "different-stretches")
    # Only where an anchor's stretches weigh much, equal ones are counted before they meet.
    busy = stored(pieces.groupBy("anchor").agg(F.sum(F.octet_length("text")).alias("bytes")).filter(F.col("bytes") > crowd_bytes).select("anchor"), "busy-anchors")
    once = pieces.join(busy, "anchor", "left_anti").select("anchor", "text", "times")
    often = pieces.join(busy, "anchor", "left_semi").groupBy("anchor", "text").agg(F.sum("times").alias("times"))
    parts = stored(repeated_parts(once.union(often), least), "repeated-parts")
    shared = pieces.filter("times = 1").select("whole_anchor", "whole_hash", "start", "anchor", code.alias("hash")).join(parts, ["anchor", "hash"]).select(
        F.col("whole_anchor").alias("anchor"), F.col("whole_hash").alias("hash"), _moved("parts").alias("parts"))
    whole = kinds.filter("times > 1").select("anchor", "hash", F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"))).alias("parts"))
    spans = found.select("digest", "start", "anchor", "hash").join(whole.union(shared), ["anchor", "hash"]).select("digest", F.inline(_moved("parts"))).distinct()
    spans = stored(spans.groupBy("digest").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "repeats")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            removed, kept = [], []
            for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                change = np.zeros(len(data) + 1, np.int64)
                for side, step in (("begin", 1), ("end", -1)):
                    np.add.at(change, [s[side] for s in spans or []], step)
                begin, end = _runs(np.cumsum(change[:-1]) > 0)
                removed.append([{"begin": a, "end": b} for a, b in zip(begin.tolist(), end.tolist())])
                kept.append(b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(data)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64()), pa.array(
                removed, pa.list_(SPAN)), pa.array(kept, pa.binary())], names=[key, "n_bytes", "removed", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return rows.join(spans, "digest", "left").select("key", "text", "spans").mapInArrow(
        remove, f"`{key}` {kind}, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary")
