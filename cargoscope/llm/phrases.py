"""Phrases whose words occur together more often than by chance, mined as relations.

The first relation lists where every word stands; each longer one joins the one
before with itself at adjacent places, counts what it finds and keeps the places
of frequent phrases only. A row of a relation holds the places of one language in
one batch of documents, in order, so that the join needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cargoscope.functions.frames import top_per_group
from cargoscope.llm.common import FILTER_BITS, busy_slots, passing, slices, slot_filter, stored

END = b"\xff"  # marks the end of a piece; no UTF-8 text holds this byte
FOLDED = bytes(0xFF if c in b".,;:!?\n\v\f\r" else 0x20 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
RELATION = "lang string, phrases array<string>, counts array<long>, place binary, phrase binary"  # the last two are 32-bit numbers
COUNTS = "lang string, phrase string, n long"


def _relation(lang: str, phrases: pa.Array, counts: np.ndarray, place: np.ndarray, phrase: np.ndarray) -> pa.RecordBatch:
    """One row; ``place`` is sorted, and ``phrase`` has the number of the phrase that starts there."""
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (phrases, pa.array(counts, pa.int64()))]
    numbers = [pa.array([c.astype(np.int32).tobytes()], pa.binary()) for c in (place, phrase)]
    return pa.RecordBatch.from_arrays([pa.array([lang]), *lists, *numbers], names=["lang", "phrases", "counts", "place", "phrase"])


def word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first relation, of rows (lang, text). Pieces lie apart, so that nothing is adjacent across their ends."""
    for batch in slices(batches, "text", 2 << 20):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            found = pa.array(END.join(own).translate(FOLDED).replace(END, b" \xff ").split(), pa.binary()).dictionary_encode()
            word = found.indices.to_numpy()
            end = found.dictionary.index(END).as_py()
            place = np.flatnonzero(word != end)
            if len(place):
                counts = np.bincount(word)
                words = found.dictionary.to_pylist()
                if end >= 0:
                    counts[end], words[end] = 0, b""
                yield _relation(lang, pa.array(words, pa.binary()).cast(pa.string()), counts, place, word[place])


def _hashes(lang: str, phrases: list[str]) -> np.ndarray:
    seed = xxh64_intdigest(lang.encode(), 42)
    return np.fromiter((xxh64_intdigest(p.encode(), seed) for p in phrases), np.uint64, len(phrases))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def joined(batches: Iterator[pa.RecordBatch], frequent: Broadcast | None) -> Iterator[tuple]:
    """Each relation joined with itself at adjacent places.

    Gives the language, the phrases so far, the places of longer ones, which
    longer phrase starts there, and for each of those its count, its slot and the two phrases that
    make it. ``frequent`` leaves out rare phrases before they are joined.
    """
    for batch in batches:
        for i in range(batch.num_rows):
            lang, phrases = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
            place, phrase = (np.frombuffer(batch.column(c)[i].as_py(), np.int32) for c in (3, 4))
            hashes = _hashes(lang, phrases)
            if frequent:
                kept = passing(frequent.value, _slots(hashes))[phrase]
                place, phrase = place[kept], phrase[kept]
            at = np.flatnonzero(place[1:] == place[:-1] + 1)
            if len(at):
                pairs, longer, counts = np.unique(phrase[at].astype(np.int64) * len(phrases) + phrase[at + 1], return_inverse=True, return_counts=True)
                first, second = np.divmod(pairs, len(phrases))
                mixed = (hashes[first] ^ (hashes[second] >> np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
                yield lang, phrases, place[at], longer, counts, _slots(mixed ^ (mixed << np.uint64(32))), first, second


def extend(relation: DataFrame, least: int, frequent: np.ndarray | None = None) -> DataFrame:
    """The relation of phrases one word longer, without those in slots that hold fewer than ``least`` occurrences."""
    share = relation.sparkSession.sparkContext.broadcast
    words = share(frequent) if frequent is not None else None

    def longer_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for *_, counts, slots, _, _ in joined(batches, words):
            yield slots, counts

    known = share(busy_slots(relation, longer_phrases, least))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, phrases, place, longer, counts, slots, first, second in joined(batches, words):
            kept = passing(known.value, slots)
            if kept.any():
                texts = [f"{phrases[a]} {phrases[b].rpartition(' ')[2]}" for a, b in zip(first[kept].tolist(), second[kept].tolist())]
                own = kept[longer]
                yield _relation(lang, pa.array(texts, pa.string()), counts[kept], place[own], (np.cumsum(kept) - 1)[longer[own]])

    return relation.mapInArrow(write, RELATION)


def counted(relation: DataFrame) -> DataFrame:
    return relation.select("lang", "counts", F.posexplode("phrases").alias("at", "phrase")).groupBy("lang", "phrase").agg(
        F.sum(F.expr("counts[at]")).alias("n")).filter("n > 0")


def collocations(docs: DataFrame, least: int = 100, most_words: int = 5, top: int = 2000, share: int = 100, *, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts end pieces at punctuation and line breaks, words at blanks; A to Z become
    lower-case. A null text is empty, a null language ``und``. Phrases of 2 to
    ``most_words`` words that occur ``a`` >= ``least`` times score 1000 * a * n / (l * r),
    rounded down: ``n`` words in all, ``l`` and ``r`` occurrences of the phrase's two parts, where it is cut at
    its weakest place. A phrase is left out if a longer one that holds it has at
    least ``share`` percent of its occurrences.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    relation = stored(texts.mapInArrow(word_places, RELATION), "phrases-1")
    words = stored(counted(relation), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    levels = [words.filter(F.col("n") >= least)]
    slot = F.shiftrightunsigned(F.xxhash64("lang", "phrase"), 64 - FILTER_BITS).alias("slot")
    frequent = slot_filter(levels[0].select(slot))
    for size in range(2, most_words + 1):
        relation = stored(extend(relation, least, frequent), f"phrases-{size}")
        levels.append(stored(counted(relation).filter(F.col("n") >= least), "frequent"))
        frequent = None
    known = stored(_union(levels).withColumn("words", F.split("phrase", " ")).withColumnRenamed("n", "a"), "phrases")
    return _ranked(known, totals, top, share)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _ranked(known: DataFrame, totals: DataFrame, top: int, share: int) -> DataFrame:
    size = F.size("words")
    longer = known.filter(size > 2).select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))")).alias("phrase"))
    holds = longer.groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    phrases = known.filter(size > 1).join(holds, ["lang", "phrase"], "left").filter(
        F.col("held").isNull() | (100 * F.col("held") < share * F.col("a"))).drop("held")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.expr(
        "transform(sequence(1, size(words) - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') as head, array_join(slice(words, k + 1, size(words)), ' ') as tail))")).alias("cut")
        ).select("lang", "phrase", "a", "cut.*")
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    both = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
    a, left, right, n = (F.col(c).cast("decimal(19,0)") for c in "alrn")
    scored = both.withColumn("score", F.call_function("div", a * n * F.lit(1000).cast("decimal(4,0)"), left * right))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    ranked = top_per_group(weakest.select("lang", "phrase", "cut.*"), ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
