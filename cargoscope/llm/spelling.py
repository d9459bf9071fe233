"""Spelling variants of the same word, found through words written in a reduced alphabet."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.llm.common import slices, stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SYMBOLS = 5    # more make the neighbourhoods larger, fewer let more unlike words meet
MIX = (6, 37)  # code points times the first, modulo the second, spread frequent letters evenly over the symbols
BASE = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3, *, text: str = "text", key: str = "doc_id",
                change: Callable[[object, str], str] | None = None) -> DataFrame:
    """``word`` and ``n`` for the runs of Latin letters that occur at least ``least_count`` times in all texts.

    Only A to Z become lower-case. A null text has no words. Occurrences are
    summed per batch before they are shuffled, so a frequent word is no burden.
    ``change`` makes the text to count of a row's ``key`` and text, in the same pass.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            texts = batch.column(0).to_pylist()
            if change:
                texts = (change(k, t.decode()).encode() for k, t in zip(batch.column(1).to_pylist(), texts))
            found = Counter(chain.from_iterable(LETTERS.findall(t.lower().decode()) for t in texts))
            words = [w for w in found if len(w) >= least_letters]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], names=["word", "n"])

    texts = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"), *([F.col(key).alias("key")] if change else []))  # lower() leaves bytes of other letters alone
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def codes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each reduced word, and in a row the numbers of all that one inserted, deleted or replaced symbol makes of it.

    ``symbols`` has a word per row, all of one length, with symbols from 1 on. The
    numbers are polynomials in BASE modulo 2^64.
    """
    count, length = symbols.shape
    power = np.cumprod(np.r_[np.uint64(1), np.full(length + 1, BASE)])
    terms = symbols * power[:length]
    before = np.c_[np.zeros(count, np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)]
    after = np.zeros((count, length + 1), np.uint64)  # the rest from each place on, as if it began there
    for i in reversed(range(length)):
        after[:, i] = symbols[:, i] + after[:, i + 1] * BASE
    found = [before[:, -1:], before[:, :-1] + after[:, 1:] * power[:length]]
    for symbol in range(1, SYMBOLS + 1):
        upto = before + np.uint64(symbol) * power[:length + 1]
        found += [upto + after * power[1:], upto[:, :-1] + after[:, 1:] * power[1:length + 1]]
    return before[:, -1], np.concatenate(found, axis=1)


def _reduced(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and symbols of the words of each length."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(size) - size
    symbols = letters * np.uint64(MIX[0]) % np.uint64(MIX[1]) % np.uint64(SYMBOLS) + np.uint64(1)
    for length in np.unique(size).tolist():
        at = np.flatnonzero(size == length)
        yield at, symbols[start[at, None] + np.arange(length)]


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column(0).to_pylist()
        found = np.zeros(len(words), np.uint64)
        for at, symbols in _reduced(words):
            found[at] = codes(symbols)[0]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.view(np.int64))], names=["word", "n", "code"])


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "word", 1 << 16):
        for _, symbols in _reduced(batch.column(0).to_pylist()):
            code, near = codes(symbols)
            near.sort(axis=1)
            new = np.c_[np.ones(len(near), bool), near[:, 1:] != near[:, :-1]]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(code, new.sum(axis=1)).view(np.int64)), pa.array(near[new].view(np.int64))], names=["code", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and their numbers ``n`` and ``other_n`` for all pairs one edit apart, from both sides.

    Words one edit apart are at most one edit apart in the reduced alphabet too.
    So every reduced word's neighbourhood is looked up among the reduced words,
    and what lies behind them is compared letter by letter.
    """
    words = stored(words.select("word", "n").mapInArrow(_coded, "word string, n long, code long"), "words")
    reduced = words.groupBy("code").agg(F.min("word").alias("word"))
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # neighbourhoods weigh about 100 times what their words do
    met = reduced.select("word").repartition(tasks, F.xxhash64("word")).mapInArrow(_neighbourhoods, "code long, near long").join(
        reduced.select(F.col("code").alias("near")), "near")
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("code").alias("near"))
    pairs = words.join(met, "code").join(others, (met["near"] == others["near"]) & (F.levenshtein("word", "other", 1) == 1))
    return pairs.select("word", "n", "other", "other_n")


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of ``words`` (``word``, ``n``).

    A word's ``form`` is the most frequent word one edit away, of equals the first
    by code points, if it is at least ``ratio`` (2 or more) times as frequent; else null.
    ``root`` is the last word on the way from form to form. Words must be
    distinct and not null, as ``count_words`` returns them.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    known = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(fits, F.col("best.other")).alias("form"),
        F.when(fits, -F.col("best.less")).alias("form_n")), "forms")
    links = known.filter("form is not null").select("word", F.col("form").alias("root"))
    # Each form is `ratio` times as frequent as the word before it, which bounds the way; each round doubles what is known of it.
    longest = int(known.agg(F.max("n") / F.min("n")).first()[0] or 1).bit_length()
    for _ in range(longest.bit_length()):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return known.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
