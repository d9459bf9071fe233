"""Collocations, against counting all phrases of each piece."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cargoscope.llm.common import FILTER_BITS, busy_slots, passing
from cargoscope.llm.phrases import collocations


def by_counting(rows, least, most_words, top, share):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, most_words + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        held = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    held[p[i:i + k]] = max(held[p[i:i + k]], a)
        own = []
        for p, a in frequent.items():
            if not (held[p] and 100 * held[p] >= share * a):
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(own)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize(("least", "top", "share"), [(3, 1_000, 100), (5, 7, 60)])
def test_phrases_equal_counts(spark, least, top, share):
    rng = random.Random(least)
    words = ["a", "B", "Ça", "😀", "x-y", "the", "of", "the"]
    texts = ["".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for w in rng.choices(words, k=rng.randrange(60))) for _ in range(80)]
    rows = [(rng.choice(["en", "fr", None, ""]), t) for t in texts] + [("en", None), ("en", ""), ("de", " .,;\n "), ("fr", "one two three four five six " * 300)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in [*rows, rows[0]]], "lang string, text string, phrase string, n long").repartition(3)
    found = collocations(docs, least, 5, top, share)
    assert sorted(map(tuple, found.collect())) == by_counting([*rows, rows[0]], least, 5, top, share)
    assert collocations(docs.limit(0)).count() == 0


def test_whole_table_equals_counts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    expected = by_counting([(r.lang, r.text) for r in docs.collect()], 100, 5, 2000, 100)
    assert sorted(map(tuple, collocations(docs).collect())) == expected and len(expected) > 50


def test_slots_are_counted_over_all_batches(spark):
    """Occurrences of one slot add up wherever they are found, at both ends of the range of slots too."""
    def found(batches):
        for batch in batches:
            for i in batch.column(0).to_pylist():
                yield np.array([0, i % 7 + 1, 1 << 20, (1 << FILTER_BITS) - 1, 1 << 20]), np.array([1, 1, 70_000, i % 2, 1])

    bits = busy_slots(spark.range(0, 100, 1, 5), found, 15)
    slots = np.array([0, *range(1, 9), 1 << 20, (1 << FILTER_BITS) - 1])
    assert passing(bits, slots).tolist() == [True, True, True, *[False] * 6, True, True]
    assert not passing(busy_slots(spark.range(0), found, 1), slots).any()
