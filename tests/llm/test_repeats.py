"""Repeated passages, against counting every window."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from cargoscope.llm.repeats import remove_repeats, repeated_windows, stretches


def kept_by_counting(texts, least):
    seen = Counter(t[i:i + least] for t in texts for i in range(len(t) - least + 1))
    kept = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - least + 1):
            if seen[text[i:i + least]] > 1:
                gone[i:i + least] = b"\1" * least
        kept.append(bytes(b for b, g in zip(text, gone) if not g))
    return kept


def test_repeated_windows_equal_counts():
    rng = random.Random(1)
    for _ in range(150):
        least, letters = rng.choice([1, 2, 3, 5, 8, 17]), rng.choice([1, 2, 3, 20])
        texts = list({bytes(rng.choices(range(letters), k=rng.randrange(60))) for _ in range(6)})
        texts = list({*texts, texts[0] * 3})
        times = [rng.choice([1, 1, 1, 2]) for _ in texts]
        seen = Counter()
        for text, n in zip(texts, times):
            for i in range(len(text) - least + 1):
                seen[text[i:i + least]] += n
        expected = [i + least <= len(t) and seen[t[i:i + least]] > 1 for t in texts for i in range(len(t) + 1)]
        assert repeated_windows(texts, np.array(times), least).tolist() == expected


def test_every_window_is_in_one_stretch_and_equal_windows_share_an_anchor():
    text = "".join(random.Random(2).choices("abcdefgh", k=3_000)).encode()
    text = text + b"x" * 9_000 + text[:1_500]
    anchor = {}
    for chunk in (1 << 15, 1_000):
        covered = []
        for run in stretches(text, 100, chunk):
            for a, b, found, _ in zip(*(part.tolist() for part in run)):
                covered += range(a, b)
                assert all(anchor.setdefault(text[i:i + 100], found) == found for i in range(a, b))
        assert covered == list(range(len(text) - 99))


def test_short_common_strings_are_no_repeats():
    """Strings around anchors tell a passage found twice from a short phrase found often."""
    rng = random.Random(4)
    phrases = "".join("a common phrase of some length" + "".join(rng.choices("abcdefgh", k=90)) for _ in range(30)).encode()
    passage = "".join(rng.choices("abcdefgh", k=400)).encode()

    def repeated(text):
        hashes = np.concatenate([places[:, 1:].ravel() for *_, places in stretches(text, 200)])
        return max(Counter(hashes[hashes > 0].tolist()).values()) > 1

    assert not repeated(phrases) and repeated(passage + phrases + passage)


@pytest.mark.parametrize("crowd_bytes", [4 << 20, 300])
def test_kept_bytes_equal_counting(spark, crowd_bytes):
    """Also where anchors are crowded, with null, empty, periodic, repeated and multi-byte texts and clashing columns."""
    rng = random.Random(3)
    common = "".join(rng.choices("abc é", k=60))
    texts = ["".join(rng.choices("abcdefgh é", k=rng.randrange(300))) for _ in range(40)]
    texts += [t[:40] + common[rng.randrange(20):] + t[60:] for t in texts] + texts[:5] + ["ab" * 700, "x" * 5_000, "long 😀 line\n" * 3_000, None, ""]
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], "doc_id long, text string, digest string, anchor long")
    rows = {r.doc_id: r for r in remove_repeats(docs, 20, crowd_bytes=crowd_bytes).collect()}
    assert [bytes(rows[i].kept) for i in range(len(texts))] == kept_by_counting([(t or "").encode() for t in texts], 20)
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.begin for s in r.removed) for r in rows.values())
    assert remove_repeats(docs.limit(0), 20).count() == 0


def test_rows_with_repeated_and_null_ids(spark):
    rows = [(1, "a text of twenty-six bytes"), (1, "a text of twenty-six bytes"), (None, "another text, found once"), (None, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 20).collect()
    assert sorted((str(r.doc_id), r.n_bytes, len(r.kept)) for r in found) == [("1", 26, 0), ("1", 26, 0), ("None", 0, 0), ("None", 24, 24)]


def test_whole_table_equals_counting(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()} == dict(zip(texts, kept_by_counting([*texts.values()], 200)))
