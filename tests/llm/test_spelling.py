"""Spelling variants, against comparing every word with every other."""

import random

from cargoscope.llm.spelling import count_words, group_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def by_comparison(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v), default=None) for w, found in near.items()}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}
    rows = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return rows


def test_variants_equal_pairwise_comparison(spark):
    rng = random.Random(1)
    words = {"".join(rng.choices("abcçé😀", k=rng.randrange(1, 6))): 2 ** rng.randrange(12) for _ in range(500)}
    words |= {"x" * i: 3 ** i for i in range(1, 12)}  # a long way from form to form
    found = {r.word: tuple(r)[1:] for r in group_variants(spark.createDataFrame([*words.items()], "word string, n long")).collect()}
    assert found == by_comparison(words)


def test_words_are_counted_over_all_texts(spark):
    texts = [None, "", "Étude ÉTude étude", "word Word WORD, words' w0rds", "some WORDS and words", "étude " * 50_000, "x" * 70_000 + " 12345"]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n long").repartition(3)
    assert {r.word: r.n for r in count_words(docs, 5, 2).collect()} == {"étude": 50_001, "words": 3, "Étude": 2}


def test_texts_are_changed_in_the_pass_that_counts(spark):
    docs = spark.createDataFrame([(1, "Étude words"), (2, None), (None, "words")], "doc_id long, text string")
    counts = count_words(docs, 5, 1, change=lambda doc, text: text + " étude" * (doc or 3))
    assert {r.word: r.n for r in counts.collect()} == {"Étude": 1, "words": 2, "étude": 6}


def test_empty_tables(spark):
    assert count_words(spark.createDataFrame([], "text string")).count() == 0
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
