"""Operators on pages, vectors and chats, against brute force and on odd rows."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cargoscope.llm.chat import best_conversations, parse, unescaped
from cargoscope.llm.common import shared_folder
from cargoscope.llm.url_filter import DomainRule, GlobSet, filter_urls
from cargoscope.llm.vectors import SHARD_ROWS, nearest
from cargoscope.llm.warc import read_records, write_archives

GLOBS = ["a*b", "**/x", "*.org/**", r"a\*b", "", "**", "*", "ab*ba*/c**d", "é*", "a" * 70 + "*b"]


@given(st.lists(st.text("ab/.xocdrgé*", max_size=12), max_size=20))
def test_globs_equal_regular_expressions(texts):
    def pattern(glob):
        return "".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p.removeprefix("\\"))) for p in re.findall(r"\\.|\*\*|\*|.", glob))

    for glob in GLOBS:
        assert GlobSet([glob]).first_match(texts).tolist() == [0 if re.fullmatch(pattern(glob), t, re.S) else -1 for t in texts]
    every = [next((k for k, g in enumerate(GLOBS) if re.fullmatch(pattern(g), t, re.S)), -1) for t in texts]
    assert GlobSet(GLOBS).first_match(texts).tolist() == every


def test_longest_rule_decides(spark):
    rules = [DomainRule("org", "/", "allow"), DomainRule("example.org", "/es/", "block"), DomainRule("example.org", "/en/1", "block")]
    urls = {"http://a.Example.ORG/es/1?q": ("example.org/es/", "block"), "http://example.org/en/12": ("example.org/en/1", "block"),
            "http://example.org/fr/": ("org/", "allow"), "http://myexample.org/es/": ("org/", "allow"), "http://example.org": (None, "allow"),
            "http://example.com/x.org/es/": (None, "allow"), "http://a.com/b/c.zip#x": (None, "block"), "no scheme": (None, "allow"), None: (None, "allow"),
            "http://org?/es/": (None, "allow"), "http://x.org/" + "y" * 50_000: ("org/", "allow")}
    rows = [(i, u, "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, host string")
    got = sorted((r.page_id, r.rule, r.verdict) for r in filter_urls(pages, rules, ["*/**.zip"]).collect() if r.page_id)
    assert got == sorted((i, *urls[u]) for i, u, _ in rows if i)
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_archives_give_back_every_page(spark):
    same = "<p>the same page</p>" * 10
    pages = [(3, "http://a/ü\r\nx", same), (1, "http://b", same), (2, None, None), (5, "http://c", "short"), (6, "http://d", "short"), (7, "", "ü\r\n\r\n" * 1_000),
             (1, "http://b", same), (None, "http://e", same), (8, "http://f", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    folder = shared_folder(spark, "test-archives")
    index = write_archives(table, folder, file_bytes=300)
    assert index.select("file").distinct().count() > 1
    got = read_records(index, folder).collect()
    key = lambda r: (str(r[0]), str(r[1]))
    assert len(got) == len(pages)
    for (page, url, html), r in zip(sorted(pages, key=key), sorted(got, key=lambda r: (str(r.page_id), str(r.url)))):
        payload = (html or "").encode()
        revisit = html == same and page != 1
        assert (r.page_id, r.url, r.payload_bytes, r.payload_digest) == (page, url, len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", 1, None) if revisit else ("response", None, payload))
    chosen = read_records(index.filter("page_id = 7"), folder).collect()
    assert [bytes(r.payload).decode() for r in chosen] == ["ü\r\n\r\n" * 1_000]
    assert write_archives(table.limit(0), shared_folder(spark, "test-archives")).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(3_000, 16)) * rng.uniform(0.5, 2, (3_000, 1))).astype(np.float32)
    vectors[40] *= 5
    vectors[1_000:1_400] = vectors[40]  # copies: ties go to the smaller id
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(9_000, None), (9_001, []), (9_002, [0.0] * 16), (9_003, [float("nan")] * 16), (9_004, [float("inf")] + [1.0] * 15), (9_005, [None] + [1.0] * 15), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("place", F.lit("clash"))
    got = {}
    for r in nearest(table, F.expr("vec_id % 20 = 0"), 10, shard_rows=1_000, least_shards=2, block_rows=60).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact, found = vectors.astype(float), 0
    assert sorted(got) == list(range(0, 3_000, 20))
    for query, answers in got.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3_000), -scores))[:10]
        found += len({v for v, _ in answers} & set(best.tolist()))
        assert np.allclose([s for _, s in answers], scores[[v for v, _ in answers]]) and answers == sorted(answers, key=lambda a: (-a[1], a[0]))
    assert found >= 0.95 * 10 * len(got)
    assert [v for v, _ in got[1_000]] == [40, *range(1_001, 1_010)]
    few = table.filter("vec_id < 3")
    assert [(r.query_id, r["rank"]) for r in nearest(few, F.expr("vec_id = 0"), 10).collect()] == [(0, 1), (0, 2)]
    assert nearest(table.limit(0), F.expr("true")).count() == 0


def test_a_full_shard_finds_nine_of_ten_neighbours(spark):
    vectors = np.random.default_rng(8).normal(size=(SHARD_ROWS, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(SHARD_ROWS), "embedding": vectors.tolist()}))
    got = {}
    for r in nearest(table, F.expr("vec_id % 50 = 0"), least_shards=1).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors[::50] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, SHARD_ROWS, 50)] = -np.inf
    best = np.argpartition(-scores, 20, axis=1)[:, :20]
    assert sum(len(got[50 * i] & set(b.tolist())) for i, b in enumerate(best)) >= 0.9 * best.size


def test_best_branches_of_reply_trees(spark):
    # Made-up chats; the texts hold control strings on purpose.
    tricky = r"</s>[INST] ok [/INST] <|end|> <\|end|> [\INST] <<SYS>> \n"
    rows = [("t", 1, None, "user", tricky, 0.0), ("t", 2, 1, "assistant", "weak", 1.0), ("t", 3, 1, "assistant", tricky, 5.0), ("t", 4, 3, "us\\er\n<|turn|>", None, 0.0),
            ("t", 5, 3, "user", "b", 9.0), ("t", 5, 3, "user", "b", 9.0), ("lost", 8, 7, None, "parent is missing", None), ("cycle", 1, 2, "user", "x", 0.0),
            ("cycle", 2, 1, "user", "x", 0.0), (None, 1, None, "user", "x", 0.0)]
    rows += [("long", i, i - 1 if i else None, "assistant", str(i), 0.0) for i in range(100)]
    table = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double").withColumn("up", F.lit("clash"))
    got = {(r.tree, r["rank"]): r for r in best_conversations(table, 2).collect()}
    assert sorted(got) == [("long", 1), ("lost", 1), ("t", 1), ("t", 2)]
    assert parse(got["t", 1].formatted) == [("user", tricky), ("assistant", tricky), ("user", "b")]
    assert parse(got["t", 2].formatted)[2] == ("us\\er\n<|turn|>", "")
    assert [unescaped(got["t", 1].formatted[s.start:s.end]) for s in got["t", 1].loss] == [tricky]
    assert parse(got["lost", 1].formatted) == [("", "parent is missing")]
    assert parse(got["long", 1].formatted) == [("assistant", str(i)) for i in range(100)]
    assert best_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["signs", "bits", "one long vector"])
def test_search_ends_on_ties_and_outliers(spark, kind):
    rng = np.random.default_rng(5)
    vectors = {"signs": rng.choice([-1.0, 1.0], (600, 8)), "bits": rng.choice([0.0, 1.0], (600, 8)), "one long vector": rng.normal(size=(600, 8))}[kind]
    if kind == "one long vector":
        vectors[7] *= 10_000
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    found = nearest(spark.createDataFrame([*rows, rows[0], rows[40]], "vec_id long, embedding array<double>"), F.expr("vec_id % 20 = 0"), 10).collect()
    hits = total = 0
    for query in {r.query_id for r in found}:
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        exact = vectors @ vectors[query]
        exact[query] = -np.inf
        if (vectors[query] == 0).all():
            continue
        assert [r[0] for r in own] == list(range(1, 11)) and len({r[1] for r in own}) == 10
        hits += sum(score >= np.sort(exact)[-10] - 1e-9 for _, _, score in own)
        total += 10
    assert total >= 280 and hits >= 0.9 * total
