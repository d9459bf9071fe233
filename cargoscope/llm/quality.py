"""Document quality by ordinal regression on graded ratings."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.llm.common import slices

BUCKETS = 1 << 18
WORD = re.compile(r"\w+")
WIDE = "\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af"  # Chinese, Japanese and Korean letters, written without blanks
PIECES = re.compile(f"[{WIDE}]{{1,2}}|[^{WIDE}]{{1,64}}")
WIDE_LETTER = re.compile(f"[{WIDE}]")
RUNS = re.compile(r"([a-z]+)|([A-Z]+)|([0-9]+)|([^\W\d_]+)")
MOST_TOKENS = 300_000  # whose weights a scoring task remembers
SCALE = 50.0           # shares of tokens are small; fitting works on shares times this


def _bucket(kind: str, value: str = "") -> int:
    return crc32(f"{kind} {value}".encode("utf-8", "replace")) % BUCKETS


ANY_TEXT, REPEAT = _bucket("any"), _bucket("repeat")
PRIOR = 5  # tokens' worth of a weight that all texts share, so that a few words don't decide alone


def tokens_of(text: str) -> list[str]:
    """What stands between blanks; long strings and writing without blanks come in short pieces."""
    tokens = text.split()
    if WIDE_LETTER.search(text) or max(map(len, tokens), default=0) > 64:
        return [piece for token in tokens for piece in PIECES.findall(token)]
    return tokens


def features(token: str) -> list[int]:
    """Hash buckets of what a token shows: its word, how that begins, and its shape (letters, digits and signs)."""
    word = "".join(WORD.findall(token)).lower()
    shape = RUNS.sub(lambda m: "aA0a"[m.lastindex - 1], token)
    return [_bucket("word", word), _bucket("begins", word[:4]), _bucket("begins", word[:5]), _bucket("shape", shape)]


def repeats(tokens: list[str]) -> int:
    """How many tokens equal the one before."""
    return sum(map(eq, tokens, islice(tokens, 1, None)))


@dataclass(frozen=True)
class OrdinalModel:
    """One weight per bucket, shared by all grades, and rising thresholds between the grades.

    A text's score is the mean weight of its tokens, of its repeats and of what all
    texts share. The chance of grade k or better is the logistic function of the
    score less the k-th threshold.
    """

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: list[str], known: dict[str, float]) -> np.ndarray:
        """``known`` keeps the weights of tokens from one call to the next."""
        found = np.zeros(len(texts))
        for i, text in enumerate(texts):
            tokens = tokens_of(text)
            if len(known) > MOST_TOKENS:
                known.clear()
            for token in set(tokens):
                if token not in known:
                    known[token] = float(self.weights[features(token)].sum())
            total = sum(map(known.__getitem__, tokens)) + repeats(tokens) * self.weights[REPEAT] + PRIOR * self.weights[ANY_TEXT]
            found[i] = total / (len(tokens) + PRIOR)
        return found

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score the chances of at least grade 1, 2, and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -30, 30)))


def fit(docs: DataFrame, ratings: DataFrame, grades: int, *, key: str = "doc_id", text: str = "text", grade: str = "grade",
        most_ratings: int = 6_000) -> OrdinalModel:
    """Fit a model on the texts of ``docs`` whose ``ratings`` are from 0 to ``grades`` - 1.

    At most ``most_ratings`` ratings take part, those with the smallest hashes
    of ``key``; the driver gathers their counts of hashed features, not their
    texts. Other grades and nulls are left out. Without any usable row, every
    text scores 0.
    """
    sample = ratings.filter(F.col(key).isNotNull() & F.col(grade).between(0, grades - 1)).select(
        F.col(key).alias("key"), F.col(grade).cast("int").alias("grade")).orderBy(F.xxhash64("key"), "key", "grade").limit(most_ratings)
    rated = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("text is not null").join(F.broadcast(sample), "key")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shares = []
            for value in batch.column(1).to_pylist():
                tokens = tokens_of(value)
                share = Counter({ANY_TEXT: PRIOR, REPEAT: repeats(tokens)})
                for token, n in Counter(tokens).items():
                    for bucket in features(token):
                        share[bucket] += n
                shares.append({bucket: n / (len(tokens) + PRIOR) for bucket, n in share.items()})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([list(s) for s in shares], pa.list_(pa.int32())),
                 pa.array([list(s.values()) for s in shares], pa.list_(pa.float32()))], names=["grade", "buckets", "shares"])

    found = rated.select("grade", "text").mapInArrow(counted, "grade int, buckets array<int>, shares array<float>").toArrow()
    if not found.num_rows:
        return OrdinalModel(np.zeros(BUCKETS, np.float32), np.linspace(-1, 1, grades - 1))
    grade_of, buckets, shares = (found[c].combine_chunks() for c in found.column_names)
    row = np.repeat(np.arange(found.num_rows), buckets.value_lengths().to_numpy())
    return descend(grade_of.to_numpy(), row, buckets.flatten().to_numpy(), shares.flatten().to_numpy() * SCALE, grades)


def descend(grade: np.ndarray, row: np.ndarray, bucket: np.ndarray, value: np.ndarray, grades: int, *,
            steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by gradient steps (Adam) over all rows at once; features in fewer than 3 rows are left out."""
    often = np.bincount(bucket, minlength=BUCKETS)[bucket] >= 3
    row, (used, bucket), value = row[often], np.unique(bucket[often], return_inverse=True), value[often]
    n, cuts = len(grade), grades - 1
    share = np.array([np.mean(grade >= k) for k in range(1, grades)]).clip(0.01, 0.99)
    x = np.r_[np.zeros(len(used)), np.log(1 / share - 1)]  # weights, then thresholds
    first, second = np.zeros_like(x), np.zeros_like(x)
    at = np.arange(n)
    for step in range(1, steps + 1):
        score = np.bincount(row, value * x[:len(used)][bucket], n)
        tail = np.c_[np.ones(n), 1 / (1 + np.exp(np.clip(x[len(used):] - score[:, None], -30, 30))), np.zeros(n)]
        slope = tail * (1 - tail)
        chance = np.maximum(tail[at, grade] - tail[at, grade + 1], 1e-9)
        pull = (slope[at, grade] - slope[at, grade + 1]) / chance
        lift = np.zeros((n, grades + 1))
        lift[at, grade] -= slope[at, grade] / chance
        lift[at, grade + 1] += slope[at, grade + 1] / chance
        gradient = -np.r_[np.bincount(bucket, value * pull[row], len(used)) / n - decay * x[:len(used)], lift[:, 1:cuts + 1].mean(axis=0)]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        x -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        x[len(used):] = np.maximum.accumulate(x[len(used):])
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = x[:len(used)] * SCALE
    return OrdinalModel(weights, x[len(used):])


def grade(docs: DataFrame, model: OrdinalModel, *, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_chance``, the chance of the best grade.

    Columns of these names are replaced. A null, empty or blank text is judged by
    what all texts share. Reads whole texts and needs no shuffle.
    """
    docs = docs.drop("expected_grade", "top_chance")

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in slices(batches, text):
            tails = model.tails(model.scores([t or "" for t in batch.column(text).to_pylist()], known))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])],
                                             names=[*batch.schema.names, "expected_grade", "top_chance"])

    schema = docs.select("*", F.lit(0.0).alias("expected_grade"), F.lit(0.0).alias("top_chance")).schema
    return docs.mapInArrow(graded, schema)
