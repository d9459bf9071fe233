"""Secrets in texts: known patterns, and strings that pass for random; DataFrame operations only."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoscope.llm.common import stored

# kind: pattern, the group whose length counts, and its least length
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_LEAST = 20
RANDOM = rf"[A-Za-z0-9+/_=-]{{{RANDOM_LEAST},}}"
CLASS_CHANGES = r"[0-9](?=[^0-9])|[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[^A-Za-z0-9](?=[A-Za-z0-9])"
MARK = "\x01"
KINDS = [*PATTERNS, "random"]

# Ordinary long strings (words, paths, identifiers): how often two characters are equal, and how often neighbours
# are of different classes (digits, lower case, upper case, signs), with letters of one case or as inNamesLikeThis.
ORDINARY_EQUAL, ONE_CASE_CHANGES, MIXED_CHANGES = 0.07, 0.12, 0.35
MOST_BITS = 3000  # scores are counted up to p = 10^-300


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _walk(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], out: str) -> Column:
    """``at`` after the last item, and what ``step`` gives for each item, given ``at`` after the one before.

    Appending copies an array, so results are gathered in blocks of about the
    square root of their number: long lists take little more time per item than short ones.
    """
    def blocks(items: Column) -> Column:
        size = F.greatest(F.size(items), F.lit(1))
        length = F.ceil(F.sqrt(size)).cast("int")
        return F.transform(F.sequence(F.lit(0), F.floor((size - 1) / length).cast("int")), lambda b: F.slice(items, b * length + 1, length))

    def add(state: Column, item: Column) -> Column:
        at, value = step(state["at"], item)
        return F.struct(at.alias("at"), F.array_append(state["out"], value).alias("out"))

    def add_block(state: Column, block: Column) -> Column:
        done = F.aggregate(block, F.struct(state["at"].alias("at"), F.array().cast(f"array<{out}>").alias("out")), add)
        return _let(done, lambda d: F.struct(d["at"].alias("at"), F.array_append(state["out"], d["out"]).alias("out")))

    return F.aggregate(_let(items, blocks), F.struct(start.alias("at"), F.array().cast(f"array<array<{out}>>").alias("out")), add_block,
                       lambda state: F.struct(state["at"].alias("at"), F.flatten(state["out"]).alias("out")))


def _found(text: Column, pattern: str, group: int) -> Column:
    """The non-overlapping matches, each with the text before it (``gap``) and the part whose length counts; last, what follows them."""
    return F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """Places (start, end, found) of the non-overlapping matches whose group is long enough.

    What lies between matches comes from splitting at them, and gives their positions.
    """
    kind = "struct<start: int, end: int, found: string, size: int>"

    def place(at: Column, m: Column) -> tuple[Column, Column]:
        start = at + F.length(m["gap"])
        end = start + F.length(m["found"])
        return end, F.struct(start.alias("start"), end.alias("end"), m["found"].alias("found"), F.length(m["part"]).alias("size"))

    spans = _walk(F.filter(_found(text, pattern, group), lambda m: m["found"].isNotNull()), F.lit(0), place, kind)["out"]
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["size"] >= least)).otherwise(F.array().cast(f"array<{kind}>"))


def _hidden(text: Column) -> Column:
    """The text with a mark in place of every character of a known secret.

    A sign that joins a string to a known secret is hidden too: it belongs to
    neither, and would hide the string's alphabet. A hexadecimal string that
    lost its last character to the name of the next secret still counts as one.
    """
    def hide(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
        def marked(m: Column) -> Column:
            known = F.when(F.length(m["part"]) >= least, F.repeat(F.lit(MARK), F.length(m["found"]))).otherwise(m["found"])
            return F.concat(m["gap"], F.coalesce(known, F.lit("")))

        return lambda t: F.when(t.rlike(pattern), F.array_join(F.transform(_found(t, pattern, group), marked), "")).otherwise(t)

    for known in (*list(PATTERNS.values())[:2], (rf"[0-9a-f]{{24,}}|[0-9a-f]{{23}}(?={MARK})", 0, 0)):
        text = _let(text, hide(*known))
    return F.regexp_replace(text, rf"(?<={MARK})[+/_=-]|[+/_=-](?={MARK})", MARK)


def _ranked(kind: str) -> Callable[[Column], Column]:
    """A match as a span that sorts by start, then by the order of kinds."""
    return lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))


def _tail(z: Column) -> Column:
    """-10 log10 of (an upper bound of) the chance that a standard normal value exceeds ``z``."""
    bits = (z * z / 2 + F.log(z * math.sqrt(2 * math.pi))) * (10 / math.log(10))
    return F.when(z > 1, F.least(bits, F.lit(float(MOST_BITS)))).otherwise(F.lit(0.0))


def randomness(value: Column) -> Column:
    """How surely a string is random and not ordinary writing: -10 log10 p, or 0 if it fails a test of randomness.

    The alphabet is inferred from the characters (decimal, hexadecimal, base32
    or base64). A random string spreads evenly over it (chi-squared), changes
    between classes of characters at the rate the alphabet implies (runs), and
    shows no correlation of neighbours. What passes all three is scored by how
    unlikely its evenness and its changes are for ordinary strings of its
    length. Digits alone score 0: numbers look random too.
    """
    n = F.length(value).cast("double")
    chars = F.split(value, "")
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    changes = F.regexp_count(value, F.lit(CLASS_CHANGES)).cast("double")
    sums = F.aggregate(
        F.filter(chars, lambda c: c != ""), F.struct(*[F.lit(0.0).alias(x) for x in ("last", "x", "xx", "xy", "first")]),
        lambda a, c: F.struct(F.ascii(c).cast("double").alias("last"), (a["x"] + F.ascii(c)).alias("x"),
                              (a["xx"] + F.ascii(c) * F.ascii(c)).alias("xx"), (a["xy"] + a["last"] * F.ascii(c)).alias("xy"),
                              F.when(a["first"] == 0, F.ascii(c).cast("double")).otherwise(a["first"]).alias("first")))
    alphabet = (F.when(value.rlike("^[0-9]+$"), F.struct(F.lit(10.0).alias("size"), F.lit(0.0).alias("changes")))
                .when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.struct(F.lit(16.0).alias("size"), F.lit(0.469).alias("changes")))
                .when(value.rlike("^[A-Z2-7]+=*$"), F.struct(F.lit(32.0).alias("size"), F.lit(0.305).alias("changes")))
                .otherwise(F.struct(F.lit(64.0).alias("size"), F.lit(0.644).alias("changes"))))
    pairs = n * (n - 1)

    def evenness(equal: Column) -> Column:
        return (squares - n - pairs * equal) / F.sqrt(2 * pairs * equal * (1 - equal))

    def run_rate(rate: Column) -> Column:
        return (changes - (n - 1) * rate) / F.sqrt((n - 1) * rate * (1 - rate))

    def judged(a: Column) -> Column:
        mean = sums["x"] / n
        spread = sums["xx"] - n * mean * mean
        # sum of (x[i] - mean) * (x[i + 1] - mean) over neighbours
        joint = sums["xy"] - mean * (2 * sums["x"] - sums["first"] - sums["last"]) + (n - 1) * mean * mean
        serial = F.when(spread > 0, joint / spread * F.sqrt(n)).otherwise(F.lit(99.0))
        passes = (a["size"] > 10) & (evenness(1 / a["size"]) < 4) & (F.abs(run_rate(a["changes"])) < 4) & (F.abs(serial) < 4)
        ordinary = F.when(a["size"] > 32, MIXED_CHANGES).otherwise(ONE_CASE_CHANGES)
        surprise = (run_rate(ordinary) - F.when(a["size"] > 16, evenness(F.lit(ORDINARY_EQUAL))).otherwise(F.lit(0.0))) / F.when(
            a["size"] > 16, F.lit(math.sqrt(2))).otherwise(F.lit(1.0))
        return F.when(passes, _tail(surprise)).otherwise(F.lit(0.0))

    return F.element_at(F.transform(F.array(alphabet), judged), 1)


def _threshold(scores: DataFrame, false_share: float) -> int:
    """The lowest score at which at most ``false_share`` of the strings found are ordinary (Benjamini-Hochberg).

    Works on counts per whole score, so the driver gets ``MOST_BITS`` + 1 rows at most.
    """
    counts = dict(scores.groupBy(F.floor("score").cast("int")).count().collect())
    total, above, lowest = sum(counts.values()), 0, MOST_BITS + 1
    for score in sorted(counts, reverse=True):
        above += counts[score]
        if 10 ** (-score / 10) <= false_share * above / total:
            lowest = score
    return lowest


def find_secrets(docs: DataFrame, *, key: str = "doc_id", text: str = "text", false_share: float = 0.001,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the columns in ``keep`` and ``spans`` (kind, start, end) of every row of ``docs``.

    Positions count code points; ``end`` is exclusive. Spans of one kind don't
    overlap; they come in order of start, then kind. ``random`` spans are
    strings without a known pattern that pass the randomness tests; of those
    found in all texts together, about ``false_share`` may be ordinary. Where a
    known pattern covers part of a string, the rest of it is tested by itself.
    A null or empty text has none; repeated rows are scanned one by one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(key, *keep, *[_matches(body, *PATTERNS[k]).alias(f"_{k}") for k in PATTERNS], _matches(_hidden(body), RANDOM, 0, RANDOM_LEAST).alias("_random"))
    known = F.concat(*[F.transform(f"_{kind}", _ranked(kind)) for kind in PATTERNS])
    scored = F.transform("_random", lambda r: F.struct(_ranked("random")(r).alias("span"), randomness(r["found"]).alias("score")))
    found = stored(found.select(key, *keep, known.alias("_known"), scored.alias("_random")), "secrets")
    least = _threshold(found.select(F.explode("_random.score").alias("score")), false_share)
    extra = F.transform(F.filter("_random", lambda r: r["score"] >= least), lambda r: r["span"])
    ordered = F.array_sort(F.concat("_known", extra))
    return found.select(key, *keep, F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mark``; spans that overlap or touch get one mark together."""

    def cut(at: Column, s: Column) -> tuple[Column, Column]:
        # ``at`` holds how far the text is done, and what follows from there
        gap = F.greatest(s["start"] - at["end"], F.lit(0))
        end = F.greatest(at["end"], s["end"])
        piece = F.when((gap > 0) | (at["end"] == 0), F.concat(F.substring(at["rest"], F.lit(1), gap), F.lit(mark))).otherwise("")
        return F.struct(end.alias("end"), F.substring(at["rest"], end - at["end"] + 1, F.length(at["rest"])).alias("rest")), piece

    done = _walk(spans, F.struct(F.lit(0).alias("end"), text.alias("rest")), cut, "string")
    return F.when(F.size(spans) == 0, text).otherwise(_let(done, lambda d: F.concat(F.array_join(d["out"], ""), d["at"]["rest"])))
