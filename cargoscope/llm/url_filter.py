"""URL filter: glob rules run together as one bit-parallel automaton."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class DomainRule:
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        tail = _literal(self.name) + "**"
        return tail, "*." + tail


def _literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("*", "\\*")


class GlobSet:
    """All globs of a list, matched at once against whole strings.

    In a glob ``*`` stands for any run of characters without ``/``, ``**`` for
    any run, and a backslash takes the next character literally. Every glob owns
    a row of bits in a word vector, one for its start and one per character. A
    character moves each bit one place on where the glob expects it, and keeps a
    bit in place where a wildcard follows it: two masks per character (Shift-And).
    """

    def __init__(self, globs: Sequence[str]):
        parsed = [self._parse(g) for g in globs]
        size = sum(len(chars) + 1 for chars, _ in parsed)
        words = size // 64 + 1
        alphabet = sorted({c for chars, _ in parsed for c in chars} | {ord("/")})
        self.alphabet = np.array(alphabet, np.uint32)
        self.step = np.zeros((len(alphabet) + 1, words), np.uint64)  # the last row: any other character
        self.stay = np.zeros_like(self.step)
        self.start = np.zeros(words, np.uint64)
        self.final = np.zeros(len(globs), np.int64)
        bit = 0
        for k, (chars, waits) in enumerate(parsed):
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
            for i in range(len(chars) + 1):
                word, mask = (bit + i) // 64, np.uint64(1 << (bit + i) % 64)
                if i:
                    self.step[alphabet.index(chars[i - 1]), word] |= mask
                if waits.get(i):
                    self.stay[:, word] |= mask
                    if waits[i] == 1:
                        self.stay[alphabet.index(ord("/")), word] &= ~mask
            bit += len(chars) + 1
            self.final[k] = bit - 1

    @staticmethod
    def _parse(glob: str) -> tuple[list[int], dict[int, int]]:
        """The characters, and after how many of them a ``*`` (1) or ``**`` (2) stands."""
        chars: list[int] = []
        waits: dict[int, int] = {}
        i = 0
        while i < len(glob):
            if glob[i] == "*":
                stars = 2 if glob[i:i + 2] == "**" else 1
                waits[len(chars)] = max(stars, waits.get(len(chars), 0))
                i += stars
            else:
                i += glob[i] == "\\" and i + 1 < len(glob)
                chars.append(ord(glob[i]))
                i += 1
        return chars, waits

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """For each text the position in the list of the first glob that fits it, or -1."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = np.searchsorted(self.alphabet, codes)
        kind[self.alphabet[np.minimum(kind, len(self.alphabet) - 1)] != codes] = len(self.alphabet)
        begin = (np.cumsum(lengths) - lengths)[order]
        ends = np.sort(lengths)
        state = np.tile(self.start, (len(texts), 1))
        for at in range(int(lengths.max(initial=0))):
            live = len(texts) - np.searchsorted(ends, at, side="right")  # the longest texts come first
            now, c = state[:live], kind[begin[:live] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[c]) | (now & self.stay[c])
        fits = (state[:, self.final // 64] >> (self.final % 64).astype(np.uint64)) & np.uint64(1)
        found = np.full(len(texts), -1)
        if len(self.final):
            found[order] = np.where(fits.any(axis=1), fits.argmax(axis=1), -1)
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for end in "?#":
        rest = rest.partition(end)[0]
    host, slash, path = rest.partition("/")
    return host.translate(UPPER_TO_LOWER), slash + path


def filter_urls(pages: DataFrame, rules: Iterable[DomainRule], blocked: Iterable[str] = (), *,
                key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every URL: ``key``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block).

    The longest fitting rule decides (at equal length the one listed first).
    Where none fits, ``rule`` is null and a URL is blocked only if one of the
    globs in ``blocked`` fits its host and path. A null URL, or one without
    ``://``, has an empty host and path and is allowed unless a glob fits the
    empty string. Repeated rows are judged one by one. The work per URL is its
    length times the words that all globs fill, and needs no shuffle.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    globs = [(g, r.name, r.verdict) for r in ranked for g in r.globs] + [(g, None, "block") for g in blocked]
    outcomes = [(name, verdict) for _, name, verdict in globs] + [(None, "allow")]  # -1 takes the last

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobSet([g for g, _, _ in globs])
        for batch in batches:
            parts = [split_url(u) for u in batch.column(1).to_pylist()]
            found = automaton.first_match([host + path for host, path in parts])
            columns = [pa.array(x, pa.string()) for x in (
                [h for h, _ in parts], [p for _, p in parts],
                [outcomes[k][0] for k in found], [outcomes[k][1] for k in found])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, "host", "path", "rule", "verdict"])

    kind = pages.schema[key].dataType.simpleString()
    return pages.select(key, F.col(url).cast("string")).mapInArrow(
        judge, f"`{key}` {kind}, host string, path string, rule string, verdict string")
