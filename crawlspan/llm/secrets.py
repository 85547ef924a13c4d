"""Scan texts for secrets, using a trigram index to skip texts a rule cannot match.

From every rule's pattern follows a Boolean query over three-letter sequences: a
match must hold all trigrams of at least one of a few strings. Each block of texts
gets an inverted index of the trigrams that rules ask for. Posting lists are
intersected per string and united per rule, and only those texts are searched with
the pattern. A rule without mandatory trigrams searches every text.

Matches of a rule never overlap; the leftmost wins. Null texts have no secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from re import _constants as sre
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlspan.llm.words import blocks, text_bytes


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of a group (0: the match) for a match to count."""

    kind: str
    pattern: str
    flags: int = 0
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII, 2, 8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 0, 40),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]+", 0, 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 0, 40),
)
RULES = BASE_RULES + MORE_RULES

#: Most strings that one pattern is spelt out into.
_MOST_STRINGS = 64


def mandatory_strings(pattern: str) -> set[str]:
    """Lower-case strings of which every match holds one at least; empty when there is no useful set."""
    best: set[str] = set()

    def weight(strings: set[str]) -> int:
        return min(map(len, strings), default=0)

    def spelt(items) -> set[str] | None:
        """All strings that a sequence matches, or None when they are too many; notes the best part on the way."""
        nonlocal best
        run, whole = {""}, True
        for op, value in items:
            part: set[str] | None = None
            if op is sre.LITERAL:
                part = {chr(value).lower()}
            elif op is sre.SUBPATTERN:
                part = spelt(value[3])
            elif op is sre.BRANCH:
                ways = [spelt(way) for way in value[1]]
                part = set().union(*ways) if all(w is not None for w in ways) else None
            elif op is sre.IN and all(o is sre.LITERAL for o, _ in value):
                part = {chr(v).lower() for _, v in value}
            elif op is sre.MAX_REPEAT and value[:2] == (0, 1):
                saved, inner = best, spelt(value[2])
                best, part = saved, inner and inner | {""}
            if part is not None and len(run) * len(part) <= _MOST_STRINGS:
                run = {a + b for a in run for b in part}
            else:
                best = max(best, run, key=weight)
                run, whole = part or {""}, False
        if whole:
            return run
        best = max(best, run, key=weight)
        return None

    def alternatives(items) -> set[str]:
        nonlocal best
        found = spelt(items)
        return max(best, found or set(), key=weight)

    strings = alternatives(_parser.parse(pattern))
    # A string that holds another one adds nothing.
    return {s for s in strings if not any(o != s and o in s for o in strings)} if weight(strings) >= 3 else set()


def trigrams(string: str) -> set[int]:
    """The string's three-byte sequences as numbers."""
    raw = string.encode()
    return {raw[i] << 16 | raw[i + 1] << 8 | raw[i + 2] for i in range(len(raw) - 2)}


@cache
def _query(rules: tuple[Rule, ...]) -> tuple[list[list[set[int]]], np.ndarray]:
    """For each rule its trigram sets, one for each string; and a table that marks all trigrams asked for."""
    queries = [[trigrams(s) for s in sorted(mandatory_strings(r.pattern))] for r in rules]
    wanted = np.zeros(1 << 24, bool)
    for sets in queries:
        for one in sets:
            wanted[list(one)] = True
    return queries, wanted


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def trigram_index(texts: pa.Array, wanted: np.ndarray) -> dict[int, np.ndarray]:
    """Posting lists: for each wanted trigram the rows of the texts that hold it, in order."""
    data, offsets = text_bytes(texts)
    low = _LOWER[data].astype(np.int32)
    codes = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
    at = np.flatnonzero(wanted[codes])
    found = np.unique(codes[at].astype(np.int64) << 32 | (np.searchsorted(offsets, at, side="right") - 1))
    grams, starts = np.unique(found >> 32, return_index=True)
    return dict(zip(grams.tolist(), np.split(found & 0xFFFFFFFF, starts[1:])))


def _candidates(sets: list[set[int]], index: dict[int, np.ndarray], n: int) -> Iterable[int]:
    if not sets:
        return range(n)
    rows: set[int] = set()
    for one in sets:
        lists = sorted((index.get(g, np.zeros(0, np.int64)) for g in one), key=len)
        common = lists[0]
        for other in lists[1:]:
            common = np.intersect1d(common, other, assume_unique=True)
        rows.update(common.tolist())
    return sorted(rows)


def find_secrets(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[str, int, int]]]:
    """For each text its (kind, start, end) in code points, by start and then in the rules' order."""
    queries, wanted = _query(rules)
    index = trigram_index(texts, wanted)
    strings = texts.to_pylist()
    found: list[list[tuple[int, int, int]]] = [[] for _ in strings]
    for k, (rule, sets) in enumerate(zip(rules, queries)):
        search = re.compile(rule.pattern, rule.flags).finditer
        for row in _candidates(sets, index, len(strings)):
            found[row] += [
                (m.start(), k, m.end()) for m in search(strings[row] or "") if m.end(rule.group) - m.start(rule.group) >= rule.least
            ]
    return [[(rules[k].kind, a, b) for a, k, b in sorted(spans)] for spans in found]


def secrets_in(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array column of (kind, start, end) structs: every secret in a text column's whole texts."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [spans for part in blocks(texts) for spans in find_secrets(texts[part], rules)]
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found], pa.list_(span))

    return scan(text)
