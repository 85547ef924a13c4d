"""Find runs of words that repeat over and over, such as a phrase pasted twenty times, and cut them to one copy.

A run is a stretch of words with period q: words q apart are the same, no smaller q does it, and neither neighbour could join.
Runs of four periods and at least six words count.

The word ids are compressed to a grammar by recursive pairing (Re-Pair): pairs that occur more than once become a symbol, the
most frequent first, until none is left. What remains is paired up as it stands. Every run crosses the middle of the smallest
symbol that holds it. So each symbol is searched once, around its middle only, and what is found there holds at every place where the
symbol stands. The longest intervals of each period are the runs.

A whole block of texts shares one grammar, in which texts and stretches of them never join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlspan.llm.words import blocks, mix, text_bytes, word_hashes, word_spans

LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Texts are compressed together in blocks of this many bytes; a longer text forms a block of its own.
_TOGETHER = 1 << 21
#: So many distances are tried at a time.
_TRIED = 1 << 20
_PRIMES = ((2147483647, 1103515245), (2147483629, 1664525123))


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where a sorted array's value differs from the one before."""
    return np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)


def _counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the distinct value, how often that occurs) of every entry."""
    order = np.argsort(keys, kind="stable")
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(_firsts(keys[order])) - 1
    return number, np.bincount(number)[number] if len(keys) else number


class _Symbols(NamedTuple):
    """Symbols made in one round: where each first stands, its middle and its end there, and all places by symbol."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    places: np.ndarray
    first_place: np.ndarray


def _grammar(words: np.ndarray, stretch: np.ndarray) -> Iterator[_Symbols]:
    """All symbols of the grammar for ``words``; a symbol never crosses from one stretch to the next."""
    symbols, starts = np.unique(words, return_inverse=True)[1], np.arange(len(words))
    ends, made, frequent = starts + 1, len(words), True
    while len(symbols) > 1:
        joined = stretch[1:] == stretch[:-1]
        if not joined.any():
            return
        if frequent:
            pair = mix(symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:].astype(np.uint64))
            number, count = _counts(np.where(joined, pair, np.uint64(0)))
            frequent = bool((joined & (count > 1)).any())
        if frequent:
            # A pair waits for the more frequent ones that it overlaps. Ties go by hash, so that about every third pair is replaced.
            rank = np.where(joined & (count > 1), count.astype(np.float64) + (pair >> np.uint64(12)) / 2.0**52, 0)
            around = np.concatenate([[0], rank, [0]])
            best = (rank > 0) & (rank >= around[:-2]) & (rank >= around[2:])
        else:
            number, best = np.arange(len(joined)), joined
        # Of neighbours that are equally good, every other one.
        at = np.arange(len(best))
        since = np.maximum.accumulate(np.where(best, -1, at))
        chosen = np.flatnonzero(best & ((at - since) % 2 == 1))
        chosen = chosen[np.argsort(number[chosen], kind="stable")]
        first = np.flatnonzero(_firsts(number[chosen]))
        one = chosen[first]
        yield _Symbols(starts[one], ends[one], ends[one + 1], starts[chosen], np.append(first, len(chosen)))
        symbols[chosen] = made + np.repeat(np.arange(len(first)), np.diff(np.append(first, len(chosen))))
        ends[chosen] = ends[chosen + 1]
        made += len(first)
        stays = np.ones(len(symbols), bool)
        stays[chosen + 1] = False
        symbols, starts, ends, stretch = symbols[stays], starts[stays], ends[stays], stretch[stays]


class _Same:
    """Tells whether equally long parts of a sequence are the same, by two sums modulo primes."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in _PRIMES:
            power = np.ones(1, np.int64)
            while len(power) <= len(words):
                power = np.concatenate([power, power * (int(power[-1]) * base % prime) % prime])
            total = np.concatenate([[0], np.cumsum((words + 1) * power[: len(words)] % prime)]) % prime
            self.sums.append(total)
            self.powers.append(power)

    def __call__(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether a[i] and b[i], b being later, start the same ``length[i]`` words."""
        same = np.ones(len(a), bool)
        for (prime, _), total, power in zip(_PRIMES, self.sums, self.powers):
            same &= (total[a + length] - total[a]) % prime * power[b - a] % prime == (total[b + length] - total[b]) % prime
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words, up to ``most``, are the same from a and b on (``step`` 1) or before them (-1)."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(int(most.max(initial=0)).bit_length())):
            more = length + (1 << k)
            fits = np.flatnonzero(more <= most)
            back = more[fits] if step < 0 else length[fits]
            part = np.full(len(fits), 1 << k)
            good = self(a[fits] + (-back if step < 0 else back), b[fits] + (-back if step < 0 else back), part)
            length[fits[good]] += 1 << k
        return length


def _across(same: _Same, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """(symbol, start, end, period) of the runs across the symbols' middles, as far as they lie within the symbol."""
    most = (end - start) // LEAST_PERIODS
    total, parts = np.cumsum(most), [[np.zeros(0, np.int64)] * 4]
    for low in range(0, int(total[-1]) if len(total) else 0, _TRIED):
        tried = np.arange(low, min(low + _TRIED, int(total[-1])))
        i = np.searchsorted(total, tried, side="right")
        q = tried - (total[i] - most[i]) + 1
        # Two of the four periods lie on one side of the middle.
        for anchor in (middle[i], middle[i] - q):
            left = anchor < middle[i]
            first = np.where(left, anchor - q, anchor)
            inside = np.flatnonzero((first >= start[i]) & (first + 2 * q <= end[i]))
            inside = inside[same(first[inside], first[inside] + q[inside], q[inside])]
            j, p, x = i[inside], q[inside], anchor[inside]
            begin = x - same.reach(x, x + p, x - start[j], -1)
            stop = x + p + same.reach(x, x + p, end[j] - x - p, 1)
            good = (begin < middle[j]) & (stop > middle[j]) & (stop - begin >= np.maximum(LEAST_WORDS, LEAST_PERIODS * p))
            parts.append([j[good], begin[good], stop[good], p[good]])
    found = [np.concatenate(c) for c in zip(*parts)]
    order = np.lexsort((found[3], found[2], found[1], found[0]))
    symbol, begin, stop, period = (c[order] for c in found)
    # Twice the period is a period too: the smallest counts.
    least = _firsts(symbol) | _firsts(begin) | _firsts(stop)
    return symbol[least], begin[least], stop[least], period[least]


def find_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs, by start, then period; ``offsets`` part the words of one text from the next."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    none = (np.zeros(0, np.int64),) * 3
    if len(words) < LEAST_WORDS:
        return none
    # In a run every pair of neighbours occurs three times or more. Elsewhere the text can be parted.
    joined = text[1:] == text[:-1]
    pair = mix(words[:-1] + mix(words[1:] + text[1:].astype(np.uint64)))
    joined &= _counts(pair)[1] >= LEAST_PERIODS - 1
    stretch = np.concatenate([[0], np.cumsum(~joined)])
    kept = np.flatnonzero(np.bincount(stretch)[stretch] >= LEAST_WORDS)
    if not len(kept):
        return none
    ids = np.unique(words[kept], return_inverse=True)[1]
    same, found = _Same(ids), []
    for made in _grammar(ids, stretch[kept]):
        large = np.flatnonzero(made.end - made.start >= LEAST_WORDS)
        symbol, begin, stop, period = _across(same, made.start[large], made.middle[large], made.end[large])
        symbol = large[symbol]
        places = made.first_place[symbol + 1] - made.first_place[symbol]
        run = np.repeat(np.arange(len(symbol)), places)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(places) - places, places)
        shift = made.places[made.first_place[symbol[run]] + nth] - made.start[symbol[run]]
        found.append((begin[run] + shift, stop[run] + shift, period[run]))
    if not found:
        return none
    begin, stop, period = (np.concatenate(c) for c in zip(*found))
    # Of one period's intervals, those inside another go.
    order = np.lexsort((-stop, begin, period))
    begin, stop, period = begin[order], stop[order], period[order]
    ahead = period * (len(ids) + 1) + stop
    longest = np.concatenate([[True], ahead[1:] > np.maximum.accumulate(ahead)[:-1]]) if len(ahead) else np.zeros(0, bool)
    begin, stop, period = begin[longest], stop[longest], period[longest]
    order = np.lexsort((period, begin))
    return kept[begin[order]], kept[stop[order] - 1] + 1, period[order]


_FOUND = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("text", pa.string())])


def _collapsed(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    words, first = word_hashes(texts, cased=True)
    begin, stop, period = find_runs(words, first)
    # +1 where a run's second copy begins and -1 where the run ends.
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, begin + period, 1)
    np.add.at(cover, stop, -1)
    kept = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
    # Kept words with one space after each but a text's last: the byte after any other word is there to be that space.
    text = np.searchsorted(first, kept, side="right") - 1
    last = np.append(text[1:] != text[:-1], True) if len(kept) else np.zeros(0, bool)
    change = np.zeros(len(data) + 2, np.int8)
    stays = ends[kept] + ~last
    np.add.at(change, starts[kept], 1)
    np.add.at(change, stays, -1)
    inside = np.cumsum(change, dtype=np.int8)[: len(data)].astype(bool)
    spaced = data.copy()
    spaced[ends[kept[~last]]] = 32
    size = np.concatenate([[0], np.cumsum(inside)])[offsets]
    made = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(size.astype(np.int64)), pa.py_buffer(spaced[inside].tobytes())).cast(pa.string())
    own = first[np.searchsorted(first, begin, side="right") - 1]
    runs = pa.StructArray.from_arrays([pa.array(begin - own), pa.array(stop - begin), pa.array(period)], ["start", "length", "period"])
    bounds = np.searchsorted(begin, first).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(bounds), runs), made], fields=list(_FOUND))


def _without_runs(texts: pa.Array) -> pa.Array:
    parts = [_collapsed(texts[rows]) for rows in blocks(texts, _TOGETHER)]
    return pa.concat_arrays(parts) if parts else pa.array([], _FOUND)


def without_runs(text: Column) -> Column:
    """``runs`` (start, length, period; in words, from 0) of a text, and the ``text`` with one period left of each run.

    Runs are sorted by start, then period. A word goes if it lies in any run behind that run's first period. The words left are
    joined by single spaces. Case matters. A null or empty text has no runs and gives an empty text.
    """
    return F.arrow_udf(_without_runs, "struct<runs:array<struct<start:long,length:long,period:long>>,text:string>")(text)


def run_report(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many runs it has, its longest, and digests of all runs and of the text without them.

    Of equally long runs the first counts, then the one with the smaller period; without runs its columns are null.
    ``exponent_milli`` is the number of periods in it times 1000. ``runs_sha256`` is that of a line "start,length,period" for each run.
    """
    longest = F.array_max(F.transform("found.runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    found = docs.select(F.col(id_col), without_runs(F.col(text)).alias("found")).select("*", longest.alias("top"))
    start, length, period = -F.col("top.start"), F.col("top.length"), -F.col("top.period")
    line = lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n"))
    return found.select(
        id_col, F.size("found.runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor((1000 * length - 1000 * length % period) / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("found.runs", line), ""), 256).alias("runs_sha256"),
        F.sha2(F.col("found.text"), 256).alias("collapsed_sha256"),
    )
