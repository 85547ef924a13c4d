"""Find passages of a benchmark in documents, edits included, by the q-gram lemma.

A passage of m characters with at most e edits still shares m + 1 - q * (e + 1) of its q-grams
with the original, all close to one diagonal (place in the document minus place in the item).
A window of an item may start at any of its characters. The shared q-grams are put in overlapping
diagonal bands. Windows that hold enough of a band's q-grams must pass the same test with q-grams of three characters, which
common phrases don't; the few that are left are aligned with the text inside the band.

Texts are compared as UTF-8 bytes with A-Z in lower case, white space of any length as one space and any other character
repeated as three at most. So the indents and ruled lines that code has in common don't count as shared text.
Items shorter than one q-gram can't be found; null texts and items hold nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlspan.llm.words import blocks, mix, text_bytes

GRAM = 12
#: Characters in a window of an item, and the edits allowed in one.
WINDOW = 80
EDITS = 5
#: Benchmark text sent to the workers at a time.
ITEM_BYTES = 4 << 20

_BAND = EDITS + 1
#: Characters in a short q-gram.
_SHORT = 3
#: So many hits of q-grams, and characters of windows, are looked at together.
_TOGETHER = 1 << 21
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32
_REPEATS = 3


def compared(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes to compare, start of each text in them and the end, place of each in ``data``)."""
    plain = _PLAIN[data]
    new = np.ones(len(data), bool)
    new[1:] = plain[1:] != plain[:-1]
    new[offsets[:-1][offsets[:-1] < len(data)]] = True
    run = np.arange(len(data)) - np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    kept = np.flatnonzero(run < np.where(plain == 32, 1, _REPEATS))
    return plain[kept], np.searchsorted(kept, offsets), kept


def edits_in(size):
    """Edits allowed in a window: fewer in short items, so that the lemma still asks for a q-gram."""
    return np.minimum(EDITS, size // GRAM - 1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each place on."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    wide = np.zeros(len(data) + 8, np.uint8)
    wide[: len(data)] = data
    # Eight bytes as one number from each place, then the last four.
    eight = np.lib.stride_tricks.as_strided(wide, (len(data), 8), (1, 1)).copy().view("<u8").ravel()
    return mix(eight[:n] * np.uint64(0x9E3779B97F4A7C15) + (eight[GRAM - 8 : GRAM - 8 + n] >> np.uint64(32)))


def short_grams(data: np.ndarray) -> np.ndarray:
    """The _SHORT bytes from each place on as one number."""
    wide = np.concatenate([data, np.zeros(_SHORT, np.uint8)]).astype(np.int32)
    return wide[: len(data)] | wide[1 : len(data) + 1] << 8 | wide[2 : len(data) + 2] << 16


def spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of its range, value) for the values of all ranges of ``count`` numbers from ``first`` on."""
    row = np.repeat(np.arange(len(first)), count)
    return row, first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)


def align(windows: np.ndarray, sizes: np.ndarray, regions: np.ndarray, lengths: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(edits, start, end) of the best place for each window in its region.

    Rows of ``windows`` and ``regions`` are padded. Only places whose diagonal lies within ``slack`` of the region's start are tried.
    """
    # Costs and starts in one number: 64 for each edit, plus the diagonal where the match starts.
    diagonals, far = np.arange(slack + 1, dtype=np.int16), np.int16(1 << 14)
    last = np.where(diagonals <= lengths[:, None], diagonals, far)
    done = last.copy()
    for i in range(windows.shape[1]):
        now = last + np.int16(64) * (regions[:, i : i + slack + 1] != windows[:, i, None])
        outside = i + diagonals >= lengths[:, None]
        now[outside] = far
        now[:, :-1] = np.minimum(now[:, :-1], last[:, 1:] + np.int16(64))
        # Characters of the text that the window lacks: one edit for each step to the right.
        steps = diagonals * np.int16(64)
        along = np.minimum.accumulate(now - steps, axis=1) + steps
        last = np.minimum(np.where(outside, now, along), far)
        ended = sizes == i + 1
        done[ended] = last[ended]
    best = np.argmin(done // 64, axis=1)
    cost = done[np.arange(len(done)), best]
    return cost // 64, cost % 64, sizes + best


class PassageIndex:
    """The q-grams of benchmark items with their places."""

    def __init__(self, items: list[bytes]):
        self.items = items
        self.longest = max(map(len, items), default=0)
        grams = [gram_hashes(np.frombuffer(x, np.uint8)) for x in items]
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.grams >> np.uint64(42)] = True
        self.sizes = np.array([len(x) for x in items], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(items), np.uint8)
        self.short = short_grams(self.bytes)

    def search(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """(text, item) to (start, end, edits) in bytes: from the first to the last window found."""
        grams = gram_hashes(data)
        at = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        low, high = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        uses = np.cumsum(high - low)
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        short, begin = short_grams(data), 0
        # Parts of the text with so many hits, each long enough to end with all of the last window that starts before the next.
        while begin < len(at):
            end = max(begin + 1, int(np.searchsorted(uses, (uses[begin - 1] if begin else 0) + _TOGETHER)))
            last = int(np.searchsorted(at, at[end - 1] + WINDOW + EDITS, side="right"))
            self._search(data, offsets, short, at[begin:last], low[begin:last], high[begin:last], found)
            begin = end
        return found

    def _search(self, data, offsets, short, at, low, high, found) -> None:
        row, hit = spread(low, high - low)
        at = at[row]
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + GRAM <= offsets[text + 1]
        hit, at, text = hit[inside], at[inside], text[inside]
        item, place = self.item[hit], self.place[hit]
        # Texts are moved apart, so that no band holds two of them.
        band = (at + text * 2 * WINDOW - place + self.longest) // _BAND
        needed = np.minimum(self.sizes, WINDOW)
        needed -= GRAM * (edits_in(needed) + 1)
        for side in (0, 1):
            key = mix(mix(item.astype(np.uint64) << np.uint64(32) | text.astype(np.uint64)) + (band - side).astype(np.uint64))
            # Most bands have too few q-grams for any window; counting them in bins saves sorting them.
            bins = (key >> np.uint64(42)).astype(np.int64)
            enough = np.flatnonzero(np.bincount(bins, minlength=1)[bins] > needed[item])
            order = enough[np.lexsort((place[enough], key[enough]))]
            i, first, last = self._windows(item[order], place[order], key[order])
            i = order[i]
            diagonal = (band[i] - side) * _BAND - self.longest - text[i] * 2 * WINDOW
            window, start = self._likely(short, item[i], diagonal, first, last)
            for part in range(0, len(window), _TOGETHER >> 7):
                own = slice(part, part + (_TOGETHER >> 7))
                self._align(data, offsets, item[i[window[own]]], text[i[window[own]]], diagonal[window[own]], start[own], found)

    def _windows(self, item: np.ndarray, place: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(one of its q-grams, first, last start) of the windows with enough q-grams of a band; these come by key and place."""
        size = np.minimum(self.sizes[item], WINDOW)
        end = np.arange(len(item)) + size - GRAM * (edits_in(size) + 1)
        at = np.flatnonzero(end < len(item))
        at = at[key[end[at]] == key[at]]
        # Windows that start from low to high hold the q-grams from this one to the one at its end.
        low = np.maximum(place[end[at]] + GRAM - size[at], 0)
        high = np.minimum(place[at], self.sizes[item[at]] - size[at])
        at, low, high = (x[low <= high] for x in (at, low, high))
        if not len(at):
            return at, low, high
        # Both rise within a band, so ranges that touch can be joined.
        new = np.concatenate([[True], (key[at[1:]] != key[at[:-1]]) | (low[1:] > high[:-1] + 1)])
        return at[new], low[new], high[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)]

    def _likely(
        self, short: np.ndarray, item: np.ndarray, diagonal: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """(range, start) of the windows from ``first`` to ``last`` that share enough short q-grams with the text near their diagonal."""
        size = np.minimum(self.sizes[item], WINDOW)
        grams = size - _SHORT + 1
        length = last - first + grams
        total, parts, begin = np.cumsum(length), [(np.zeros(0, np.int64),) * 2], 0
        while begin < len(item):
            end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + _TOGETHER)))
            own = slice(begin, end)
            row, place = spread(first[own], length[own])
            wanted, near = self.short[self.starts[item[own]][row] + place], diagonal[own][row] + place
            there = np.zeros(len(row), bool)
            for d in range(-EDITS, 2 * _BAND + EDITS + 1):
                there |= short[np.clip(near + d, 0, len(short) - 1)] == wanted
            met = np.concatenate([[0], np.cumsum(there)])
            row, start = spread(first[own], last[own] - first[own] + 1)
            at = (np.cumsum(length[own]) - length[own])[row] + start - first[own][row]
            good = met[at + grams[own][row]] - met[at] >= (grams - _SHORT * edits_in(size))[own][row]
            parts.append((row[good] + begin, start[good]))
            begin = end
        return tuple(np.concatenate(c) for c in zip(*parts))

    def _align(self, data, offsets, item, text, diagonal, start, found) -> None:
        """Note the windows of the items that are in the texts near their diagonals: from the first to the last of an item."""
        size, slack = np.minimum(self.sizes[item], WINDOW), 2 * _BAND + EDITS
        begin = np.maximum(offsets[text], diagonal + start)
        length = np.minimum(offsets[text + 1], diagonal + start + size + slack) - begin
        windows = self.bytes[np.minimum((self.starts[item] + start)[:, None] + np.arange(WINDOW), len(self.bytes) - 1)]
        regions = data[np.minimum(begin[:, None] + np.arange(WINDOW + slack + 1), len(data) - 1)]
        edits, low, high = align(windows, size, regions, length, slack)
        for i in np.flatnonzero(edits <= edits_in(size)).tolist():
            t, k, place = int(text[i]), int(item[i]), int(begin[i] - offsets[text[i]])
            x, y, cost = place + int(low[i]), place + int(high[i]), int(edits[i])
            old = found.get((t, k), (x, y, cost))
            found[t, k] = min(old[0], x), max(old[1], y), max(old[2], cost)


MATCHES = "item_id long, start long, end long, edits int"


def find_passages(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(document id, item_id, start, end, edits) for each document and each benchmark item that it holds a passage of.

    Places are code points of the document's whole text. Items go to the workers in blocks of bounded size.
    """
    named = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = named.schema["id"].dataType.simpleString()

    def matches(ids: list[int | None], items: list[bytes]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(items)
            for batch in batches:
                for part in blocks(batch.column("text")):
                    data, offsets = text_bytes(batch.column("text")[part])
                    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    plain, first, kept = compared(data, offsets)
                    rows = []
                    for (t, k), (a, b, edits) in sorted(index.search(plain, first).items()):
                        start, end = kept[first[t] + a], kept[first[t] + b - 1] + 1
                        rows.append((t, ids[k], *(int(begins[x] - begins[offsets[t]]) for x in (start, end)), edits))
                    if rows:
                        at, *columns = zip(*rows)
                        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32()]
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("id")[part].take(pa.array(at)), *(pa.array(c, t) for c, t in zip(columns, types))],
                            ["id", "item_id", "start", "end", "edits"],
                        )

        return named.mapInArrow(search, f"id {kind}, {MATCHES}")

    found, ids, items, size = None, [], [], 0
    for row in benchmark.select(F.col(item_id).cast("long"), F.col(item_text)).toLocalIterator():
        ids.append(row[0])
        data = np.frombuffer((row[1] or "").encode(), np.uint8)
        items.append(compared(data, np.array([0, len(data)]))[0].tobytes())
        size += len(items[-1])
        if size > ITEM_BYTES:
            part, ids, items, size = matches(ids, items), [], [], 0
            found = part if found is None else found.union(part)
    if items or found is None:
        part = matches(ids, items)
        found = part if found is None else found.union(part)
    return found.withColumnRenamed("id", doc_id)
