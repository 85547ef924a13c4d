"""Word hashes of whole text columns, computed for an Arrow batch at once.

A word is a run of bytes other than space and the ASCII controls 9 to 13, with
A-Z read as a-z unless case matters. Every word becomes one 64-bit number, so counting, joining and
set operations on words need no strings. Texts are read in full; null is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15 | 3)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_SEPARATORS = [9, 10, 11, 12, 13, 32]


def _byte_values() -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values * np.uint64(2) + np.uint64(1)


_VALUES = _byte_values()
_IS_WORD = np.ones(256, bool)
_IS_WORD[_SEPARATORS] = False
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """_STEP**i and _STEP**-i modulo 2**64 for i up to n, kept for the next call."""
    if not _POWERS or len(_POWERS[0]) <= n:
        size = max(n, BLOCK_BYTES) + 1
        _POWERS[:] = [
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64))])
            for base in (_STEP, _STEP_INVERSE)
        ]
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


#: The same for words whose case matters: A-Z have values of their own.
_CASED_VALUES = _VALUES.copy()
_CASED_VALUES[65:91] = mix(_VALUES[97:123]) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes of all texts, start of each text and the end) of a string array."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; no word crosses from one text to the next."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    changes = edge | (word[1:] != word[:-1])
    return np.flatnonzero(changes & word[1:]), np.flatnonzero(changes & word[:-1])


def word_hashes(texts: pa.Array, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, first word of each text and the end)."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    powers, inverses = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CASED_VALUES if cased else _VALUES)[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), np.searchsorted(starts, offsets)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Row ranges that hold about ``limit`` bytes of text each, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    total = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + limit, side="right")))
        yield slice(first, last)
        first = last


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of ``size`` words, index of its text), repeats included.

    A text with fewer words gives one hash of its whole sequence; one without words gives none.
    """
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    left = offsets[1:][text] - np.arange(len(words))
    whole = (counts[text] < size) & (np.arange(len(words)) == offsets[:-1][text])
    total = np.zeros(len(words), np.uint64)
    for i in range(size):
        there = left > i
        part = np.zeros(len(words), np.uint64)
        part[: len(words) - i] = words[i:]
        total = mix(total + np.where(there, part, np.uint64(0)) + np.uint64(2 * i + 1))
    keep = (left >= size) | whole
    return total[keep], text[keep]
