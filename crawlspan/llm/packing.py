"""Pack token pieces into few sequences by fitting patterns to the histogram of lengths.

A pattern is one to three lengths that fill a sequence exactly. Non-negative least squares
finds how often to repeat each so that together they use the pieces there are; the repeats
are rounded down. Best-fit decreasing packs what is left over. All of this works on counts
by length, so it costs the same for any number of pieces. Every piece then finds its place
from its number among the pieces of its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Steps of the least-squares fit; more bring no gain on smooth histograms.
FIT_STEPS = 400

#: (lengths in one sequence, number of such sequences)
Groups = list[tuple[tuple[int, ...], int]]


def full_patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill a sequence with one to three pieces of lengths that occur; unused places are 0."""
    there = np.concatenate([[True], counts[1:] > 0])
    first, second = np.meshgrid(np.arange(capacity + 1), np.arange(capacity + 1), indexing="ij")
    third = capacity - first - second
    good = (first >= second) & (second >= third) & (third >= 0)
    rows = np.stack([first[good], second[good], third[good]], axis=1)
    return rows[there[rows].all(axis=1)]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative repeats of the patterns whose total use of each length is closest to ``counts``.

    Accelerated projected gradient on the sparse system: each pattern touches three lengths at most.
    """
    size = len(counts)
    goal = counts.astype(float) / max(counts.sum(), 1)
    goal[0] = 0

    def use(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, j], x, size) for j in range(3))
        total[0] = 0
        return total

    def back(y: np.ndarray) -> np.ndarray:
        y = y.copy()
        y[0] = 0
        return y[patterns].sum(axis=1)

    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = back(use(probe / np.linalg.norm(probe)))
    rate = 1 / (np.linalg.norm(probe) * 1.05)
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        new = np.maximum(ahead - rate * back(use(ahead) - goal), 0)
        next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = new + (pace - 1) / next_pace * (new - x)
        x, pace = new, next_pace
    return x * counts.sum()


def best_fit(counts: np.ndarray, capacity: int) -> Groups:
    """Best-fit decreasing on counts: each length goes where the least room would be left."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        for space in range(length, capacity):
            while left and room.get(space):
                held, n = room[space].pop()
                fits = min(space // length, -(-left // n))
                take = min(n, left // fits)
                if take < n:
                    room[space].append((held, n - take))
                room.setdefault(space - fits * length, []).append((held + (length,) * fits, take))
                left -= take * fits
        each = capacity // length
        for fits, n in ((each, left // each), (left % each, 1)):
            if fits and n:
                room.setdefault(capacity - fits * length, []).append(((length,) * fits, n))
    return [group for groups in room.values() for group in groups]


def plan(counts: np.ndarray, capacity: int) -> Groups:
    """Groups of equal sequences that use every piece of the histogram ``counts`` (by length) once."""
    left = counts.astype(np.int64).copy()
    groups: Groups = []
    patterns = full_patterns(counts, capacity)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, counts) + 1e-9).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            if not repeats[i]:
                break
            lengths, uses = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            n = int(min(repeats[i], (left[lengths] // uses).min()))
            if n:
                left[lengths] -= uses * n
                groups.append((tuple(int(x) for x in patterns[i] if x), n))
    return groups + best_fit(left, capacity)


def places(groups: Groups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(length and first number of each run of pieces, its first sequence, its offset there), sorted."""
    taken: dict[int, int] = {}
    keys, sequences, offsets = [], [], []
    sequence = 0
    for lengths, n in groups:
        offset = 0
        for length in lengths:
            keys.append(length << 44 | taken.get(length, 0))
            sequences.append(sequence)
            offsets.append(offset)
            taken[length] = taken.get(length, 0) + n
            offset += length
        sequence += n
    order = np.argsort(keys)
    return tuple(np.array(a, np.int64)[order] for a in (keys, sequences, offsets))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (see ``tokens.token_pieces``).

    The driver gets one count for each length. Numbers within a length follow from the counts
    of the tasks before, so no task sees all pieces of a common length.
    """
    by_task = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    keys, sequences, offsets = places(plan(counts, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        key = (np.asarray(length, np.int64) << 44) | np.asarray(number, np.int64)
        at = np.searchsorted(keys, key, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])], ["sequence_id", "offset"]
        )

    numbered = pieces.join(earlier, ["part", "length"]).withColumn("_place", place("length", F.col("_before") + F.col("nth")))
    return numbered.select(*[c for c in pieces.columns if c not in ("part", "nth")], "_place.sequence_id", "_place.offset")
