"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A vector's code has a bit for each dimension, set where the value is positive. A code is
cut into segments, and each task indexes its rows by the value of every segment. A search
looks up all segment values within radius 0 of the query's, then 1, and so on. After radius
r every code within ``segments * (r + 1) - 1`` bits has been met, so the search ends once the
k-th verified distance is within that bound: the result is exact, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries sent to the workers at a time: 100,000 codes of 64 bits are under 2 MB.
QUERY_BLOCK = 100_000
#: Codes that a task indexes at a time.
INDEX_ROWS = 500_000


def codes_of(vectors: pa.Array, width: int) -> np.ndarray:
    """Packed sign bits, one row of bytes for each vector; missing dimensions and values count as 0."""
    bits = np.zeros((len(vectors), -(-width // 8) * 8), bool)
    sizes = np.asarray(vectors.value_lengths().fill_null(0), np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = np.asarray(vectors.flatten().cast(pa.float64()).fill_null(0.0))
    bits[row, place] = values > 0
    return np.packbits(bits, axis=1)


@cache
def _masks(bits: int, radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    values = np.arange(1 << bits, dtype=np.uint32)
    return values[np.bitwise_count(values) == radius]


class CodeIndex:
    """Codes of one task, indexed by the values of their segments."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes, ids
        size = max(4, min(16, int(np.log2(len(codes) + 1))))
        bits = np.unpackbits(codes, axis=1)
        self.parts = [(a, min(a + size, bits.shape[1])) for a in range(0, bits.shape[1], size)]
        self.tables = []
        for values, (a, b) in zip(self._values(bits), self.parts):
            order = np.argsort(values, kind="stable")
            self.tables.append((order, np.searchsorted(values[order], np.arange((1 << (b - a)) + 1))))

    def _values(self, bits: np.ndarray) -> list[np.ndarray]:
        return [bits[:, a:b] @ (1 << np.arange(b - a - 1, -1, -1)).astype(np.uint32) for a, b in self.parts]

    def search(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances) of the k nearest codes, by distance and then id."""
        own = [int(v[0]) for v in self._values(np.unpackbits(code[None], axis=1))]
        met = np.zeros(len(self.codes), bool)
        apart = np.full(len(self.codes), 1 << 30, np.int64)
        for radius in range(max(b - a for a, b in self.parts) + 1):
            looked = [(t, v ^ _masks(b - a, radius)) for t, v, (a, b) in zip(self.tables, own, self.parts)]
            if sum(len(v) for _, v in looked) > len(self.codes):
                new = np.flatnonzero(~met)  # more buckets than codes: verify what is left
            else:
                found = [order[np.concatenate([np.arange(starts[v], starts[v + 1]) for v in values[starts[values + 1] > starts[values]]])]
                         for (order, starts), values in looked if (starts[values + 1] > starts[values]).any()]
                new = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
                new = new[~met[new]]
            met[new] = True
            apart[new] = np.bitwise_count(self.codes[new] ^ code).sum(axis=1)
            if met.all() or met.sum() >= k and np.partition(apart, k - 1)[k - 1] <= len(self.parts) * (radius + 1) - 1:
                break
        k = min(k, len(apart))
        near = np.flatnonzero(apart <= np.partition(apart, k - 1)[k - 1])
        best = near[np.lexsort((self.ids[near], apart[near]))[:k]]
        return self.ids[best], apart[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows of ``vectors`` nearest to each query: (query_id, rank from 1, neighbour_id, distance in bits).

    Rows without id or vector take no part. Repeated rows count as often as they occur. Queries go
    to the workers in blocks; each task answers with k rows for a query, and the best k of all stay.
    """
    named = [d.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("v")).dropna() for d in (vectors, queries)]
    width = named[0].agg(F.max(F.size("v"))).first()[0] or 0

    def answers(asked: list[int], codes: np.ndarray):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[tuple[np.ndarray, np.ndarray]] = []

            def best() -> Iterator[pa.RecordBatch]:
                index = CodeIndex(*(np.concatenate(x) for x in zip(*held)))
                held.clear()
                for query, code in zip(asked, codes):
                    ids, apart = index.search(code, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([query] * len(ids), pa.int64()), pa.array(ids), pa.array(apart)], ["query_id", "neighbour_id", "distance"]
                    )

            for batch in batches:
                if len(batch):
                    held.append((codes_of(batch.column("v"), width), np.asarray(batch.column("id"))))
                if sum(len(ids) for _, ids in held) >= INDEX_ROWS:
                    yield from best()
            if held:
                yield from best()

        return named[0].mapInArrow(search, "query_id long, neighbour_id long, distance long")

    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    found, block = None, []

    def add(rows: list) -> None:
        nonlocal found
        codes = codes_of(pa.array([list(r.v) for r in rows], pa.list_(pa.float64())), width)
        part = answers([r.id for r in rows], codes).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = part if found is None else found.union(part)

    for row in named[1].dropDuplicates(["id"]).toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            add(block)
            block = []
    if block or found is None:
        add(block)
    return found.select("query_id", "rank", "neighbour_id", "distance")
