"""Exact Jaccard join of documents' word n-grams, by partition signatures.

Sets are put in bands of similar size. Two sets that are similar enough lie in the same or in
neighbouring bands and differ in at most k elements, where k follows from the band. The
domain of n-grams is dealt into more than k partitions, so such sets agree on a whole
partition. Each set therefore gets one signature for each partition: the hash of its n-grams there. (Larger
subsets of partitions would also do, but multiply the signatures of a whole document.)

Documents with equal sets form one class. There are some partitions to spare, so similar sets agree on
several; a class that shares fewer signatures than that, say for a common passage, has no partner and goes. Classes that
still share signatures form families, and within a family every pair is measured, in square tiles of bounded size that give back only
links that connect. So no pair above the threshold is missed, and a family's pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlspan.llm.components import components
from crawlspan.llm.words import blocks, mix, shingle_hashes, word_hashes

#: Sets of one family that meet in a tile are at most about twice this many.
TILE_SETS = 256
#: Elements of a tile compared at a time.
TILE_ELEMENTS = 4096
#: Up to this many ids of classes with possible partners (8 bytes each) are sent to the workers; more are joined.
SENT_CLASSES = 1_000_000
#: Stands for a null id among those sent.
NO_ID = -(1 << 63)


def sets_of(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct n-gram hashes of each text in order, first of each text and the end)."""
    shingles, text = shingle_hashes(*word_hashes(texts), size)
    order = np.argsort(shingles)
    order = order[np.argsort(text[order], kind="stable")]
    shingles, text = shingles[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _sums(values: np.ndarray, key: np.ndarray, n: int) -> np.ndarray:
    """Sums modulo 2**64 of the values of each key: exact, as each half stays below 2**53."""
    low = np.bincount(key, (values & np.uint64(0xFFFFFFFF)).astype(float), n).astype(np.uint64)
    return low + (np.bincount(key, (values >> np.uint64(32)).astype(float), n).astype(np.uint64) << np.uint64(32))


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Greatest set size of each band; similar sets are in the same or neighbouring bands."""
    tops = []
    while not tops or tops[-1] < largest:
        tops.append((tops[-1] + 1 if tops else 1) * 100 // percent)
    return np.array([*tops, (tops[-1] + 1) * 100 // percent], np.int64)


def signatures(elements: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(signatures of every set, first of each set and the end, least signatures that a similar set shares).

    A signature's lowest bit tells whether its band is odd. The least number is for each set and for even and odd.
    Partitions without n-grams say little: a set leaves out its empty ones, unless it has more empty than spare ones.
    Such a set may share a single signature with a similar one that leaves its own out.
    """
    sizes = np.diff(first)
    tops = size_bands(int(sizes.max(initial=1)), percent)
    band = np.searchsorted(tops, sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    values = mix(elements + np.uint64(0x632BE59BD9B4E019))
    found, owners, least = [], [], np.ones((len(sizes), 2), np.int64)
    for extra in (0, 1):
        differ = 2 * tops[band + extra] * (100 - percent) // (100 + percent)
        spare = np.where(differ > 0, 1 + differ // 8, 0)
        parts = np.where(sizes > 0, differ + 1 + spare, 0)
        start = np.concatenate([[0], np.cumsum(parts)])
        key = start[owner] + ((elements >> np.uint64(11)) % parts[owner].astype(np.uint64)).astype(np.int64)
        of = np.repeat(np.arange(len(sizes)), parts)
        full = np.bincount(key, minlength=start[-1]) > 0
        empty = np.bincount(of[~full], minlength=len(sizes))
        place = (np.arange(start[-1]) - start[of] + ((band[of] + extra) << 32)).astype(np.uint64)
        keep = full | (empty > spare)[of]
        odd = (band + extra) & 1
        least[np.arange(len(sizes)), odd] = np.where(empty > spare, 1, spare + 1 - empty)
        made = mix(_sums(values, key, start[-1]) + mix(place)) & ~np.uint64(1) | odd[of].astype(np.uint64)
        found.append(made[keep])
        owners.append(of[keep])
    order = np.argsort(np.concatenate(owners), kind="stable")
    return np.concatenate(found)[order], np.searchsorted(np.concatenate(owners)[order], np.arange(len(first))), least


def _classes(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return mix(_sums(mix(elements), owner, len(first) - 1) + np.diff(first).astype(np.uint64)).view(np.int64)


def with_ids(batch: pa.RecordBatch, ids: np.ndarray) -> pa.RecordBatch:
    """The rows whose id is in the sorted array ``ids``, which is searched, not read: it grows with the corpus."""
    own = np.asarray(pc.fill_null(batch.column("id"), NO_ID))
    return batch.filter(pa.array(np.searchsorted(ids, own, "left") < np.searchsorted(ids, own, "right")))


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect the same sets as all pairs with a Jaccard similarity of ``percent`` or more."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[element] > 1
    element, owner = np.unique(element[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    both = np.zeros((len(sets), len(sets)))
    for a in range(0, int(element[-1]) + 1 if len(element) else 0, TILE_ELEMENTS):
        rows = slice(*np.searchsorted(element, (a, a + TILE_ELEMENTS)))
        table = np.zeros((TILE_ELEMENTS, len(sets)), np.float32)
        table[element[rows] - a, owner[rows]] = 1
        both += table.T @ table
    near = 100 * both >= percent * (sizes[:, None] + sizes[None] - both)
    left, links = np.ones(len(sets), bool), []
    for i in range(len(sets)):
        if left[i]:
            left[i], todo = False, [i]
            while todo:
                j = todo.pop()
                new = np.flatnonzero(near[j] & left)
                left[new] = False
                links += [(j, int(x)) for x in new]
                todo += new.tolist()
    return links


def similar_groups(docs: DataFrame, folder: str, size: int, percent: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    Documents link when their sets of ``size``-word n-grams have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest id reachable over links, the document's own included. A text
    with fewer words counts as one n-gram; one without words, or null, links with nothing. Null ids are kept and
    never name a component that has another id. Steps are stored below ``folder``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch.column("text")):
                elements, first = sets_of(batch.column("text")[part], size)
                least = signatures(elements, first, percent)[2]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[part], pa.array(np.diff(first)), pa.array(_classes(elements, first)), pa.array(least[:, 0]), pa.array(least[:, 1])],
                    ["id", "n", "class", "even", "odd"],
                )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch.column("text")):
                elements, first = sets_of(batch.column("text")[part], size)
                found, start, _ = signatures(elements, first, percent)
                lists = pa.ListArray.from_arrays(pa.array(start.astype(np.int32)), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(_classes(elements, first)), lists], ["class", "signatures"])

    rows.mapInArrow(describe, "id long, n long, class long, even long, odd long").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    filled = signed.where("n > 0")
    together = Window.partitionBy("s")
    # Signatures take more room than texts. They are made anew for the shuffle, not stored as well; a text without words has none.
    members = rows.mapInArrow(sign, "class long, signatures array<long>").select("class", F.explode("signatures").alias("s"))
    shared = members.withColumns({"a": F.min("class").over(together), "z": F.max("class").over(together)}).where("a <> z")
    shared.select("class", "s").distinct().write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared").withColumn("side", F.col("s").bitwiseAND(F.lit(1)))
    first = filled.groupBy("class").agg(F.min("id").alias("id"), F.min("even").alias("even"), F.min("odd").alias("odd"))
    least = F.when(F.col("side") == 0, F.col("even")).otherwise(F.col("odd"))
    enough = shared.groupBy("class", "side").agg(F.count("*").alias("n")).join(first, "class").where(F.col("n") >= least)
    left = shared.join(enough.select("class", "side"), ["class", "side"])
    hubs = left.groupBy("s").agg(F.min("class").alias("a"), F.max("class").alias("z")).where("a <> z").select("s", "a")
    hints = left.join(hubs, "s").select("a", F.col("class").alias("b"))
    first = first.select("class", "id")
    families = components(hints, f"{folder}/families")
    counted = families.groupBy("component").agg(F.count("*").alias("sets"))
    wanted = families.join(counted, "component").join(first.withColumnRenamed("class", "node"), "node")
    wanted.select(F.col("node").alias("class"), "id", F.col("component").alias("family"), "sets").write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")
    n = wanted.count()
    sent = None
    if n <= SENT_CLASSES:
        sent = spark.sparkContext.broadcast(np.sort(np.asarray(pc.fill_null(wanted.select("id").toArrow()["id"], NO_ID))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One document stands for its class; texts of the others aren't needed again.
            batch = batch if sent is None else with_ids(batch, sent.value)
            for part in blocks(batch.column("text")):
                elements, first = sets_of(batch.column("text")[part], size)
                kinds = _classes(elements, first)
                keep = np.flatnonzero(np.diff(first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[part].take(pa.array(keep)), pa.array(kinds[keep]),
                     pa.array([elements[first[i] : first[i + 1]].tobytes() for i in keep], pa.binary())],
                    ["id", "class", "elements"],
                )

    tiles = F.ceil(F.col("sets") / TILE_SETS).cast("int")
    own = F.pmod(F.xxhash64("class"), tiles).cast("int")
    placed = (
        rows.mapInArrow(sets, "id long, class long, elements binary")
        .join(wanted.withColumnRenamed("id", "first"), "class").where(F.col("id").eqNullSafe(F.col("first")))
        .select("class", "family", "elements", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
        .select("class", "family", "elements", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def link(table: pa.Table) -> pa.Table:
        held = dict(zip(table["class"].to_pylist(), table["elements"].to_pylist()))
        names = list(held)
        found = spanning_links([np.frombuffer(x, np.uint64) for x in held.values()], percent)
        return pa.table([pa.array([names[p[k]] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    links = placed.groupBy("family", "i", "j").applyInArrow(link, "a long, b long")
    groups = components(links, f"{folder}/groups").withColumnRenamed("node", "class")
    named = first.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = named.join(least, "component").select("class", "component_id")
    return signed.join(linked, "class", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
