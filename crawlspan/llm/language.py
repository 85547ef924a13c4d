"""Language identification by rank-order n-gram profiles.

A language's profile is its most frequent n-grams of one to three letters, in
order of frequency. A text is compared with every profile by the out-of-place
distance: for each of the text's own most frequent n-grams, how far its rank is
from the rank in the profile, or the profile's length where it is absent.

Only letters count, in lower case; any run of other characters is one gap.
A text that is null or has no letter is ``und`` with score 0. Of languages at
equal distance the first in alphabetical order wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlspan.llm.words import blocks

UNDETERMINED = "und"
#: N-grams kept in each language's profile, and compared of each text.
PROFILE_SIZE = 400
#: More distinct labels than this are taken for a mistaken label column.
MAX_LANGUAGES = 1000
#: Distinct n-grams a training task holds before it hands on its counts.
HELD_GRAMS = 1_000_000

_BITS = np.uint64(21)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams of one to three letters of all texts, first n-gram of each text and the end)."""
    lowered = [(t or "").lower() for t in texts]
    chars = np.frombuffer(("\0" + "\0".join(lowered) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in lowered])
    chars = np.where(_letters()[chars], chars, 0).astype(np.uint64)
    kept = np.ones(len(chars), bool)
    kept[1:] = (chars[1:] != 0) | (chars[:-1] != 0)
    chars, place = chars[kept], np.flatnonzero(kept)
    middle = np.flatnonzero(chars)
    if not len(middle):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    before, here, after = chars[middle - 1], chars[middle], chars[middle + 1]
    grams = np.empty((len(middle), 4), np.uint64)
    grams[:, 0] = here
    grams[:, 1] = (here << _BITS) | after
    # A gap followed by a letter; elsewhere the pair was already taken from the letter before.
    grams[:, 2] = np.where(before == 0, here | np.uint64(1 << 42), 0)
    grams[:, 3] = (before << (_BITS * np.uint64(2))) | (here << _BITS) | after
    # Codes of different lengths never meet: the top bit marks three letters.
    grams[:, 3] |= np.uint64(1 << 63)
    flat = grams.ravel()
    real = flat != 0
    first = np.searchsorted(place[middle], np.concatenate([[0], ends]))
    return flat[real], np.concatenate([[0], np.cumsum(real)])[first * 4]


def ranked_grams(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by code."""
    grams = np.sort(grams)
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.diff(np.append(starts, len(grams)))
    return grams[starts[np.argsort(-counts, kind="stable")[:size]]]


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in held]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([c for _, c in held])).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def counts():
        for lang, (grams, n) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
                ["lang", "gram", "n"],
            )

    for batch in batches:
        labels = np.asarray(batch.column("lang").to_pylist(), object)
        for part in blocks(batch.column("text")):
            texts = np.asarray(batch.column("text")[part].to_pylist(), object)
            for lang in sorted(set(labels[part])):
                found, n = np.unique(letter_grams(list(texts[labels[part] == lang]))[0], return_counts=True)
                held[lang] = _merged([held[lang], (found, n)]) if lang in held else (found, n)
            if sum(len(g) for g, _ in held.values()) > HELD_GRAMS:
                yield from counts()
                held.clear()
    yield from counts()


def language_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each label's ``size`` most frequent n-grams over all labelled texts, most frequent first.

    Rows without a label are left out. Tasks count n-grams before the shuffle. What comes
    back is ``size`` numbers for each label, and at most MAX_LANGUAGES labels.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    counts = (
        rows.mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    found = top.select("lang", "gram", "place").limit(size * MAX_LANGUAGES + 1).collect()
    if len(found) > size * MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} labels in {lang}")
    profiles: dict[str, list[int]] = {}
    for row in sorted(found, key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify(profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
    """A function from texts to (language, score) pairs under these profiles.

    The score is 1 when every n-gram has the same rank in text and profile and 0 when none occurs.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.int64).view(np.uint64))
    ranks = np.full((len(known) + 1, len(names)), -1, np.int64)
    for j, name in enumerate(names):
        ranks[np.searchsorted(known, np.array(profiles[name], np.int64).view(np.uint64)), j] = np.arange(len(profiles[name]))

    def best(grams: np.ndarray) -> tuple[str, float]:
        if not len(grams) or not names:
            return UNDETERMINED, 0.0
        own = ranked_grams(grams, size)
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        place = ranks[at]
        apart = np.where(place < 0, size, np.minimum(np.abs(place - np.arange(len(own))[:, None]), size))
        total = apart.sum(axis=0)
        j = int(total.argmin())
        return names[j], 1.0 - float(total[j]) / (size * len(own))

    def run(texts: list[str | None]) -> list[tuple[str, float]]:
        grams, first = letter_grams(texts)
        return [best(grams[a:b]) for a, b in zip(first[:-1], first[1:])]

    return run


def language_of(text: Column, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """Struct column (lang, score) for a text column; whole texts are read."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        find = identify(profiles, size)
        found = [x for part in blocks(texts) for x in find(texts[part].to_pylist())]
        return pa.array([{"lang": a, "score": b} for a, b in found], kind)

    return predict(text)
