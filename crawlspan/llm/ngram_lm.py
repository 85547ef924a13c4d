"""Score texts with a bigram language model held in a log-frequency Bloom filter.

Counts of words and word pairs are quantised on a logarithmic scale. An item of level q is
stored as (item, 1) to (item, q); a count is read back by asking for level after level until
one is missing. The filter goes to every worker, in parts if it is large, and a text's score is the sum of
log10 of ``PAIR_WEIGHT * c(v w) / c(v) + (1 - PAIR_WEIGHT) * p(w)``. Words never met share
the probability mass of words met once, each by the letters it is spelt with: a long string of rare letters gets next to nothing.
Counts of pairs are read low and of their first words
high, so the probabilities of all continuations sum to at most 1 but for false positives.

A text's tokens are its words (see ``words``) and one end token, which also precedes the first word.
Null texts are empty: just the end token.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlspan.llm.setup import numbered
from crawlspan.llm.words import blocks, mix, text_bytes, word_hashes, word_spans

END = np.uint64(0x5DEECE66D1CE4E5B)
PAIR_WEIGHT = 0.4
#: Ratio between the counts of neighbouring levels.
LEVEL_BASE = 1.5
PROBES = 3
BITS_PER_ENTRY = 10
#: The filter's size follows the number of entries. So much of it is sent to the workers at a time.
MOST_FILTER_BYTES = 64 << 20
#: Words with at least N / HEAD of N tokens are counted in the tasks; there are at most HEAD of them.
HEAD = 1_000_000
#: Distinct items a counting task holds before it hands on its counts.
HELD_ITEMS = 4_000_000
#: Text scored at a time: a word or pair that repeats there is looked up once.
SCORED_BYTES = 2 << 20


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every token with each text's end, first token of each text and the end)."""
    words, offsets = word_hashes(texts)
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before; a text's first follows an end."""
    before = np.concatenate([[END], tokens[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _letters(texts: DataFrame) -> np.ndarray:
    """log10 probability of each byte in a word, A-Z read as a-z, and of the word's end as the last of 257."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(257, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            met[:256] += np.bincount(data, minlength=256)
            met[256] += len(word_spans(data, offsets)[0])
        yield pa.RecordBatch.from_pydict({"letter": pa.array(np.arange(257)), "n": pa.array(met)})

    met = np.zeros(257)
    for row in texts.mapInArrow(count, "letter long, n long").groupBy("letter").agg(F.sum("n").alias("n")).collect():
        met[row.letter] += row.n
    met[97:123] += met[65:91]
    met += 1
    met[[9, 10, 11, 12, 13, 32, *range(65, 91)]] = 0
    share = np.log10(np.maximum(met, 1) / met.sum())
    share[65:91] = share[97:123]
    return share


def spellings(texts: pa.Array, letters: np.ndarray) -> np.ndarray:
    """log10 probability of each token's letters; an end has none."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    total = np.concatenate([[0.0], np.cumsum(letters[data])])
    return np.insert(total[ends] - total[starts] + letters[256], np.searchsorted(starts, offsets[1:]), 0.0)


def spelt_sums(texts: pa.Array, first: np.ndarray, new: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Sum of ``spellings`` over each text's ``new`` tokens; only texts that have such tokens are spelt."""
    sums = np.zeros(len(texts))
    some = np.logical_or.reduceat(new, first[:-1])
    if some.any():
        spelt = np.where(new[np.repeat(some, np.diff(first))], spellings(texts.filter(pa.array(some)), letters), 0.0)
        ends = np.cumsum(np.diff(first)[some])
        sums[some] = np.add.reduceat(spelt, np.append(0, ends[:-1]))
    return sums


def _counts(texts: DataFrame, items: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(item, n) over all texts; tasks count before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def out() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["item", "n"])

        for batch in batches:
            for part in blocks(batch.column(0)):
                held.append(items(token_hashes(batch.column(0)[part])[0]))
                if sum(map(len, held)) > HELD_ITEMS:
                    yield out()
        if held:
            yield out()

    return texts.mapInArrow(count, "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))


@dataclass
class CountFilter:
    """A Bloom filter of (item, level) entries, or a part of one; an item's bits lie in one segment."""

    segments: np.ndarray
    #: Number of the first segment held, and of segments in the whole filter.
    first: int
    n: int
    #: Highest level stored.
    top: int

    def levels(self, items: np.ndarray) -> np.ndarray:
        """Stored level of each item, 0 when absent or in another part."""
        found = np.zeros(len(items), np.int64)
        at = np.flatnonzero(self.covers(items))
        once, again = np.unique(items[at], return_inverse=True)
        found[at] = self._levels(once)[again]
        return found

    def covers(self, items: np.ndarray) -> np.ndarray:
        """Whether an item's segment is in this part."""
        place = segment_of(items, self.n).astype(np.int64) - self.first
        return (place >= 0) & (place < len(self.segments))

    def _levels(self, items: np.ndarray) -> np.ndarray:
        found = np.zeros(len(items), np.int64)
        at = np.arange(len(items))
        size = self.segments.shape[1]
        start = (segment_of(items, self.n).astype(np.int64) - self.first) * size
        data = self.segments.reshape(-1)
        for level in range(1, self.top + 1):
            # One missing bit tells that an entry is absent, so its other bits aren't read.
            for probe in range(PROBES):
                bit = entry_bit(items[at], level, probe, size * 8)
                at = at[(data[start[at] + (bit >> 3)] >> (bit & 7)) & 1 == 1]
            found[at] = level
        return found

    def parts(self) -> Iterator[CountFilter]:
        """The filter in parts of one size, at most MOST_FILTER_BYTES but one segment at least."""
        most = max(1, MOST_FILTER_BYTES // self.segments.shape[1])
        step = -(-len(self.segments) // -(-len(self.segments) // most))
        for i in range(0, len(self.segments), step):
            yield replace(self, segments=np.array(self.segments[i : i + step]), first=self.first + i)


def level_of(counts: np.ndarray) -> np.ndarray:
    """Level of each count of at least 1."""
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def segment_of(items: np.ndarray, n: int) -> np.ndarray:
    """Segment of each item out of ``n``, a power of two."""
    return (items >> np.uint64(40)) & np.uint64(n - 1)


def entry_bit(items: np.ndarray, level: int, probe: int, bits: int) -> np.ndarray:
    """One of the PROBES bits of each (item, level) entry in a segment of ``bits`` bits."""
    first = mix(items + np.array([level], np.uint64) * np.uint64(0xD1B54A32D192ED03))
    step = (first >> np.uint64(32)) | np.uint64(1)
    return ((first + np.uint64(probe) * step) % np.uint64(bits)).astype(np.int64)


@dataclass
class Model:
    """The filter with the exact counts of frequent words and the totals over all training tokens."""

    filter: CountFilter
    head: np.ndarray
    head_counts: np.ndarray
    tokens: int
    vocabulary: int
    once: int
    #: See ``_letters``.
    letters: np.ndarray

    def levels(self, tokens: np.ndarray) -> np.ndarray:
        """Levels of each token and of its pair with the one before, in two columns."""
        return np.stack([self.filter.levels(tokens), self.filter.levels(pair_hashes(tokens))], axis=1).astype(np.uint8)

    def log10(self, levels: np.ndarray) -> np.ndarray:
        """log10 probability of each token after the one before it, from the levels of whole texts.

        For a word never met, it lacks the part that its letters have in it.
        """
        word, pair = levels.T
        count = np.concatenate([[0.0], LEVEL_BASE ** np.arange(256)])
        new = min(max(self.once, 1) / max(self.tokens, 1), 0.5)
        alone = np.where(word > 0, (1 - new) * count[word] / max(self.tokens, 1), new)
        # Texts end with the token that also precedes the first word.
        before = np.roll(word, 1).astype(np.int64)
        context = np.where(before > 0, count[before + 1], 0.0)
        weight = np.where(context > 0, PAIR_WEIGHT, 0.0)
        share = np.minimum(np.where(word > 0, count[pair], 0) / np.maximum(context, 1), 1)
        return np.log10(weight * share + (1 - weight) * alone)


def _filter_of(counts: DataFrame, tokens: int) -> CountFilter:
    """The filter of all (item, n) rows, built by segment on the workers."""
    level = (F.floor(F.log("n") / float(np.log(LEVEL_BASE)) + 1e-9) + 1).alias("level")
    entries, top = (x or 0 for x in counts.agg(F.sum(level), F.max(level)).first())
    n = 1 << max(8, (tokens >> 22).bit_length())
    size = int(max(64, entries * BITS_PER_ENTRY // 8 // n))

    def build(table: pa.Table) -> pa.Table:
        items = np.asarray(table["item"]).view(np.uint64)
        top, bits = np.asarray(table["level"]), np.zeros(size * 8, bool)
        for level in range(1, int(top.max()) + 1):
            for probe in range(PROBES):
                bits[entry_bit(items[top >= level], level, probe, size * 8)] = True
        return pa.table({"segment": table["segment"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    segment = F.shiftrightunsigned("item", 40).bitwiseAND(F.lit(n - 1)).alias("segment")
    built = counts.select("item", level, segment).groupBy("segment").applyInArrow(build, "segment long, bits binary")
    # All segments together may exceed the memory here.
    with tempfile.TemporaryFile() as file:
        segments = np.memmap(file, np.uint8, "w+", shape=(n, size))
    for row in built.toLocalIterator():
        segments[row.segment] = np.frombuffer(row.bits, np.uint8)
    return CountFilter(segments, 0, n, top)


def train(texts: DataFrame, folder: str) -> tuple[Model, DataFrame]:
    """(model, exact word counts as stored below ``folder``) of a one-column table of texts."""
    spark = texts.sparkSession
    _counts(texts, lambda tokens: tokens).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    _counts(texts, pair_hashes).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    total = words.agg(F.sum("n").alias("n"), F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("once")).first()
    tokens = total.n or 0
    head = words.where(F.col("n") * HEAD >= tokens).toArrow()
    items, n = np.asarray(head["item"]).view(np.uint64), np.asarray(head["n"])
    order = np.argsort(items)
    return Model(_filter_of(words.union(pairs), tokens), items[order], n[order], tokens, total.v, total.once, _letters(texts)), words


def _scores_by_parts(rows: DataFrame, model: Model, text: str) -> DataFrame:
    """(_row, _score) with a filter that is sent part by part: each finds the levels of its own items."""
    context = rows.sparkSession.sparkContext

    def found(held: CountFilter) -> DataFrame:
        sent = context.broadcast(replace(model, filter=held, head=None, head_counts=None))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in blocks(batch.column(text), SCORED_BYTES):
                    tokens, first = token_hashes(batch.column(text)[part])
                    ends, levels = (first * 2).astype(np.int32), sent.value.levels(tokens)
                    column = pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(ends), pa.py_buffer(levels.tobytes())])
                    new = sent.value.filter.covers(tokens) & (levels[:, 0] == 0)
                    spelt = spelt_sums(batch.column(text)[part], first, new, sent.value.letters)
                    yield pa.RecordBatch.from_arrays([batch.column("_row")[part], column, pa.array(spelt)], ["_row", "levels", "spelt"])

        return rows.select("_row", text).mapInArrow(run, "_row long, levels binary, spelt double")

    totals = replace(model, filter=None, head=None, head_counts=None)
    parts = [found(held) for held in model.filter.parts()]
    n = len(parts)

    @F.arrow_udf("double")
    def summed(levels: pa.Array) -> pa.Array:
        scores = np.zeros(len(levels))
        held = [pc.list_element(levels, i) for i in range(n)]
        for some in blocks(held[0]):
            both = sum(np.frombuffer(b"".join(x[some].to_pylist()), np.uint8) for x in held).reshape(-1, 2)
            ends = np.cumsum(np.asarray(pc.binary_length(held[0][some])) // 2)
            scores[some] = np.add.reduceat(totals.log10(both), np.append(0, ends[:-1]))
        return pa.array(scores)

    levels = reduce(DataFrame.union, parts)
    return levels.groupBy("_row").agg(F.collect_list("levels").alias("levels"), F.sum("spelt").alias("spelt")).select(
        "_row", (summed("levels") + F.col("spelt")).alias("_score")
    )


SCORES = "n_tokens long, n_known long, base_score double, score double"


def score(docs: DataFrame, model: Model, words: DataFrame, folder: str, text: str = "text") -> DataFrame:
    """Replace the text column by the text's token counts and scores; other columns stay.

    ``base_score`` is the sum of log10((c + 1) / (N + V + 1)) with exact counts c. Frequent words
    are looked up where the text is read. The others are joined with the table of word counts.
    Read ``docs`` from stored tables: a large model reads them several times.
    """
    spark = docs.sparkSession
    whole = model.filter.segments.nbytes <= MOST_FILTER_BYTES
    sent = spark.sparkContext.broadcast(replace(model, filter=next(model.filter.parts()) if whole else None))
    rows = numbered(docs)
    others = [f for f in rows.schema.fields if f.name != text]
    total = model.tokens + model.vocabulary + 1
    made = {
        "_n": pa.int64(), "_known": pa.int64(), "_base": pa.float64(), "_score": pa.float64(),
        "_rare": pa.list_(pa.int64()), "_times": pa.list_(pa.int32()),
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for part in blocks(batch.column(text), SCORED_BYTES):
                tokens, first = token_hashes(batch.column(text)[part])
                at = np.minimum(np.searchsorted(model.head, tokens), max(len(model.head) - 1, 0))
                known = model.head[at] == tokens if len(model.head) else np.zeros(len(tokens), bool)
                base = np.where(known, np.log10((model.head_counts[at] + 1) / total) if len(model.head) else 0.0, 0.0)
                doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
                rare = np.lexsort((tokens[~known], doc[~known]))
                rare_doc, rare_word = doc[~known][rare], tokens[~known][rare]
                new = np.flatnonzero(np.concatenate([[True], (rare_doc[1:] != rare_doc[:-1]) | (rare_word[1:] != rare_word[:-1])])[: len(rare)])
                ends = np.searchsorted(rare_doc[new], np.arange(len(first))).astype(np.int32)
                sums = [np.add.reduceat(x, first[:-1]) for x in (known.astype(np.int64), base)]
                score = np.zeros(len(first) - 1)
                if whole:
                    levels = model.levels(tokens)
                    score = np.add.reduceat(model.log10(levels), first[:-1]) + spelt_sums(batch.column(text)[part], first, levels[:, 0] == 0, model.letters)
                columns = [
                    pa.array(np.diff(first)), *map(pa.array, [*sums, score]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(rare_word[new].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.diff(np.append(new, len(rare))).astype(np.int32))),
                ]
                kept = batch.select([f.name for f in others])[part]
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, *(c.cast(t) for c, t in zip(columns, made.values()))], [*kept.schema.names, *made]
                )

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    schema = fields + "_n long, _known long, _base double, _score double, _rare array<long>, _times array<int>"
    rows.mapInArrow(run, schema).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    if not whole:
        scored = scored.drop("_score").join(_scores_by_parts(rows, model, text), "_row")
    rare = spark.read.parquet(f"{folder}/scored").select("_row", F.explode(F.arrays_zip("_rare", "_times")).alias("r"))
    rare = rare.select("_row", F.col("r._rare").alias("item"), F.col("r._times").alias("times")).join(words, "item", "left")
    c = F.coalesce(F.col("n"), F.lit(0))
    sums = rare.groupBy("_row").agg(
        F.sum(F.when(c > 0, F.col("times")).otherwise(0)).alias("_more"), F.sum(F.col("times") * F.log10((c + 1) / F.lit(total))).alias("_rest")
    )
    return scored.join(sums, "_row", "left").select(
        *[f.name for f in others if f.name != "_row"], F.col("_n").alias("n_tokens"), (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        (F.col("_base") + F.coalesce("_rest", F.lit(0.0))).alias("base_score"), F.col("_score").alias("score"),
    )
