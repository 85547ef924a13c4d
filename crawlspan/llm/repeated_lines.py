"""Delete repeated runs of lines, keeping each run's first copy.

Documents are sequences of line ids. Ranks for runs of 1, 2, 4, ... lines come from prefix
doubling, as for a suffix array: a run of 2n lines is ranked by the ranks of its two halves, and only
runs that occur twice or more go on to the next length. Equal ranks mark the suffixes of one
longest-common-prefix interval. Going down from the longest runs, every suffix then joins the deepest
interval that also has an earlier suffix; that interval's prefix is the longest run that is a later copy.

Lines are compared without white space at their ends; blank lines don't count. Documents are ordered by
id (null last) and then as read, and the first copy stays.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlspan.llm.setup import numbered

_CHINESE_JAPANESE = "\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_THAI_LAO_BURMESE_KHMER = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
#: Words as counted here. Where no spaces part them, characters are counted: two to a word, four or sixteen.
_WORD = re.compile(
    f"[{_CHINESE_JAPANESE}]{{1,2}}|[{_THAI_LAO_BURMESE_KHMER}]{{1,4}}|[^\\s{_CHINESE_JAPANESE}{_THAI_LAO_BURMESE_KHMER}]{{1,16}}"
)


def _ranked(runs: DataFrame, path: str) -> DataFrame:
    """Runs (row, p, r, next) that occur more than once, with ``r`` the order of their (r, next)."""
    spark = runs.sparkSession
    pairs = runs.groupBy("r", "next").agg(F.count("*").alias("n")).where("n > 1").select("r", "next")
    # Ids rise from one range partition to the next, so they rank the pairs without a global count.
    order = pairs.repartitionByRange("r", "next").sortWithinPartitions("r", "next")
    order.select("*", F.monotonically_increasing_id().alias("rank")).write.parquet(f"{path}-order")
    ranks = spark.read.parquet(f"{path}-order")
    runs.join(ranks, ["r", "next"]).select("row", "p", F.col("rank").alias("r")).write.parquet(path)
    return spark.read.parquet(path)


def later_copies(lines: DataFrame, folder: str) -> DataFrame:
    """(row, p, length): for each line that starts a later copy of an earlier run, the longest such run.

    ``lines`` has (id, row, p, line): a text's lines numbered from 0. Steps are stored below ``folder``.
    """
    spark = lines.sparkSession
    often = lines.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    lines.join(often, "line").select(F.coalesce("id", F.lit((1 << 63) - 1)).alias("id"), "row", "p", F.col("line").alias("r")).write.parquet(f"{folder}/run0")
    start = spark.read.parquet(f"{folder}/run0")
    levels = [start.select("row", "p", "r")]
    while not levels[-1].isEmpty():
        half = 1 << (len(levels) - 1)
        ahead = levels[-1].select("row", (F.col("p") - half).alias("p"), F.col("r").alias("next"))
        levels.append(_ranked(levels[-1].join(ahead, ["row", "p"]), f"{folder}/run{len(levels)}"))
    levels.pop()
    place = F.struct("id", "row", "p")
    # An interval's first suffix can't grow into it, but later ones are measured against it: it is noted there as well.
    state = start.select("id", "row", "p", F.lit(0).alias("length"), F.lit(0).cast("long").alias("prefix"), F.lit(True).alias("grows"))
    for k in reversed(range(len(levels))):
        ahead = levels[k].select("row", F.col("p").alias("at"), "r")
        longer = state.withColumn("at", F.col("p") + F.col("length")).join(ahead, ["row", "at"])
        first = longer.groupBy("prefix", "r").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
        inside = longer.join(first, ["prefix", "r"]).withColumn("_prefix", F.xxhash64("prefix", "r"))
        grown = inside.where(F.col("grows") & (place > F.col("first"))).select("row", "p", "grows", "_prefix")
        noted = inside.where(place == F.col("first")).select(
            "id", "row", "p", (F.col("length") + (1 << k)).alias("length"), F.col("_prefix").alias("prefix"), F.lit(False).alias("grows")
        )
        state = state.join(grown, ["row", "p", "grows"], "left").select(
            "id", "row", "p", F.when(F.col("_prefix").isNull(), F.col("length")).otherwise(F.col("length") + (1 << k)).alias("length"),
            F.coalesce("_prefix", "prefix").alias("prefix"), "grows",
        )
        state.union(noted.distinct()).write.parquet(f"{folder}/state{k}")
        state = spark.read.parquet(f"{folder}/state{k}")
    return state.where("grows and length > 0").select("row", "p", "length")


def _without(least_words: int):
    @F.arrow_udf("struct<text:string,removed:int>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        made = []
        for text, found in zip(texts.to_pylist(), runs.to_pylist()):
            if not found or text is None:
                made.append({"text": text, "removed": 0})
                continue
            lines = text.split("\n")
            full = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
            words = np.concatenate([[0], np.cumsum([len(_WORD.findall(lines[i])) for i in full])])
            # Runs overlap, one for each line of a long copy: count where they begin and end instead of listing their lines.
            begin, end = (np.array([r["p"] + (r["length"] if last else 0) for r in found]) for last in (False, True))
            long = words[end] - words[begin] >= least_words
            size = len(full) + 1
            inside = np.cumsum(np.bincount(begin[long], minlength=size) - np.bincount(end[long], minlength=size)) > 0
            drop = {full[i] for i in np.flatnonzero(inside)}
            made.append({"text": "\n".join(x for i, x in enumerate(lines) if i not in drop), "removed": len(drop)})
        return pa.array(made, pa.struct([("text", pa.string()), ("removed", pa.int32())]))

    return cut


def _lines(text: Column) -> Column:
    """A text's lines without white space at their ends, blank ones left out."""
    return F.filter(F.transform(F.split(text, "\n"), lambda x: F.trim(x, F.lit(" \t\r"))), lambda x: x != "")


def without_repeats(docs: DataFrame, folder: str, id_col: str = "doc_id", text: str = "text", least_words: int = 1) -> DataFrame:
    """The documents with later copies of repeated runs cut from the text column.

    Every repeated run counts; with ``least_words``, short ones like "Yes." stay where they have fewer words than that.
    One column is added: ``lines_removed``. All rows stay, those left without text too; null texts stay null.
    Read ``docs`` from stored tables: rows are numbered as they are read.
    """
    rows = numbered(docs)
    lines = rows.select(F.col(id_col).cast("long").alias("id"), F.col("_row").alias("row"), F.posexplode(_lines(F.col(text))).alias("p", "line"))
    copies = later_copies(lines.withColumn("line", F.xxhash64("line")), folder)
    runs = copies.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("p", "length")).alias("_runs"))
    cut = rows.join(runs, "_row", "left").withColumn("_cut", _without(least_words)(F.col(text), F.col("_runs")))
    kept = [F.col("_cut.text").alias(c) if c == text else F.col(c) for c in docs.columns if c != "lines_removed"]
    return cut.select(*kept, F.col("_cut.removed").alias("lines_removed"))
