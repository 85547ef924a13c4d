"""Search pages by their words and by the words of links to them, most relevant first (BM25).

The index has one row per term and URL with all that the score needs, sorted by term. Parquet's statistics then let a search skip
every file without its terms, and no page is parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlspan.operators.index import top_k_per_group
from crawlspan.operators.text import term_array

#: How soon more of a term stops to count, and how much long pages are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def weights(pages: DataFrame, anchors: DataFrame) -> DataFrame:
    """(url, term, n): how often a page (url, term, freq) has a term plus how many links (dst_url, term, n_anchors) to it do."""
    both = pages.select("url", "term", F.col("freq").alias("n")).union(anchors.select("dst_url", "term", "n_anchors"))
    return both.groupBy("url", "term").agg(F.sum("n").alias("n"))


def search_index(counts: DataFrame) -> DataFrame:
    """The index for ``weights`` as stored: with each URL's length, the number of URLs and their mean length, sorted by term."""
    lengths = counts.groupBy("url").agg(F.sum("n").alias("length"))
    total = lengths.agg(F.count("*").alias("urls"), F.avg("length").alias("mean")).first()
    rows = counts.join(lengths, "url").select("term", "url", "n", "length", F.lit(total.urls).alias("urls"), F.lit(total.mean).alias("mean_length"))
    # The URL is part of the range, so that a term on every page is spread over many files.
    return rows.repartitionByRange("term", "url").sortWithinPartitions("term", "url")


def search(spark: SparkSession, index: DataFrame, queries: list[str], k: int = 10) -> DataFrame:
    """(query, rank, url, score): the ``k`` best URLs for each distinct query; one without terms has none.

    A URL needs one of the terms, not all. Scores are compared to six decimals, then URLs by name.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(term_array(F.col("query")))).alias("term"))
    terms = sorted({r["term"] for r in asked.select("term").collect()})
    hits = index.where(F.col("term").isin(terms))
    rarity = F.log(1 + (F.first("urls") - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias("rarity")
    known = asked.join(hits.groupBy("term").agg(rarity), "term")
    held = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
    part = F.col("rarity") * (SATURATION + 1) * F.col("n") / (F.col("n") + held)
    scored = hits.join(known, "term").groupBy("query", "url").agg(F.sum(part).alias("score"))
    best = top_k_per_group(scored, ["query"], [F.round("score", 6).desc(), F.col("url").asc()], k, "url")
    return best.select("query", "rank", "url", "score")
