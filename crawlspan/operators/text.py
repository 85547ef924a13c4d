"""Text and term operators: page text, tokens, indexed terms and term counts.

Parsing is the one Python step (an Arrow-batched pandas UDF over bodies);
everything after it -- lower-casing, splitting, filtering, counting -- runs as
built-in expressions. Each page's terms are counted within its row, so pages
are shuffled only to select the current ones.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from crawlspan.operators.pages import current_pages, distinct_fetches, good_page, latest_by, url_key
from crawlspan.session import prepare

PARSED_TYPE = StructType([
    StructField("text", StringType(), True),
    StructField("hrefs", ArrayType(StringType(), True), True),
])

# Characters whose Unicode simple lower-case mapping differs from the
# context-sensitive one the JVM applies: capital I with dot above, capital sigma.
_SPECIAL_UPPER = "İΣ"
_SIMPLE_LOWER = "iσ"
TOKEN_SEPARATOR = r"[^\p{L}\p{N}]+"


def _parse_batch(bodies: pd.Series) -> pd.DataFrame:
    from crawlspan.functions.html import parse_body

    texts, hrefs = [], []
    for b in bodies:
        t, h = parse_body(b)
        texts.append(t)
        hrefs.append(h)
    return pd.DataFrame({"text": texts, "hrefs": hrefs})


_parse_udf = F.pandas_udf(_parse_batch, PARSED_TYPE)


def parse_pages(spark: SparkSession, pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``parsed`` = struct(text, hrefs) from the raw body bytes."""
    prepare(spark)
    return pages.withColumn("parsed", _parse_udf(F.col(body)))


def simple_lower(col: Column) -> Column:
    """Lower-case one character at a time (no final-sigma rule, no expansion)."""
    return F.lower(F.translate(col, _SPECIAL_UPPER, _SIMPLE_LOWER))


def token_array(text: Column) -> Column:
    """Non-empty lower-case tokens of a text, split on runs of non-letters/numbers."""
    return F.filter(F.split(simple_lower(text), TOKEN_SEPARATOR, -1), lambda t: t != "")


def is_index_term(tok: Column) -> Column:
    """At least three UTF-8 bytes and at least one letter."""
    return (F.octet_length(tok) >= 3) & tok.rlike(r"\p{L}")


def term_array(text: Column) -> Column:
    """Indexed terms of a text, as an array in text order."""
    return F.filter(token_array(text), is_index_term)


def page_text(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Visible text of each current page, keyed by URL."""
    pages = parse_pages(spark, current_pages(fetches, ["body", "fetched_at", "fetch_id"]))
    return pages.select(url_key().alias("url_key"), "url", F.col("parsed.text").alias("text"))


def _page_texts(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    pages = parse_pages(spark, current_pages(fetches, ["body", "fetched_at", "fetch_id"]))
    return pages.select("url", F.col("parsed.text").alias("text"))


def page_tokens(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """One row per token occurrence: (url_key, pos, token)."""
    texts = _page_texts(spark, fetches)
    return texts.select(url_key().alias("url_key"), F.posexplode(token_array(F.col("text"))).alias("pos", "token"))


def index_terms(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Tokens worth indexing, keeping their token positions."""
    toks = page_tokens(spark, fetches)
    return toks.filter(is_index_term(F.col("token"))).select("url_key", "pos", F.col("token").alias("term"))


def count_terms(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., term, freq): how often each row's ``text`` has its indexed terms; ``keys`` tell the rows apart.

    A row is counted by itself: its terms are sorted, and the places where a new one begins give the counts. So
    no task holds the terms of many pages, none are shuffled, and a page's rows stay together.
    """
    terms = texts.select(*keys, F.sort_array(term_array(F.col("text"))).alias("_terms"))
    begins = F.transform("_terms", lambda t, i: F.when(~t.eqNullSafe(F.get("_terms", i - 1)), i))
    placed = terms.select(*keys, "_terms", F.filter(begins, lambda at: at.isNotNull()).alias("_at"))

    def entry(at: Column, n: Column) -> Column:
        end = F.coalesce(F.get("_at", n + 1), F.size("_terms"))
        return F.struct(F.get("_terms", at).alias("term"), (end - at).cast("long").alias("freq"))

    # Without "outer", Spark first tests for empty arrays and works out all of the above anew for each element.
    return placed.select(*keys, F.inline_outer(F.transform("_at", entry))).filter("term is not null")


def term_frequencies(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """How often each indexed term occurs on each current page."""
    counts = count_terms(_page_texts(spark, fetches), ["url"])
    return counts.select(url_key().alias("url_key"), "term", "freq")


def term_frequencies_of_bodies(spark: SparkSession, pages: DataFrame, key: str = "url_key") -> DataFrame:
    """Term counts of raw bodies keyed by ``key`` (used by the archive re-index)."""
    parsed = parse_pages(spark, pages.select(key, "body"))
    counts = count_terms(parsed.select(key, F.col("parsed.text").alias("text")), [key])
    return counts.select(key, "term", "freq")


def term_maps(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """One term-to-count map per current page; empty when it has no terms."""
    texts = _page_texts(spark, fetches)
    exploded = texts.select("url", F.explode_outer(term_array(F.col("text"))).alias("term"))
    counts = exploded.groupBy("url", "term").agg(F.count(F.lit(1)).alias("freq"))
    entry = F.when(F.col("term").isNotNull(), F.struct("term", "freq"))
    maps = counts.groupBy("url").agg(F.map_from_entries(F.collect_list(entry)).alias("terms"))
    return maps.select(url_key().alias("url_key"), "terms", F.size("terms").cast("int").alias("n_terms"))


def top_terms_per_page(spark: SparkSession, fetches: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent terms of each page (ties broken by term)."""
    counts = count_terms(_page_texts(spark, fetches), ["url"])
    w = Window.partitionBy("url").orderBy(F.col("freq").desc(), F.col("term").asc())
    ranked = counts.select("*", F.row_number().over(w).alias("rank")).filter(F.col("rank") <= k)
    return ranked.select(url_key().alias("url_key"), F.col("rank").cast("int").alias("rank"), "term", "freq")


def page_text_stats(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Per page: body bytes, text characters, tokens, terms, distinct terms and an empty flag."""
    pages = parse_pages(spark, current_pages(fetches, ["body", "fetched_at", "fetch_id"]))
    text = F.col("parsed.text")
    toks = token_array(text)
    terms = F.filter(toks, is_index_term)
    return pages.select(
        url_key().alias("url_key"),
        F.octet_length("body").cast("long").alias("body_bytes"),
        F.char_length(text).cast("long").alias("text_chars"),
        F.size(toks).cast("long").alias("n_tokens"),
        F.size(terms).cast("long").alias("n_terms"),
        F.size(F.array_distinct(terms)).cast("long").alias("n_distinct_terms"),
        (~text.rlike(r"[\p{L}\p{N}]")).alias("empty"),
    )


def term_counts_by_run(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Per (run, term): pages using it and its total count, each URL's latest good fetch per run."""
    good = fetches.filter(good_page()).select(
        "run_id", "url", "fetched_at", "fetch_id", "body"
    )
    latest = latest_by(good, ["run_id", "url"], ["fetched_at", "fetch_id"], ["fetched_at", "fetch_id", "body"])
    parsed = parse_pages(spark, latest).select("run_id", "url", F.col("parsed.text").alias("text"))
    per_page = count_terms(parsed, ["run_id", "url"])
    return per_page.groupBy("run_id", "term").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("freq").alias("total")
    )


__all__ = [
    "distinct_fetches",
    "page_text",
    "page_tokens",
    "index_terms",
    "term_frequencies",
    "term_maps",
    "top_terms_per_page",
    "page_text_stats",
    "term_counts_by_run",
]
