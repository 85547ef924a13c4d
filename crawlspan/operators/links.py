"""Link operators: hrefs, same-host filter, resolution, canonical link graph and link reports.

One HTML parse per current page yields its hrefs, which are exploded to one
row per anchor. A single Arrow-batched pandas UDF then describes each anchor
(parses, same host, resolved URL, web link, canonical URL); every operator
below is a filter, projection, join or aggregate over those fields, so the
query plans stay small and Catalyst can prune what a query does not use.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from crawlspan.functions.urls import LINK_FIELDS, host_of
from crawlspan.operators.pages import captures, current_pages, failure_reason, is_good
from crawlspan.operators.text import parse_pages, term_array
from crawlspan.session import prepare

LINK_TYPE = StructType([
    StructField(name, BooleanType() if name in ("ok", "same_host", "web") else StringType(), True)
    for name in LINK_FIELDS
])


def _link_batch(src: pd.Series, href: pd.Series) -> pd.DataFrame:
    from crawlspan.functions.urls import link_fields

    bases: dict = {}
    rows = [link_fields(s, h, bases) for s, h in zip(src, href)]
    return pd.DataFrame(rows, columns=list(LINK_FIELDS))


# Declared non-deterministic so that a filter on its result does not run it a second time.
_link_udf = F.pandas_udf(_link_batch, LINK_TYPE).asNondeterministic()


def _pages_with_hrefs(spark: SparkSession, fetches: DataFrame, cols: list[str] | None = None) -> DataFrame:
    pages = current_pages(fetches, ["body", "fetched_at", "fetch_id"] + (cols or []))
    return parse_pages(spark, pages).select("url", *(cols or []), F.col("parsed.hrefs").alias("hrefs"))


def page_hrefs(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Every href of every anchor of each current page, in document order."""
    pages = _pages_with_hrefs(spark, fetches)
    return pages.select(F.col("url").alias("src_url"), F.posexplode("hrefs").alias("pos", "href")).select(
        "src_url", F.col("pos").cast("int").alias("pos"), "href"
    )


def describe_anchors(spark: SparkSession, anchors: DataFrame, src: str = "src_url", href: str = "href") -> DataFrame:
    """Add the LINK_FIELDS columns describing each (page URL, href) row."""
    prepare(spark)
    return anchors.withColumn("_lf", _link_udf(F.col(src), F.col(href))).select(
        *[F.col(c) for c in anchors.columns], *[F.col(f"_lf.{f}").alias(f) for f in LINK_FIELDS]
    )


def anchors(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """One row per anchor of the current pages with its LINK_FIELDS."""
    return describe_anchors(spark, page_hrefs(spark, fetches))


def same_host_links(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Hrefs that parse and have no host or exactly the page's host."""
    return anchors(spark, fetches).filter("same_host").select("src_url", "pos", "href")


def resolve_links(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Same-host hrefs made absolute against their page URL (query and fragment kept)."""
    return anchors(spark, fetches).filter("same_host").select("src_url", "pos", "href", "abs_url")


def web_links(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Resolved same-host links whose scheme is http or https and whose host is not empty."""
    return anchors(spark, fetches).filter("same_host AND web").select("src_url", "pos", "href", "abs_url")


def canonical_links_full(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Canonical same-host links with the pre-canonical ``abs_url`` kept."""
    df = anchors(spark, fetches).filter("same_host AND web")
    return df.select("src_url", "pos", "abs_url", "dst_url", F.sha2("dst_url", 256).alias("dst_key"))


def canonical_links(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """The canonical same-host link graph: one row per kept anchor, repeats kept."""
    return canonical_links_full(spark, fetches).select("src_url", "pos", "dst_url", "dst_key")


def links_of_pages(spark: SparkSession, pages: DataFrame, hrefs: str = "hrefs") -> DataFrame:
    """Canonical same-host links of already-parsed pages (``url`` and an array of hrefs)."""
    exploded = pages.select(F.col("url").alias("src_url"), F.posexplode(hrefs).alias("pos", "href"))
    described = describe_anchors(spark, exploded.withColumn("pos", F.col("pos").cast("int")))
    return described.filter("same_host AND web").select(
        "src_url", "pos", "dst_url", F.sha2("dst_url", 256).alias("dst_key")
    )


def _anchor_batch(bodies: pd.Series) -> pd.Series:
    from crawlspan.functions.html import parse_anchors

    return pd.Series([[{"href": h, "text": t} for h, t in parse_anchors(bytes(b).decode("utf-8", "replace"))] for b in bodies], dtype=object)


_anchor_udf = F.pandas_udf(_anchor_batch, ArrayType(StructType([StructField("href", StringType()), StructField("text", StringType())])))


def anchor_terms(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """(dst_url, term, n_anchors, n_sources): canonical link targets by the terms of the links to them.

    An anchor counts once for a term, however often it has it. Anchors are counted per page first, so that
    a target linked from everywhere is spread over tasks until the last, small sums.
    """
    prepare(spark)
    pages = current_pages(fetches, ["body", "fetched_at", "fetch_id"])
    found = pages.select(F.col("url").alias("src_url"), F.explode(_anchor_udf("body")).alias("anchor"))
    named = describe_anchors(spark, found.select("src_url", "anchor.href", "anchor.text")).filter("same_host AND web")
    terms = named.select("src_url", "dst_url", F.explode(F.array_distinct(term_array(F.col("text")))).alias("term"))
    per_page = terms.groupBy("src_url", "dst_url", "term").agg(F.count("*").alias("n"))
    return per_page.groupBy("dst_url", "term").agg(F.sum("n").alias("n_anchors"), F.count("*").alias("n_sources"))


def distinct_links(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """One row per distinct canonical link target."""
    return canonical_links(spark, fetches).select(F.col("dst_url").alias("url"), F.col("dst_key").alias("url_key")).distinct()


def outlink_counts(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Canonical links per current page (repeats counted) and distinct targets; zero included.

    Pages keep their rows through ``explode_outer``, so a page without links
    counts 0 without a join back to the page list; the input is already
    partitioned by page URL, so the count needs no further shuffle.
    """
    pages = _pages_with_hrefs(spark, fetches)
    exploded = pages.select("url", F.explode_outer("hrefs").alias("href"))
    described = describe_anchors(spark, exploded, "url", "href")
    dst = F.when(F.col("same_host") & F.col("web"), F.col("dst_url"))
    return described.select("url", dst.alias("dst")).groupBy("url").agg(
        F.count("dst").alias("n_links"), F.count_distinct("dst").alias("n_distinct")
    )


def inlink_counts(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Per link target: anchors, distinct source pages, and whether it was ever fetched."""
    links = canonical_links(spark, fetches)
    agg = links.groupBy("dst_url").agg(
        F.count(F.lit(1)).alias("n_anchors"), F.count_distinct("src_url").alias("n_sources")
    )
    fetched = fetches.select(F.col("url").alias("dst_url")).distinct().withColumn("captured", F.lit(True))
    return agg.join(fetched, "dst_url", "left").select(
        "dst_url", "n_anchors", "n_sources", F.coalesce("captured", F.lit(False)).alias("captured")
    )


def open_links(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """The cross-host link graph: every web link, fragment dropped, query and case kept."""
    df = anchors(spark, fetches).filter("ok AND web")
    # The host is read from the written URL, so a non-ASCII host keeps its percent-encoded spelling.
    return df.select("src_url", "pos", F.col("open_url").alias("dst_url"), host_of("open_url").alias("dst_host"))


def host_link_matrix(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Anchor counts between hosts (same-host pairs included)."""
    links = open_links(spark, fetches).withColumn("src_host", host_of("src_url"))
    return links.groupBy("src_host", "dst_host").agg(
        F.count(F.lit(1)).alias("n_anchors"), F.count_distinct("src_url").alias("n_pages")
    )


def canonical_collisions(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Canonical URLs reached from at least two distinct raw (resolved) targets."""
    links = canonical_links_full(spark, fetches)
    agg = links.groupBy("dst_url").agg(
        F.count_distinct("abs_url").alias("n_variants"), F.count(F.lit(1)).alias("n_anchors")
    )
    return agg.filter(F.col("n_variants") >= 2)


def dead_links(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Canonical links whose target's capture failed, per (source, target) pair."""
    links = canonical_links(spark, fetches)
    pairs = links.groupBy("src_url", "dst_url").agg(F.count(F.lit(1)).alias("n_anchors"))
    cap = captures(fetches.select("url", "fetch_id", "fetched_at", "status", "error"), ["status", "error"])
    dead = cap.filter(~is_good()).select(
        F.col("url").alias("dst_url"), F.col("status").alias("dst_status"), failure_reason().alias("reason")
    )
    return pairs.join(dead, "dst_url").select("src_url", "dst_url", "n_anchors", "dst_status", "reason")


def orphan_pages(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Current pages that no other current page links to (self-links do not count)."""
    links = canonical_links(spark, fetches).filter(F.col("src_url") != F.col("dst_url"))
    targets = links.select(F.col("dst_url").alias("url")).distinct()
    pages = current_pages(fetches, ["host", "depth", "fetched_at", "fetch_id"])
    return pages.join(targets, "url", "left_anti").select("url", "host", "depth")


def link_rot_by_run(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Per run: canonical links on its pages, split by what became of their targets in that run.

    A run's pages are each URL's latest good fetch in the run. A link's target
    is ``ok`` when its latest fetch in the same run is a good page, ``dead``
    when that fetch failed, and ``unfetched`` when the run never fetched it.
    The join is keyed on (run, target); a target linked from everywhere is a
    hot key, and its side has one row per key for the skew split to use.
    """
    from crawlspan.operators.pages import good_page, latest_by

    good = fetches.filter(good_page()).select("run_id", "url", "fetched_at", "fetch_id", "body")
    pages = latest_by(good, ["run_id", "url"], ["fetched_at", "fetch_id"], ["fetched_at", "fetch_id", "body"])
    parsed = parse_pages(spark, pages).select("run_id", "url", F.col("parsed.hrefs").alias("hrefs"))
    exploded = parsed.select("run_id", F.col("url").alias("src_url"), F.posexplode("hrefs").alias("pos", "href"))
    links = describe_anchors(spark, exploded).filter("same_host AND web").select("run_id", "dst_url")
    caps = latest_by(
        fetches.select("run_id", "url", "fetched_at", "fetch_id", "status", "error"),
        ["run_id", "url"], ["fetched_at", "fetch_id"], ["fetched_at", "fetch_id", "status", "error"],
    ).select("run_id", F.col("url").alias("dst_url"), is_good().alias("_ok"))
    joined = links.join(caps, ["run_id", "dst_url"], "left")
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(F.col("_ok"), 1)).alias("n_ok"),
        F.count(F.when(~F.col("_ok"), 1)).alias("n_dead"),
        F.count(F.when(F.col("_ok").isNull(), 1)).alias("n_unfetched"),
    )
