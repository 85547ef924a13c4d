"""Crawl-health reports: per host, per run, run comparison, robots coverage, crawl depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlspan.functions.urls import host_of
from crawlspan.operators.frontier import robots_decisions
from crawlspan.operators.pages import distinct_fetches, is_good, latest_by


def host_fetch_summary(fetches: DataFrame) -> DataFrame:
    """Per stored host: fetches, good pages, failures, distinct URLs, body bytes, last fetch."""
    # Body length is measured before de-duplication, so bodies are never shuffled.
    sized = fetches.select(
        "fetch_id", "host", "url", "fetched_at", is_good().alias("_ok"),
        F.coalesce(F.octet_length("body"), F.lit(0)).alias("_b"),
    )
    rows = distinct_fetches(sized)
    agg = rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("_ok"), 1)).alias("n_ok"),
        F.count_distinct("url").alias("n_urls"),
        F.sum("_b").cast("long").alias("body_bytes"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return agg.select(
        "host", "n_fetches", "n_ok", (F.col("n_fetches") - F.col("n_ok")).alias("n_failed"), "n_urls",
        "body_bytes", "last_fetched_at",
    )


def run_summary(fetches: DataFrame, runs: DataFrame) -> DataFrame:
    """Per crawl run: fetches by status class, URLs new to the run, and its settings."""
    rows = distinct_fetches(fetches, "run_id", "url", "status")
    s = F.col("status")
    per_run = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        *[F.count(F.when((s >= lo) & (s < lo + 100), 1)).alias(f"n_{lo // 100}xx") for lo in (200, 300, 400, 500)],
        F.count(F.when(s.isNull(), 1)).alias("n_error"),
    )
    first_run = rows.filter(F.col("url").isNotNull()).groupBy("url").agg(F.min("run_id").alias("run_id"))
    new_urls = first_run.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_new_urls"))
    base = runs.select("run_id", "max_depth", F.col("ended_at").isNull().alias("stopped"))
    out = base.join(per_run, "run_id", "left").join(new_urls, "run_id", "left")

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select(
        "run_id", zero("n_fetches"), zero("n_2xx"), zero("n_3xx"), zero("n_4xx"), zero("n_5xx"), zero("n_error"),
        zero("n_new_urls"), "max_depth", "stopped",
    )


def run_url_diff(fetches: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """URLs fetched in either of two runs, with their status in each and the change."""
    rows = fetches.filter(F.col("run_id").isin(run_a, run_b)).select("run_id", "url", "fetched_at", "fetch_id", "status")
    latest = latest_by(rows, ["run_id", "url"], ["fetched_at", "fetch_id"], ["fetched_at", "fetch_id", "status"])
    per_url = latest.groupBy("url").agg(
        F.max(F.when(F.col("run_id") == run_a, F.lit(True))).alias("in_a"),
        F.max(F.when(F.col("run_id") == run_b, F.lit(True))).alias("in_b"),
        F.max(F.when(F.col("run_id") == run_a, F.col("status"))).alias("status_a"),
        F.max(F.when(F.col("run_id") == run_b, F.col("status"))).alias("status_b"),
    )
    change = (
        F.when(F.col("in_a").isNull(), "added")
        .when(F.col("in_b").isNull(), "removed")
        .when(~F.col("status_a").eqNullSafe(F.col("status_b")), "changed")
        .otherwise("same")
    )
    return per_url.select("url", "status_a", "status_b", change.alias("change"))


def robots_blocked_report(fetches: DataFrame, rules: DataFrame) -> DataFrame:
    """Per host of a captured URL: URLs, those disallowed, and whether the host has rules."""
    urls = fetches.select("url").filter(F.col("url").isNotNull()).distinct()
    dec = robots_decisions(urls, rules).select(host_of("url").alias("host"), "allowed")
    agg = dec.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_urls"), F.count(F.when(~F.col("allowed"), 1)).alias("n_disallowed")
    )
    ruled = rules.select(F.lower("host").alias("host")).distinct().withColumn("has_rules", F.lit(True))
    return agg.join(ruled, "host", "left").select(
        "host", "n_urls", "n_disallowed", F.coalesce("has_rules", F.lit(False)).alias("has_rules")
    )


def crawl_depth_profile(crawl: DataFrame) -> DataFrame:
    """Per crawl depth: URLs tried, fetched fine, failed and without a capture."""
    s = F.col("status")
    return crawl.groupBy("depth").agg(
        F.count(F.lit(1)).alias("n_tried"),
        F.count(F.when(s == 200, 1)).alias("n_ok"),
        F.count(F.when(s.isNotNull() & (s != 200), 1)).alias("n_failed"),
        F.count(F.when(s.isNull(), 1)).alias("n_missing"),
    )


def crawl_coverage(crawl: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per host of a captured URL: captured URLs, those the crawl reached, fine ones, and depth."""
    captured = fetches.select("url").filter(F.col("url").isNotNull()).distinct()
    reached = crawl.select("url", "depth", "status")
    joined = captured.join(reached, "url", "left").select(host_of("url").alias("host"), "url", "depth", "status")
    return joined.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_captured"),
        F.count("depth").alias("n_reached"),
        F.count(F.when(F.col("status") == 200, 1)).alias("n_reached_ok"),
        F.max("depth").cast("int").alias("max_depth"),
    )


def politeness_audit(fetches: DataFrame, delay_ms: int = 800) -> DataFrame:
    """Per (run, host): fetches, gaps between consecutive fetches, and gaps shorter than the pause.

    A hot host can hold a third of all fetches, so no window spans a whole
    host: gaps are taken inside hourly buckets, and the first fetch of a bucket
    is compared with the last fetch of the nearest earlier bucket, looked up in
    a per-bucket summary (one row per run, host and hour).
    """
    rows = distinct_fetches(fetches, "run_id", "host", "fetched_at").select(
        "run_id", "host", "fetch_id", "fetched_at", F.date_trunc("hour", "fetched_at").alias("_hour")
    )
    keys = ["run_id", "host"]
    in_bucket = Window.partitionBy(*keys, "_hour").orderBy("fetched_at", "fetch_id")
    local = rows.select("*", F.lag("fetched_at").over(in_bucket).alias("_prev"))
    buckets = rows.groupBy(*keys, "_hour").agg(F.max("fetched_at").alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_hour")
    carried = buckets.select(*keys, "_hour", F.lag("_last").over(earlier).alias("_carry"))
    joined = local.join(carried, [*keys, "_hour"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    gap_ms = ((F.unix_micros(F.col("fetched_at")) - F.unix_micros(prev)) / 1000).cast("long")
    gaps = joined.select(*keys, gap_ms.alias("gap_ms"))
    return gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count("gap_ms").alias("n_gaps"),
        F.min("gap_ms").alias("min_gap_ms"),
        F.percentile_approx("gap_ms", 0.5).alias("median_gap_ms"),
        F.count(F.when(F.col("gap_ms") < delay_ms, 1)).alias("n_too_fast"),
    )


def depth_audit(crawl: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per URL the crawl reached and that was captured: recorded depth against the crawl's least depth.

    ``recorded_depth`` is the depth stored on the URL's capture (its latest
    fetch); ``crawl_depth`` is the least number of link steps from a seed.
    ``delta`` is recorded minus crawl depth (null when the fetcher stored none).
    """
    cap = latest_by(
        fetches.select("url", "fetched_at", "fetch_id", "depth"), ["url"], ["fetched_at", "fetch_id"],
        ["fetched_at", "fetch_id", "depth"],
    ).select("url", F.col("depth").alias("recorded_depth"))
    joined = crawl.select("url", F.col("depth").alias("crawl_depth")).join(cap, "url")
    return joined.select(
        "url", "recorded_depth", "crawl_depth", (F.col("recorded_depth") - F.col("crawl_depth")).alias("delta")
    )
