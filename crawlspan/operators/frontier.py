"""Frontier operators: seeds, scope and robots tests, capacity, fetch plan, lookups.

A frontier is a table of (url, url_key[, depth]). Every test here is a join or
an expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from crawlspan.functions.urls import host_of, path_of
from crawlspan.operators.numbering import hash_rank
from crawlspan.operators.pages import captures, current_pages, url_key


def seed_validity(url_col: str = "url"):
    """(valid, reason) for a seed: absolute http(s) URL with a host, no space or control character, sound escapes.

    A ``%`` without two hex digits is accepted in the query, where servers take it as it is.
    """
    u = F.col(url_col)
    scheme = F.lower(F.regexp_extract(u, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1))
    host = F.regexp_replace(F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1), r"^.*@", "")
    reason = (
        F.when(u.contains(" "), F.lit("space in url"))
        .when(u.rlike(r"\p{Cc}"), F.lit("control character in url"))
        .when(~scheme.isin("http", "https"), F.lit("not an http or https url"))
        .when(~u.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), F.lit("not absolute"))
        .when(F.regexp_replace(host, r":[0-9]*$", "") == "", F.lit("no host"))
        .when(F.regexp_replace(u, r"^([^?#]*)\?[^#]*", "$1").rlike("%(?![0-9A-Fa-f]{2})"), F.lit("bad percent escape"))
    )
    return reason.isNull(), reason


def seed_frontier_with_reasons(seeds: DataFrame) -> DataFrame:
    """Distinct seeds verbatim at depth 0 with (valid, reason)."""
    valid, reason = seed_validity()
    return seeds.select("url").filter(F.col("url").isNotNull()).distinct().select(
        "url", url_key().alias("url_key"), F.lit(0).alias("depth"), valid.alias("valid"), reason.alias("reason")
    )


def seed_frontier(seeds: DataFrame) -> DataFrame:
    """The starting frontier: distinct seeds verbatim at depth 0, flagged valid or not."""
    return seed_frontier_with_reasons(seeds).select("url", "url_key", "depth", "valid")


def run_settings(runs: DataFrame, run_id: int) -> Row:
    """The settings row of one crawl run; an unknown run is an error."""
    rows = runs.filter(F.col("run_id") == run_id).limit(2).collect()
    if not rows:
        raise ValueError(f"crawl run {run_id} is not in crawl_runs")
    return rows[0]


def in_scope(url_col: str, include: str | None, exclude: str | None):
    """Literal, case-sensitive substring scope test on the whole URL."""
    cond = F.lit(True)
    if include is not None:
        cond = cond & F.col(url_col).contains(include)
    if exclude is not None:
        cond = cond & ~F.col(url_col).contains(exclude)
    return cond


def filter_urls(links: DataFrame, include: str | None, exclude: str | None) -> DataFrame:
    """Distinct discovered URLs inside a run's scope."""
    urls = links.select("url").filter(F.col("url").isNotNull()).distinct()
    return urls.filter(in_scope("url", include, exclude))


def rules_by_host(rules: DataFrame) -> DataFrame:
    """One row per (lower-cased) host with its rules as an array; null-allow rules dropped."""
    r = rules.filter(F.col("allow").isNotNull()).select(
        F.lower(F.col("host")).alias("_rhost"), F.struct(F.col("prefix"), F.col("allow")).alias("rule")
    )
    return r.groupBy("_rhost").agg(F.collect_list("rule").alias("_rules"))


def robots_decisions(urls: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``allowed`` and ``rule_prefix``: the longest applicable prefix decides, allow wins ties.

    The rules of a host are joined as one array (rules per host are few), and
    the deciding rule is picked with array functions, so the test is a
    stateless join: it needs no shuffle of the URL side and runs on streams.
    """
    by_host = rules_by_host(rules)
    u = urls.select("*", host_of(url_col).alias("_host"), path_of(url_col).alias("_path"))
    joined = u.join(by_host, F.col("_host") == F.col("_rhost"), "left")
    applicable = F.filter(F.coalesce(F.col("_rules"), F.array()), lambda r: F.col("_path").startswith(r["prefix"]))
    ranked = F.transform(
        applicable, lambda r: F.struct(F.length(r["prefix"]).alias("n"), r["allow"].cast("int").alias("a"), r["prefix"].alias("p"))
    )
    best = F.array_max(ranked)
    return joined.select(
        *[F.col(c) for c in urls.columns],
        F.coalesce(best["a"] == 1, F.lit(True)).alias("allowed"),
        best["p"].alias("rule_prefix"),
    )


def robots_filter(fetches: DataFrame, rules: DataFrame) -> DataFrame:
    """Per distinct captured URL: allowed by its host's rules, and the deciding prefix."""
    urls = fetches.select("url").filter(F.col("url").isNotNull()).distinct()
    return robots_decisions(urls, rules)


def cap_frontier(links: DataFrame, capacity: int | None) -> DataFrame:
    """Admit the first ``capacity`` distinct URLs in key order; flag the overflow."""
    cands = links.select("url").filter(F.col("url").isNotNull()).distinct().select("url", url_key().alias("url_key"))
    if capacity is None:
        return cands.withColumn("admitted", F.lit(True))
    ranked = hash_rank(cands, "url_key", out="_rank", tiebreak=["url"])
    return ranked.select("url", "url_key", (F.col("_rank") < capacity).alias("admitted"))


def fetch_schedule(links: DataFrame, delay_ms: int = 800) -> DataFrame:
    """A polite plan: per host, URLs in key order, one slot every ``delay_ms``."""
    cands = links.select("url").filter(F.col("url").isNotNull()).distinct().select(
        "url", url_key().alias("url_key"), host_of("url").alias("host")
    )
    ranked = hash_rank(cands, "url_key", ["host"], out="slot", tiebreak=["url"])
    return ranked.select("url", "host", "slot", (F.col("slot") * F.lit(delay_ms)).cast("long").alias("offset_ms"))


def lookup_pages(frontier: DataFrame, fetches: DataFrame) -> DataFrame:
    """Answer each frontier URL from its capture; a URL never captured is an error row."""
    urls = frontier.select("url").filter(F.col("url").isNotNull()).distinct()
    cap = captures(
        fetches.join(urls, "url", "left_semi").select("url", "fetch_id", "fetched_at", "status", "body", "error"),
        ["status", "body", "error"],
    )
    joined = urls.join(cap, "url", "left")
    missing = F.col("fetch_id").isNull()
    return joined.select(
        "url",
        F.when(missing, F.lit(None)).otherwise(F.col("status")).cast("int").alias("status"),
        F.when(missing, F.lit(None)).otherwise(F.col("body")).cast("binary").alias("body"),
        F.when(missing, F.lit("not captured")).otherwise(F.col("error")).alias("error"),
    )


def content_keys(fetches: DataFrame) -> DataFrame:
    """(url, content_key) of every current page; bodies are hashed before any shuffle."""
    hashed = fetches.withColumn("content_key", F.sha2("body", 256))
    return current_pages(hashed, ["content_key", "fetched_at", "fetch_id"]).select("url", "content_key")


def dedup_content(keyed: DataFrame) -> DataFrame:
    """One canonical page per identical body: the smallest URL sharing the content hash.

    Takes (url, content_key) rows, one per page. The join back to the per-key
    groups is keyed on the content hash; a body shared by many pages is a hot
    key that adaptive execution splits (the group side has one row per key).
    """
    groups = keyed.groupBy("content_key").agg(F.min("url").alias("canonical_url"), F.count(F.lit(1)).alias("copies"))
    return keyed.join(groups, "content_key").select(
        "url", "content_key", "canonical_url", (F.col("url") == F.col("canonical_url")).alias("is_canonical"), "copies"
    )
