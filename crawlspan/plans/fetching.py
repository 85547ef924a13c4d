"""Breadth-first crawl that fetches as it goes: each round's links give the next round's URLs.

A round is two stored steps: the responses to its URLs, parsed, and the next frontier. A crawl that stopped
goes on after the last complete step, so nothing complete is fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlspan.operators.links import links_of_pages
from crawlspan.operators.pages import good_page
from crawlspan.operators.text import parse_pages
from crawlspan.plans.crawl import CrawlState
from crawlspan.sources import versioned
from crawlspan.sources.fetch import fetch_pages


def _frontier(urls: DataFrame, depth: int) -> DataFrame:
    return urls.select("url", F.lit(depth).alias("depth"), F.lit(True).alias("tried"), F.lit(None).cast("string").alias("outcome"))


def fetching_crawl(spark: SparkSession, seeds: DataFrame, transport, folder: str, rounds: int | None = None, **fetching) -> DataFrame:
    """Responses of every URL tried, with ``depth`` and ``parsed`` (text and hrefs; null unless a good page).

    ``transport`` fetches; ``fetching`` has the pause, timeout and user agent of fetch_pages. ``rounds`` ends the
    crawl after so many rounds; a later call with the same ``folder`` goes on from there.
    """
    state, paths, d = CrawlState(spark, folder), [], 0
    if state.last_complete() < 0:
        state.write_round(0, _frontier(seeds.select("url").where("url is not null").distinct(), 0))
    while rounds is None or d < rounds:
        table = f"{folder}/responses/{d:05d}"
        if versioned.latest_path(spark, table) is None:
            frontier = state.read_round(d)
            if d and frontier.isEmpty():
                break
            responses = fetch_pages(spark, frontier, transport, **fetching)
            page = F.when(good_page(), F.col("body"))
            parsed = parse_pages(spark, responses.withColumn("_page", page), "_page").drop("_page")
            versioned.write_version(parsed.withColumn("depth", F.lit(d)), table)
        paths.append(versioned.latest_path(spark, table))
        if state.last_complete() <= d:
            pages = spark.read.parquet(paths[-1]).where("parsed.hrefs is not null").select("url", F.col("parsed.hrefs").alias("hrefs"))
            found = links_of_pages(spark, pages).select(F.col("dst_url").alias("url")).distinct()
            state.write_round(d + 1, _frontier(found.join(state.read_seen(d).select("url"), "url", "left_anti"), d + 1))
        d += 1
    return spark.read.parquet(*paths)
