"""Repair of the page archive: missing URLs from all known URLs, damaged bodies from captured fetches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlspan.functions.codec import recoverable, recovered
from crawlspan.operators.pages import good_page, latest_by, url_key
from crawlspan.session import prepare


def known_urls(tables: list[DataFrame]) -> DataFrame:
    """Every distinct URL in the ``url`` and ``src_url`` columns of the tables."""
    columns = [t.select(F.col(c).alias("url")) for t in tables for c in ("url", "src_url") if c in t.columns]
    return reduce(DataFrame.union, columns).where("url is not null").distinct()


def repaired_entries(spark: SparkSession, archive: DataFrame, fetches: DataFrame, urls: DataFrame) -> DataFrame:
    """(url_key, url, run_id, html, source) for every archived key.

    The greatest run with content wins. A run's content is its last readable entry or, without one, the
    run's last good fetch of the URL. Bodies are tested where they are read; only the winners' move.
    """
    prepare(spark)
    entries = archive.select("url_key", "run_id", "stored_at", recoverable("body", "codec").alias("readable"))
    runs = entries.groupBy("url_key", "run_id").agg(F.max(F.when(F.col("readable"), F.col("stored_at"))).alias("stored_at"))
    # Keys are hashed once for every known URL and matched with the archive's.
    named = runs.join(urls.select(url_key().alias("url_key"), "url"), "url_key", "left")
    fetched = latest_by(
        fetches.filter(good_page()).select("url", "run_id", "fetched_at", "fetch_id"), ["url", "run_id"], ["fetched_at", "fetch_id"], ["fetch_id"]
    )
    either = named.join(fetched, ["url", "run_id"], "left")
    has_content = F.col("stored_at").isNotNull() | F.col("fetch_id").isNotNull()
    best = either.groupBy("url_key").agg(
        F.max("url").alias("url"), F.max(F.when(has_content, F.struct("run_id", "stored_at", "fetch_id"))).alias("w")
    ).select("url_key", "url", "w.run_id", "w.stored_at", "w.fetch_id")
    stored = (
        archive.select("url_key", "run_id", "stored_at", "body", "codec")
        .join(best.select("url_key", "run_id", "stored_at"), ["url_key", "run_id", "stored_at"])
        .select("url_key", recovered("body", "codec").alias("html")).groupBy("url_key").agg(F.min("html").alias("html"))
    )
    wanted = best.where("stored_at is null and fetch_id is not null").select("url_key", "fetch_id")
    copies = fetches.select("fetch_id", "body").join(wanted, "fetch_id").groupBy("url_key").agg(F.min("body").alias("html"))
    bodies = stored.withColumn("source", F.lit("archive")).unionByName(copies.withColumn("source", F.lit("fetch")))
    return best.select("url_key", "url", "run_id").join(bodies, "url_key", "left").select("url_key", "url", "run_id", "html", "source")
