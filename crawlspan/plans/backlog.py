"""A crawl that tries a limited number of URLs at a time and puts off the rest.

Each round takes the waiting URLs that are nearest to a seed, at most as many as the capacity. The rest wait, and what the
round's pages link to joins them, so no URL is lost. Because nearer URLs always go first, every URL is found at its
least depth, whatever the capacity.

Rounds are stored as tables: the URLs tried, each with its round, and those put off, which are the next round's backlog. Rounds
that hold URLs of a single depth only are worked out and stored together, so the number of steps follows the depth of the crawl, not
its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlspan.operators.numbering import hash_rank
from crawlspan.operators.pages import url_key
from crawlspan.plans.crawl import CrawlState, stored_links
from crawlspan.sources import versioned


def chosen(waiting: DataFrame, capacity: int | None, first: int, most: int | None = None) -> tuple[DataFrame, int]:
    """Add ``tried`` and ``round`` to the waiting URLs (url, url_key, depth) for one or more rounds from ``first`` on; also gives the number of rounds.

    A round tries the first ``capacity`` URLs by depth, then key. What it finds is deeper than the nearest URLs, so as long as
    these fill whole rounds, all those rounds (``most`` at most) are known at once.
    URLs are ranked within their depth; only the counts by depth, one small row each, are added up.
    """
    if capacity is None:
        return waiting.withColumns({"tried": F.lit(True), "round": F.lit(first)}), 1
    ranked = hash_rank(waiting, "url_key", ["depth"], out="_rank", tiebreak=["url"])
    counts = sorted((r["depth"], r["count"]) for r in waiting.groupBy("depth").count().collect())
    full = counts[0][1] // capacity if counts else 0
    n = max(1, full if most is None else min(full, most))
    left, tried = n * capacity, F.lit(False)
    for depth, count in counts:
        if left > 0:
            tried = tried | ((F.col("depth") == depth) & (F.col("_rank") < left))
        left -= count
    number = F.when(F.col("tried"), F.floor(F.col("_rank") / capacity) + first).cast("int")
    return ranked.withColumn("tried", tried).withColumn("round", number).drop("_rank"), n


def backlog_crawl(
    spark: SparkSession, seeds: DataFrame, fetches: DataFrame, folder: str, capacity: int | None = None, rounds: int | None = None
) -> DataFrame:
    """Every URL tried, with its least ``depth``, the ``round`` that tried it and how many rounds had ``put_off`` it.

    ``rounds`` ends the crawl after so many; a later call with the same ``folder`` goes on after the last complete round.
    """
    if capacity is not None and capacity < 1:
        raise ValueError(f"a crawl needs a capacity of at least 1, not {capacity}")
    state, table = CrawlState(spark, folder), f"{folder}/rounds"
    stored = [versioned.version_path(table, n) for n, complete in versioned.versions(spark, table) if complete]
    done = 0
    if stored:
        done = spark.read.parquet(*stored).where("tried").agg(F.coalesce(F.max("round") + 1, F.lit(0))).first()[0]

    def write(waiting: DataFrame) -> int:
        if capacity is not None:
            # Choosing reads the waiting URLs several times.
            waiting = spark.read.parquet(versioned.write_version(waiting, f"{folder}/waiting"))
        rows, n = chosen(waiting, capacity, done, None if rounds is None else rounds - done)
        stored.append(versioned.write_version(rows, table))
        return done + n

    with stored_links(spark, state, fetches) as graph:
        if not stored:
            first = seeds.select("url").where("url is not null").distinct()
            done = write(first.select("url", url_key().alias("url_key"), F.lit(0).alias("depth"), F.lit(0).alias("since")))
        while rounds is None or done < rounds:
            last = spark.read.parquet(stored[-1])
            tried = last.where("tried").select(F.col("url").alias("src_url"), "depth", "round")
            if tried.isEmpty():
                break
            # One round's pages can be at several depths; a link counts from the nearest, and waits from the round after the first that found it.
            new = graph.join(tried, "src_url").groupBy(F.col("dst_url").alias("url")).agg(
                (F.min("depth") + 1).alias("depth"), (F.min("round") + 1).alias("since")
            )
            put_off = last.where("not tried").select("url", "url_key", "depth", "since")
            known = spark.read.parquet(*stored).where("tried").select("url").union(put_off.select("url"))
            found = new.join(known, "url", "left_anti").select("url", url_key().alias("url_key"), "depth", "since")
            done = write(put_off.union(found))
    tried = spark.read.parquet(*stored).where("tried")
    return tried.select("url", "url_key", "depth", "round", (F.col("round") - F.col("since")).alias("put_off"))


def round_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per round of the crawl in ``folder``: URLs ``tried`` and ``put_off``.

    Put off are all that were waiting by then and not tried yet. The running sums go over one row for each round.
    """
    table = f"{folder}/rounds"
    tried = versioned.read_all(spark, table).where("tried").select("since", "round")
    left = versioned.read_latest(spark, table).where("not tried").select("since", F.lit(None).cast("int").alias("round"))
    came = tried.union(left).groupBy(F.col("since").alias("round")).agg(F.count("*").alias("came"), F.lit(0).alias("tried"))
    went = tried.groupBy("round").agg(F.lit(0).alias("came"), F.count("*").alias("tried"))
    by_round = came.union(went).groupBy("round").agg(F.sum("came").alias("came"), F.sum("tried").alias("tried"))
    waiting = F.sum(F.col("came") - F.col("tried")).over(Window.orderBy("round"))
    return by_round.select("round", "tried", waiting.alias("put_off")).where("tried > 0")
