"""Redirect chains: where each redirecting URL ends up, whatever the chain's length.

Every URL knows its next step. Each round a URL takes over the step of the URL it points to, so the
distance covered doubles and a chain of n redirects needs about log2(n) rounds. Rounds are stored, which
cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlspan.functions.urls import host_of
from crawlspan.operators.links import describe_anchors
from crawlspan.operators.pages import captures, latest_by


def redirect_steps(spark: SparkSession, redirects: DataFrame, fetches: DataFrame) -> DataFrame:
    """(url, to) for every URL that redirects now; ``to`` is null where the location leads nowhere.

    A URL's last redirect counts, unless the URL was fetched after it.
    """
    last = latest_by(redirects.select("url", "seen_at", "redirect_id", "location"), ["url"], ["seen_at", "redirect_id"])
    fetched = captures(fetches.select("url", "fetched_at", "fetch_id"), ["fetched_at", "fetch_id"]).select("url", "fetched_at")
    now = last.join(fetched, "url", "left").where("fetched_at is null or fetched_at <= seen_at")
    known = F.col("ok") & F.col("web") & (F.col("location") != "")
    return describe_anchors(spark, now.select("url", "location"), "url", "location").select("url", F.when(known, F.col("open_url")).alias("to"))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _ends(steps: DataFrame, folder: str) -> DataFrame:
    """(url, to, hops, moving): the last URL of each chain; chains that never end stay ``moving``."""
    sources = steps.select(F.col("url").alias("to"), F.lit(True).alias("moving"))
    first = steps.join(sources, "to", "left").select("url", "to", F.lit(1).cast("long").alias("hops"), F.coalesce("moving", F.lit(False)).alias("moving"))
    state, before, i = _stored(first, f"{folder}/step0"), -1, 0
    moving = state.where("moving").count()
    # The longest open chain ends or halves in every round, so a round without change leaves only loops.
    while moving and moving != before:
        ahead = state.select(F.col("url").alias("to"), F.col("to").alias("_to"), F.col("hops").alias("_hops"), F.col("moving").alias("_moving"))
        further = state.where("moving").join(ahead, "to").select("url", F.col("_to").alias("to"), (F.col("hops") + F.col("_hops")).alias("hops"), F.col("_moving").alias("moving"))
        i += 1
        state = _stored(state.where("not moving").unionByName(further), f"{folder}/step{i}")
        before, moving = moving, state.where("moving").count()
    return state


def _loop_hops(steps: DataFrame, folder: str) -> DataFrame:
    """(url, hops) for URLs whose chains never end: the redirects followed until a URL comes up again."""
    state = _stored(steps.select("url", "to", F.col("url").alias("least")), f"{folder}/loop0")
    covered, n, i = 1, state.count(), 0
    while covered < n:
        ahead = state.select(F.col("url").alias("to"), F.col("to").alias("_to"), F.col("least").alias("_least"))
        i += 1
        state = _stored(state.join(ahead, "to").select("url", F.col("_to").alias("to"), F.least("least", "_least").alias("least")), f"{folder}/loop{i}")
        covered *= 2
    # After n steps every chain is inside its loop, and each URL there has met the whole loop.
    inside = state.join(state.select(F.col("to").alias("url")).distinct(), "url", "left_semi").select("url", "least")
    sizes = inside.join(inside.groupBy("least").agg(F.count("*").alias("size")), "least").select("url", "size")
    sizes = _stored(sizes, f"{folder}/loops")
    leading = _ends(steps.join(sizes, "url", "left_anti"), f"{folder}/leading")
    tails = leading.join(sizes.withColumnRenamed("url", "to"), "to").select("url", (F.col("hops") + F.col("size")).alias("hops"))
    return tails.unionByName(sizes.withColumnRenamed("size", "hops"))


def redirect_chains(spark: SparkSession, redirects: DataFrame, fetches: DataFrame, folder: str) -> DataFrame:
    """(url, host, outcome, hops, final_url, final_status) for every redirecting URL; steps are stored below ``folder``.

    The outcome is ``page`` when the chain reaches a URL that doesn't redirect, ``loop`` when a URL comes
    up again and ``broken`` when a location leads nowhere; only pages have a final URL.
    """
    steps = _stored(redirect_steps(spark, redirects, fetches), f"{folder}/steps")
    broken = steps.where("to is null").select("url")
    ends = _ends(steps.where("to is not null"), folder)
    looping = steps.join(ends.where("moving").select("url"), "url", "left_semi")
    loops = _loop_hops(looping, folder).select("url", F.lit("loop").alias("outcome"), "hops", F.lit(None).cast("string").alias("final_url"))
    ended = ends.where("not moving").join(broken.select(F.col("url").alias("to"), F.lit(True).alias("cut")), "to", "left")
    # A broken URL has a row of its own in ``steps``, but none in the chains: they stop in front of it.
    reached = ended.select(
        "url", F.when(F.col("cut"), "broken").otherwise("page").alias("outcome"), "hops", F.when(F.col("cut").isNull(), F.col("to")).alias("final_url"),
    )
    cut = broken.select("url", F.lit("broken").alias("outcome"), F.lit(0).cast("long").alias("hops"), F.lit(None).cast("string").alias("final_url"))
    status = captures(fetches.select("url", "status", "fetched_at", "fetch_id"), ["status"]).select(F.col("url").alias("final_url"), F.col("status").alias("final_status"))
    return reached.unionByName(loops).unionByName(cut).join(status, "final_url", "left").select(
        "url", host_of("url").alias("host"), "outcome", "hops", "final_url", "final_status"
    )


def redirect_report(chains: DataFrame) -> DataFrame:
    """Per host: redirecting URLs, those in or before a loop, and distinct final pages."""
    return chains.groupBy("host").agg(
        F.count("*").alias("n_chains"), F.count(F.when(F.col("outcome") == "loop", 1)).alias("n_loops"),
        F.count_distinct("final_url").alias("n_final_pages"),
    )


def follow_links(links: DataFrame, chains: DataFrame) -> DataFrame:
    """Links with the final URL in place of each redirecting ``dst_url``; null where its chain has none."""
    ends = chains.select(F.col("url").alias("dst_url"), "final_url", F.lit(True).alias("_redirects"))
    final = F.when(F.col("_redirects"), F.col("final_url")).otherwise(F.col("dst_url"))
    return links.join(ends, "dst_url", "left").withColumn("dst_url", final).select(*links.columns)


def replace_targets(links: DataFrame, chains: DataFrame) -> DataFrame:
    """The link table with final URLs and their keys; links into loops and broken chains keep their target."""
    ends = chains.where("final_url is not null").select(F.col("url").alias("dst_url"), "final_url")
    named = links.join(ends, "dst_url", "left").withColumn("dst_url", F.coalesce("final_url", "dst_url"))
    return named.withColumn("dst_key", F.sha2("dst_url", 256)).select(*links.columns)
