"""How likely pages have changed since they were last fetched, from how often they changed before.

A page with few fetches says little by itself. Its rate of change leans on that of its host, and the host's on that of all pages.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlspan.functions.urls import host_of
from crawlspan.operators.pages import distinct_fetches, good_page

_DAY = 86_400_000_000


def _days(since: Column, until: Column) -> Column:
    return (F.unix_micros(until) - F.unix_micros(since)) / _DAY


def change_history(fetches: DataFrame, as_of: datetime) -> DataFrame:
    """Per URL with a good fetch up to ``as_of``: the latest, how often the body had changed at a fetch, and the days observed."""
    good = fetches.filter(good_page()).filter(F.col("fetched_at") <= F.lit(as_of))
    good = distinct_fetches(good.select("fetch_id", "url", "fetched_at", F.sha2("body", 256).alias("h")))
    w = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    steps = good.select("url", "fetched_at", (F.col("h") != F.lag("h").over(w)).alias("changed"), _days(F.lag("fetched_at").over(w), F.col("fetched_at")).alias("days"))
    return steps.groupBy("url").agg(F.max("fetched_at").alias("last_fetched"), F.count_if("changed").alias("changes"), F.coalesce(F.sum("days"), F.lit(0.0)).alias("days"))


def recrawl_plan(history: DataFrame, as_of: datetime) -> DataFrame:
    """Days per change and the probability of a change since the last fetch, from a stored ``change_history``.

    Both are null where no page ever changed.
    """
    total = history.agg(F.sum("changes").alias("changes"), F.sum("days").alias("days")).first()
    overall = total.days / total.changes if total.changes and total.days else None
    rate = lambda before: (F.sum("days") + before) / (F.sum("changes") + 1)
    named = history.withColumn("host", host_of("url"))
    hosts = named.groupBy("host").agg(rate(F.lit(overall).cast("double")).alias("host_days"))
    per_change = (F.col("days") + F.col("host_days")) / (F.col("changes") + 1)
    planned = named.join(hosts, named["host"].eqNullSafe(hosts["host"])).select("url", "last_fetched", per_change.alias("days_per_change"))
    age = _days(F.col("last_fetched"), F.lit(as_of))
    return planned.withColumn("p_changed", 1 - F.exp(-age / F.col("days_per_change")))
