"""Bulk fetching of a frontier: one GET per URL, a pause per host, no retry.

Every host's URLs are fetched in one task, one at a time, with a fixed pause
between requests to the same host. A task takes its hosts in turns: first one URL of
each, then the next of each, and so on. That is the order in which the pauses end, so a task only
waits when all its hosts do. The
transport is pluggable: :class:`HttpTransport` talks HTTP;
:class:`CapturedTransport` answers from captured fetch results (offline runs
and tests). Responses should be written out once, because a retried task
fetches again.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType, TimestampType

from crawlspan.functions.urls import host_of
from crawlspan.operators.pages import captures
from crawlspan.session import prepare

RESPONSES = StructType([
    StructField("url", StringType()), StructField("host", StringType()), StructField("status", IntegerType()),
    StructField("body", BinaryType()), StructField("error", StringType()), StructField("fetched_at", TimestampType()),
    StructField("final_url", StringType()),
])

#: A fetch that needs this many redirects is given up.
REDIRECT_LIMIT = 10
#: (status, body, error, final URL); the last is null where redirects lead to no page.
Response = tuple[int | None, bytes | None, str | None, str | None]

DEFAULT_USER_AGENT = "crawlspan/0.1 (+batch crawler)"


class HttpTransport:
    """GET over HTTP(S) with a timeout and user agent; redirects are followed, no retry."""

    def prepare(self, frontier: DataFrame) -> DataFrame:
        """Columns the requests need; plain HTTP needs only the URL and host."""
        return frontier

    def open(self, request, timeout_s: float):
        """Send one request, following fewer than REDIRECT_LIMIT redirects."""
        import urllib.request

        handler = urllib.request.HTTPRedirectHandler()
        handler.max_redirections = REDIRECT_LIMIT - 1
        return urllib.request.build_opener(handler).open(request, timeout=timeout_s)

    def get(self, row: dict, timeout_s: float, user_agent: str) -> Response:
        """One GET; transport failures and endless redirects become an error text."""
        import urllib.error
        import urllib.request

        try:
            request = urllib.request.Request(row["url"], headers={"User-Agent": user_agent}, method="GET")
            with self.open(request, timeout_s) as res:
                return res.status, res.read(), None, res.geturl()
        except urllib.error.HTTPError as e:
            if 300 <= e.code < 400:
                return None, None, "redirects lead to no page", None
            try:
                return e.code, e.read(), None, e.geturl()
            except Exception as broken:  # the connection can end within an error page, too
                return e.code, None, str(broken) or type(broken).__name__, e.geturl()
        except Exception as e:  # transport errors become error rows
            return None, None, str(e) or type(e).__name__, row["url"]


class CapturedTransport:
    """Answers each URL from its capture (latest fetch); a URL never captured is an error.

    With ``chains`` (the result of redirect_chains) a redirecting URL is answered by its final one.
    """

    def __init__(self, captured: DataFrame, chains: DataFrame | None = None):
        self.captured = captured
        self.chains = chains

    @classmethod
    def from_fetches(cls, spark: SparkSession, fetches: DataFrame) -> "CapturedTransport":
        """A transport answering from the latest fetch of each URL."""
        cap = captures(fetches.select("url", "fetch_id", "fetched_at", "status", "body", "error"), ["status", "body", "error"])
        return cls(cap.select("url", F.col("status").alias("_status"), F.col("body").alias("_body"),
                              F.col("error").alias("_error"), F.lit(True).alias("_captured")))

    def prepare(self, frontier: DataFrame) -> DataFrame:
        """The frontier with each URL's capture joined on, so tasks need no lookups."""
        if self.chains is None:
            return frontier.withColumn("_final", F.col("url")).join(self.captured, "url", "left")
        final = F.when(F.col("hops") < REDIRECT_LIMIT, F.col("final_url"))
        ends = self.chains.select("url", final.alias("_end"), F.lit(True).alias("_redirects"))
        named = frontier.join(ends, "url", "left").withColumn("_final", F.when(F.col("_redirects"), F.col("_end")).otherwise(F.col("url")))
        return named.drop("_end", "_redirects").join(self.captured.withColumnRenamed("url", "_final"), "_final", "left")

    def __getstate__(self) -> dict:
        # Tasks only read the columns that prepare() joined on; the DataFrame stays on the driver.
        return {}

    def get(self, row: dict, timeout_s: float, user_agent: str) -> Response:
        """The capture joined onto the row; no capture is an error."""
        if row["_final"] is None:
            return None, None, "redirects lead to no page", None
        if row.get("_captured") is not True:
            return None, None, "not captured", row["_final"]
        status = row.get("_status")
        status = None if status is None or pd.isna(status) else int(status)
        return status, row.get("_body"), row.get("_error"), row["_final"]


def _fetch_partition(transport, delay_ms: int, timeout_s: float, user_agent: str):
    def run(batches):
        last: dict[str, float] = {}
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                host = row["host"]
                if host in last:
                    wait = last[host] + delay_ms / 1000.0 - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                status, body, error, final_url = transport.get(row, timeout_s, user_agent)
                last[host] = time.monotonic()
                out.append({
                    "url": row["url"], "host": host, "status": status, "body": body, "error": error,
                    "fetched_at": datetime.now(timezone.utc), "final_url": final_url,
                })
            yield pd.DataFrame(out, columns=[f.name for f in RESPONSES.fields]).astype({"status": "Int32"})

    return run


def in_turns(frontier: DataFrame) -> DataFrame:
    """Rows in the order to fetch them: within a partition, each host's first URL, then each host's second, and so on.

    The frontier must be partitioned by host; then no rows move.
    """
    turn = F.row_number().over(Window.partitionBy("host").orderBy("url"))
    return frontier.withColumn("_turn", turn).sortWithinPartitions("_turn", "host").drop("_turn")


def fetch_pages(
    spark: SparkSession,
    frontier: DataFrame,
    transport,
    delay_ms: int = 800,
    timeout_s: float = 30.0,
    user_agent: str = DEFAULT_USER_AGENT,
) -> DataFrame:
    """Fetch every frontier URL once through ``transport``; one response row per URL.

    Without a pause the URLs of a host are spread over tasks.
    """
    prepare(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    planned = transport.prepare(frontier.select("url").withColumn("host", host_of("url")))
    return (in_turns(planned.repartition(n, "host")) if delay_ms else planned).mapInPandas(_fetch_partition(transport, delay_ms, timeout_s, user_agent), RESPONSES)
