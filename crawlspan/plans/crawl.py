"""Breadth-first crawl over captured fetches, one Spark round per depth.

The link graph (canonical same-host links of pages whose capture is good) is
built once and stored in buckets by source URL. Each round shuffles its frontier to
these buckets, while the links stay where they are, removes every URL already reached (an anti-join against the
frontiers of earlier rounds) and writes the next frontier as its own folder.
A round folder counts only when its write committed (``_SUCCESS``), so a crawl
stopped at any point resumes from the last complete round; a half-written
attempt is ignored, never read. Written rounds also cut the lineage, so the
plan of round d does not grow with d.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from crawlspan.operators.frontier import in_scope, robots_decisions
from crawlspan.operators.links import canonical_links
from crawlspan.operators.pages import captures, is_good, url_key
from crawlspan.session import work_dir


FRONTIER = StructType([
    StructField("url", StringType()),
    StructField("depth", IntegerType()),
    StructField("tried", BooleanType()),
    StructField("outcome", StringType()),
])


LINKS = ["src_url", "dst_url"]


@dataclass
class Scope:
    """Admission tests applied to every URL before it is tried."""

    include: str | None = None
    exclude: str | None = None
    rules: DataFrame | None = None

    @property
    def active(self) -> bool:
        """Whether any admission test is set."""
        return self.include is not None or self.exclude is not None or self.rules is not None


class CrawlState:
    """Round folders of one crawl under ``root``: ``frontier/r00003-<attempt>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _complete_rounds(self) -> dict[int, str]:
        base = self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/frontier")
        if not self._fs.exists(base):
            return {}
        found: dict[int, str] = {}
        for st in sorted(self._fs.listStatus(base), key=lambda s: s.getPath().getName()):
            name = st.getPath().getName()
            if not (st.isDirectory() and name.startswith("r") and "-" in name):
                continue
            done = self._fs.exists(self._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            n = int(name[1:name.index("-")])
            if done and n not in found:
                found[n] = st.getPath().toString()
        return found

    def last_complete(self) -> int:
        """Number of the last round d such that rounds 0..d are all complete, or -1."""
        rounds = self._complete_rounds()
        d = -1
        while d + 1 in rounds:
            d += 1
        return d

    def read_round(self, d: int) -> DataFrame:
        """The committed frontier of round ``d``."""
        return self.spark.read.schema(FRONTIER).parquet(self._complete_rounds()[d])

    def read_seen(self, upto: int) -> DataFrame:
        """Every URL of rounds 0 to ``upto``: the crawl's seen set so far."""
        rounds = self._complete_rounds()
        paths = [rounds[i] for i in range(upto + 1)]
        return self.spark.read.schema(FRONTIER).parquet(*paths)

    def write_round(self, d: int, frontier: DataFrame) -> None:
        """Write round ``d`` to a fresh attempt folder; it counts once its commit marker exists."""
        path = f"{self.root}/frontier/r{d:05d}-{uuid.uuid4().hex}"
        frontier.select([f.name for f in FRONTIER.fields]).write.mode("errorifexists").parquet(path)

    def write_links(self, links: DataFrame) -> None:
        """Write the crawl's links (src_url, dst_url), bucketed and sorted by source."""
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"crawl_links_{uuid.uuid4().hex}"
        dealt = links.select(*LINKS).repartition(n, "src_url")
        dealt.write.bucketBy(n, "src_url").sortBy("src_url").option("path", f"{self.root}/links/of{n}-{name}").saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")  # its files stay

    @contextmanager
    def links(self) -> Iterator[DataFrame | None]:
        """The stored links as a bucketed table that exists as long as the context; None when none are complete."""
        base = self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/links")
        found = [st.getPath() for st in self._fs.listStatus(base)] if self._fs.exists(base) else []
        done = [p for p in found if self._fs.exists(self._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        if not done:
            yield None
            return
        n, name = done[0].getName()[2:].split("-")[0], f"crawl_links_{uuid.uuid4().hex}"
        columns, place = ", ".join(f"{c} STRING" for c in LINKS), done[0].toString().replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (src_url) SORTED BY (src_url) INTO {n} BUCKETS LOCATION '{place}'")
        try:
            yield self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")


def _capture_columns(fetches: DataFrame) -> DataFrame:
    return fetches.select("url", "fetch_id", "fetched_at", "status", "error", F.col("body").isNotNull().alias("has_body"))


def link_graph(spark: SparkSession, fetches: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Distinct (src_url, dst_url) canonical links of URLs whose capture is a good page.

    ``links`` are the canonical links of the current pages when the caller has
    them already (from a parse it shares); otherwise they are computed here.
    """
    # Only whether a body exists matters here, so bodies stay out of the shuffle.
    cap = captures(_capture_columns(fetches), ["status", "error", "has_body"])
    good = cap.filter(is_good() & F.col("has_body")).select(F.col("url").alias("src_url"))
    links = (links if links is not None else canonical_links(spark, fetches)).select("src_url", "dst_url")
    return links.join(good, "src_url", "left_semi").distinct()


def _admit(frontier: DataFrame, scope: Scope) -> DataFrame:
    """Set ``tried`` and the not-tried ``outcome`` from the scope and robots tests."""
    if not scope.active:
        return frontier.select("url", "depth", F.lit(True).alias("tried"), F.lit(None).cast("string").alias("outcome"))
    scoped = frontier.withColumn("_in", in_scope("url", scope.include, scope.exclude))
    if scope.rules is not None:
        dec = robots_decisions(scoped.select("url", "depth", "_in"), scope.rules).select(
            "url", "depth", "_in", "allowed"
        )
    else:
        dec = scoped.withColumn("allowed", F.lit(True))
    outcome = F.when(~F.col("_in"), "out_of_scope").when(~F.col("allowed"), "disallowed")
    return dec.select("url", "depth", outcome.isNull().alias("tried"), outcome.alias("outcome"))


@contextmanager
def stored_links(spark: SparkSession, state: CrawlState, fetches: DataFrame, links: DataFrame | None = None) -> Iterator[DataFrame]:
    """The crawl's link graph as ``CrawlState.links`` gives it, written first if it isn't there."""
    with state.links() as found:
        if found is not None:
            yield found
            return
    state.write_links(link_graph(spark, fetches, links))
    with state.links() as found:
        yield found


def links_from(links: DataFrame, urls: DataFrame) -> DataFrame:
    """(url) that the given pages (url) link to, each once."""
    return links.join(urls.select(F.col("url").alias("src_url")), "src_url", "left_semi").select(F.col("dst_url").alias("url")).distinct()


def crawl(
    spark: SparkSession,
    seeds: DataFrame,
    fetches: DataFrame,
    state_dir: str | None = None,
    max_depth: int | None = None,
    scope: Scope | None = None,
    stop_after_round: int | None = None,
    links: DataFrame | None = None,
) -> DataFrame:
    """Run (or resume) a crawl; returns every reached URL with its least depth.

    ``state_dir`` holds the round folders; a crawl started again with the same
    folder resumes after its last complete round. ``stop_after_round`` stops
    the loop early, as an interruption would. ``links`` optionally supplies the
    canonical links of the current pages, to share a parse with other outputs.
    """
    state = CrawlState(spark, state_dir or f"{work_dir(spark)}/crawl/{uuid.uuid4().hex}")
    with stored_links(spark, state, fetches, links) as graph:
        return state.read_seen(_crawl_rounds(state, graph, seeds, max_depth, scope or Scope(), stop_after_round))


def _crawl_rounds(state: CrawlState, graph: DataFrame, seeds: DataFrame, max_depth: int | None, scope: Scope, stop_after_round: int | None) -> int:
    """Write all rounds that are missing; returns the number of the last."""
    d = state.last_complete()
    if d < 0:
        start = seeds.select("url").filter(F.col("url").isNotNull()).distinct().withColumn("depth", F.lit(0))
        state.write_round(0, _admit(start, scope))
        d = 0
    while True:
        if stop_after_round is not None and d >= stop_after_round:
            break
        if max_depth is not None and d >= max_depth:
            break
        current = state.read_round(d).filter(F.col("tried"))
        # Nothing tried means nothing found: the crawl is complete.
        if current.isEmpty():
            break
        new = links_from(graph, current).join(state.read_seen(d).select("url"), "url", "left_anti").withColumn("depth", F.lit(d + 1))
        state.write_round(d + 1, _admit(new, scope))
        d += 1
    return d


def crawl_result(reached: DataFrame, fetches: DataFrame, with_outcome: bool = False) -> DataFrame:
    """Reached URLs with key, depth and their capture's status (null when not tried or no capture)."""
    if with_outcome:
        cap = captures(_capture_columns(fetches), ["status", "error", "has_body"])
        cap = cap.select("url", "status", (is_good() & F.col("has_body")).alias("good"))
    else:
        cap = captures(fetches, ["status"]).select("url", "status")
    joined = reached.join(cap, "url", "left")
    status = F.when(F.col("tried"), F.col("status")).cast("int")
    cols = [F.col("url"), url_key().alias("url_key"), F.col("depth").cast("int").alias("depth"), status.alias("status")]
    if with_outcome:
        outcome = F.coalesce(F.col("outcome"), F.when(F.col("good"), "fetched").otherwise("failed"))
        cols.append(outcome.alias("outcome"))
    return joined.select(*cols)
