"""Tables that jobs write beside their result, and jobs that go on after a stop."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crawlspan import jobs
from crawlspan.operators import pages as PG
from crawlspan.sources import versioned
from crawlspan.sources.tables import read_table


def test_crawl_site_keeps_failed_captures_out_of_its_archive(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    first = {tuple(r) for r in jobs.crawl_site(spark, folder, out=f"{scratch}/crawl").collect()}
    again = {tuple(r) for r in jobs.crawl_site(spark, folder, out=f"{scratch}/crawl").collect()}
    assert first == again
    good = PG.captures(read_table(spark, folder, "fetch_results"), ["status", "error", "body"])
    good = good.filter(PG.is_good() & F.col("body").isNotNull()).select(PG.url_key().alias("url_key"))
    reached = {r[1] for r in first}
    want = {r.url_key for r in good.collect()} & reached
    archive = {r.url_key for r in versioned.read_latest(spark, f"{scratch}/crawl/archive").collect()}
    terms = {r.url_key for r in versioned.read_latest(spark, f"{scratch}/crawl/terms").select("url_key").distinct().collect()}
    failures = {r.url_key for r in spark.read.parquet(f"{scratch}/crawl/failures").select(PG.url_key().alias("url_key")).collect()}
    assert archive == want
    assert terms <= archive
    assert not failures & archive
    reasons = spark.read.parquet(f"{scratch}/crawl/invalid_seeds")
    assert reasons.count() > 0 and reasons.filter("reason is null").count() == 0


def test_index_pages_writes_links_archive_and_failures(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    jobs.index_pages(spark, folder, out=f"{scratch}/index")
    written = {n: versioned.read_latest(spark, f"{scratch}/index/{n}") for n in ("links", "archive", "failures")}
    fetches = read_table(spark, folder, "fetch_results")
    links = jobs.canonical_links(spark, folder)
    assert sorted(map(str, written["links"].select(*links.columns).collect())) == sorted(map(str, links.collect()))
    current = PG.current_pages(fetches, ["fetch_id"]).select(PG.url_key().alias("url_key"))
    assert sorted(r.url_key for r in written["archive"].collect()) == sorted(r.url_key for r in current.collect())
    bad = fetches.filter("not (status <=> 200 and error is null)").select("fetch_id").distinct()
    assert {r.fetch_id for r in written["failures"].collect()} == {r.fetch_id for r in bad.collect()}


def test_invalid_seeds_are_quarantined_with_a_reason(spark, data_root, scratch):
    seeds = jobs.seed_frontier(spark, os.path.join(data_root, "sf0.001"), out=f"{scratch}/seeds").collect()
    kept = spark.read.parquet(f"{scratch}/seeds/quarantine").collect()
    assert kept and all(r.reason for r in kept)
    assert sorted(str(r.url) for r in kept) == sorted(str(r.url) for r in seeds if not r.valid)


def test_reindexing_reports_entries_that_do_not_decode(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    jobs.reindex_archive(spark, folder, out=f"{scratch}/reindex")
    damaged = jobs.archive_integrity(spark, folder).filter("not decode_ok").count()
    assert [r.undecodable for r in spark.read.parquet(f"{scratch}/reindex/report").collect()] == [damaged]
