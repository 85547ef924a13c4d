"""Seen-set versions, repeated term writes and polite fetch order."""

import os

import pytest

import frames
from crawlspan import jobs
from crawlspan.sources import versioned
from crawlspan.sources.fetch import CapturedTransport, fetch_pages
from crawlspan.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_writing_terms_twice_leaves_one_copy(spark, folder, scratch):
    path = f"{scratch}/terms"
    once = jobs.write_terms(spark, folder, path=path).count()
    twice = jobs.write_terms(spark, folder, path=path)
    assert twice.count() == once == jobs.term_frequencies(spark, folder).count()


def test_fetches_to_one_host_wait_for_the_pause(spark, folder):
    from pyspark.sql import functions as F

    fetches = read_table(spark, folder, "fetch_results")
    frontier = fetches.select("url").distinct().limit(40)
    got = fetch_pages(spark, frontier, CapturedTransport.from_fetches(spark, fetches), delay_ms=50)
    rows = sorted((r["host"], r["fetched_at"]) for r in got.collect())
    assert len(rows) == 40
    for (h1, t1), (h2, t2) in zip(rows, rows[1:]):
        if h1 == h2:
            assert (t2 - t1).total_seconds() >= 0.045


def test_fetch_results_with_a_wrong_type_is_rejected(spark, folder, scratch):
    from pyspark.sql import functions as F

    from crawlspan.sources.tables import SchemaMismatch

    bad = read_table(spark, folder, "fetch_results").withColumn("status", F.col("status").cast("string"))
    bad.write.parquet(f"{scratch}/fetch_results.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.validate_fetch_results(spark, scratch)
    missing = read_table(spark, folder, "fetch_results").drop("host")
    missing.write.parquet(f"{scratch}/other/fetch_results.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.index_pages(spark, f"{scratch}/other")


def test_capture_merges_in_any_order_equal_one_pass(spark, folder):
    import random

    import frames
    from crawlspan.operators.pages import latest_captures, merge_captures

    fetches = read_table(spark, folder, "fetch_results")
    runs = [r["run_id"] for r in fetches.select("run_id").distinct().collect()]
    random.Random(3).shuffle(runs)
    table = None
    for run in runs:
        rows = latest_captures(fetches.filter(fetches.run_id == run))
        table = rows if table is None else merge_captures(table, rows)
    missing, extra = frames.diff(frames.spark_rows(latest_captures(fetches)), frames.spark_rows(table))
    assert not missing and not extra


def test_validation_splits_quarantine_and_passed_rows(spark, folder, scratch):
    result = jobs.validate_fetch_results(spark, folder, path=scratch)
    n_bad = result.filter("problem IS NOT NULL").count()
    quarantine = spark.read.parquet(f"{scratch}/checked/passed=false")
    passed = spark.read.parquet(f"{scratch}/checked/passed=true").drop("problem")
    assert quarantine.count() == n_bad and quarantine.filter("problem IS NULL").count() == 0
    assert passed.count() == result.count() - n_bad
    assert passed.columns == read_table(spark, folder, "fetch_results").columns


def test_captures_grow_by_what_changed(spark, data_root, scratch):
    """The table fed run after run equals one pass; feeding it again adds nothing."""
    folder = os.path.join(data_root, "sf0.001")
    fetches = read_table(spark, folder, "fetch_results")
    for last in (3, 8):
        fetches.filter(fetches.run_id <= last).write.parquet(f"{scratch}/upto{last}/fetch_results.parquet")
        table = jobs.latest_captures(spark, f"{scratch}/upto{last}", path=f"{scratch}/table")
    once = frames.spark_rows(jobs.latest_captures(spark, folder))
    missing, extra = frames.diff(once, frames.spark_rows(table))
    assert not missing and not extra, (missing[:3], extra[:3])
    again = jobs.latest_captures(spark, folder, path=f"{scratch}/table")
    assert again.count() == len(once)
    assert spark.read.parquet(versioned.latest_path(spark, f"{scratch}/table")).count() == 0
