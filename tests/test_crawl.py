"""Breadth-first crawls over captured fetches against a plain-Python crawl."""

import os

import pytest

import frames
from brute import Corpus, crawl, good, read, sha
from crawlspan import jobs
from crawlspan.operators.frontier import run_settings
from crawlspan.plans import backlog
from crawlspan.plans import crawl as CR
from crawlspan.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder, Corpus(folder)


def _rows(reached, with_outcome=False):
    return [
        (u, sha(u), d, s, o) if with_outcome else (u, sha(u), d, s) for u, (d, s, o) in reached.items()
    ]


def _same(expected, df):
    missing, extra = frames.diff(expected, frames.spark_rows(df))
    assert not missing and not extra, (missing[:3], extra[:3])


def test_crawl_site(spark, case):
    folder, c = case
    _same(_rows(crawl(folder, c)), jobs.crawl_site(spark, folder))


def test_crawl_to_depth_uses_the_run_limit(spark, case):
    folder, c = case
    limit = next(r["max_depth"] for r in read(folder, "crawl_runs") if r["run_id"] == 1)
    _same(_rows(crawl(folder, c, max_depth=limit)), jobs.crawl_to_depth(spark, folder))


def test_crawl_to_unknown_run_is_an_error(spark, case):
    folder, _ = case
    with pytest.raises(ValueError):
        jobs.crawl_to_depth(spark, folder, run_id=999)


def test_scoped_crawl(spark, case):
    folder, c = case
    run = next(r for r in read(folder, "crawl_runs") if r["run_id"] == 4)
    rules = [(r["host"], r["prefix"], r["allow"]) for r in read(folder, "robots_rules")]
    expected = crawl(folder, c, run["max_depth"], run["include_pattern"], run["exclude_pattern"], rules)
    _same(_rows(expected, with_outcome=True), jobs.scoped_crawl(spark, folder))


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_resumed_crawl_equals_uninterrupted(spark, case, scratch, stop_after):
    folder, c = case
    seeds, fetches = read_table(spark, folder, "start_urls"), read_table(spark, folder, "fetch_results")
    CR.crawl(spark, seeds, fetches, state_dir=scratch, stop_after_round=stop_after)
    reached = CR.crawl(spark, seeds, fetches, state_dir=scratch)
    _same(_rows(crawl(folder, c)), CR.crawl_result(reached, fetches))


def test_half_written_round_is_redone(spark, case, scratch):
    folder, c = case
    seeds, fetches = read_table(spark, folder, "start_urls"), read_table(spark, folder, "fetch_results")
    CR.crawl(spark, seeds, fetches, state_dir=scratch, stop_after_round=1)
    # Made up for the test: an interrupted write of round 2, a damaged file and no commit marker.
    partial = f"{scratch}/frontier/r00002-interrupted"
    os.makedirs(partial)
    with open(f"{partial}/part-00000.parquet", "wb") as f:
        f.write(b"not parquet")
    reached = CR.crawl(spark, seeds, fetches, state_dir=scratch)
    _same(_rows(crawl(folder, c)), CR.crawl_result(reached, fetches))


def test_depth_profile_and_coverage(spark, case):
    folder, c = case
    from collections import defaultdict

    from brute import host_of

    reached = crawl(folder, c)
    prof = defaultdict(lambda: [0, 0, 0, 0])
    for d, s, _ in reached.values():
        p = prof[d]
        p[0] += 1
        p[1] += s == 200
        p[2] += s is not None and s != 200
        p[3] += s is None
    _same([(d, *p) for d, p in prof.items()], jobs.crawl_depth_profile(spark, folder))
    cov = defaultdict(lambda: [0, 0, 0, None])
    for u in {r["url"] for r in c.fetches}:
        h = cov[host_of(u)]
        h[0] += 1
        if u in reached:
            d, s, _ = reached[u]
            h[1] += 1
            h[2] += s == 200
            h[3] = d if h[3] is None else max(h[3], d)
    _same([(h, *v) for h, v in cov.items()], jobs.crawl_coverage(spark, folder))


def test_site_built_from_documents(spark, data_root, scratch):
    """A regular made-up site with cycles, self-links, dead links and 404 subtrees."""
    from pyspark.sql import functions as F

    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id")
    h, k = (F.col("doc_id") % 4), (F.col("doc_id") / 4).cast("long")
    url = F.format_string("https://s%d.example.com/p/%d", h, k)
    body = F.format_string(
        '<a href="/P/%d?ref=x">a</a><a href="%d#top">b</a><a href="../p/%d">c</a>'
        '<a href="https://other.example.org/">d</a><a href="mailto:a@example.com">e</a>',
        2 * k + 1, 2 * k + 2, (k / 2).cast("long"),
    )
    status = F.when(k % 17 == 16, 404).otherwise(200)
    fetches = docs.select(
        F.col("doc_id").alias("fetch_id"), F.lit(1).cast("long").alias("run_id"), url.alias("url"),
        F.format_string("s%d.example.com", h).alias("host"), F.lit(0).alias("depth"), status.cast("int").alias("status"),
        F.lit("text/html").alias("content_type"), F.when(status == 200, F.encode(body, "UTF-8")).alias("body"),
        F.lit(None).cast("string").alias("error"), F.current_timestamp().alias("fetched_at"),
    )
    seeds = fetches.filter(k == 0).select("url")
    reached = CR.crawl_result(CR.crawl(spark, seeds, fetches, state_dir=scratch), fetches)
    got = reached.agg(
        F.count(F.lit(1)), F.count(F.when(F.col("status") == 200, 1)), F.count(F.when(F.col("status") == 404, 1)),
        F.count(F.when(F.col("status").isNull(), 1)), F.max("depth"),
    ).first()
    assert tuple(got) == (380, 188, 4, 188, 6)


def test_depth_audit(spark, case):
    folder, c = case
    reached = crawl(folder, c)
    expected = []
    for u, (d, _, _) in reached.items():
        cap = c.captures.get(u)
        if cap is not None:
            rec = cap["depth"]
            expected.append((u, rec, d, None if rec is None else rec - d))
    _same(expected, jobs.depth_audit(spark, folder))


def test_crawl_ignores_partitioning(spark, case, scratch):
    folder, c = case
    seeds = read_table(spark, folder, "start_urls").repartition(5)
    fetches = read_table(spark, folder, "fetch_results").repartition(3, "host")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        reached = CR.crawl_result(CR.crawl(spark, seeds, fetches, state_dir=scratch), fetches)
        _same(_rows(crawl(folder, c)), reached)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def backlogged(folder, corpus, capacity):
    """{url: (depth, round, put off)} by a plain crawl that tries so many URLs in a round."""
    whole = crawl(folder, corpus)
    waiting, tried, done = {u: (0, 0) for u, (depth, _, _) in whole.items() if not depth}, {}, 0
    while waiting:
        now = sorted(waiting, key=lambda u: (waiting[u][0], sha(u)))[:capacity]
        found = {}
        for url in now:
            depth, since = waiting.pop(url)
            tried[url] = depth, done, done - since
            if url in corpus.captures and good(corpus.captures[url]):
                for _, target in corpus.links.get(url, []):
                    found[target] = min(depth + 1, found.get(target, depth + 1))
        done += 1
        waiting |= {u: (depth, done) for u, depth in found.items() if u not in tried and u not in waiting}
    return {u: (depth, whole[u][1], *tried[u][1:]) for u, (depth, _, _) in tried.items()}


@pytest.mark.parametrize("limited", [True, False])
def test_backlog_crawl_loses_nothing_and_goes_on_after_a_stop(spark, case, scratch, limited):
    folder, c = case
    capacity = len(crawl(folder, c)) // 6 if limited else None
    want = backlogged(folder, c, capacity)
    jobs.backlog_crawl(spark, folder, capacity=capacity, out=scratch, rounds=2)
    got = jobs.backlog_crawl(spark, folder, capacity=capacity, out=scratch)
    _same([(u, sha(u), *row) for u, row in want.items()], got)
    assert {(u, row[0], row[1]) for u, row in want.items()} == {(u, depth, status) for u, (depth, status, _) in crawl(folder, c).items()}
    report = {r["round"]: (r["tried"], r["put_off"]) for r in spark.read.parquet(f"{scratch}/report/v00000002").collect()}
    rounds = [row[2] for row in want.values()]
    assert {i: n for i, (n, _) in report.items() if n} == {i: rounds.count(i) for i in set(rounds)}
    assert capacity is None or max(n for n, _ in report.values()) == capacity
    assert sum(n for _, n in report.values()) == sum(row[3] for row in want.values())


def test_backlog_crawl_needs_room_for_a_url(spark, case):
    with pytest.raises(ValueError):
        jobs.backlog_crawl(spark, case[0], capacity=0)


@pytest.mark.parametrize("job,with_outcome", [(jobs.crawl_to_depth, False), (jobs.scoped_crawl, True)])
def test_crawls_of_a_run_go_on_after_a_stop(spark, case, scratch, job, with_outcome):
    """Of a finished crawl only the first round is left, as after a stop; the links are not built again."""
    import shutil

    folder, _ = case
    whole = frames.spark_rows(job(spark, folder, out=f"{scratch}/whole"))
    os.makedirs(f"{scratch}/stopped/frontier")
    shutil.copytree(f"{scratch}/whole/links", f"{scratch}/stopped/links")
    for name in os.listdir(f"{scratch}/whole/frontier"):
        if name.startswith("r00000"):
            shutil.copytree(f"{scratch}/whole/frontier/{name}", f"{scratch}/stopped/frontier/{name}")
    _same(whole, job(spark, folder, out=f"{scratch}/stopped"))
    assert os.listdir(f"{scratch}/stopped/links") == os.listdir(f"{scratch}/whole/links")


def test_a_round_shuffles_its_frontier_but_not_the_links(spark, case, scratch):
    folder, _ = case
    state = CR.CrawlState(spark, scratch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with CR.stored_links(spark, state, read_table(spark, folder, "fetch_results")) as links:
            frontier = read_table(spark, folder, "start_urls").select("url")
            plan = links.join(frontier.withColumnRenamed("url", "src_url"), "src_url", "left_semi")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert not spark.sql("SHOW TABLES LIKE 'crawl_links*'").collect()


def test_whole_rounds_of_one_depth_are_chosen_at_once(spark):
    near = [(f"http://a.test/{i}", sha(f"http://a.test/{i}"), 0) for i in range(10)]
    far = [("http://a.test/far", sha("http://a.test/far"), 1)]
    waiting = spark.createDataFrame(near + far, "url string, url_key string, depth int")
    rows, n = backlog.chosen(waiting, 3, 5)
    want = {url: 5 + i // 3 if i < 9 else None for i, (url, _, _) in enumerate(sorted(near, key=lambda r: r[1]))}
    assert n == 3 and {r["url"]: r["round"] for r in rows.collect()} == want | {far[0][0]: None}
    assert backlog.chosen(waiting, 3, 5, most=2)[1] == 2
