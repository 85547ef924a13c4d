"""The crawl that fetches as it goes, and the HTTP transport without a network."""

from __future__ import annotations

import io
import os
import urllib.error

import pytest

import frames
from brute import Corpus, good, read, sha
from crawlspan import jobs
from crawlspan.functions.html import parse_body
from crawlspan.functions.urls import link_fields
from crawlspan.sources import versioned
from crawlspan.sources.fetch import HttpTransport
from test_redirects import walk


def crawled(folder: str) -> dict[str, tuple]:
    """{url: (depth, final_url, capture)} by a plain breadth-first crawl."""
    captures = Corpus(folder).captures
    chains = walk(read(folder, "redirects"), captures)
    urls, tried, depth = {r["url"] for r in read(folder, "start_urls") if r["url"] is not None}, {}, 0
    while urls:
        found = set()
        for url in urls:
            _, hops, final = chains.get(url, ("page", 0, url))
            final = final if hops < 10 else None
            page = captures.get(final)
            tried[url] = depth, final, page
            if page and good(page):
                links = (link_fields(url, h) for h in parse_body(page["body"])[1])
                found |= {f[4] for f in links if f[1] and f[3]}
        urls, depth = found - tried.keys(), depth + 1
    return tried


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_crawl_goes_on_after_a_stop(spark, data_root, scratch, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    tried = crawled(folder)
    jobs.fetching_crawl(spark, folder, out=scratch, rounds=2)
    got = jobs.fetching_crawl(spark, folder, out=scratch)
    missing, extra = frames.diff([(u, sha(u), d, f, p and p["status"]) for u, (d, f, p) in tried.items()], frames.spark_rows(got))
    assert not missing and not extra, (missing[:3], extra[:3])
    assert len(versioned.versions(spark, f"{scratch}/crawl/responses/00000")) == 1
    archive = {r.url_key for r in versioned.read_latest(spark, f"{scratch}/archive").collect()}
    assert archive == {sha(u) for u, (_, _, p) in tried.items() if p and good(p)}
    failures = {r.url: r.reason for r in versioned.read_latest(spark, f"{scratch}/failures").collect()}
    assert failures.keys() == {u for u, (_, _, p) in tried.items() if not (p and good(p))} and all(failures.values())


class Answer(io.BytesIO):
    """A made-up response."""

    status = 200

    def geturl(self):
        return "https://a.example.com/end"


def test_http_transport():
    class Fake(HttpTransport):
        def open(self, request, timeout_s):
            sent.append((request.full_url, request.get_header("User-agent"), timeout_s))
            code = {"/gone": 404, "/loop": 302}.get(request.selector)
            if code:
                raise urllib.error.HTTPError(request.full_url, code, "", {}, io.BytesIO(b"x"))
            if request.selector == "/slow":
                raise TimeoutError("timed out")
            return Answer(b"page")

    sent, site = [], "https://a.example.com"
    get = lambda path: Fake().get({"url": site + path}, 5.0, "agent")
    assert get("/") == (200, b"page", None, site + "/end")
    assert sent == [(site + "/", "agent", 5.0)]
    assert get("/gone") == (404, b"x", None, site + "/gone")
    assert get("/loop") == (None, None, "redirects lead to no page", None)
    assert get("/slow") == (None, None, "timed out", site + "/slow")
    assert Fake().get({"url": "no url"}, 5.0, "agent")[0] is None


def test_an_error_page_that_breaks_off_is_an_error_row():
    class Broken(io.BytesIO):
        """Made up: an error page whose connection ends early."""

        def read(self, *_):
            raise ConnectionResetError("reset by peer")

    class Fake(HttpTransport):
        def open(self, request, timeout_s):
            raise urllib.error.HTTPError(request.full_url, 404, "", {}, Broken())

    assert Fake().get({"url": "https://a.example.com/gone"}, 5.0, "agent") == (404, None, "reset by peer", "https://a.example.com/gone")


def test_a_task_fetches_other_hosts_while_one_pauses(spark, monkeypatch):
    """50 hosts of 100 URLs: by a clock that only fetches and pauses move on, little more than the pauses of one host."""
    from pyspark.sql import functions as F

    from crawlspan.sources import fetch

    class Clock:
        now = 0.0

        def monotonic(self):
            return self.now

        def sleep(self, seconds):
            self.now += seconds

    class Quick:
        def get(self, row, timeout_s, user_agent):
            clock.now += 0.01
            fetched.setdefault(row["host"], []).append(clock.now)
            return 200, b"", None, row["url"]

    clock, fetched = Clock(), {}
    monkeypatch.setattr(fetch, "time", clock)
    urls = spark.range(5000).select(F.format_string("https://h%02d.example.com/%s", F.col("id") % 50, F.col("id")).alias("url"), (F.col("id") % 50).cast("string").alias("host"))
    rows = fetch.in_turns(urls.repartition(1, "host")).toPandas()
    batches = [rows[i : i + 700] for i in range(0, len(rows), 700)]
    assert sum(len(b) for b in fetch._fetch_partition(Quick(), 800, 5.0, "agent")(iter(batches))) == 5000
    assert clock.now < 85 and all(len(times) == 100 for times in fetched.values())
    assert all(b - a >= 0.8 for times in fetched.values() for a, b in zip(times, times[1:]))
