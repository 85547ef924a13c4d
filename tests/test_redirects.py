"""Redirect chains and page ranks against plain-Python versions."""

from __future__ import annotations

import os

import numpy as np
import pytest

import frames
from brute import Corpus, host_of, read
from crawlspan import jobs
from crawlspan.functions.urls import link_fields
from crawlspan.operators.rank import page_rank
from crawlspan.operators.redirects import redirect_chains
from crawlspan.sources import versioned


def walk(redirects, captures):
    """{url: (outcome, hops, final_url)} by following every chain one step at a time."""
    last = {}
    for r in redirects:
        if r["url"] not in last or (r["seen_at"], r["redirect_id"]) > (last[r["url"]]["seen_at"], last[r["url"]]["redirect_id"]):
            last[r["url"]] = r
    now = {u: r["location"] for u, r in last.items() if u not in captures or captures[u]["fetched_at"] <= r["seen_at"]}
    found = {}
    for url in now:
        at, met = url, {url}
        hops = 0
        while True:
            if at not in now:
                found[url] = "page", hops, at
                break
            fields = link_fields(at, now[at]) if now[at] else (False,) * 4
            if not (fields[0] and fields[3]):
                found[url] = "broken", hops, None
                break
            at, hops = fields[5], hops + 1
            if at in met:
                found[url] = "loop", hops, None
                break
            met.add(at)
    return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder, Corpus(folder)


def test_chains_equal_a_walk(spark, case, scratch):
    folder, c = case
    found = walk(read(folder, "redirects"), c.captures)
    expected = [
        (u, host_of(u), outcome, hops, end, c.captures[end]["status"] if end in c.captures else None)
        for u, (outcome, hops, end) in found.items()
    ]
    chains = jobs.redirect_chains(spark, folder, out=scratch)
    missing, extra = frames.diff(expected, frames.spark_rows(chains))
    assert not missing and not extra, (missing[:3], extra[:3])
    hosts = {r.host: r for r in versioned.read_latest(spark, f"{scratch}/hosts").collect()}
    assert sum(r.n_chains for r in hosts.values()) == len(found)
    links = versioned.read_latest(spark, f"{scratch}/links")
    wanted = [(u, pos, found[d][2] or d if d in found else d) for u, ls in c.links.items() for pos, d in ls]
    missing, extra = frames.diff(wanted, frames.spark_rows(links.select("src_url", "pos", "dst_url")))
    assert not missing and not extra, (missing[:3], extra[:3])


def test_long_chains_and_loops(spark, scratch):
    """Made-up sites: a chain of 37, a loop of 5 with a way of 11 into it, a self-loop and a broken end."""
    steps = {f"/c{i}": f"/c{i + 1}" for i in range(37)} | {f"/l{i}": f"/l{(i + 1) % 5}" for i in range(5)}
    steps |= {f"/w{i}": f"/w{i + 1}" for i in range(10)} | {"/w10": "/l3", "/self": "/self#x", "/b0": "/b1", "/b1": None}
    url = "https://a.example.com"
    rows = [(i, 1, url + a, 301, b) for i, (a, b) in enumerate(steps.items())]
    redirects = spark.createDataFrame(rows, "redirect_id long, run_id long, url string, status int, location string").selectExpr("*", "timestamp '2026-01-01' as seen_at")
    fetches = spark.createDataFrame([], "url string, fetch_id long, fetched_at timestamp, status int")
    got = {r.url.removeprefix(url): (r.outcome, r.hops, r.final_url) for r in redirect_chains(spark, redirects, fetches, scratch + "/x").collect()}
    assert len(got) == len(steps)
    assert got["/c0"] == ("page", 37, url + "/c37") and got["/c36"] == ("page", 1, url + "/c37")
    assert {got[f"/l{i}"] for i in range(5)} == {("loop", 5, None)}
    assert got["/w0"] == ("loop", 16, None) and got["/w10"] == ("loop", 6, None)
    assert got["/self"] == ("loop", 1, None) and got["/b0"] == ("broken", 1, None) and got["/b1"] == ("broken", 0, None)


def exact_ranks(pages, edges):
    at = {u: i for i, u in enumerate(pages)}
    n = len(pages)
    move = np.zeros((n, n))
    for s, p in edges:
        move[at[p], at[s]] = 1
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.maximum(out, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n)), at


def test_ranks_equal_the_exact_solution(spark, case):
    folder, c = case
    found = walk(read(folder, "redirects"), c.captures)
    edges = {(u, found[d][2] if d in found else d) for u, ls in c.links.items() for _, d in ls}
    edges = {(s, p) for s, p in edges if s != p and p in c.pages}
    exact, at = exact_ranks(sorted(c.pages), edges)
    got = jobs.page_rank(spark, folder).collect()
    assert len(got) == len(c.pages) and abs(sum(r["rank"] for r in got) - 1) < 1e-9
    for r in got:
        assert abs(r["rank"] - exact[at[r.url]]) <= 1e-3 * exact[at[r.url]]
        assert r.n_in == sum(p == r.url for _, p in edges)


def test_ranks_of_no_pages(spark, scratch):
    none = spark.createDataFrame([], "url string")
    assert page_rank(none, spark.createDataFrame([], "src_url string, dst_url string"), scratch + "/x").count() == 0
