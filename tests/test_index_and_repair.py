"""Anchor terms, index updates and archive repair against plain-Python versions."""

from __future__ import annotations

import gzip
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

import frames
from brute import Corpus, current_pages, good, is_term, read, sha, tokens
from crawlspan import jobs
from crawlspan.functions.html import parse_anchors, parse_body
from crawlspan.functions.urls import link_fields
from crawlspan.sources import versioned


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _same(expected, df):
    missing, extra = frames.diff(expected, frames.spark_rows(df))
    assert not missing and not extra, (missing[:3], extra[:3])


@pytest.mark.parametrize("html,anchors", [
    ('<a href="/x">one <b>two</b></a> three', [("/x", "one  two ")]),
    ('<a href="/x">a<script>b</script><a href="/y">c</a>d', [("/x", "a "), ("/y", "c ")]),
    ('<p><a href="/x">one<p>two</a>three', [("/x", "one "), ("/x", "two ")]),
    ('<table><tr><td><a href="/x">in<td>next</table>', [("/x", "in ")]),
    ('<a href="/x"><table><tr><td>cell</table></a>', [("/x", "cell ")]),
    ('<a name="n">no</a><a href="/i"><img></a>', [("/i", "")]),
])
def test_text_of_anchors(html, anchors):
    assert parse_anchors(html) == anchors


def test_anchor_terms(spark, folder):
    anchors, sources = Counter(), defaultdict(set)
    for url, page in Corpus(folder).pages.items():
        for href, text in parse_anchors(page["body"].decode("utf-8", "replace")):
            fields = link_fields(url, href)
            if fields[1] and fields[3]:
                for term in {t for t in tokens(text) if is_term(t)}:
                    anchors[fields[4], term] += 1
                    sources[fields[4], term].add(url)
    _same([(*k, n, len(sources[k])) for k, n in anchors.items()], jobs.anchor_terms(spark, folder))


def _index(fetches):
    found = {}
    for url, page in current_pages(fetches).items():
        for term, n in Counter(t for t in tokens(parse_body(page["body"])[0]) if is_term(t)).items():
            found[sha(url), term] = n
    return found


def test_index_follows_the_runs(spark, folder, scratch):
    fetches = read(folder, "fetch_results")
    for run in (5, 5, 6):
        old, new = (_index([r for r in fetches if r["run_id"] <= last]) for last in (run - 1, run))
        changes = [(*k, old.get(k, 0), new.get(k, 0)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)]
        _same(changes, jobs.update_index(spark, folder, run_id=run, path=scratch))
        stored = versioned.read_latest(spark, f"{scratch}/index").select("url_key", "term", "freq")
        _same([(*k, n) for k, n in new.items()], stored)
    assert len(versioned.versions(spark, f"{scratch}/index")) == 3
    # A run left out is applied before the one asked for.
    jobs.update_index(spark, folder, run_id=8, path=scratch)
    stored = versioned.read_latest(spark, f"{scratch}/index").select("url_key", "term", "freq")
    _same([(*k, n) for k, n in _index(fetches).items()], stored)


def _decoded(body, codec):
    try:
        if codec == "identity":
            return body
        return gzip.decompress(body) if codec == "gzip" else zlib.decompress(body) if codec is None else None
    except (OSError, EOFError, zlib.error):
        return None


def test_repaired_archive(spark, folder, scratch):
    tables = {n: read(folder, n) for n in ("page_archive", "fetch_results", "link_feed", "seen_urls", "start_urls", "redirects")}
    urls = {sha(r[c]): r[c] for rows in tables.values() for r in rows for c in ("url", "src_url") if r.get(c) is not None}
    runs = defaultdict(list)
    for r in tables["page_archive"]:
        runs[r["url_key"], r["run_id"]].append(r)
    fetched = defaultdict(list)
    for r in tables["fetch_results"]:
        if good(r):
            fetched[r["url"], r["run_id"]].append((r["fetched_at"], r["fetch_id"], r["body"]))
    best = {key: (urls.get(key), None, None, None) for key, _ in runs}
    for (key, run), entries in sorted(runs.items()):
        readable = [(r["stored_at"], html) for r in entries if (html := _decoded(r["body"], r["codec"])) is not None]
        if readable:
            last = max(at for at, _ in readable)
            best[key] = (urls.get(key), run, min(html for at, html in readable if at == last), "archive")
        elif fetched.get((urls.get(key), run)):
            best[key] = (urls.get(key), run, max(fetched[urls[key], run])[2], "fetch")
    repaired = jobs.repair_archive(spark, folder, path=scratch)
    _same([(k, *v) for k, v in best.items()], repaired)
    lacking = {r.url_key for r in versioned.read_latest(spark, f"{scratch}/incomplete").collect()}
    assert lacking == {k for k, v in best.items() if v[0] is None or v[3] is None}
