"""Link reports, search, statistics, per-run terms and frontier rounds against plain Python."""

import os
import re
from collections import Counter, defaultdict

import pytest

import frames
from brute import Corpus, good, host_of, is_term, read, sha, tokens
from crawlspan import jobs
from crawlspan.functions.html import parse_body
from crawlspan.functions.urls import link_fields
from crawlspan.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder, Corpus(folder)


def _same(expected, df):
    missing, extra = frames.diff([frames._norm(tuple(r)) for r in expected], frames.spark_rows(df))
    assert not missing and not extra, (missing[:3], extra[:3])


def _anchors(c):
    for u, hrefs in c.hrefs.items():
        for pos, h in enumerate(hrefs):
            yield u, pos, h, link_fields(u, h)


def test_page_text_stats(spark, case):
    folder, c = case
    expected = []
    for u, text in c.text.items():
        toks = tokens(text)
        terms = [t for t in toks if is_term(t)]
        empty = not any(ch.isalnum() for ch in text)
        expected.append((sha(u), len(c.pages[u]["body"]), len(text), len(toks), len(terms), len(set(terms)), empty))
    _same(expected, jobs.page_text_stats(spark, folder))


def test_term_search_ranks_pages_with_all_terms(spark, case):
    folder, c = case
    words = ["The", "page the"]
    want = sorted({t for w in words for t in tokens(w) if is_term(t)})
    scored = [(sha(u), sum(tf[t] for t in want)) for u, tf in c.tf.items() if all(t in tf for t in want)]
    scored.sort(key=lambda x: (-x[1], x[0]))
    expected = [(i + 1, k, s) for i, (k, s) in enumerate(scored[:10])]
    got = jobs.term_search(spark, folder, words=words).orderBy("rank")
    assert frames.spark_rows(got) == expected


def test_corpus_top_terms_per_host(spark, case):
    folder, c = case
    total, pages = defaultdict(Counter), defaultdict(Counter)
    for u, tf in c.tf.items():
        h = c.pages[u]["host"]
        for t, n in tf.items():
            total[h][t] += n
            pages[h][t] += 1
    expected = []
    for h, cnt in total.items():
        ranked = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
        expected += [(h, i + 1, t, n, pages[h][t]) for i, (t, n) in enumerate(ranked)]
    _same(expected, jobs.corpus_top_terms(spark, folder))


def test_term_counts_by_run(spark, case):
    folder, c = case
    latest = {}
    for r in c.fetches:
        if good(r):
            k = (r["run_id"], r["url"])
            if k not in latest or (r["fetched_at"], r["fetch_id"]) > (latest[k]["fetched_at"], latest[k]["fetch_id"]):
                latest[k] = r
    pages, total = Counter(), Counter()
    for (run, _), r in latest.items():
        for t, n in Counter(t for t in tokens(parse_body(r["body"])[0]) if is_term(t)).items():
            pages[(run, t)] += 1
            total[(run, t)] += n
    _same([(run, t, pages[(run, t)], total[(run, t)]) for run, t in pages], jobs.term_counts_by_run(spark, folder))


def test_link_reports(spark, case):
    folder, c = case
    links = c.canonical_links()
    captured = {r["url"] for r in c.fetches}
    by_dst = defaultdict(list)
    for src, _, dst, _ in links:
        by_dst[dst].append(src)
    _same([(d, len(s), len(set(s)), d in captured) for d, s in by_dst.items()], jobs.inlink_counts(spark, folder))
    _same([(d, sha(d)) for d in by_dst], jobs.distinct_links(spark, folder))

    variants = defaultdict(list)
    for u, pos, h, f in _anchors(c):
        if f[1] and f[3]:
            variants[f[4]].append(f[2])
    _same([(d, len(set(v)), len(v)) for d, v in variants.items() if len(set(v)) >= 2],
          jobs.canonical_collisions(spark, folder))

    pairs = Counter((src, dst) for src, _, dst, _ in links)
    dead = []
    for (src, dst), n in pairs.items():
        cap = c.captures.get(dst)
        if cap is not None and not (cap["status"] == 200 and cap["error"] is None):
            reason = cap["error"] or (f"status {cap['status']}" if cap["status"] is not None else "no response")
            dead.append((src, dst, n, cap["status"], reason))
    _same(dead, jobs.dead_links(spark, folder))


def test_open_links_and_host_matrix(spark, case):
    folder, c = case
    opened = []
    for u, pos, h, f in _anchors(c):
        if f[0] and f[3]:
            opened.append((u, pos, f[5], host_of(f[5])))
    _same(opened, jobs.open_links(spark, folder))
    anchors, srcs = Counter(), defaultdict(set)
    for u, _, _, dh in opened:
        anchors[(host_of(u), dh)] += 1
        srcs[(host_of(u), dh)].add(u)
    _same([(s, d, n, len(srcs[(s, d)])) for (s, d), n in anchors.items()], jobs.host_link_matrix(spark, folder))


def test_next_frontier(spark, case):
    folder, c = case
    seen = {r["url_key"] for r in read(folder, "seen_urls")}
    sources = defaultdict(set)
    for u, r in c.pages.items():
        if r["depth"] == 1:
            for _, dst in c.links[u]:
                if sha(dst) not in seen:
                    sources[dst].add(u)
    _same([(d, sha(d), 2, len(s)) for d, s in sources.items()], jobs.next_frontier(spark, folder))


def test_fetching_from_captures_equals_lookup(spark, case):
    folder, _ = case
    lookup = {r["url"]: (r["status"], r["body"], r["error"]) for r in jobs.lookup_pages(spark, folder).collect()}
    fetched = {r["url"]: (r["status"], r["body"], r["error"]) for r in jobs.fetch_pages(spark, folder).collect()}
    assert fetched == lookup


def test_politeness_audit(spark, case):
    folder, c = case
    by_key = defaultdict(dict)
    for r in c.fetches:
        by_key[(r["run_id"], r["host"])][r["fetch_id"]] = r
    expected = []
    for (run, host), rows in by_key.items():
        ordered = sorted(rows.values(), key=lambda r: (r["fetched_at"], r["fetch_id"]))
        gaps = [int((b["fetched_at"] - a["fetched_at"]).total_seconds() * 1000) for a, b in zip(ordered, ordered[1:])]
        median = sorted(gaps)[(len(gaps) + 1) // 2 - 1] if gaps else None
        expected.append((run, host, len(ordered), len(gaps), min(gaps) if gaps else None, median,
                         sum(g < 800 for g in gaps)))
    _same(expected, jobs.politeness_audit(spark, folder))


def test_link_rot_by_run(spark, case):
    folder, c = case

    def latest(rows):
        best = {}
        for r in rows:
            k = (r["run_id"], r["url"])
            if k not in best or (r["fetched_at"], r["fetch_id"]) > (best[k]["fetched_at"], best[k]["fetch_id"]):
                best[k] = r
        return best

    pages = latest([r for r in c.fetches if good(r)])
    caps = latest(c.fetches)
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for (run, url), r in pages.items():
        for h in parse_body(r["body"])[1]:
            f = link_fields(url, h)
            if f[1] and f[3]:
                cap = caps.get((run, f[4]))
                k = counts[run]
                k[0] += 1
                if cap is None:
                    k[3] += 1
                elif cap["status"] == 200 and cap["error"] is None:
                    k[1] += 1
                else:
                    k[2] += 1
    _same([(run, *v) for run, v in counts.items()], jobs.link_rot_by_run(spark, folder))


def test_approx_unseen_with_default_sizing(spark, case):
    folder, _ = case
    exact = {tuple(r) for r in jobs.unseen_urls(spark, folder).collect()}
    approx = {tuple(r) for r in jobs.approx_unseen_urls(spark, folder).collect()}
    assert approx <= exact
    assert len(exact) - len(approx) <= 2 * 0.001 * len(exact) + 3


def test_host_terms_are_summed_without_grouping_by_page(spark, case):
    plan = jobs.corpus_top_terms(spark, case[0])._jdf.queryExecution().optimizedPlan().toString()
    grouped = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert any("term#" in keys for keys in grouped)
    assert not any("term#" in keys and "url#" in keys for keys in grouped)
