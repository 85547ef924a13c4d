"""Search over stored indexes against plain-Python versions, and that it reads only what it needs."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

import frames
from brute import Corpus, current_pages, is_term, read, sha, tokens
from crawlspan import jobs
from crawlspan.functions.html import parse_anchors
from crawlspan.functions.urls import link_fields
from crawlspan.sources import versioned

QUERIES = ("more privacy", "Lanterncove docs", "PRIVACY more", "more privacy", "a of 12", "")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder, Corpus(folder)


def ranked(folder: str, corpus: Corpus, queries: tuple[str, ...], k: int) -> dict:
    """{(query, rank): (url, score)} over all pages and link targets."""
    n: dict = defaultdict(Counter)
    for url, terms in corpus.tf.items():
        n[url].update(terms)
    for url, page in current_pages(read(folder, "fetch_results")).items():
        for href, text in parse_anchors(bytes(page["body"]).decode("utf-8", "replace")):
            found = link_fields(url, href)
            if found[1] and found[3]:
                n[found[4]].update({t for t in tokens(text) if is_term(t)})
    n = {u: c for u, c in n.items() if c}
    mean = sum(sum(c.values()) for c in n.values()) / len(n)
    made = {}
    for query in queries:
        scores = defaultdict(float)
        for term in {t for t in tokens(query) if is_term(t)}:
            df = sum(term in c for c in n.values())
            for url, c in n.items():
                if term in c:
                    held = c[term] + 0.3 + 0.9 * sum(c.values()) / mean
                    scores[url] += math.log(1 + (len(n) - df + 0.5) / (df + 0.5)) * 2.2 * c[term] / held
        best = sorted(scores, key=lambda u: (-round(scores[u], 6), u))[:k]
        made |= {(query, i + 1): (url, scores[url]) for i, url in enumerate(best)}
    return made


def test_pages_are_ranked_by_their_words_and_links(spark, case, scratch, monkeypatch):
    folder, c = case
    want = ranked(folder, c, QUERIES, 7)
    first = jobs.search_pages(spark, folder, QUERIES, k=7, index=scratch)
    got = {(r["query"], r["rank"]): (r["url"], r["score"]) for r in first.collect()}
    assert got.keys() == want.keys() and want
    assert all(got[q][0] == want[q][0] and math.isclose(got[q][1], want[q][1], rel_tol=1e-9) for q in want)
    # From now on the index answers: the fetches aren't needed.
    again = jobs.search_pages(spark, "/no such folder", QUERIES, k=7, index=scratch)
    assert frames.diff(frames.spark_rows(first), frames.spark_rows(again)) == ([], [])


def test_term_search_answers_from_the_stored_index(spark, case, scratch):
    folder, _ = case
    jobs.inverted_index(spark, folder, path=scratch).count()
    for words in (["The", "page the"], ["privacy"], ["nowhere to be found"], None):
        parsed = frames.spark_rows(jobs.term_search(spark, folder, words).orderBy("rank"))
        assert frames.spark_rows(jobs.term_search(spark, "/no such folder", words, index=scratch).orderBy("rank")) == parsed


def test_few_files_of_the_indexes_have_a_term(spark, data_root, scratch):
    """By the statistics that Parquet readers skip files with."""
    import pyarrow.parquet as pq

    folder = os.path.join(data_root, "sf0.001")
    # These tables are so small that Spark would write one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.inverted_index(spark, folder, path=scratch).count()
        jobs.search_pages(spark, folder, index=scratch).count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for table in ("postings", "index"):
        path = versioned.latest_path(spark, f"{scratch}/{table}")
        files = [pq.ParquetFile(f"{path}/{f}") for f in os.listdir(path) if f.endswith(".parquet")]
        column = files[0].schema_arrow.get_field_index("term")
        spans = [(s.min, s.max) for f in files for g in range(f.metadata.num_row_groups) if (s := f.metadata.row_group(g).column(column).statistics)]
        assert len(spans) > 3
        assert sum(low <= "privacy" <= high for low, high in spans) <= 2
    plan = jobs.term_search(spark, folder, ["privacy"], index=scratch)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(term,privacy)" in plan or "In(term, [privacy])" in plan
