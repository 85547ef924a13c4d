"""Text, term and link queries over whole tables against the plain-Python versions."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import frames
from brute import Corpus
from crawlspan import jobs
from crawlspan.operators import links, text


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder, Corpus(folder)


def _same(expected, df):
    missing, extra = frames.diff([frames._norm(tuple(r)) for r in expected], frames.spark_rows(df))
    assert not missing and not extra, (missing[:3], extra[:3])


def test_term_frequencies(spark, case):
    folder, c = case
    _same(c.term_frequencies(), jobs.term_frequencies(spark, folder))


def test_page_text(spark, case):
    folder, c = case
    from brute import sha

    _same([(sha(u), u, t) for u, t in c.text.items()], jobs.page_text(spark, folder))


def test_index_terms_keep_token_positions(spark, case):
    folder, c = case
    from brute import is_term, sha, tokens

    expected = [(sha(u), p, t) for u, text in c.text.items() for p, t in enumerate(tokens(text)) if is_term(t)]
    _same(expected, jobs.index_terms(spark, folder))


def test_term_maps_include_pages_without_terms(spark, case):
    folder, c = case
    from brute import sha

    expected = [(sha(u), dict(tf), len(tf)) for u, tf in c.tf.items()]
    _same(expected, jobs.term_maps(spark, folder))


def test_document_frequency(spark, case):
    folder, c = case
    _same(c.document_frequency(), jobs.document_frequency(spark, folder))


def test_top_terms_per_page(spark, case):
    folder, c = case
    from brute import sha

    expected = []
    for u, tf in c.tf.items():
        ranked = sorted(tf.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        expected += [(sha(u), i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    _same(expected, jobs.top_terms_per_page(spark, folder))


def test_canonical_links(spark, case):
    folder, c = case
    _same(c.canonical_links(), jobs.canonical_links(spark, folder))


def test_outlink_counts_include_zero(spark, case):
    folder, c = case
    _same(c.outlink_counts(), jobs.outlink_counts(spark, folder))


def test_orphan_pages(spark, case):
    folder, c = case
    _same(c.orphan_pages(), jobs.orphan_pages(spark, folder))


def test_inverted_index_is_term_frequencies(spark, case):
    folder, c = case
    from collections import Counter

    tf = c.term_frequencies()
    df = Counter(t for _, t, _ in tf)
    _same([(t, k, n, df[t]) for k, t, n in tf], jobs.inverted_index(spark, folder))


def test_write_terms_and_index_pages_equal_term_frequencies(spark, case):
    folder, c = case
    _same(c.term_frequencies(), jobs.write_terms(spark, folder))
    _same(c.term_frequencies(), jobs.index_pages(spark, folder))


def test_page_tokens_positions(spark, case):
    folder, c = case
    from brute import sha, tokens

    _same([(sha(u), p, t) for u, text in c.text.items() for p, t in enumerate(tokens(text))],
          jobs.page_tokens(spark, folder))


def test_href_stages(spark, case):
    folder, c = case
    from crawlspan.functions.urls import link_fields

    hrefs, same, resolved, web = [], [], [], []
    for u, hs in c.hrefs.items():
        for pos, h in enumerate(hs):
            hrefs.append((u, pos, h))
            f = link_fields(u, h)
            if f[1]:
                same.append((u, pos, h))
                resolved.append((u, pos, h, f[2]))
                if f[3]:
                    web.append((u, pos, h, f[2]))
    _same(hrefs, jobs.page_hrefs(spark, folder))
    _same(same, jobs.same_host_links(spark, folder))
    _same(resolved, jobs.resolve_links(spark, folder))
    _same(web, jobs.web_links(spark, folder))


@pytest.mark.parametrize("job", ["pages", "anchors"])
def test_workers_get_few_rows_at_a_time(spark, job):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.unset(setting)
    rows = spark.range(0, 1200, 1, 1).select(F.lit("http://a.test/").alias("src_url"), F.lit("b").alias("href"), F.lit(b"<p>a").alias("body"))
    text.parse_pages(spark, rows) if job == "pages" else links.describe_anchors(spark, rows)
    size = F.pandas_udf(lambda urls: pd.Series([len(urls)] * len(urls)), "long")
    assert rows.select(size("src_url").alias("n")).agg(F.max("n")).first()[0] <= 500
