"""Archive write, scan, integrity, export, upsert and re-index."""

import gzip
import os
import zlib

import pytest

import frames
from brute import Corpus, read, sha, tokens
from crawlspan import jobs
from crawlspan.sources import archive as AR


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _latest_entries(rows):
    best = {}
    for r in rows:
        k = (r["run_id"], r["stored_at"])
        if r["url_key"] not in best or k > (best[r["url_key"]]["run_id"], best[r["url_key"]]["stored_at"]):
            best[r["url_key"]] = r
    return best


def test_written_archive_restores_the_fetched_bytes(spark, folder):
    pages = Corpus(folder).pages
    got = {r["url_key"]: r for r in jobs.archive_write(spark, folder).collect()}
    assert set(got) == {sha(u) for u in pages}
    for u, p in pages.items():
        r = got[sha(u)]
        assert r["codec"] == "gzip" and r["url"] == u and r["run_id"] == p["run_id"]
        assert gzip.decompress(r["body"]) == p["body"]


def test_scan_decodes_each_codec(spark):
    body = b"<p>caf\xc3\xa9 \xff</p>"  # made-up page with one invalid UTF-8 byte
    rows = [
        ("a", "u1", gzip.compress(body), "gzip", 1),
        ("b", "u2", gzip.compress(body)[:-6], "gzip", 1),  # made-up cut-off gzip stream
        ("c", "u3", body, "identity", 1),
        ("d", None, zlib.compress(body), None, 1),
        ("e", "u5", body, "brotli", 1),
        ("a", "u1", gzip.compress(b""), "gzip", 2),
    ]
    df = spark.createDataFrame(rows, "url_key string, url string, body binary, codec string, run_id bigint")
    df = df.withColumn("stored_at", df.run_id.cast("timestamp"))
    got = sorted((r["url_key"], r["run_id"], r["html"], r["ok"]) for r in AR.archive_scan(spark, df).collect())
    assert got == [
        ("a", 1, body, True), ("a", 2, b"", True), ("b", 1, None, False),
        ("c", 1, body, True), ("d", 1, None, False), ("e", 1, None, False),
    ]
    with pytest.raises(AR.UndecodableEntry):
        AR.archive_scan(spark, df, strict=True)


def test_export_accepts_a_hadoop_style_file_uri(spark, folder, scratch):
    from crawlspan.sources.tables import read_table

    manifest = AR.export_archive(spark, read_table(spark, folder, "page_archive"), f"file:{scratch}/export")
    names = {r["file_name"] for r in manifest.collect() if r["ok"]}
    assert names and names == {n for n in os.listdir(f"{scratch}/export") if n.endswith(".html")}
