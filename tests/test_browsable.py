"""Offline copies of pages: rewritten links, untouched bytes, written files."""

from __future__ import annotations

import hashlib
import os

import pytest

from crawlspan import jobs
from crawlspan.functions.html import href_places, parse_html
from crawlspan.functions.urls import LINK_FIELDS, link_fields
from crawlspan.operators.browsable import browsable_pages, replace_spans

SITE = "http://site.example"


def key(url):
    return hashlib.sha256(url.encode()).hexdigest()


@pytest.mark.parametrize("body,values", [
    (b"<a href=/x>1</a><A HREF = '/y\xff' class=b>", [b"/x", b"/y\xff"]),
    (b'\xc3\xa9\r\n<a\r\nhref="/a&amp;b\r\n">', [b"/a&amp;b\r\n"]),
    (b"<a href><a href=''><a name=n><link href=/no><!-- <a href=/no> --><script><a href=/no></script>", [b"", b""]),
    (b"<a href=/x><p>one</a>two<a href=/cut", [b"/x"]),
    (b"", []),
])
def test_places_hold_the_values_as_written(body, values):
    places = href_places(body)
    assert [body[b:e] for _, b, e in places] == values
    assert {h for h, _, _ in places} == set(parse_html(body.decode("utf-8", "replace"))[1])


def test_links_lead_to_files_and_other_bytes_stay(spark):
    a, b, c = (f"{SITE}/{x}" for x in "abc")
    page = (
        b"\xff<a href=/b>b</a> <a  href = '/old?q=1'>moved</a><a href=\"#top\">t</a><a href=''>e</a>"
        b"<a href='http://other.example/b'>o</a><a href=/gone>g</a><a href='/B#part'>b</a><a href='/c'>own page first</a>\r\n"
    )
    rows = [(key(a), a, page), (key(b), b, b"<a href=a>a</a>"), (key(c), c, b""), (key("?"), None, b"<a href=/b>"), (key("-"), f"{SITE}/-", None)]
    archive = spark.createDataFrame([(*r, 0) for r in rows], "url_key string, url string, html binary, file_name int")
    chains = spark.createDataFrame([(f"{SITE}/old", b), (c, a), (f"{SITE}/gone", None)], "url string, final_url string")
    got = {r.url_key: r for r in browsable_pages(spark, archive, chains).collect()}
    names = {k: f"page_{i}.html".encode() for i, k in enumerate(sorted(r[0] for r in rows if r[2] is not None))}
    assert {k: r.file_name.encode() for k, r in got.items()} == names
    to_b, to_c = names[key(b)], names[key(c)]
    want = page.replace(b"href=/b", b"href=" + to_b).replace(b"/old?q=1", to_b).replace(b"/B#part", to_b).replace(b"'/c'", b"'" + to_c + b"'")
    assert bytes(got[key(a)].html) == want
    assert bytes(got[key(b)].html) == b"<a href=" + names[key(a)] + b">a</a>"
    assert bytes(got[key("?")].html) == b"<a href=/b>" and bytes(got[key(c)].html) == b""
    assert browsable_pages(spark, archive.limit(0), chains).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_export_equals_a_plain_version(spark, data_root, scratch, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    got = {r.url_key: r for r in jobs.browsable_export(spark, folder, f"{scratch}/files").collect()}
    repaired = {r.url_key: r for r in jobs.repair_archive(spark, folder, f"{scratch}/repair").collect() if r.html is not None}
    ends = {r.url: r.final_url for r in jobs.redirect_chains(spark, folder, f"{scratch}/chains").collect() if r.final_url is not None}
    names = {k: f"page_{i}.html" for i, k in enumerate(sorted(repaired))}
    assert {k: r.file_name for k, r in got.items()} == names
    changed = 0
    for k, r in repaired.items():
        body, spans = bytes(r.html), []
        for href, begin, end in href_places(body) if r.url is not None else []:
            link = dict(zip(LINK_FIELDS, link_fields(r.url, href)))
            if href and href[0] != "#" and link["same_host"] and link["web"]:
                name = names.get(key(link["dst_url"])) or names.get(key(ends.get(link["dst_url"], "")))
                spans += [(begin, end, name)] if name else []
        changed += len(spans)
        assert bytes(got[k].html) == replace_spans(body, spans)
        with open(f"{scratch}/files/{names[k]}", "rb") as file:
            assert file.read() == bytes(got[k].html)
    assert changed or tables == "odd"
