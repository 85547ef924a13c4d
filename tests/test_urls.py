"""URL references against a page: parse, same-host test, resolution and canonical form."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlspan.functions.urls import canonical_url, link_fields, parse_ref

BASE = "https://example.com/Docs/Intro?x=1"

CANONICAL = [
    ("/About?q=1#top", "https://example.com/about"),
    ("Next", "https://example.com/docs/next"),
    ("../../Up", "https://example.com/up"),
    ("/a/", "https://example.com/a/"),
    ("#top", "https://example.com/docs/intro"),
    ("?page=2", "https://example.com/docs/intro"),
    ("", "https://example.com/docs/intro"),
    ("//example.com/X", "https://example.com/x"),
    ("http://example.com/x", "http://example.com/x"),
    ("https://example.com", "https://example.com"),
    ("/É,", "https://example.com/%C3%A9,"),
    ("/a b+c", "https://example.com/a%20b+c"),
    ("/a_(b)", "https://example.com/a_(b)"),
    ("/A_(b)", "https://example.com/a_%28b%29"),
    ("/a%2Fb", "https://example.com/a%2Fb"),
    ("/A%2Fb", "https://example.com/a/b"),
    ("/a?", "https://example.com/a?"),
]

DROPPED_HOST = ["https://www.example.com/", "https://EXAMPLE.com/", "https://example.com:443/"]
DROPPED_SCHEME = ["mailto:a@example.com", "javascript:void(0)", "ftp://example.com/f"]
DROPPED_PARSE = ["/%zz", "1a:b/c", "/x\ty", "//ho st/", "http://h:8x/"]


@pytest.mark.parametrize("href,dst", CANONICAL)
def test_canonical_vectors(href, dst):
    ok, same, abs_url, web, dst_url, _, _ = link_fields(BASE, href)
    assert ok and same and web
    assert dst_url == dst


@pytest.mark.parametrize("href", DROPPED_HOST)
def test_other_host_is_not_same_host(href):
    ok, same, *_ = link_fields(BASE, href)
    assert ok and not same


@pytest.mark.parametrize("href", DROPPED_SCHEME)
def test_non_web_schemes(href):
    ok, same, abs_url, web, dst_url, *_ = link_fields(BASE, href)
    assert not (same and web) and dst_url is None


@pytest.mark.parametrize("href", DROPPED_PARSE)
def test_parse_errors(href):
    assert parse_ref(href) is None
    assert link_fields(BASE, href)[0] is False


def test_resolution_keeps_query_and_fragment():
    assert link_fields(BASE, "b?y=2#f")[2] == "https://example.com/Docs/b?y=2#f"
    assert link_fields(BASE, "#f")[2] == "https://example.com/Docs/Intro?x=1#f"
    assert link_fields(BASE, "")[2] == "https://example.com/Docs/Intro?x=1"


def test_open_link_drops_only_the_fragment():
    f = link_fields(BASE, "https://Other.EXAMPLE.org:8080/P?Q=1#frag")
    assert f[5] == "https://Other.EXAMPLE.org:8080/P?Q=1"
    assert f[6] == "Other.EXAMPLE.org:8080"


def test_hostless_http_is_not_a_web_link():
    assert link_fields(BASE, "http:foo")[3] is False


def test_sigma_and_dotted_i_lower_simply():
    assert link_fields(BASE, "/ΟΔΟΣ")[4] == "https://example.com/%CE%BF%CE%B4%CE%BF%CF%83"
    assert link_fields(BASE, "/İ")[4] == "https://example.com/i"


PATH_CHARS = st.text(alphabet=st.sampled_from(list("aAzZ09-_.~/%É ß?#Σ,()+")), max_size=20)


@settings(max_examples=300, deadline=None)
@given(PATH_CHARS)
def test_canonical_form_is_idempotent(path):
    dst = link_fields(BASE, path)[4]
    if dst is not None:
        assert canonical_url(dst) == dst
