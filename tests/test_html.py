"""Visible text and anchor hrefs of hand-written HTML."""

import time

import pytest

from crawlspan.functions.html import parse_anchors, parse_body, parse_html

TEXT_CASES = [
    ("<p>one</p><p>two</p>", "one two "),
    ("he<b>llo</b>", "he llo "),
    ('<title>T</title><style>p{}</style><script>x="</p>"</script><p>a', "T a "),
    ('<!-- note --><img alt="cat">', ""),
    ("<p>a &amp; b</p>", "a & b "),
    ("<p>a < b</p>", "a < b "),
    ("<title>a<b>c</title>", "a<b>c "),
    ("<iframe><p>abc</p></iframe>", "<p>abc</p> "),
    ("<p>a &amp b &am c</p>", "a & b &am c "),
    ("<pre>\n  x\n</pre>", "  x\n "),
    ("<textarea>\n\nt</textarea>", "\nt "),
    ("<p>\nkept</p>", "\nkept "),
    ("", ""),
    ("foo&#1;bar &#38;amp; &#150;", "foo\x01bar &amp; – "),
    ("<table><tr><td>cell</td></tr>loose</table>after", "loose cell after "),
    ("a<table>b<tr><td>c</td></tr>d</table>", "abd c "),
    ("<!DOCTYPE html><html><head></head><body></body></html>", ""),
    ('<script><!-- document.write("<script src=a></script>") --></script>after', "after "),
    ("<script><!--></script>after", "after "),
    ("<script><!-- <script></script>", ""),
    ("<!-- a --!>b<!-- c -->d", "b d "),
    ("a<td>b", "ab "),
    ("<b>a<p>b</b>c</p>", "a b c "),
]


@pytest.mark.parametrize("html,text", TEXT_CASES)
def test_text(html, text):
    assert parse_html(html)[0] == text


def test_hrefs_in_document_order_with_repeats():
    html = (
        '<a href="/x">1</a><link href="/css"><a HREF=\'/y\' href="/z">2</a>'
        '<area href="/map"><a href>3</a><a href="/x">4</a><a name="n">5</a>'
        '<a href="a&amp;b"> </a><a href=" /sp ">6</a>'
    )
    assert parse_html(html)[1] == ["/x", "/y", "/z", "", "/x", "a&b", " /sp "]


@pytest.mark.parametrize("html,hrefs", [
    ('<p><a href="/x">one<p>two', ["/x", "/x"]),
    ('<div><a href="/x">one</div>two', ["/x", "/x"]),
    ('<p><a href="/x">one</a><p>two', ["/x"]),
    ('<a href="/x"><p>one</p></a>two', ["/x"]),
    ('<p><a href="/x">one<a href="/y">two</a>three', ["/x", "/y"]),
    ('<a href="/x"><p>one</a>two', ["/x", "/x"]),
    ('<a href="/x">one<div>two<p>three</a>four', ["/x", "/x", "/x"]),
    ('<a href="/x"><div><a href="/y">one', ["/x", "/x", "/y"]),
    ('<ul><li><a href="/x">one<li>two</ul>', ["/x", "/x"]),
    ('<h2><a href="/x">one</h3><p>two', ["/x", "/x"]),
    ('<form><a href="/x">one</form>two', ["/x"]),
    ('<b><p><a href="/x">one</b>two', ["/x", "/x"]),
    ('<a href="/x">one<table><tr><td>two<a href="/y">three</table>four</a>five', ["/x", "/y"]),
    ('<!DOCTYPE html><p><a href="/x">one<table><td>two</table>three', ["/x", "/x"]),
    ('<p><a href="/x">one<table><td>two</table>three', ["/x"]),
])
def test_a_link_left_open_goes_on_in_the_next_block(html, hrefs):
    assert parse_html(html)[1] == hrefs


@pytest.mark.parametrize("unit", ["<!-- c -->", "<b></i>", "</x>", "<div><p>", "<table>x", "<!-- c --!>", "<a href=x><div>", "<b><div></b>", "<a href=1><table><td>", "<script><!--"])
def test_time_grows_with_the_length_of_the_page(unit):
    start = time.perf_counter()
    parse_html(unit * (500_000 // len(unit)))
    assert time.perf_counter() - start < 3


def test_what_a_link_leaves_in_open_blocks_is_text_of_its_copies():
    assert parse_anchors('<a href="/x">one<p>two</p>three<div>four<p>five</a>six') == [("/x", "one two three "), ("/x", "four "), ("/x", "five ")]


def test_script_text_does_not_end_early():
    html = '<script>var s = "</p>"; if (a < b) {}</script><p>after</p>'
    assert parse_html(html) == ("after ", [])


def test_invalid_utf8_and_missing_body():
    # Made-up bytes: a valid word, then a lone continuation byte.
    text, hrefs = parse_body(b"<p>ok \x80 fine</p>")
    assert text == "ok � fine "
    assert parse_body(None) == (None, None)


def test_cut_off_tag_is_dropped():
    assert parse_html("<p>kept</p><a href=\"/cut") == ("kept ", [])
