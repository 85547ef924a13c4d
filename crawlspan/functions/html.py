"""Per-page HTML helper: visible text and anchor hrefs in one scan.

This is the only per-row Python in the text and link pipelines. It follows the
HTML5 tokenizer closely enough for crawl data (raw-text and RCDATA elements,
comments, entity decoding with the attribute rule, tags cut off at the end of a
body) and tracks just enough tree state to know where the tree builder would
start a new text node or drop whitespace. It builds no tree.

The Spark side calls :func:`parse_body` through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict, deque
from html import unescape as _unescape_name
from html.entities import html5 as _HTML5_ENTITIES

# Elements whose content is raw text up to the matching end tag.
RAW_TEXT_ELEMENTS = frozenset({"script", "style", "xmp", "iframe", "noembed", "noframes", "noscript"})
# Elements whose content is text with character references decoded.
RCDATA_ELEMENTS = frozenset({"title", "textarea"})
# Elements whose first newline, right after the start tag, is dropped.
NEWLINE_EATING_ELEMENTS = frozenset({"pre", "listing", "textarea"})
# Elements whose text is not part of the visible text.
HIDDEN_TEXT_ELEMENTS = frozenset({"script", "style"})
# Elements that never have content, so they are not pushed on the open-element stack.
VOID_ELEMENTS = frozenset(
    {"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "meta",
     "param", "source", "track", "wbr"}
)
# Start tags that belong in <head> when they come before the body.
HEAD_ELEMENTS = frozenset(
    {"base", "basefont", "bgsound", "link", "meta", "noframes", "script", "style", "template",
     "title", "noscript"}
)

# Start tags that end an open paragraph.
PARAGRAPH_ENDERS = frozenset(
    {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset",
     "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "dd",
     "dt", "listing", "main", "menu", "nav", "ol", "p", "plaintext", "pre", "search", "section", "summary", "ul", "xmp"}
)
# Table parts: text directly inside these, but not in a cell or caption, moves before the table.
TABLE_PARTS = frozenset({"thead", "tbody", "tfoot", "tr", "colgroup", "col"})
CELLS = frozenset({"td", "th", "caption"})
TABLE_ONLY = TABLE_PARTS | CELLS
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Elements that end the one before, which may also be of another kind.
ENDED_BY_NEXT = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}} | dict.fromkeys(HEADINGS, HEADINGS)
# Elements that hide the open ones around them from end tags within.
BOUNDS = frozenset({"table", "td", "th", "caption", "applet", "marquee", "object", "template"})
# Elements that the end tag of an inline one doesn't close.
BLOCKS = (PARAGRAPH_ENDERS - {"dialog"}) | TABLE_ONLY | BOUNDS | {"button", "select"}
# Inline elements whose end tag works across blocks.
INLINE = frozenset({"b", "big", "code", "em", "font", "i", "nobr", "s", "small", "strike", "strong", "tt", "u"})
# A link that ends inside so many open blocks is copied into no more.
MOST_COPIES = 8

_WS = "\t\n\f\r "
_TAG_NAME = re.compile(r"[^\t\n\f />]*")
_ATTR_NAME = re.compile(r"[^\t\n\f />=]*")
_UNQUOTED = re.compile(r"[^\t\n\f >]*")
_CHARREF = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)")


def _numeric(ref: str) -> str:
    """The character of a numeric reference; control characters stay, as HTML5 asks."""
    digits = ref.strip("#;")
    code = int(digits[1:], 16) if digits[0] in "xX" else int(digits)
    if code == 0 or code > 0x10FFFF or 0xD800 <= code <= 0xDFFF:
        return "\ufffd"
    if 0x80 <= code <= 0x9F:
        return bytes([code]).decode("cp1252", "ignore") or chr(code)
    return chr(code)


def _unescape_text(value: str) -> str:
    return _CHARREF.sub(lambda m: _numeric(m[1]) if m[1][0] == "#" else _unescape_name(m[0]), value)


def _decode_attribute(value: str) -> str:
    """Decode character references in an attribute value.

    A named reference without its ';' is left alone when the next character is
    '=' or alphanumeric, as HTML5 requires inside attributes.
    """
    if "&" not in value:
        return value

    def repl(m: re.Match) -> str:
        ref = m.group(1)
        if ref[0] == "#":
            return _numeric(ref)
        if ref.endswith(";") and ref in _HTML5_ENTITIES:
            return _HTML5_ENTITIES[ref]
        # Longest legacy name (no ';') that prefixes the reference.
        for k in range(len(ref), 1, -1):
            name = ref[:k]
            if name in _HTML5_ENTITIES and not name.endswith(";"):
                nxt = ref[k:k + 1] if k < len(ref) else value[m.end():m.end() + 1]
                if nxt == "=" or nxt.isalnum():
                    return m.group(0)
                return _HTML5_ENTITIES[name] + ref[k:]
        return m.group(0)

    return _CHARREF.sub(repl, value)


def _decode_text(value: str) -> str:
    return _unescape_text(value) if "&" in value else value


class _Scan:
    """Collects text nodes and hrefs while tracking the open elements as far as these depend on them.

    Of HTML5's list of active formatting elements only the link matters. There is at most one for each table cell or object.
    """

    __slots__ = (
        "nodes", "buf", "hrefs", "mode", "quirks", "open", "where", "blocks", "items", "bounds", "link", "link_at", "outer_links", "around", "tables",
        "link_texts", "link_text", "marks", "places",
    )

    def __init__(self) -> None:
        self.nodes: deque[str] = deque()
        self.buf: list[str] = []
        self.hrefs: list[str] = []
        # Start and end of each href's value as written; ``hrefs`` repeats those of links that are opened again.
        self.places: list[tuple[int, int]] = []
        # 'before' (no head yet), 'head', 'after_head', 'body'
        self.mode = "before"
        self.quirks = True
        # Open elements, '' for those taken out from between others, and the places of each tag, of blocks, of blocks
        # that an <li> can't close, and of elements that hide what is around them.
        self.open: list[str] = []
        self.where: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []
        self.items: list[int] = []
        self.bounds: list[int] = []
        # Hrefs of the last <a> without an end tag and its place, -1 where it was closed from outside: then the next content opens it again.
        self.link: list[str] | None = None
        self.link_at = -1
        self.outer_links: list[tuple] = []
        # Text nodes of the nearest open link around the present cell.
        self.around: list[str] | None = None
        # Of each open table: nodes before it, whether a cell is open, whether loose text continues the last of those nodes.
        self.tables: list[list] = []
        # Text nodes inside the link of each href, those of the last link, and how many there were as each open block in it began.
        self.link_texts: list[list[str]] = []
        self.link_text: list[str] = []
        self.marks: list[tuple[int, int]] = []

    def push(self, tag: str) -> None:
        at = len(self.open)
        self.open.append(tag)
        self.where[tag].append(at)
        if tag not in BLOCKS:
            return
        self.blocks.append(at)
        if tag not in ("address", "div", "p"):
            self.items.append(at)
        if self.link_at >= 0:
            self.marks.append((at, len(self.link_text)))
        if tag in BOUNDS:
            self.bounds.append(at)
            if tag != "table":
                self.outer_links.append((self.link, self.link_at, self.link_text, self.marks, self.around))
                if self.link_at >= 0:
                    self.around = self.link_text
                self.link, self.link_at, self.marks = None, -1, []

    def pop_to(self, at: int) -> None:
        """Close the element at that place and all inside it."""
        still_open, where = self.open, self.where
        while len(still_open) > at:
            tag = still_open.pop()
            if tag:
                where[tag].pop()
                if tag in BOUNDS and tag != "table":
                    self.link, self.link_at, self.link_text, self.marks, self.around = self.outer_links.pop()
        if self.blocks and self.blocks[-1] >= at:
            for places in (self.blocks, self.items, self.bounds):
                while places and places[-1] >= at:
                    places.pop()
            while self.marks and self.marks[-1][0] >= at:
                self.marks.pop()
        if self.link_at >= at:
            self.link_at = -1

    def take_out(self, at: int) -> None:
        """Close the element at that place, but not the blocks inside it."""
        self.where[self.open[at]].pop()
        self.open[at] = ""
        for places in (self.blocks, self.items):
            i = bisect_left(places, at)
            if places[i : i + 1] == [at]:
                del places[i]

    def reach(self, tag: str, *hidden_by: str) -> int:
        """Place of the innermost open ``tag`` that can be closed from here, or -1."""
        places = self.where[tag]
        if not places or (self.bounds and self.bounds[-1] > places[-1]):
            return -1
        for other in hidden_by:
            if self.where[other] and self.where[other][-1] > places[-1]:
                return -1
        return places[-1]

    def close(self, tag: str, *hidden_by: str) -> None:
        at = self.reach(tag, *hidden_by)
        if at >= 0:
            self.flush()
            self.pop_to(at)

    def reopen_link(self) -> None:
        if self.link is not None and self.link_at < 0:
            self.start_link(self.link)

    def start_link(self, hrefs: list[str]) -> None:
        self.hrefs += hrefs
        self.link_text = []
        self.link_texts += [self.link_text] * len(hrefs)
        self.link, self.link_at, self.marks = hrefs, len(self.open), []
        self.push("a")

    def end_link(self) -> None:
        """Close the link. In each block open inside it, what the block holds becomes a link of its own."""
        if self.link is None or self.link_at < 0:
            self.link = None
            return
        if self.bounds and self.bounds[-1] > self.link_at:
            return
        self.flush()
        cuts = [before for _, before in self.marks[:MOST_COPIES]]
        whole = self.link_text[:]
        for begin, end in zip(cuts, [*cuts[1:], len(whole)]):
            self.hrefs += self.link
            self.link_texts += [whole[begin:end]] * len(self.link)
        if cuts:
            del self.link_text[cuts[0] :]
        self.end_inline(self.link_at)
        self.link, self.link_at, self.marks = None, -1, []

    def end_inline(self, at: int) -> None:
        """Close an element such as <b>: blocks inside it stay open, what is open inside the last of them doesn't."""
        if self.blocks and self.blocks[-1] > at:
            self.pop_to(self.blocks[-1] + 1)
            self.take_out(at)
        else:
            self.pop_to(at)

    def loose_text(self, data: str) -> None:
        before, _, continues = self.tables[-1]
        self.add_to_link(data)
        if continues and before:
            before[-1] += data
        else:
            before.append(data)
        self.tables[-1][2] = True

    def end_table(self) -> None:
        self.flush()
        before = self.tables.pop()[0]
        # The shorter part moves, so that deeply nested tables stay cheap.
        if len(before) < len(self.nodes):
            self.nodes.extendleft(reversed(before))
        else:
            before.extend(self.nodes)
            self.nodes = before

    def add_to_link(self, node: str) -> None:
        if self.link_at >= 0:
            self.link_text.append(node)
        elif self.around is not None:
            self.around.append(node)

    def flush(self) -> None:
        if self.buf:
            self.nodes.append("".join(self.buf))
            self.buf = []
            self.add_to_link(self.nodes[-1])

    def text(self, data: str) -> None:
        data = data.replace("\x00", "")
        if not data:
            return
        if self.mode == "body":
            if self.tables and not self.tables[-1][1] and data.strip(_WS):
                self.loose_text(data)
                return
            self.reopen_link()
            self.buf.append(data)
            return
        stripped = data.lstrip(_WS)
        lead = data[: len(data) - len(stripped)]
        if self.mode in ("head", "after_head") and lead:
            # Leading whitespace stays in head (or after it) as its own node.
            self.buf.append(lead)
            self.flush()
        if stripped:
            self.flush()
            self.mode = "body"
            self.buf.append(stripped)

    def raw_text(self, tag: str, data: str) -> None:
        self.flush()
        if tag not in HIDDEN_TEXT_ELEMENTS and data:
            data = data.replace("\x00", "�")
            self.nodes.append(data)
            self.add_to_link(data)

    def start(self, tag: str) -> None:
        if self.mode == "body" and (tag in ("html", "body", "head") or (not self.tables and tag in TABLE_ONLY)):
            return  # ignored in body; creates no node
        text_before = bool(self.buf)
        self.flush()
        if tag in PARAGRAPH_ENDERS or (tag == "table" and not self.quirks):
            self.close("p", "button")
            if tag in ENDED_BY_NEXT and self.items:
                at = self.items[-1]
                if self.open[at] in ENDED_BY_NEXT[tag] and (tag not in HEADINGS or at == len(self.open) - 1):
                    self.pop_to(at)
        elif self.tables and tag in TABLE_ONLY:
            self.pop_to(self.where["table"][-1] + 1)
        elif tag == "a":
            self.end_link()
            if self.link_at >= 0:
                self.take_out(self.link_at)
                self.link_at = -1
        elif self.mode == "body" and tag != "table" and tag not in HEAD_ELEMENTS and tag not in RCDATA_ELEMENTS and tag not in ("iframe", "noembed"):
            if tag == "button":
                self.close("button")
            self.reopen_link()
        if tag == "table":
            self.tables.append([self.nodes, False, text_before])
            self.nodes = deque()
        elif self.tables:
            if tag in TABLE_ONLY:
                self.tables[-1][1] = tag in CELLS
            elif not self.tables[-1][1]:
                self.tables[-1][2] = False
        if tag == "head" and self.mode == "before":
            self.mode = "head"
        elif tag == "body":
            self.mode = "body"
        elif tag == "html":
            pass
        elif tag in HEAD_ELEMENTS and self.mode != "body":
            if self.mode == "before":
                self.mode = "head"
        elif self.mode != "body":
            self.mode = "body"
        if tag != "a" and tag not in VOID_ELEMENTS and tag not in RAW_TEXT_ELEMENTS and tag not in RCDATA_ELEMENTS:
            self.push(tag)

    def end(self, tag: str) -> None:
        if tag in ("body", "html"):
            return  # the insertion point does not move
        if tag == "head":
            if self.mode == "head":
                self.flush()
                self.mode = "after_head"
        elif tag == "a":
            self.end_link()
        elif tag in ("p", "br"):
            self.flush()  # a stray </p> or </br> still creates an element
            if tag == "p":
                self.close(tag, "button")
        elif tag == "table":
            if self.tables:
                self.flush()
                self.pop_to(self.where[tag][-1])
                self.end_table()
        elif tag in TABLE_ONLY:
            if self.tables:
                self.flush()
                self.pop_to(self.where["table"][-1] + 1)
                self.tables[-1][1] = False
        elif tag == "form":
            at = self.reach(tag)
            if at >= 0:
                self.flush()
                self.take_out(at)
        elif tag in BLOCKS:
            if tag == "li":
                self.close(tag, "ul", "ol")
            else:
                # Any heading's end tag ends the heading that is open.
                self.close(max(HEADINGS, key=self.reach) if tag in HEADINGS else tag)
        elif self.where[tag]:
            at = self.where[tag][-1]
            if tag in INLINE and self.reach(tag) >= 0:
                self.flush()
                self.end_inline(at)
            elif not self.blocks or self.blocks[-1] < at:
                self.flush()
                self.pop_to(at)

    def comment(self) -> None:
        self.flush()


def _skip_ws(s: str, i: int, n: int) -> int:
    while i < n and s[i] in _WS:
        i += 1
    return i


def _read_tag(s: str, i: int, n: int, want_href: bool):
    """Read a tag's attributes from position i (just after the name).

    Returns (end_position, hrefs) where end_position is the index after '>',
    or -1 when the body ends inside the tag (the tag is then dropped). Each href
    comes with the start and end of its value in ``s``.
    """
    hrefs: list[tuple[str, int, int]] = []
    while True:
        while i < n and (s[i] in _WS or s[i] == "/"):
            i += 1
        if i >= n:
            return -1, hrefs
        if s[i] == ">":
            return i + 1, hrefs
        # Attribute name; a leading '=' belongs to the name.
        start = i
        if s[i] == "=":
            i += 1
        m = _ATTR_NAME.match(s, i)
        i = m.end()
        name = s[start:i].lower()
        i = _skip_ws(s, i, n)
        value, begin = None, i
        if i < n and s[i] == "=":
            i = _skip_ws(s, i + 1, n)
            if i >= n:
                return -1, hrefs
            q = s[i]
            if q == '"' or q == "'":
                j = s.find(q, i + 1)
                if j < 0:
                    return -1, hrefs
                value, begin = s[i + 1:j], i + 1
                i = j + 1
            elif q == ">":
                value = ""
            else:
                m = _UNQUOTED.match(s, i)
                value, begin = s[i:m.end()], i
                i = m.end()
        if want_href and name == "href":
            hrefs.append((_decode_attribute(value), begin, begin + len(value)) if value else ("", begin, begin))


_RAW_ENDS = {tag: re.compile(rf"</{tag}[\t\n\f />]", re.IGNORECASE) for tag in RAW_TEXT_ELEMENTS | RCDATA_ELEMENTS}
_IN_SCRIPT = re.compile(r"<!--|-->|</?script[\t\n\f />]", re.IGNORECASE)


def _end_of_script(s: str, i: int) -> re.Match | None:
    """The end tag of a script that starts at i. One that belongs to a <script> inside a comment isn't it."""
    commented = inside = False
    while m := _IN_SCRIPT.search(s, i):
        i = m.end()
        if m[0] == "<!--":
            if not commented:
                commented, i = True, i - 2  # "<!-->" is a whole comment
        elif m[0] == "-->":
            commented = inside = False
        elif m[0][1] != "/":
            inside = commented
        elif inside:
            inside = False
        else:
            return m
    return None


def _scan(s: str) -> _Scan:
    if "\r" in s:
        s = s.replace("\r\n", "\n").replace("\r", "\n")
    st = _Scan()
    n = len(s)
    # Next comment end of either form; the same stretch is never searched twice.
    ends = {"-->": s.find("-->"), "--!>": s.find("--!>")}
    i = 0
    while i < n:
        j = s.find("<", i)
        if j < 0:
            st.text(_decode_text(s[i:]))
            break
        if j > i:
            st.text(_decode_text(s[i:j]))
        c = s[j + 1] if j + 1 < n else ""
        if c == "!":
            if s.startswith("<!--", j):
                if s.startswith("<!-->", j):
                    i = j + 5
                elif s.startswith("<!--->", j):
                    i = j + 6
                else:
                    for end, k in ends.items():
                        if 0 <= k < j + 4:
                            ends[end] = s.find(end, j + 4)
                    i = min((k + len(end) for end, k in ends.items() if k >= 0), default=n)
                st.comment()
            else:
                k = s.find(">", j + 2)
                i = n if k < 0 else k + 1
                if s[j + 2:j + 9].lower().startswith("doctype"):
                    st.quirks = False
                else:
                    st.comment()
            continue
        if c == "?":
            k = s.find(">", j + 2)
            i = n if k < 0 else k + 1
            st.comment()
            continue
        if c == "/":
            c2 = s[j + 2] if j + 2 < n else ""
            if c2.isascii() and c2.isalpha():
                m = _TAG_NAME.match(s, j + 2)
                tag = m.group(0).lower()
                end, _ = _read_tag(s, m.end(), n, False)
                if end < 0:
                    break
                st.end(tag)
                i = end
            elif c2 == ">":
                i = j + 3
            elif c2 == "":
                st.text("</")
                i = n
            else:
                k = s.find(">", j + 2)
                i = n if k < 0 else k + 1
                st.comment()
            continue
        if c.isascii() and c.isalpha():
            m = _TAG_NAME.match(s, j + 1)
            tag = m.group(0).lower()
            end, hrefs = _read_tag(s, m.end(), n, tag == "a")
            if end < 0:
                break
            st.start(tag)
            if tag == "a":
                st.places += [(begin, stop) for _, begin, stop in hrefs]
                st.start_link([href for href, _, _ in hrefs])
            i = end
            if tag in NEWLINE_EATING_ELEMENTS and tag != "textarea" and s.startswith("\n", i):
                i += 1  # a newline right after the start tag is not content
            if tag == "plaintext":
                st.raw_text(tag, s[i:])
                break
            if tag in RAW_TEXT_ELEMENTS or tag in RCDATA_ELEMENTS:
                mm = _end_of_script(s, i) if tag == "script" else _RAW_ENDS[tag].search(s, i)
                content = s[i:] if mm is None else s[i:mm.start()]
                if tag in NEWLINE_EATING_ELEMENTS and content.startswith("\n"):
                    content = content[1:]
                if tag in RCDATA_ELEMENTS:
                    content = _decode_text(content)
                st.raw_text(tag, content)
                if mm is None:
                    break
                end, _ = _read_tag(s, mm.start() + 2 + len(tag), n, False)
                if end < 0:
                    break
                i = end
            continue
        # A '<' that starts no markup is text.
        st.text("<")
        i = j + 1
    st.flush()
    while st.tables:
        st.end_table()
    return st


def parse_html(s: str) -> tuple[str, list[str]]:
    """Return (text, hrefs) for a decoded HTML document.

    text is every text node outside script and style, in document order, each
    followed by one space. hrefs lists every href attribute of every <a> tag in
    document order, entity-decoded and untrimmed ('' for a bare href).
    """
    st = _scan(s)
    return "".join(node + " " for node in st.nodes), st.hrefs


def parse_anchors(s: str) -> list[tuple[str, str]]:
    """(href, text) of every href that parse_html lists; the text is that of the nodes inside its <a>."""
    st = _scan(s)
    return [(href, "".join(node + " " for node in nodes)) for href, nodes in zip(st.hrefs, st.link_texts)]


def parse_body(body: bytes | None) -> tuple[str | None, list[str] | None]:
    """Decode a raw body as UTF-8 (invalid bytes become U+FFFD) and parse it."""
    if body is None:
        return None, None
    return parse_html(bytes(body).decode("utf-8", "replace"))


def href_places(body: bytes) -> list[tuple[str, int, int]]:
    """(href, start, end) for every href written in an <a> tag: its value as in parse_html and the bytes it takes up."""
    # One character for each byte; markup is ASCII, so tags end where they do in the decoded text.
    places = _scan(body.decode("latin-1").replace("\r", "\n")).places
    values = (body[begin:end].decode("utf-8", "replace").replace("\r\n", "\n").replace("\r", "\n") for begin, end in places)
    return [(_decode_attribute(value), begin, end) for value, (begin, end) in zip(values, places)]
