"""Plain-Python versions of the page, term, link and crawl queries, for small tables.

They share only the per-page HTML scanner and the per-anchor URL helper with
the library; selection of current pages, tokenising, counting, joining and
the breadth-first crawl are written out here independently.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

from crawlspan.functions.html import parse_body
from crawlspan.functions.urls import link_fields

_SPLIT = regex.compile(r"[^\p{L}\p{N}]+")
_LETTER = regex.compile(r"\p{L}")
_AUTH = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)")
_PATH = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)")


def sha(s: str) -> str:
    return hashlib.sha256(s.encode("utf-8")).hexdigest()


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def host_of(url: str) -> str:
    m = _AUTH.match(url)
    hp = m.group(1) if m else ""
    return re.sub(r":[0-9]*$", "", re.sub(r"^.*@", "", hp)).lower()


def path_of(url: str) -> str:
    m = _PATH.match(url)
    return (m.group(1) if m else "") or "/"


def _latest(rows):
    best = {}
    for r in rows:
        k = (r["fetched_at"], r["fetch_id"])
        if r["url"] not in best or k > (best[r["url"]]["fetched_at"], best[r["url"]]["fetch_id"]):
            best[r["url"]] = r
    return best


def good(r) -> bool:
    return r["status"] == 200 and r["error"] is None and r["body"] is not None


def current_pages(fetches) -> dict[str, dict]:
    return _latest([r for r in fetches if good(r)])


def captures(fetches) -> dict[str, dict]:
    return _latest(fetches)


def tokens(text: str) -> list[str]:
    low = text.translate(str.maketrans({"İ": "i", "Σ": "σ"})).lower()
    return [t for t in _SPLIT.split(low) if t]


def is_term(t: str) -> bool:
    return len(t.encode("utf-8")) >= 3 and bool(_LETTER.search(t))


class Corpus:
    """Current pages of one folder with their text, terms and canonical links."""

    def __init__(self, folder: str):
        self.fetches = read(folder, "fetch_results")
        self.pages = current_pages(self.fetches)
        self.captures = captures(self.fetches)
        self.text, self.hrefs, self.tf, self.links = {}, {}, {}, {}
        for url, r in self.pages.items():
            text, hrefs = parse_body(r["body"])
            self.text[url], self.hrefs[url] = text, hrefs
            self.tf[url] = Counter(t for t in tokens(text) if is_term(t))
            out = []
            for pos, h in enumerate(hrefs):
                f = link_fields(url, h)
                if f[1] and f[3]:
                    out.append((pos, f[4]))
            self.links[url] = out

    def term_frequencies(self):
        return [(sha(u), t, n) for u, c in self.tf.items() for t, n in c.items()]

    def canonical_links(self):
        return [(u, pos, d, sha(d)) for u, ls in self.links.items() for pos, d in ls]

    def outlink_counts(self):
        return [(u, len(ls), len({d for _, d in ls})) for u, ls in self.links.items()]

    def document_frequency(self):
        df, cf = Counter(), Counter()
        for c in self.tf.values():
            for t, n in c.items():
                df[t] += 1
                cf[t] += n
        n_pages = len(self.pages)
        return [(t, df[t], cf[t], round(math.log(n_pages / df[t]), 9)) for t in df]

    def orphan_pages(self):
        linked = {d for u, ls in self.links.items() for _, d in ls if d != u}
        return [(u, r["host"], r["depth"]) for u, r in self.pages.items() if u not in linked]


def crawl(folder: str, corpus: Corpus, max_depth=None, include=None, exclude=None, rules=None):
    """Breadth-first crawl from the start list over captures: {url: (depth, status, outcome)}."""
    seeds = {r["url"] for r in read(folder, "start_urls") if r["url"] is not None}
    edges = defaultdict(list)
    for u, ls in corpus.links.items():
        if u in corpus.captures and good(corpus.captures[u]):
            edges[u] = [d for _, d in ls]

    def admit(url):
        if include is not None and include not in url:
            return "out_of_scope"
        if exclude is not None and exclude in url:
            return "out_of_scope"
        if rules is not None:
            host, path = host_of(url), path_of(url)
            app = [(len(p), a, p) for h, p, a in rules if h.lower() == host and a is not None and path.startswith(p)]
            if app and not max(app)[1]:
                return "disallowed"
        return None

    reached = {}
    frontier = sorted(seeds)
    d = 0
    for u in frontier:
        reached[u] = (0, admit(u))
    while frontier:
        if max_depth is not None and d >= max_depth:
            break
        nxt = set()
        for u in frontier:
            if reached[u][1] is None:
                nxt.update(t for t in edges.get(u, []) if t not in reached)
        d += 1
        for u in nxt:
            reached[u] = (d, admit(u))
        frontier = sorted(nxt)
    out = {}
    for u, (depth, blocked) in reached.items():
        cap = corpus.captures.get(u)
        status = cap["status"] if (blocked is None and cap is not None) else None
        outcome = blocked or ("fetched" if cap is not None and good(cap) else "failed")
        out[u] = (depth, status, outcome)
    return out
