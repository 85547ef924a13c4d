"""URL references: parse, resolve against a page, keep web links, canonicalise.

The per-anchor work is a small pure-Python helper (:func:`link_fields`) that
Spark calls through an Arrow-batched pandas UDF over exploded anchors, so the
query plans stay small; grouping, joining and counting of links stay in Spark.
Two cheap column expressions (:func:`host_of`, :func:`path_of`) serve the
robots, scheduling and host reports, which only need the host and path of
already-absolute URLs.

Rules follow a strict RFC 3986 URI-reference parser with the usual crawler
behaviour: a reference fails on a control character before the fragment, a
bad percent escape, an invalid host or port, or a colon in the first segment
of a scheme-less relative path. Resolution removes dot segments on the
percent-encoded path (RFC 3986 section 5.2.4). The canonical form drops query
and fragment and lower-cases the decoded path one character at a time,
re-encoding with upper-case hex only when something changed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a path may hold unescaped after re-encoding (besides ASCII letters and digits).
PATH_SAFE = "-_.~$&+,/:;=@"
# Characters a fragment may hold unescaped after re-encoding.
FRAGMENT_SAFE = "-_.~$&+,/:;=?@!()*"
# Characters a host may hold unescaped after re-encoding.
HOST_SAFE = "-_.~!$&'()*+,;=:[]<>\""

_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.\-]*:")
_CTL = re.compile(r"[\x00-\x1f\x7f]")
_BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")
_VALID_PATH = re.compile(r"[A-Za-z0-9\-_.~$&+,/:;=@!'()*\[\]%]*")
_VALID_FRAGMENT = re.compile(r"[A-Za-z0-9\-_.~$&+,/:;=?@!'()*\[\]%]*")
_HOST_CHARS = re.compile(r"(?:[A-Za-z0-9\-_.~!$&'()*+,;=:\[\]<>\"%]|[^\x00-\x7f])*")
_HOST_BAD_ESCAPE = re.compile(r"%(?!25|[89A-Fa-f][0-9A-Fa-f])")
_USERINFO = re.compile(r"[A-Za-z0-9\-._:~!$&'()*+,;=%@]*")
_PORT = re.compile(r"(:[0-9]*)?")
_PORT_SUFFIX = re.compile(r":[0-9]*$")

# Upper-case letters whose simple lower-case mapping differs from str.lower():
# capital I with dot above (no combining dot) and capital sigma (no final form).
_SIMPLE_LOWER = str.maketrans({"İ": "i", "Σ": "σ"})


def simple_lower(s: str) -> str:
    """Lower-case one character at a time, without expansion or the final-sigma rule."""
    return s.translate(_SIMPLE_LOWER).lower()


def escape(s: str, safe: str) -> str:
    """Percent-encode UTF-8 bytes except ASCII letters, digits and ``safe`` (upper-case hex)."""
    return quote(s, safe=safe, encoding="utf-8", errors="strict")


def unescape(s: str) -> str:
    """Percent-decode as UTF-8 ('+' stays '+'; invalid UTF-8 becomes U+FFFD)."""
    return unquote(s, encoding="utf-8", errors="replace") if "%" in s else s


@dataclass
class Ref:
    """A parsed URI reference; ``host`` is decoded and includes any port."""

    scheme: str = ""
    user: str | None = None
    host: str = ""
    has_auth: bool = False
    opaque: str | None = None
    omit_host: bool = False
    path_raw: str = ""
    path: str = ""
    query: str = ""
    force_query: bool = False
    fragment: str | None = None


def _escaped_path(raw: str) -> str:
    """The path as written back: its own spelling when validly encoded, else re-encoded."""
    return raw if _VALID_PATH.fullmatch(raw) else escape(unescape(raw), PATH_SAFE)


def parse_ref(s: str) -> Ref | None:
    """Parse a URI reference; None when it does not parse."""
    pre, hash_sign, fragment = s.partition("#")
    if _CTL.search(pre) or pre.startswith(":"):
        return None
    m = _SCHEME.match(pre)
    scheme = m.group(0)[:-1].lower() if m else ""
    rest = pre[m.end():] if m else pre
    if rest.endswith("?") and rest.count("?") == 1:
        rest, query, force = rest[:-1], "", True
    else:
        rest, _, query = rest.partition("?")
        force = False
    ref = Ref(scheme=scheme, query=query, force_query=force, fragment=fragment if hash_sign else None)
    if scheme and not rest.startswith("/"):
        ref.opaque = rest
        path_raw = ""
    elif not scheme and ":" in rest.split("/", 1)[0]:
        return None
    elif rest.startswith("//") and (scheme or not rest.startswith("///")):
        authority, slash, tail = rest[2:].partition("/")
        path_raw = slash + tail
        user, at, hostport = authority.rpartition("@")
        if at:
            if not _USERINFO.fullmatch(user) or _BAD_ESCAPE.search(user):
                return None
            ref.user = user
        if hostport.startswith("["):
            if "]" not in hostport:
                return None
            port = hostport[hostport.rindex("]") + 1:]
        else:
            port = hostport[hostport.rindex(":"):] if ":" in hostport else ""
        if not _PORT.fullmatch(port):
            return None
        if not _HOST_CHARS.fullmatch(hostport) or _HOST_BAD_ESCAPE.search(hostport):
            return None
        ref.host = unescape(hostport)
        ref.has_auth = True
    else:
        path_raw = rest
    if _BAD_ESCAPE.search(path_raw) or (ref.fragment is not None and _BAD_ESCAPE.search(ref.fragment)):
        return None
    ref.path_raw = path_raw
    ref.path = _escaped_path(path_raw)
    return ref


def remove_dots(path: str) -> str:
    """Remove '.' and '..' segments; the result starts with exactly one '/' (or is '')."""
    if path == "":
        return ""
    segs = path.split("/")
    out: list[str] = []
    for seg in segs:
        if seg == ".":
            continue
        if seg == "..":
            out = out[:-1] if len(out) > 1 else []
        else:
            out.append(seg)
    r = "/" + "/".join(out) + ("/" if segs[-1] in (".", "..") else "")
    return r[1:] if r.startswith("//") else r


def resolve(ref: Ref, base: Ref) -> Ref:
    """Resolve ``ref`` against ``base`` (RFC 3986 section 5.2)."""
    absolute = bool(ref.scheme) or (ref.has_auth and (ref.host != "" or ref.user is not None))
    if absolute:
        return Ref(
            scheme=ref.scheme or base.scheme, user=ref.user, host=ref.host, has_auth=ref.has_auth,
            opaque=ref.opaque, omit_host=bool(ref.scheme) and not ref.has_auth and ref.opaque is None,
            path=remove_dots(ref.path), query=ref.query, force_query=ref.force_query, fragment=ref.fragment,
        )
    if ref.path == "":
        merged = base.path
    elif ref.path.startswith("/"):
        merged = ref.path
    else:
        merged = base.path[: base.path.rfind("/") + 1] + ref.path
    out = Ref(
        scheme=base.scheme, user=base.user, host=base.host, has_auth=base.has_auth,
        path=remove_dots(merged), query=ref.query, force_query=ref.force_query, fragment=ref.fragment,
    )
    if ref.path_raw == "" and not ref.force_query and ref.query == "":
        out.query, out.force_query = base.query, False
        if not ref.fragment:
            out.fragment = base.fragment
    return out


def _host_text(host: str) -> str:
    return escape(host, HOST_SAFE) if not host.isascii() else host


def _authority_text(u: Ref) -> str:
    if u.host != "" or u.user is not None or (not u.omit_host and u.path != ""):
        user = f"{u.user}@" if u.user is not None else ""
        return f"//{user}{_host_text(u.host)}"
    return ""


def url_text(u: Ref, with_query: bool = True, with_fragment: bool = True) -> str:
    """Serialise a resolved reference back to a URL string."""
    parts = [f"{u.scheme}:" if u.scheme else ""]
    parts.append(u.opaque if u.opaque is not None else _authority_text(u) + u.path)
    if with_query and (u.force_query or u.query != ""):
        parts.append("?" + u.query)
    if with_fragment and u.fragment and unescape(u.fragment) != "":
        f = u.fragment
        parts.append("#" + (f if _VALID_FRAGMENT.fullmatch(f) else escape(unescape(f), FRAGMENT_SAFE)))
    return "".join(parts)


def is_web(u: Ref) -> bool:
    """Scheme http or https with a non-empty host."""
    return u.scheme in ("http", "https") and u.host != "" and u.opaque is None


def canonical_path(path: str) -> str:
    """Lower-case the decoded path; keep the spelling when nothing changed, else re-encode."""
    dec = unescape(path)
    low = simple_lower(dec)
    return path if low == dec else escape(low, PATH_SAFE)


def canonical_text(u: Ref) -> str:
    """scheme://authority + lower-cased path (+ a bare '?' when the reference ended in one)."""
    return f"{u.scheme}:{_authority_text(u)}{canonical_path(u.path)}{'?' if u.force_query else ''}"


def canonical_url(url: str) -> str | None:
    """Canonical form of an absolute web URL (None when it is not one); idempotent."""
    ref = parse_ref(url)
    if ref is None:
        return None
    u = resolve(ref, ref)
    return canonical_text(u) if is_web(u) else None


# Fields of one anchor, as returned by link_fields.
LINK_FIELDS = (
    "ok",          # the page URL and the href both parse
    "same_host",   # ok, and the href has no host or exactly the page's host (with port)
    "abs_url",     # the href resolved against the page URL, query and fragment kept
    "web",         # the resolved URL is http or https with a non-empty host
    "dst_url",     # canonical form of a web link
    "open_url",    # web link with the fragment dropped, query and case kept
    "dst_host",    # the resolved host with any port, as written
)


def link_fields(src_url: str | None, href: str | None, _bases: dict | None = None) -> tuple:
    """Everything the link operators need about one anchor, as a tuple in LINK_FIELDS order."""
    if src_url is None or href is None:
        return (False, False, None, False, None, None, None)
    if _bases is not None and src_url in _bases:
        base = _bases[src_url]
    else:
        base = parse_ref(src_url)
        if _bases is not None:
            _bases[src_url] = base
    ref = parse_ref(href)
    if base is None or ref is None:
        return (False, False, None, False, None, None, None)
    same = ref.host == "" or ref.host == base.host
    u = resolve(ref, base)
    web = is_web(u)
    return (
        True, same, url_text(u), web,
        canonical_text(u) if web else None,
        url_text(u, with_fragment=False) if web else None,
        u.host if web else None,
    )


def host_of(url: str | Column) -> Column:
    """Host part of an absolute URL, lower-cased, without userinfo or port ('' when none)."""
    u = F.col(url) if isinstance(url, str) else url
    authority = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    hostport = F.regexp_replace(authority, r"^.*@", "")
    return F.lower(F.regexp_replace(hostport, r":[0-9]*$", ""))


def path_of(url: str | Column) -> Column:
    """Path of an absolute URL up to '?' or '#', '/' when empty."""
    u = F.col(url) if isinstance(url, str) else url
    p = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    return F.when(p == "", F.lit("/")).otherwise(p)
