"""Reference SQL stating what some queries return, for tests against DuckDB.

Each ``<query>.sql`` file in this folder is one statement over the crawl
tables registered as views under their own names. Only queries whose result
SQL can state exactly have a file; the HTML, URL, gzip and crawl-loop
queries are tested against hand-made vectors and brute-force versions.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
