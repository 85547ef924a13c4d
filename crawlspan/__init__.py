"""crawlspan: crawl-data jobs on Spark.

``crawlspan.jobs`` holds ready-to-run jobs, each ``(spark, tables_dir) -> DataFrame``.
The building blocks underneath take DataFrames:

- ``functions``: per-page HTML scan, per-anchor URL rules, per-body gzip (small Python helpers
  that Spark runs in Arrow batches), and host/path column expressions.
- ``operators``: pages and captures, text and terms, links, index, seen set, frontier, reports.
- ``plans``: the breadth-first crawl, one committed round per depth.
- ``sources``: table schemas, versioned tables, the page archive, bulk fetching.
- ``streaming``: Structured Streaming jobs over arriving link and fetch files.
- ``sql``: reference SQL used by the tests.
"""
