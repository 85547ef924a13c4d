"""Fetch-level operators: good pages, failures, URL keys and captures.

All of them take a ``fetch_results`` DataFrame. Copies of a fetch share its
``fetch_id``, so de-duplication keys on it instead of comparing bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlspan.functions.urls import host_of

FETCH_COLUMNS = ["fetch_id", "run_id", "url", "host", "depth", "status", "content_type", "body", "error", "fetched_at"]


def url_key(col: str | Column = "url") -> Column:
    """Lower-case hex SHA-256 of the URL string's UTF-8 bytes."""
    return F.sha2(F.col(col) if isinstance(col, str) else col, 256)


def is_good(status: str = "status", error: str = "error") -> Column:
    """Status exactly 200 and no transport error (null-safe)."""
    return F.coalesce((F.col(status) == 200) & F.col(error).isNull(), F.lit(False))


def good_page(status: str = "status", error: str = "error", body: str | None = "body") -> Column:
    """Filter condition for good pages: status 200, no error and (by default) a body.

    Written as a plain conjunction so Parquet can use ``status = 200`` and the
    null tests to skip row groups; only use it as a filter, where a null
    outcome already drops the row. For a boolean column use :func:`is_good`.
    """
    cond = (F.col(status) == 200) & F.col(error).isNull()
    return cond & F.col(body).isNotNull() if body else cond


def failure_reason(status: str = "status", error: str = "error") -> Column:
    """The error text, else 'status N', else 'no response'."""
    return F.coalesce(
        F.col(error),
        F.concat(F.lit("status "), F.col(status).cast("string")),
        F.lit("no response"),
    )


def distinct_fetches(fetches: DataFrame, *cols: str) -> DataFrame:
    """One row per fetch: drops retried copies (equal fetch_id) over the given columns."""
    keep = list(cols) if cols else list(fetches.columns)
    if "fetch_id" not in keep:
        keep = ["fetch_id"] + keep
    return fetches.select(*keep).dropDuplicates(["fetch_id"])


def latest_by(df: DataFrame, keys: list[str], order: list[str], cols: list[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple (a partial-aggregated max_by)."""
    cols = cols or [c for c in df.columns if c not in keys]
    win = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_w")
    return df.groupBy(*keys).agg(win).select(*keys, *[F.col("_w")[c].alias(c) for c in cols])


def ok_pages(fetches: DataFrame) -> DataFrame:
    """Fetch results that are good pages: status 200 and no error, copies once."""
    return distinct_fetches(fetches.filter(good_page(body=None)), *FETCH_COLUMNS)


def fetch_failures(fetches: DataFrame) -> DataFrame:
    """The complement of ok_pages, one row per fetch with its reason."""
    bad = fetches.filter(~is_good())
    return (
        distinct_fetches(bad, "fetch_id", "url", "run_id", "status", "error")
        .select("fetch_id", "url", "run_id", failure_reason().alias("reason"))
    )


def url_keys(fetches: DataFrame) -> DataFrame:
    """Each distinct fetched URL with its key."""
    return fetches.select("url").distinct().select("url", url_key().alias("url_key"))


def captures(fetches: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The capture of every URL: its latest fetch (greatest fetched_at, then fetch_id), any outcome."""
    cols = cols or [c for c in FETCH_COLUMNS if c != "url"]
    for c in ("fetched_at", "fetch_id"):
        if c not in cols:
            cols = cols + [c]
    return latest_by(fetches.select("url", *cols), ["url"], ["fetched_at", "fetch_id"], cols)


def current_pages(fetches: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Current pages: per URL the latest good fetch with a body.

    The result is hash-partitioned by ``url``, so later per-page aggregations
    that group by url (and more) need no further shuffle.
    """
    good = fetches.filter(good_page())
    return captures(good, cols)


def latest_captures(fetches: DataFrame) -> DataFrame:
    """The table of current captures: latest fetch of each URL, whatever its status.

    Only the body length is kept, measured before the shuffle, so bodies never move.
    """
    sized = fetches.withColumn("body_bytes", F.octet_length("body").cast("long"))
    cap = captures(sized, ["fetch_id", "run_id", "status", "error", "fetched_at", "body_bytes"])
    return cap.select(
        "url", url_key().alias("url_key"), "fetch_id", "run_id", "status", "error", "fetched_at", "body_bytes",
    )


def merge_captures(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert newer captures into a latest_captures table; order of merges does not matter."""
    return newest_captures(table.unionByName(new_rows))


def newest_captures(rows: DataFrame) -> DataFrame:
    """The latest of each URL's rows in a captures table that was merged part by part."""
    return latest_by(rows, ["url"], ["fetched_at", "fetch_id"], [c for c in rows.columns if c != "url"]).select(*rows.columns)


def pages_as_of(fetches: DataFrame, as_of) -> DataFrame:
    """Each URL's latest fetch at or before ``as_of``, with a hash of its body."""
    before = fetches.filter(F.col("fetched_at") <= F.lit(as_of).cast("timestamp"))
    # Hash the body before the shuffle; only the 64-character digest moves.
    hashed = before.withColumn("body_sha256", F.sha2("body", 256))
    cap = captures(hashed, ["fetch_id", "run_id", "status", "fetched_at", "body_sha256"])
    return cap.select("url", "fetch_id", "run_id", "status", "fetched_at", "body_sha256")


def validate_fetch_results(fetches: DataFrame) -> DataFrame:
    """Every fetch row with the first failing check, or null when all pass.

    Only rows that share their fetch_id with another are compared in full.
    """
    w = Window.partitionBy(*[F.col(c) for c in FETCH_COLUMNS]).orderBy(F.lit(1))
    shared = fetches.groupBy("fetch_id").agg(F.count("*").alias("_n")).filter("_n > 1 and fetch_id is not null").select("fetch_id")
    rows = fetches.select(*FETCH_COLUMNS)
    repeated = rows.join(shared, "fetch_id", "left_semi").unionByName(rows.filter("fetch_id is null"))
    single = rows.filter("fetch_id is not null").join(shared, "fetch_id", "left_anti").withColumn("_copy", F.lit(1))
    ranked = repeated.withColumn("_copy", F.row_number().over(w)).unionByName(single)
    url_host = host_of("url")
    problem = (
        F.when(F.col("_copy") > 1, "repeat")
        .when(F.col("url").isNull() | (F.col("url") == ""), "no url")
        .when(F.col("status").isNotNull() & ~F.col("status").between(100, 599), "bad status")
        .when(F.col("status").isNull() & F.col("error").isNull(), "no outcome")
        .when(F.col("status").isNotNull() & F.col("error").isNotNull(), "both")
        .when(~F.lower(F.col("host")).eqNullSafe(url_host), "host mismatch")
        .when(F.col("depth") < 0, "negative depth")
    )
    return ranked.select("*", problem.alias("problem")).drop("_copy")


def changed_pages(fetches: DataFrame) -> DataFrame:
    """Consecutive good fetches of a URL whose bodies differ."""
    # Digest and length are taken before de-duplication, so bodies are never shuffled.
    good = distinct_fetches(
        fetches.filter(good_page()).select(
            "fetch_id", "url", "run_id", "fetched_at", F.sha2("body", 256).alias("h"), F.octet_length("body").alias("n")
        )
    )
    w = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    prev = good.select(
        "*",
        F.lag("fetch_id").over(w).alias("prev_fetch_id"),
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("h").over(w).alias("prev_h"),
        F.lag("n").over(w).alias("prev_n"),
    )
    return prev.filter(F.col("prev_fetch_id").isNotNull() & (F.col("h") != F.col("prev_h"))).select(
        "url", "prev_fetch_id", "fetch_id", "prev_run_id", "run_id",
        (F.col("n") - F.col("prev_n")).cast("long").alias("size_delta"),
    )
