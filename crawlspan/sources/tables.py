"""Declared schemas of the crawl tables and a reader that checks them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


FETCH_RESULTS = _schema(
    ("fetch_id", LongType()), ("run_id", LongType()), ("url", StringType()), ("host", StringType()),
    ("depth", IntegerType()), ("status", IntegerType()), ("content_type", StringType()),
    ("body", BinaryType()), ("error", StringType()), ("fetched_at", TimestampType()),
)
PAGE_ARCHIVE = _schema(
    ("url_key", StringType()), ("url", StringType()), ("body", BinaryType()), ("codec", StringType()),
    ("run_id", LongType()), ("stored_at", TimestampType()),
)
LINK_FEED = _schema(
    ("link_id", LongType()), ("src_url", StringType()), ("pos", IntegerType()), ("url", StringType()),
    ("found_at", TimestampType()), ("batch_no", IntegerType()),
)
SEEN_URLS = _schema(
    ("url_key", StringType()), ("url", StringType()), ("run_id", LongType()), ("first_seen", TimestampType()),
)
START_URLS = _schema(("url", StringType()), ("list_name", StringType()), ("listed_at", TimestampType()))
ROBOTS_RULES = _schema(
    ("host", StringType()), ("prefix", StringType()), ("allow", BooleanType()), ("fetched_at", TimestampType()),
)
CRAWL_RUNS = _schema(
    ("run_id", LongType()), ("started_at", TimestampType()), ("ended_at", TimestampType()),
    ("max_depth", IntegerType()), ("frontier_cap", IntegerType()), ("include_pattern", StringType()),
    ("exclude_pattern", StringType()),
)
REDIRECTS = _schema(
    ("redirect_id", LongType()), ("run_id", LongType()), ("url", StringType()), ("status", IntegerType()),
    ("location", StringType()), ("seen_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "fetch_results": FETCH_RESULTS,
    "page_archive": PAGE_ARCHIVE,
    "link_feed": LINK_FEED,
    "seen_urls": SEEN_URLS,
    "start_urls": START_URLS,
    "robots_rules": ROBOTS_RULES,
    "crawl_runs": CRAWL_RUNS,
    "redirects": REDIRECTS,
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, expected: StructType, name: str = "table") -> DataFrame:
    """Fail when a declared column is missing or typed differently; select the declared columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for f in expected.fields:
        if f.name not in actual:
            raise SchemaMismatch(f"{name}: missing column {f.name}")
        if actual[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{name}: column {f.name} is {actual[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    return df.select(*[f.name for f in expected.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one crawl table (a Parquet file or folder) and check its declared schema."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    expected = SCHEMAS.get(name)
    return check_schema(df, expected, name) if expected is not None else df
