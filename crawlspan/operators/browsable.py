"""Pages for offline browsing: links between archived pages lead to each other's files.

Only the values of links are replaced, in the page's own bytes: what the crawler stored is otherwise kept,
whatever its encoding or markup errors.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from crawlspan.operators.links import describe_anchors
from crawlspan.operators.numbering import hash_rank
from crawlspan.operators.pages import url_key
from crawlspan.session import prepare


_PLACE = StructType([StructField("href", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])


@F.pandas_udf(ArrayType(_PLACE))
def _places(bodies: pd.Series) -> pd.Series:
    from crawlspan.functions.html import href_places

    return pd.Series([[{"href": h, "start": b, "end": e} for h, b, e in href_places(bytes(body))] for body in bodies], dtype=object)


def replace_spans(body: bytes, spans: list[tuple[int, int, str]]) -> bytes:
    """The bytes with each (start, end) replaced by its name; spans don't overlap."""
    made, at = [], 0
    for start, end, name in sorted(spans):
        made += [body[at:start], name.encode()]
        at = end
    return b"".join([*made, body[at:]])


@F.pandas_udf(BinaryType())
def _relinked(bodies: pd.Series, links: pd.Series) -> pd.Series:
    found = ([] if own is None else [(x["start"], x["end"], x["file_name"]) for x in own] for own in links)
    return pd.Series([replace_spans(bytes(body), spans) for body, spans in zip(bodies, found)], dtype=object)


def link_files(names: DataFrame, chains: DataFrame) -> DataFrame:
    """(dst_key, file_name): the file for a link to each URL, its own or else that of the page it redirects to."""
    own = names.select(F.col("url_key").alias("dst_key"), "file_name")
    ends = chains.where("final_url is not null").select(url_key().alias("dst_key"), F.sha2("final_url", 256).alias("url_key"))
    return own.unionByName(ends.join(names, "url_key").join(own, "dst_key", "left_anti").select("dst_key", "file_name"))


def browsable_pages(spark: SparkSession, archive: DataFrame, chains: DataFrame) -> DataFrame:
    """(url_key, file_name, html) for every archived page with content, numbered in key order.

    ``archive`` has one row per url_key with url and html, ``chains`` the final_url of each redirecting url. Links that are
    empty, lead to a place on their own page, to another host or to no page of the archive stay as written, and
    so do all links of pages without URL. Read ``archive`` from a stored table: it is read three times.
    """
    prepare(spark)
    pages = archive.where("html is not null").select("url_key", "url", "html")
    names = hash_rank(pages.select("url_key"), "url_key", out="n").select("url_key", F.format_string("page_%d.html", "n").alias("file_name"))
    written = pages.where("url is not null").select("url_key", F.col("url").alias("src_url"), F.explode(_places("html")).alias("at"))
    elsewhere = written.select("url_key", "src_url", "at.*").where("href <> '' and not startswith(href, '#')")
    links = describe_anchors(spark, elsewhere).where("same_host and web").select("url_key", "start", "end", F.sha2("dst_url", 256).alias("dst_key"))
    # Bodies stay out of this join: a page that all others link to is a hot key of small rows.
    found = links.join(link_files(names, chains), "dst_key").groupBy("url_key").agg(F.collect_list(F.struct("start", "end", "file_name")).alias("links"))
    return pages.join(names, "url_key").join(found, "url_key", "left").select("url_key", "file_name", _relinked("html", "links").alias("html"))
