"""The page archive: compressed bodies keyed by URL key, kept as versioned Parquet.

An archive row is (url_key, url, body, codec, run_id, stored_at). Writes never
change a published version: an upsert or compaction writes the next version
and readers switch to it only once its job has committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from crawlspan.functions.codec import decode_col, decoded_length_col, gzip_col
from crawlspan.operators.numbering import hash_rank
from crawlspan.operators.pages import current_pages, latest_by, url_key
from crawlspan.session import new_output, prepare
from crawlspan.sources import versioned
from crawlspan.sources.tables import PAGE_ARCHIVE

ARCHIVE_COLUMNS = [f.name for f in PAGE_ARCHIVE.fields]


class UndecodableEntry(RuntimeError):
    """Strict scan found an archive entry whose body does not decode."""


def entries_of_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive rows for selected pages (url, run_id, fetched_at, body): gzip body under the URL key."""
    prepare(spark)
    return pages.select(
        url_key().alias("url_key"), "url", gzip_col("body").alias("body"), F.lit("gzip").alias("codec"),
        "run_id", F.col("fetched_at").alias("stored_at"),
    )


def archive_entries(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Archive rows for the current good pages: gzip body under the URL key."""
    return entries_of_pages(spark, current_pages(fetches, ["run_id", "body", "fetched_at", "fetch_id"]))


def archive_write(spark: SparkSession, fetches: DataFrame, table: str) -> str:
    """Store the current good pages as the next version of the archive at ``table`` (one commit)."""
    return versioned.write_version(archive_entries(spark, fetches), table)


def read_archive(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of an archive table."""
    df = versioned.read_latest(spark, table, PAGE_ARCHIVE)
    if df is None:
        raise FileNotFoundError(f"no complete archive version under {table}")
    return df


def archive_scan(spark: SparkSession, archive: DataFrame, strict: bool = False) -> DataFrame:
    """Every archive row with its original bytes (``html``) restored, and ``ok``.

    With ``strict`` the job fails on the first entry that does not decode.
    """
    prepare(spark)
    scanned = archive.select(
        "url_key", "url", "run_id", "stored_at", decode_col("body", "codec").alias("html")
    ).withColumn("ok", F.col("html").isNotNull())
    if strict:
        bad = scanned.filter(~F.col("ok")).select("url_key").limit(1).collect()
        if bad:
            raise UndecodableEntry(f"archive entry {bad[0]['url_key']} does not decode")
    return scanned


def archive_sorted(archive: DataFrame) -> DataFrame:
    """All entries in ascending key order (then run, then stored time), as an export reads them."""
    return archive.select(*ARCHIVE_COLUMNS).orderBy("url_key", "run_id", "stored_at")


def latest_entries(archive: DataFrame) -> DataFrame:
    """Per URL key the entry with the greatest run_id, then stored_at."""
    cols = [c for c in ARCHIVE_COLUMNS if c != "url_key"]
    return latest_by(archive.select(*ARCHIVE_COLUMNS), ["url_key"], ["run_id", "stored_at"], cols).select(*ARCHIVE_COLUMNS)


def number_pages(archive: DataFrame) -> DataFrame:
    """Gap-free ordinal from 0 for every distinct key, in key order."""
    keys = archive.select("url_key").distinct()
    return hash_rank(keys, "url_key", out="ordinal")


def archive_head(archive: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` latest entries in key order."""
    latest = latest_entries(archive.select("url_key", "url", "codec", "run_id", "stored_at", F.lit(None).cast("binary").alias("body")))
    return latest.select("url_key", "url", "codec", "run_id", "stored_at").orderBy("url_key").limit(n)


def archive_compact(archive: DataFrame) -> DataFrame:
    """One entry per key: the latest, bytes unchanged."""
    return latest_entries(archive)


def archive_upsert(spark: SparkSession, archive: DataFrame, fetches: DataFrame, run_id: int) -> DataFrame:
    """Merge one run's good pages into the archive; the latest stored entry per key wins.

    A new entry beats an archive entry with the same run_id and stored_at.
    """
    run_rows = fetches.filter(F.col("run_id") == run_id)
    return merge_entries(archive, archive_entries(spark, run_rows))


def merge_entries(archive: DataFrame, entries: DataFrame) -> DataFrame:
    """Archive rows merged with new entries: per key the greatest (run_id, stored_at), new entries winning ties."""
    new = entries.select(*ARCHIVE_COLUMNS).withColumn("_new", F.lit(1))
    old = archive.select(*ARCHIVE_COLUMNS).withColumn("_new", F.lit(0))
    both = old.unionByName(new)
    cols = [c for c in ARCHIVE_COLUMNS if c != "url_key"]
    return latest_by(both, ["url_key"], ["run_id", "stored_at", "_new"], cols).select(*ARCHIVE_COLUMNS)


def upsert_to(spark: SparkSession, table: str, fetches: DataFrame, run_id: int) -> str:
    """Write the merged archive as the next version; the previous stays readable until then."""
    return versioned.write_version(archive_upsert(spark, read_archive(spark, table), fetches, run_id), table)


def archive_integrity(spark: SparkSession, archive: DataFrame) -> DataFrame:
    """Per entry: key matches its URL, body decodes, and whether it is the latest of its key."""
    prepare(spark)
    newest = archive.groupBy("url_key").agg(F.max(F.struct("run_id", "stored_at")).alias("_newest"))
    # Decoded where the entries are read, so that no body goes through the join.
    entries = archive.select("url_key", "url", "run_id", "stored_at", decoded_length_col("body", "codec").isNotNull().alias("decode_ok"))
    checked = entries.join(newest, "url_key").select(
        "url_key", "run_id", "stored_at",
        F.when(F.col("url").isNull(), F.lit(None).cast("boolean")).otherwise(F.sha2("url", 256) == F.col("url_key")).alias("key_ok"),
        "decode_ok",
        (F.struct("run_id", "stored_at") == F.col("_newest")).alias("latest"),
    )
    return checked


def reindex_entries(spark: SparkSession, archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decodable latest entry per key with its bytes, undecodable entries).

    Decodability is tested map-side; the latest decodable entry of each key is
    picked while still compressed, and only the winners are decoded, so
    decoded pages never cross the network.
    """
    prepare(spark)
    sized = archive.select(
        "url_key", "run_id", "stored_at", "body", "codec", decoded_length_col("body", "codec").alias("_n")
    )
    good = sized.filter(F.col("_n").isNotNull())
    latest = latest_by(good, ["url_key"], ["run_id", "stored_at"], ["run_id", "stored_at", "body", "codec"])
    entries = latest.select("url_key", decode_col("body", "codec").alias("body"))
    return entries, sized.filter(F.col("_n").isNull()).select("url_key", "run_id", "stored_at")


MANIFEST = StructType([
    StructField("url_key", StringType()), StructField("ordinal", LongType()), StructField("file_name", StringType()),
    StructField("n_bytes", LongType()), StructField("ok", BooleanType()),
])


def _file_uri(folder: str) -> str:
    """A URI for ``folder``: Hadoop-style ``file:/x`` and plain paths become ``file:///x``, ``s3a:`` becomes ``s3:``."""
    from urllib.parse import urlparse

    parsed = urlparse(folder)
    if parsed.scheme in ("", "file"):
        import os

        return "file://" + os.path.abspath(parsed.path)
    return "s3" + folder[3:] if parsed.scheme in ("s3a", "s3n") else folder


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write each page's ``html`` to its ``file_name`` under ``folder``; the other columns are returned, listed in its ``_manifest``."""
    prepare(pages.sparkSession)
    named = pages.withColumnRenamed("html", "body").withColumn("codec", F.lit("identity"))
    manifest = f"{folder.rstrip('/')}/_manifest"
    named.mapInPandas(_write_files(folder), pages.drop("html").schema).write.mode("overwrite").parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def _write_files(folder: str):
    def write(batches):
        import pyarrow.fs as pafs

        from crawlspan.functions.codec import decode_body

        fs, root = pafs.FileSystem.from_uri(_file_uri(folder))
        fs.create_dir(root, recursive=True)
        for pdf in batches:
            for name, body, codec in zip(pdf["file_name"], pdf["body"], pdf["codec"]):
                if name is not None:
                    # Fixed names: a retried task overwrites the same files.
                    with fs.open_output_stream(f"{root}/{name}") as out:
                        out.write(decode_body(body, codec))
            yield pdf.drop(columns=["body", "codec"])

    return write


def export_archive(spark: SparkSession, archive: DataFrame, folder: str) -> DataFrame:
    """Write one ``page_N.html`` per decodable latest entry under ``folder``; return the manifest.

    Entries are numbered 0.. without gaps in key order; entries that do not
    decode are listed with ok false and get no file. Entries are ranked by key
    and decoded length alone. Bodies are shuffled once, still compressed, to
    find each key's latest, and decoded in the task that writes them.
    """
    prepare(spark)
    # Entries of one key, run and time are told apart by their bytes, so both passes pick the same one.
    order = ["run_id", "stored_at", "_sum", "codec"]
    entries = archive.select("url_key", "run_id", "stored_at", "body", "codec", F.crc32("body").alias("_sum"))
    sized = entries.withColumn("n_bytes", decoded_length_col("body", "codec")).drop("body")
    # Stored, as the ranking reads them twice and measuring means decoding.
    measured = new_output(spark, "archive_lengths")
    latest_by(sized, ["url_key"], order, ["n_bytes"]).withColumn("ok", F.col("n_bytes").isNotNull()).write.parquet(measured)
    ranked = hash_rank(spark.read.parquet(measured), "url_key", group_cols=["ok"], out="_rank")
    files = latest_by(entries, ["url_key"], order, ["body", "codec"]).join(ranked, "url_key").select(
        "url_key", F.when(F.col("ok"), F.col("_rank")).alias("ordinal"),
        F.when(F.col("ok"), F.format_string("page_%d.html", F.col("_rank"))).alias("file_name"),
        "n_bytes", "ok", "body", "codec",
    )
    manifest = files.mapInPandas(_write_files(folder), MANIFEST)
    manifest_path = folder.rstrip("/") + "/_manifest"
    manifest.write.mode("overwrite").parquet(manifest_path)
    return spark.read.schema(MANIFEST).parquet(manifest_path)
