"""Versioned tables on any Hadoop file system: write a new version, switch when complete.

A table folder holds ``v00000001``, ``v00000002``, ... Each version is one
Spark write job; the output committer publishes it and marks it ``_SUCCESS``
only after the job commits. Readers take the newest complete version, so a
writer never exposes partial data and the previous version stays readable
until the switch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"
_WIDTH = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, table: str) -> list[tuple[int, bool]]:
    """(number, complete) of every version folder, ascending."""
    fs, p, jvm = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((int(name[len(_PREFIX):]), bool(done)))
    return sorted(out)


def version_path(table: str, n: int) -> str:
    """Folder of version ``n`` of ``table``."""
    return f"{table.rstrip('/')}/{_PREFIX}{n:0{_WIDTH}d}"


def latest_path(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete version, or None."""
    done = [n for n, ok in versions(spark, table) if ok]
    return version_path(table, done[-1]) if done else None


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of ``table`` in one job; returns its folder."""
    spark = df.sparkSession
    known = versions(spark, table)
    n = (known[-1][0] + 1) if known else 1
    path = version_path(table, n)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_latest(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The newest complete version of ``table``, or None when it has none."""
    path = latest_path(spark, table)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_all(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of every complete version of ``table``, for tables that grow by parts; None when it has none."""
    paths = [version_path(table, n) for n, done in versions(spark, table) if done]
    return spark.read.parquet(*paths) if paths else None
