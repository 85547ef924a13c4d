"""Judge URLs by rules for hosts and paths, as a range join between sorted URLs and sorted rules.

A rule (host, path) fits its host and all subdomains if the URL's path starts with its own. With the host's labels
turned round, "com.example.www" and then the path, all URLs that a rule can fit stand together: one interval for its own
host and path, one for its subdomains. Both sides are dealt out by ranges of that key and sorted. Each task then reads them
once from front to back with a stack of the rules whose interval is open; these always nest.

A rule goes to each range that its intervals touch. Of rules for the same few subdomains there may be many; a wide
interval, such as that of "com", belongs to few. URLs that occur very often are spread over several ranges.
"""

from __future__ import annotations

import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Between a host and its path, and between a host's labels. In this order a host comes right before its subdomains.
_PATH, _LABEL = "\x00", "\x01"
#: Where ranges begin is read off this many URLs for each range, each cut to so many characters.
_SAMPLE, _BOUND = 20, 200


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host (A-Z in lower case) and path, as written; both are empty for null and without "://"."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _turned(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), _LABEL)


def _bounds(keys: DataFrame, ranges: int) -> list[str]:
    """Keys between ranges of about as many rows each; a key that is met very often is listed more than once."""
    some = keys.select(F.substring("_key", 1, _BOUND).alias("k")).orderBy(F.rand(7)).limit(_SAMPLE * ranges)
    found = sorted(r["k"] for r in some.collect())
    return [found[len(found) * i // ranges] for i in range(1, ranges)] if found else []


def _range_of(bounds: list[str]):
    """The range of a key. One that is itself a bound may be in several: rows take turns."""

    @F.arrow_udf("int")
    def place(keys: pa.Array, rows: pa.Array) -> pa.Array:
        made = []
        for key, row in zip(keys.to_pylist(), rows.to_pylist()):
            key = key[:_BOUND]
            first = bisect_left(bounds, key)
            made.append(first + row % (bisect_right(bounds, key, first) - first + 1))
        return pa.array(made, pa.int32())

    return place


def _ranges_of(bounds: list[str]):
    """All ranges that may hold a key beginning with the given one."""

    @F.arrow_udf("array<int>")
    def places(starts: pa.Array) -> pa.Array:
        made = []
        for start in starts.to_pylist():
            start = start[:_BOUND]
            made.append(range(bisect_left(bounds, start), bisect_right(bounds, start, key=lambda b: b[: len(start)]) + 1))
        return pa.array([list(r) for r in made], pa.list_(pa.int32()))

    return places


class _Open:
    """Rules with one interval: those for the subdomains of a host, or one for the host itself."""

    def __init__(self, start: str, host: str):
        self.start, self.host, self.subdomains, self.verdicts, self.sizes = start, host, "." + host, {}, []

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        self.sizes = sorted({*self.sizes, len(path)}, reverse=True)

    def longest(self, host: str, path: str) -> tuple[int, int, str, str] | None:
        if host == self.host or host.endswith(self.subdomains):
            for n in self.sizes:
                if n <= len(path) and (verdict := self.verdicts.get(path[:n])) is not None:
                    return len(self.host) + n, len(self.host), self.host + path[:n], verdict
        return None


def _sweep(default: str):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_Open] = []
        last, found = None, (None, default)
        for batch in batches:
            rules, verdicts = [], []
            for key, host, path, verdict in zip(*(batch.column(c).to_pylist() for c in ("_key", "host", "path", "verdict"))):
                if verdict is None and last == (host, path):
                    rules.append(found[0])
                    verdicts.append(found[1])
                    continue
                last = None
                while stack and not key.startswith(stack[-1].start):
                    stack.pop()
                if verdict is not None:
                    if not stack or stack[-1].start != key:
                        stack.append(_Open(key, host))
                    stack[-1].add(path, verdict)
                    continue
                best = max(filter(None, (rule.longest(host, path) for rule in stack)), default=None)
                last, found = (host, path), best[2:] if best else (None, default)
                rules.append(found[0])
                verdicts.append(found[1])
            urls = batch.filter(batch.column("verdict").is_null())
            yield pa.RecordBatch.from_arrays(
                [urls.column("_of"), urls.column("host"), urls.column("path"), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                ["_of", "host", "path", "rule", "verdict"],
            )

    return judge


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The rows of ``urls`` with host, path, the longest fitting rule (as host + path) and its verdict.

    ``rules`` has (host, path, verdict). Of two fitting rules of one length, that with the longer host counts; of one rule with
    several verdicts, the last by alphabet ("block" after "allow"). Rules without host or verdict are left out; a null path is
    empty. URLs that no rule fits get a null rule and ``default``. Columns of ``urls`` called host, path, rule or verdict are
    replaced. All others travel with the URL, so select what you need. Read ``urls`` from stored tables.
    """
    spark = urls.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    made = ["host", "path", "rule", "verdict"]
    kept = [c for c in urls.columns if c.lower() not in made]
    host, path = host_and_path(F.col(url))
    sides = urls.select(F.struct(F.lit(0).alias("_no_column"), *kept).alias("_of"), host.alias("host"), path.alias("path"))
    keyed = sides.withColumn("_key", F.concat(_turned(F.col("host")), F.lit(_PATH), F.col("path")))
    bounds = _bounds(keyed, ranges)
    left = keyed.select("*", F.lit(None).cast("string").alias("verdict"), _range_of(bounds)("_key", F.monotonically_increasing_id()).alias("_range"))

    lower = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    known = rules.where("host is not null and verdict is not null").select(lower.alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    known = known.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    own, below = F.concat(_turned(F.col("host")), F.lit(_PATH), F.col("path")), F.concat(_turned(F.col("host")), F.lit(_LABEL))
    known = known.select("*", F.explode(F.array(own, below)).alias("_key"))
    right = known.select(
        F.lit(None).cast(sides.schema["_of"].dataType).alias("_of"), "host", "path", "_key", "verdict", F.explode(_ranges_of(bounds)("_key")).alias("_range")
    )
    # Rules come before the URLs with the same key.
    dealt = left.unionByName(right).repartitionById(ranges, F.col("_range")).drop("_range")
    ordered = dealt.sortWithinPartitions("_key", F.col("verdict").isNull())
    schema = sides.select("_of", "host", "path", F.lit("").alias("rule"), F.lit("").alias("verdict")).schema
    for field in schema:
        field.nullable = True
    return ordered.mapInArrow(_sweep(default), schema).select(*[F.col("_of")[c].alias(c) for c in kept], *made)
