"""Skew-safe ranks and gap-free global numbering.

A window without PARTITION BY runs in one task, and a window partitioned by a
hot key (one host holding a third of the rows) is little better. These helpers
split the work into many bounded groups and add cumulative counts of the
groups before them, so no task sees more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_rank(
    df: DataFrame,
    key: str,
    group_cols: list[str] | None = None,
    out: str = "rank0",
    prefix_len: int = 3,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """0-based rank of ``key`` (a lower-case hex digest) within ``group_cols``, ascending.

    Rows are split into 16**prefix_len buckets by the key's leading hex digits;
    a bucket holds keys that are contiguous in sort order, so the rank is the
    row number inside (group, bucket) plus the number of rows of the group in
    earlier buckets. Bucket counts form a small table (groups x buckets).
    """
    group_cols = group_cols or []
    tiebreak = tiebreak or []
    b = F.substring(F.col(key), 1, prefix_len).alias("_bucket")
    with_b = df.select("*", b)
    counts = with_b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bucket", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_offset"))
    wr = Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(key), *[F.col(c) for c in tiebreak])
    ranked = with_b.select("*", (F.row_number().over(wr) - 1).alias("_local"))
    joined = ranked.join(offsets, [*group_cols, "_bucket"])
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_local")).cast("long").alias(out)
    )


def global_row_number(df: DataFrame, order: list[Column], out: str = "n", eager_checkpoint: bool = True) -> DataFrame:
    """1-based row number in a total order, computed without a single-task window.

    The rows are range-partitioned on the order, sorted inside each partition
    and checkpointed (so every later read sees the same partitions); a
    partition's first number is the count of rows in the partitions before it.
    Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    from crawlspan.session import work_dir

    work_dir(spark)
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sorted_df = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = sorted_df.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.checkpoint(eager=eager_checkpoint)
    counts = {r["_pid"]: r["_n"] for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()}
    offsets, total = [], 0
    for pid in range(max(counts) + 1 if counts else 0):
        offsets.append(total)
        total += counts.get(pid, 0)
    offset_col = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_pid") + 1) if offsets else F.lit(0)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.select(
        *[F.col(c) for c in df.columns], (offset_col + local + 1).cast("long").alias(out)
    )
