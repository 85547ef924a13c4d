"""PageRank of the current pages.

The rank that pages without links hand to all pages only scales the result, so it is left out of the
rounds and the ranks are brought to a sum of 1 at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a page's rank that its links hand on.
DAMPING = 0.85
#: Rounds between two stored states.
ROUNDS = 6


def page_rank(pages: DataFrame, links: DataFrame, folder: str, precision: float = 5e-4) -> DataFrame:
    """(url, n_in, rank) of all ``pages`` (url) by ``links`` (src_url, dst_url) between different pages.

    Repeated links count once. Ranks only grow from round to round; the last ROUNDS rounds added less than
    ``precision`` of its size to each. States are stored below ``folder``.
    """
    spark = pages.sparkSession
    pages.select("url").distinct().withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/pages")
    ids = spark.read.parquet(f"{folder}/pages")
    src, dst = (ids.select(F.col("url").alias(f"{c}_url"), F.col("id").alias(c)) for c in ("src", "dst"))
    pairs = links.where("src_url <> dst_url").select("src_url", "dst_url").distinct().join(src, "src_url").join(dst, "dst_url").select("src", "dst")
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    share = pairs.groupBy("src").agg((F.lit(DAMPING) / F.count("*")).alias("share"))
    pairs.join(share, "src").write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    ids.select("id", F.lit(1.0).alias("rank"), F.lit(0.0).alias("before")).write.parquet(f"{folder}/rank0")
    state, i = spark.read.parquet(f"{folder}/rank0"), 0
    while state.where(F.col("rank") - F.col("before") > F.col("rank") * precision).limit(1).count():
        ranks = state.select("id", "rank")
        for _ in range(ROUNDS):
            flows = ranks.join(edges, ranks["id"] == edges["src"]).select(F.col("dst").alias("id"), (F.col("rank") * F.col("share")).alias("rank"))
            ranks = ids.select("id", F.lit(1.0).alias("rank")).unionByName(flows).groupBy("id").agg(F.sum("rank").alias("rank"))
        i += 1
        ranks.join(state.select("id", F.col("rank").alias("before")), "id").write.parquet(f"{folder}/rank{i}")
        state = spark.read.parquet(f"{folder}/rank{i}")
    total = state.agg(F.sum("rank")).first()[0] or 1.0
    incoming = edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n_in"))
    return ids.join(state.select("id", "rank"), "id").join(incoming, "id", "left").select("url", F.coalesce("n_in", F.lit(0).cast("long")).alias("n_in"), (F.col("rank") / total).alias("rank"))
