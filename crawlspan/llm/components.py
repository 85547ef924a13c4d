"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by one of its nodes.

    Each round every node moves to the neighbour that comes first in a fresh random order, and
    links within a node go. The graph shrinks by a constant share each round, whatever its shape. Rounds are
    stored below ``folder``, which cuts the lineage. Hubs are harmless: minima are taken before the shuffle.
    """
    spark = links.sparkSession
    links.select("a", "b").where("a <> b").distinct().write.parquet(f"{folder}/links0")
    left, named, i = spark.read.parquet(f"{folder}/links0"), None, 0
    while not left.isEmpty():
        both = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        turn = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(i)).alias("h"), F.col(c).alias("n"))
        best = both.select("a", turn("b").alias("o")).groupBy("a").agg(F.min("o").alias("o"))
        best.select(F.col("a").alias("node"), F.least("o", turn("a")).getField("n").alias("to")).write.parquet(f"{folder}/moves{i}")
        moves = spark.read.parquet(f"{folder}/moves{i}")
        if named is None:
            now = moves.select("node", F.col("to").alias("component"))
        else:
            step = moves.select(F.col("node").alias("component"), "to")
            now = named.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        now.write.parquet(f"{folder}/named{i}")
        named = spark.read.parquet(f"{folder}/named{i}")
        a, b = (moves.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        moved = left.join(a, "a").join(b, "b").where("to_a <> to_b")
        i += 1
        moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct().write.parquet(f"{folder}/links{i}")
        left = spark.read.parquet(f"{folder}/links{i}")
    return named if named is not None else left.select(F.col("a").alias("node"), F.col("b").alias("component"))
