"""What a session needs before the jobs on training data run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlspan.session import prepare

_SPLITS = "spark.sql.files.minPartitionNum"

__all__ = ["numbered", "prepare"]


def numbered(docs: DataFrame) -> DataFrame:
    """Stored documents with a number for each row in ``_row``, the same whenever they are read.

    Spark splits files by the number of cores it has at that moment. Unless the session says otherwise, it goes by the present
    number from here on, so rows keep their numbers when executors come and go.
    """
    spark = docs.sparkSession
    if spark.conf.get(_SPLITS, None) is None:
        spark.conf.set(_SPLITS, str(spark.sparkContext.defaultParallelism))
    return docs.withColumn("_row", F.monotonically_increasing_id())
