"""Tokenising and term counting of hand-written texts, run through Spark's expressions."""

import pytest
from pyspark.sql import functions as F

from crawlspan.operators.text import count_terms, token_array

CASES = [
    ("The the THE of a", {"the": 3}),
    ("2024 123 a1b 4x4 b2", {"a1b": 1, "4x4": 1}),
    ("é ré 中 ß", {"ré": 1, "中": 1}),
    ("don't e-mail foo_bar", {"don": 1, "mail": 1, "foo": 1, "bar": 1}),
    ("İSTANBUL ΟΔΟΣ", {"istanbul": 1, "οδοσ": 1}),
    ("cafe\u0301 caf\u00e9", {"cafe": 1, "caf\u00e9": 1}),  # combining accent, then precomposed
    ("x² ½½", {"x²": 1}),
    ("", {}),
]


@pytest.mark.parametrize("text,counts", CASES)
def test_term_counts(spark, text, counts):
    df = spark.createDataFrame([(1, text)], "id int, text string")
    got = {r["term"]: r["freq"] for r in count_terms(df, ["id"]).collect()}
    assert got == counts


def test_tokens_keep_order_and_drop_empty_pieces(spark):
    df = spark.createDataFrame([("  Hello, WORLD!! 42 ",)], "text string")
    assert df.select(token_array(F.col("text")).alias("t")).first()["t"] == ["hello", "world", "42"]


def test_each_row_is_counted_by_itself(spark):
    rows = [(1, "two one two"), (2, "two"), (3, None), (4, "of"), (None, "one")]
    counts = count_terms(spark.createDataFrame(rows, "id int, text string"), ["id"])
    assert sorted((r["id"] or 0, r["term"], r["freq"]) for r in counts.collect()) == [(0, "one", 1), (1, "one", 1), (1, "two", 2), (2, "two", 1)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
