"""Ready-to-run jobs over the tables of training data: documents, pages, benchmark and others.

Each takes (spark, tables_dir) and returns a DataFrame, with production parameters over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlspan.llm import (
    binary_codes, chat, language, ngram_lm, packing, passages, repeated_lines, secrets, similar_sets, tokens, url_rules, warc,
)
from crawlspan.llm.setup import prepare
from crawlspan.session import new_output

#: Which pages a crawl for English text takes: host, path and verdict.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the document belongs to the fold that models don't learn from; a null id never does."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from profiles learnt on the labelled documents that aren't held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", _held_out("doc_id", 3, 1).alias("held_out"))
    profiles = language.language_profiles(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their places, and all places."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secrets.secrets_in(F.col("text")).alias("found"))
    base = [r.kind for r in secrets.BASE_RULES]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, base),
        F.sha2(joined(F.filter("found", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, capacity: int = 1024) -> DataFrame:
    """Every document's tokens packed into sequences: the place of each piece and a checksum of its ids.

    ``tokenizer`` is a vocabulary file, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    stored = new_output(spark, "token_pieces")
    tokens.token_pieces(docs, path, capacity, end_id=2).write.parquet(stored)
    pieces = spark.read.parquet(stored).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, capacity)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: its payload's length and digest, and how it is stored."""
    folder = new_output(spark, "page_archives")
    files = warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every vector whose id is divisible by 100, the k vectors with the nearest sign codes."""
    vectors = _table(spark, tables_dir, "embeddings")
    return binary_codes.nearest(vectors, vectors.where("vec_id % 100 = 0"), k)


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learnt on those that aren't held out, beside a plain word-count score."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", _held_out("doc_id", 7, 2).alias("held_out"))
    folder = new_output(spark, "ngram_lm")
    model, words = ngram_lm.train(docs.where("not held_out").select("text"), folder)
    scored = ngram_lm.score(docs, model, words, folder)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation turn with its repaired role and its part of the rendered training text."""
    return chat.format_chats(_table(spark, tables_dir, "conversations"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word n-grams overlap by 90 % or more, over any chain of such pairs."""
    docs = _table(spark, tables_dir, "documents")
    return similar_sets.similar_groups(docs, new_output(spark, "similar_documents"), size=3, percent=90)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and the place; other documents have no row."""
    return passages.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat a run of an earlier document or of its own."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_lines.without_repeats(docs, new_output(spark, "repeated_lines"))


def judged_urls(spark: SparkSession, tables_dir: str, rules: DataFrame | None = None) -> DataFrame:
    """Every page's host, path and the longest rule that fits its URL, with the verdict; pages without a rule are allowed."""
    rules = rules or spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
