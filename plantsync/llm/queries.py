"""Corpus jobs over a folder of ``<table>.parquet`` files, one function of (spark, location) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsync.llm import (
    byte_bpe,
    divergence,
    jaccard_join,
    line_dedup,
    mixing,
    quality_rules,
    sharding,
    substring_dedup,
    toxicity,
    url_filter,
)
from plantsync.sources import materialize, new_run_dir, table_path


def _read(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def judge_quality(spark: SparkSession, location: str) -> DataFrame:
    """Word statistics of every document, and whether the base rules and the learned cutoffs keep it."""
    return quality_rules.judge_documents(
        _read(spark, location, "documents"), _read(spark, location, "labels"), new_run_dir(spark, "quality")
    )


def shard_documents(spark: SparkSession, location: str) -> DataFrame:
    """Eight contiguous shards of nearly equal bytes; copies of a text lie side by side."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _read(spark, location, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
    )
    placed = sharding.shard_by_size(rows, ["content", "doc_id"], 8, new_run_dir(spark, "shards"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def filter_urls(spark: SparkSession, location: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = {
        ("net", "/"): "block",
        ("example.net", "/en/"): "allow",
        ("example.com", "/de/"): "block",
        ("org", "/fr/"): "allow",
    }
    pages = _read(spark, location, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules, new_run_dir(spark, "urls")).drop("url")


def mix_documents(spark: SparkSession, location: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mixing.mix_sources(_read(spark, location, "documents"), new_run_dir(spark, "mix"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def encode_documents(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes that they decode to.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe = byte_bpe.ByteBPE(spark, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode(_read(spark, location, "documents"), new_run_dir(spark, "bpe"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def remove_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the passages that an earlier one has, with the places of what was deleted and its sources."""
    docs = _read(spark, location, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_passages(docs, new_run_dir(spark, "lines"))


def group_similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Size of every document's set of 3-word shingles, and the documents linked by a Jaccard similarity of 0.9."""
    return jaccard_join.similar_documents(
        _read(spark, location, "documents"), new_run_dir(spark, "similar"), n=3, threshold=(90, 100)
    )


def score_documents(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score and offending spans of every document; a fifth of the labels is held out of the training."""
    docs = _read(spark, location, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    tagged = toxicity.score_toxicity(docs, _read(spark, location, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), tagged.alias("tagged")).select(
        "doc_id",
        "held_out",
        "tagged.score",
        (F.col("tagged.score") >= 0.5).cast("int").alias("predicted"),
        "tagged.spans",
    )


def audit_sources(spark: SparkSession, location: str) -> DataFrame:
    """Which sources of a language differ most in their terms, and the terms that mark each source."""
    return divergence.audit_sources(_read(spark, location, "documents"), new_run_dir(spark, "divergence"))


def remove_repeated_words(spark: SparkSession, location: str) -> DataFrame:
    """Words of every document, those that go because an earlier one has them in a row, and a digest of the rest."""
    docs = _read(spark, location, "documents").select("doc_id", "text")
    rest = substring_dedup.remove_repeated_words(docs, new_run_dir(spark, "substrings"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return rest.select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    )
