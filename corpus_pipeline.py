"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus in stages.

Each stage takes (spark, docs, location), where ``docs`` has the columns of the
table ``documents`` and ``location`` is the folder of all tables, and returns what
it keeps, with the same columns; the last returns token ids. ``run`` writes every
stage's result and reads it back, so a stage never computes those before it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsync.llm import byte_bpe, jaccard_join, line_dedup, mixing, quality_rules
from plantsync.sources import materialize, new_run_dir, table_path


def keep_good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    labels = spark.read.parquet(table_path(location, "labels"))
    return quality_rules.keep_good_documents(docs, labels, new_run_dir(spark, "pipeline-quality"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut passages that an earlier document has; a document that is all repeated keeps an empty text."""
    cut = line_dedup.remove_repeated_passages(docs, new_run_dir(spark, "pipeline-lines"))
    length = F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group linked by similar sets of five-word shingles."""
    return jaccard_join.keep_one_of_each(docs, new_run_dir(spark, "pipeline-similar"))


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    return mixing.repeat_by_mix(docs, new_run_dir(spark, "pipeline-mix"))


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of every document, with the rank file in the folder that TOKENIZER_DIR names."""
    bpe = byte_bpe.ByteBPE(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.encode(docs, new_run_dir(spark, "pipeline-bpe")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", keep_good),
    ("repeated passages", drop_repeated_passages),
    ("similar documents", keep_one_of_similar),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(location, "documents"))
    folder = new_run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(spark, stage(spark, docs, location), folder, f"stage-{number}")
    return docs
