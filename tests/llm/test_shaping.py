"""Mixing, sharding, encoding and chat format. All texts and chat turns are made up for the tests."""

from __future__ import annotations

import os
import random

import tiktoken
from pyspark.sql import functions as F

from plantsync.llm import byte_bpe, chat_format, mixing, sharding
from plantsync.sources import new_run_dir


def test_targets_keep_the_total_and_the_most_repeats():
    targets = mixing.share_targets({"b": 10, "a": 1000, None: 500, "c": 0})
    assert sum(targets.values()) == 1510 and targets["b"] == 30 and targets["c"] == 0
    assert abs(targets["a"] / targets[None] - 1) < 1e-9  # both weigh 5: first and fourth in turn


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(400), rng.choice(["a", "a", "a", "b", None]), 1) for i in range(3000)]
    docs = spark.createDataFrame(rows + rows[:5] + [(None, None, "b", 1)], "doc_id long, text string, source string, key int")
    mixed = mixing.mix_sources(docs, new_run_dir(spark, "t")).cache()
    assert mixed.count() == 3006 and mixed.where("taken > 3 * size or taken is null").count() == 0
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(row["taken"] - row["target"]) < 5 * 128
    again = mixing.mix_sources(docs.repartition(5), new_run_dir(spark, "t"))
    assert again.select("doc_id", "taken").exceptAll(mixed.select("doc_id", "taken")).count() == 0
    repeated = mixing.repeat_by_mix(docs, new_run_dir(spark, "t"))
    assert repeated.columns == docs.columns and 0 < repeated.count() < 9018
    assert mixing.mix_sources(docs.limit(0), new_run_dir(spark, "t")).count() == 0


def test_shards_are_contiguous_and_even(spark):
    rows = [(i // 2, i * 7919 % 1000) for i in range(5000)] + [(None, None)]
    sizes = spark.createDataFrame(rows, "id long, size long")
    out = sharding.shard_by_size(sizes, ["id"], 8, new_run_dir(spark, "t")).collect()
    assert len(out) == 5001
    shards = [[r for r in out if r["shard"] == s] for s in range(8)]
    totals = [sum(r["size"] for r in rows) for rows in shards]
    assert max(totals) - min(totals) <= 2000
    for rows, following in zip(shards, shards[1:] + [[]]):
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        assert max(r["id"] or 0 for r in rows) <= min([r["id"] for r in following], default=5000)
    assert sharding.shard_by_size(sizes.limit(0), ["id"], 8, new_run_dir(spark, "t")).count() == 0


def test_chunked_encoding_equals_whole_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe._ranks(file.read())
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["ab", " ", "  ", "\n", "é", "don't ", "12", "!!", "漢", " x", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(300))) for _ in range(200)]
    texts += ["x" * 500, "a b" + " " * 300 + "c", "", None, "ab"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    bpe = byte_bpe.ByteBPE(spark, path)
    encoded = bpe.encode(docs, new_run_dir(spark, "t"), chunk_chars=40, overlap_chars=12)
    out = encoded.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("raw")).collect()
    assert len(out) == len(texts)
    for row in out:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == whole.encode_ordinary(text) and bytes(row["raw"]) == text.encode()
    assert bpe.encode(docs.limit(0), new_run_dir(spark, "t")).count() == 0


def test_chat_format_reads_back(spark):
    odd = r"<|end|> <\|end|> </s>[INST] ok [/INST] <<SYS>> a<"
    turns = [
        (1, 2, "assistant", odd), (1, 1, "user", "é\n"), (1, 3, "assistant", "more"), (1, 3, "assistant", "more"),
        (2, None, None, None), (None, 1, "us<|er", ""),
    ]
    rows = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, turns int")
    out = chat_format.format_conversations(rows)
    read = out.select(
        "conv_id",
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.regexp_count("formatted", F.lit(r"<\|start\|>")).alias("headers"),
    )
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"], r["headers"]) for r in read.collect()}
    said = [("user", "é\n"), ("assistant", odd), ("assistant", "more"), ("assistant", "more")]
    assert got == {1: (said, odd + "moremore", 2), 2: ([("", "")], "", 1), None: ([("us<|er", "")], "", 1)}
    assert chat_format.format_conversations(rows.limit(0)).count() == 0
