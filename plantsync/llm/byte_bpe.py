"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into overlapping chunks, which are split into pre-tokens in
parallel. Two neighbours that both begin a pre-token at the same place inside
their overlap agree from there on, since a pre-token depends only on what
follows its start; the text is cut at such places, and the pieces are encoded in
parallel and put together in order. Where neighbours never agree (a pre-token
longer than the overlap), the two pieces stay one. The ids are those of encoding
the whole text at once. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from plantsync.llm.text import bound_batches, slices
from plantsync.sources import materialize

#: How a text is split before byte pairs are merged.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024


@lru_cache(maxsize=2)
def _ranks(file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


@lru_cache(maxsize=2)
def _encoding(file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(file), special_tokens={})


@lru_cache(maxsize=2)
def _vocabulary(file: bytes) -> pa.Array:
    ranks = _ranks(file)
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


class ByteBPE:
    """Encoder and decoder for the merge ranks of one file (a base64 token and its rank on each line).

    The file is read once, by the caller's process, and sent to the tasks; it has a
    line for each token, a megabyte or so.
    """

    def __init__(self, spark, ranks_path: str):
        bound_batches(spark)
        with open(ranks_path, "rb") as file:
            ranks = spark.sparkContext.broadcast(file.read())

        def encode(texts: pa.Array) -> pa.Array:
            encoding = _encoding(ranks.value)
            parts = []
            for part in slices(texts):
                ids = [np.array(encoding.encode_ordinary(text or ""), np.int32) for text in part.to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                parts.append(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32())))
            return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

        def decode(ids: pa.Array) -> pa.Array:
            ids = pc.fill_null(ids, []) if ids.null_count else ids
            flat = _vocabulary(ranks.value).take(ids.flatten())
            starts = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))])
            ends = np.frombuffer(flat.buffers()[1], np.int64)[: len(flat) + 1]
            offsets = ends[starts.astype(np.int64)].astype(np.int32)
            return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), flat.buffers()[2]])

        self._encode = F.arrow_udf(encode, ArrayType(IntegerType()))
        self._decode = F.arrow_udf(decode, BinaryType())

    def decode(self, ids: Column) -> Column:
        """The bytes of an array of ids; empty for null."""
        return self._decode(ids)

    def encode(
        self, docs: DataFrame, run_dir: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
    ) -> DataFrame:
        """(doc_id, ids) for each row of ``docs`` (doc_id, text); other columns are ignored.

        A null or empty text has no ids. Repeated rows are encoded each. Texts of more
        than ``chunk_chars`` are written under ``run_dir`` and encoded in pieces.
        """
        docs = docs.select("doc_id", "text")
        is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
        short = docs.where(~is_long).select("doc_id", self._encode(F.col("text")).alias("ids"))
        numbered = docs.where(is_long).withColumn("row", F.monotonically_increasing_id())
        long = materialize(docs.sparkSession, numbered, run_dir, "long_texts")
        pieces = cut_at_pretokens(long, chunk_chars, overlap_chars)
        joined = (
            pieces.repartition("row", "start")
            .select("row", "doc_id", "start", self._encode(F.col("piece")).alias("ids"))
            .groupBy("row", "doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("pieces"))
        )
        return short.unionByName(joined.select("doc_id", F.flatten("pieces.ids").alias("ids")))


@F.arrow_udf(ArrayType(IntegerType()))
def _pretoken_starts(chunks: pa.Array) -> pa.Array:
    split = regex.compile(SPLIT_PATTERN)
    out = []
    for chunk in chunks.to_pylist():
        starts = (m.start() for m in split.finditer(chunk))
        # Only between ASCII characters, on whose classes all versions of Unicode agree.
        out.append([p for p in starts if p and chunk[p - 1] < "\x80" and chunk[p] < "\x80"])
    return pa.array(out, pa.list_(pa.int32()))


def cut_at_pretokens(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Cut texts of (row, doc_id, text) into (row, doc_id, start, piece) at places where a pre-token begins.

    ``row`` identifies a text. Only the pre-token starts inside the overlaps leave their task.
    """
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))
    chunks = texts.select("row", F.col("text"), F.explode(starts).alias("at")).select(
        "row", "at", F.substring("text", F.col("at") + 1, F.lit(chunk_chars + overlap_chars)).alias("chunk")
    )
    found = chunks.repartition("row", "at").select(
        "row", "at", F.transform(_pretoken_starts(F.col("chunk")), lambda p: p + F.col("at")).alias("starts")
    )
    # Each overlap belongs to the chunk that begins with it: number ``at``.
    heads = found.select("row", "at", F.filter("starts", lambda p: p < F.col("at") + overlap_chars).alias("starts"))
    tails = found.select(
        "row",
        (F.col("at") + chunk_chars).alias("at"),
        F.filter("starts", lambda p: p >= F.col("at") + chunk_chars).alias("starts"),
    )
    agreed = (
        heads.unionByName(tails)
        .groupBy("row", "at")
        .agg(F.collect_list("starts").alias("both"))
        .where("size(both) = 2")
        .select("row", F.array_min(F.array_intersect(F.col("both")[0], F.col("both")[1])).alias("cut"))
        .groupBy("row")
        .agg(F.collect_list("cut").alias("cuts"))  # nulls, where neighbours never agree, are left out
    )
    ends = F.array_sort(F.concat(F.array(F.lit(0)), F.coalesce("cuts", F.array().cast("array<int>"))))
    return (
        texts.join(agreed, "row", "left")
        .withColumn("ends", ends)
        .select("row", "doc_id", "text", "ends", F.posexplode("ends").alias("n", "start"))
        .withColumn("length", F.coalesce(F.get("ends", F.col("n") + 1), F.length("text")) - F.col("start"))
        .select("row", "doc_id", "start", F.substring("text", F.col("start") + 1, F.col("length")).alias("piece"))
    )
