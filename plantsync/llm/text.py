"""Word and n-gram hashing over Arrow text columns, vectorised with numpy.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Hashes have 64 bits; two
different words or n-grams share one with a probability of about 2**-64.
Null texts count as empty. Texts are handled whole, in slices of bounded size,
so that a batch of long texts does not multiply in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
#: Words are hashed in spans of this size, so that the tables of powers stay small.
SPAN_BYTES = 1 << 16
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """The words of a slice of texts: byte starts and ends, and where each text's words begin."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def bound_batches(spark: SparkSession) -> None:
    """Let the session send rows to Python in batches of about ``BATCH_BYTES``.

    By default a batch holds up to 64 MB of texts, which both the executor and the Python
    worker keep in several copies. A smaller limit that the session already has stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    size, unit = re.fullmatch(r"(\d+)([kmg]?)b?", spark.conf.get(name).lower()).groups()
    if int(size) << {"": 0, "k": 10, "m": 20, "g": 30}[unit] > BATCH_BYTES:
        spark.conf.set(name, BATCH_BYTES)


def word_count(text: Column) -> Column:
    """Number of words of a text as a Spark expression; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of about ``limit`` bytes; a longer text stands alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield texts.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()  # workers stay alive between tasks


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offsets at which each begins."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave all other bytes alone."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def find_words(data: np.ndarray, text_offsets: np.ndarray, inside: np.ndarray | None = None) -> Words:
    """Locate the words; ``inside`` replaces the rule for which bytes belong to one."""
    if inside is None:
        inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[text_offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return Words(data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets))


def word_strings(data: np.ndarray, inside: np.ndarray, words: Words) -> pa.DictionaryArray:
    """The words as text, each distinct one once; ``inside`` marks the bytes that belong to words."""
    ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    strings = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data[inside]))
    return strings.dictionary_encode()


def sum_counts(tables: Iterator[pa.Table], keys: list[str], limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Add up the columns after ``keys`` over all tables of a task; at most about ``limit`` sums are held at once."""

    def merge() -> pa.Table:
        names = held[0].column_names
        sums = [(c, "sum") for c in names[len(keys) :]]
        merged = pa.concat_tables(held).group_by(keys).aggregate(sums)
        return merged.select([*keys, *(f"{c}_sum" for c, _ in sums)]).rename_columns(names)

    held, rows = [], 0
    for table in tables:
        held.append(table)
        rows += table.num_rows
        if rows > limit:
            held = [merge()]
            rows = held[0].num_rows
            if rows > limit // 2:
                yield from held[0].to_batches()
                held, rows = [], 0
    if held:
        yield from merge().to_batches()


@lru_cache(maxsize=48)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    out = np.zeros(len(words.starts), np.uint64)
    first = 0
    while first < len(out):
        base = words.starts[first]
        last = max(first + 1, int(np.searchsorted(words.ends, base + SPAN_BYTES, "right")))
        span = words.data[base : words.ends[last - 1]]
        size = 1 << int(len(span)).bit_length()
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[span] * _powers(_BASE, size)[: len(span)], out=sums[1:])
        starts, ends = words.starts[first:last] - base, words.ends[first:last] - base
        out[first:last] = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, size)[starts]
        first = last
    return mix(out)


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``hashes`` from each start up to its end, the same wherever a run stands."""
    size = 1 << len(hashes).bit_length()
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, size)[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, size)[starts])


def hash_ngrams(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the position of each one's first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(hashes) - n + 1
    joined = np.zeros(count, np.uint64)
    for k in range(n):
        joined = joined * np.uint64(_BASE) + hashes[k : k + count]
    whole = np.ones(count, bool)
    for k in range(1, n):  # a run may not reach into the next text
        cuts = offsets[1:-1] - k
        whole[cuts[(cuts >= 0) & (cuts < count)]] = False
    first = np.flatnonzero(whole)
    return mix(joined[first]), first
