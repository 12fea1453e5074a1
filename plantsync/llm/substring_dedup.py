"""Removes every run of words that a document with a smaller doc_id has too, found by recompression.

Recompression names what a text repeats. A run of equal words gets one name, then every pair of neighbours
whose names have a 1 and a 0 in the bit of that round, and so on with the names themselves. A name is a hash of
what it stands for, so all tasks give equal runs and pairs equal names, whatever stands around them.

* After many rounds a symbol stands for dozens of words. A long repeat, such as a copy, shares most of these with its
  source, and one shared symbol settles all windows inside it.
* After a few rounds each window of ``window`` words still holds a symbol that only the window's own words decide. Equal
  windows choose the same one and are marked with the words that decide it. Only windows whose mark
  occurs in several documents, and that no long symbol has settled, are compared word for word, by 64-bit hashes.

No window is missed, and a window that many documents share costs each of them one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from plantsync.llm.text import Words, bound_batches, find_words, hash_runs, hash_words, mix, slices, utf8
from plantsync.sources import materialize

WINDOW = 13
#: Rounds before windows choose their marks, and before symbols are long enough to settle whole passages.
MARK_ROUNDS = 2
LONG_ROUNDS = 12

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
_NAMED = StructType([StructField("name", LongType()), *_SPAN.fields])


class Symbols(NamedTuple):
    """Names of consecutive parts of some texts, each part's text and first word, and the words that decide where it ends."""

    names: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _before(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[:-1]])


def _after(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1:], values[-1:]])


def join_runs(s: Symbols) -> Symbols:
    """Name each run of equal symbols. Where it ends depends on the symbols next to it."""
    new = np.ones(len(s.names), bool)
    new[1:] = (s.names[1:] != s.names[:-1]) | (s.texts[1:] != s.texts[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(new)) - 1
    size = (last - first + 1).astype(np.uint64)
    names = np.where(size > 1, mix(s.names[first] + size * _FACTOR), s.names[first])
    # The first and last words of all texts have no neighbour that could decide them.
    low = np.append(-1, s.low)[first]
    high = np.append(s.high, s.high[-1:] + 1)[last + 1]
    return Symbols(names, s.texts[first], s.starts[first], low, high)


def join_pairs(s: Symbols, number: int) -> Symbols:
    """Name each pair of a symbol with a 1 and a symbol with a 0 in bit ``number``; such pairs never overlap."""
    one = (s.names >> np.uint64(number)) & np.uint64(1) == 1
    pair = one & ~_after(one) & (s.texts == _after(s.texts))
    kept = ~np.concatenate([[False], pair[:-1]])
    names = np.where(pair, mix(s.names * _FACTOR + _after(s.names)), s.names)
    # A single symbol with a 1 depends on the next one, with a 0 on the one before.
    low = np.where(one, s.low, _before(s.low))
    high = np.where(one, _after(s.high), s.high)
    low[:1] = np.where(one[:1], low[:1], -1)
    high[-1:] += one[-1:]
    return Symbols(names[kept], s.texts[kept], s.starts[kept], low[kept], high[kept])


def _least(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values`` from each first to before each end."""
    powers = [values]
    while 2 ** len(powers) <= (end - first).max():
        step = 2 ** (len(powers) - 1)
        powers.append(np.minimum(powers[-1], np.concatenate([powers[-1][step:], powers[-1][-step:]])[: len(values)]))
    power = np.frexp(end - first)[1] - 1
    table = np.stack(powers)
    return np.minimum(table[power, first], table[power, end - 2**power])


def recompress(words: Words, hashes: np.ndarray) -> tuple[list[Symbols], Symbols]:
    """The symbols of the first rounds, words first, and those after the last round."""
    at = np.arange(len(hashes))
    levels = [Symbols(hashes, words.text_of_word(), at, at, at + 1)]
    levels.append(join_runs(levels[0]))
    for number in range(MARK_ROUNDS):
        levels.append(join_pairs(levels[-1], number))
    s = levels[-1]
    for number in range(MARK_ROUNDS, LONG_ROUNDS):
        s = join_pairs(join_runs(s), number)
    return levels, s


def mark_windows(levels: list[Symbols], ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words that decide each mark (first and end, two rows), and the first and the end of the windows that chose it.

    ``ends`` holds the end of each word's text. A window chooses the least of the latest symbols that it decides.
    """
    starts = np.flatnonzero(np.arange(len(ends)) + window <= ends)
    if not len(starts):
        return np.zeros((2, 0), np.int64), starts, starts
    low, high = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    left = np.arange(len(starts))
    for s in reversed(levels):
        if not len(left):
            break
        at = starts[left]
        first, end = np.searchsorted(s.low, at), np.searchsorted(s.high, at + window, "right")
        found = end > first
        if found.any():
            rank = (s.names & ~_LOW) | (_LOW - np.arange(len(s.names), dtype=np.uint64))
            chosen = (_LOW - (_least(rank, first[found], end[found]) & _LOW)).astype(np.int64)
            low[left[found]], high[left[found]] = s.low[chosen], s.high[chosen]
        left = left[~found]
    new = np.flatnonzero((np.diff(low, prepend=-1) != 0) | (np.diff(high, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    last = np.append(new[1:], len(starts)) - 1
    return np.stack([low[new], high[new]]), starts[new], starts[last] + 1


def _parts(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    for part in slices(texts):
        words = find_words(*utf8(part))
        yield words, hash_words(words)


def _lists(offsets: list[np.ndarray], columns: dict[str, list[np.ndarray]]) -> pa.Array:
    """One list of structs for each text, from the columns of all slices and the number of structs of each text."""
    arrays = [pa.array(np.concatenate(c)) for c in columns.values()]
    ends = np.cumsum(np.concatenate([[0], *offsets]))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(arrays, names=list(columns)))


def _named(texts: pa.Array, find) -> pa.Array:
    """What ``find`` returns for each slice of texts: names, and starts and ends in words of the slice."""
    names, starts, ends, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], []
    for words, hashes in _parts(texts):
        name, start, end = find(words, hashes) if len(hashes) else (np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
        count = np.diff(np.searchsorted(start, words.offsets))
        base = np.repeat(words.offsets[:-1], count)
        names.append(name.view(np.int64))
        starts.append((start - base).astype(np.int32))
        ends.append((end - base).astype(np.int32))
        counts.append(count)
    return _lists(counts, {"name": names, "start": starts, "end": ends})


def _marks(window: int) -> Column:
    def find(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        levels, _ = recompress(words, hashes)
        (low, high), start, end = mark_windows(levels, np.repeat(words.offsets[1:], np.diff(words.offsets)), window)
        return hash_runs(hashes, low, high), start, end

    return F.arrow_udf(lambda texts: _named(texts, find), ArrayType(_NAMED))


def _long_symbols(window: int) -> Column:
    def find(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        s = recompress(words, hashes)[1]
        end = np.minimum(np.append(s.starts[1:], len(hashes)), words.offsets[1:][s.texts])
        long = end - s.starts >= window
        return s.names[long], s.starts[long], end[long]

    return F.arrow_udf(lambda texts: _named(texts, find), ArrayType(_NAMED))


def _inside(size: int, spans: pa.Scalar) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans."""
    edges = np.zeros(size + 1, np.int64)
    if spans.is_valid and len(spans.values):
        np.add.at(edges, spans.values.field("start").to_numpy(), 1)
        np.add.at(edges, spans.values.field("end").to_numpy(), -1)
    return np.cumsum(edges)[:-1] > 0


def _windows(window: int):
    def hashes_of(texts: pa.Array, asked: pa.Array, settled: pa.Array) -> pa.Array:
        """Hashes and places of the windows that start in ``asked`` and don't lie in one of the ``settled`` spans."""
        names, starts, counts, row = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [], 0
        for words, hashes in _parts(texts):
            for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
                wanted = _inside(b - a, asked[row])
                if settled[row].is_valid:
                    for span in zip(*(settled[row].values.field(k).to_pylist() for k in ("start", "end"))):
                        wanted[span[0] : max(span[1] - window + 1, span[0])] = False
                at = np.flatnonzero(wanted)
                names.append(hash_runs(hashes[a:b], at, at + window).view(np.int64))
                starts.append(at.astype(np.int32))
                counts.append([len(at)])
                row += 1
        return _lists(counts, {"name": names, "start": starts})

    return F.arrow_udf(hashes_of, ArrayType(StructType(_NAMED.fields[:2])))


@F.arrow_udf(
    StructType([StructField("text", StringType()), StructField("n_words", LongType()), StructField("removed", ArrayType(_SPAN))])
)
def _keep_rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The words outside the spans, joined by one space; the number of words; and the spans, merged."""
    out, counts, removed, row = [], [], [], 0
    for part in slices(texts):
        data, offsets = utf8(part)
        words = find_words(data, offsets)
        gone = [_inside(b - a, spans[row + k]) for k, (a, b) in enumerate(zip(words.offsets, words.offsets[1:]))]
        row += len(part)
        for g in gone:
            edges = np.flatnonzero(np.diff(g, prepend=False, append=False)).tolist()
            removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
        kept = np.flatnonzero(~np.concatenate(gone)) if gone else np.zeros(0, np.int64)
        text = words.text_of_word()[kept]
        # A kept word takes the blank after it along, if another kept one follows in its text.
        more = np.append(text[1:] == text[:-1], False)[: len(kept)]
        edges = np.zeros(len(data) + 2, np.int64)
        edges[words.starts[kept]] += 1
        np.add.at(edges, words.ends[kept] + more, -1)
        chosen = np.cumsum(edges)[: len(data)] > 0
        blank = np.ones(len(data), bool)
        blank[(data != 32) & ((data < 9) | (data > 13))] = False
        rest = np.where(blank, 32, data).astype(np.uint8)[chosen]
        ends = np.concatenate([[0], np.cumsum(chosen)])[offsets]
        out.append(pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(ends), pa.py_buffer(rest)).cast(pa.string()))
        counts.append(np.diff(words.offsets))
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    columns = [
        pa.concat_arrays(out) if out else pa.array([], pa.string()),
        pa.array(np.concatenate(counts) if counts else [], pa.int64()),
        pa.array(removed, spans_type),
    ]
    return pa.StructArray.from_arrays(columns, names=["text", "n_words", "removed"])


_DOC = ["id", "text_hash"]


def _first_with(rows: DataFrame) -> DataFrame:
    """(name, first): the smallest id that has a name, for the names of several documents."""
    found = rows.groupBy("name").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return found.where("first < last").drop("last")


def _spans(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*_DOC).agg(F.collect_list(F.struct("start", "end")).alias(name))


def repeated_words(docs: DataFrame, run_dir: str, window: int = WINDOW) -> DataFrame:
    """(id, text_hash, spans): words of each document in windows that a document with a smaller id has too.

    ``docs`` has the columns id, text_hash and text. Spans are in words from 0, and may overlap.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    symbols = docs.select(*_DOC, F.inline(_long_symbols(window)("text")))
    symbols = materialize(spark, symbols, run_dir, "long_symbols")
    sources = materialize(spark, _first_with(symbols), run_dir, "shared_symbols")
    settled = materialize(spark, _spans(symbols.join(sources, "name").where("id > first"), "settled"), run_dir, "settled")

    marks = docs.select(*_DOC, F.inline(_marks(window)("text")))
    shared = materialize(spark, _first_with(marks).select("name"), run_dir, "shared_marks")
    asked = materialize(spark, _spans(marks.join(shared, "name", "left_semi"), "asked"), run_dir, "asked")

    windows = docs.join(asked.join(settled, _DOC, "left"), _DOC).select(
        *_DOC, F.inline(_windows(window)("text", "asked", "settled"))
    )
    windows = materialize(spark, windows, run_dir, "windows")
    sources = materialize(spark, _first_with(windows), run_dir, "shared_windows")
    found = windows.join(sources, "name").where("id > first").withColumn("end", F.col("start") + window)
    spans = settled.select(*_DOC, F.col("settled").alias("spans")).unionByName(_spans(found, "spans"))
    return spans.groupBy(*_DOC).agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeated_words(docs: DataFrame, run_dir: str, window: int = WINDOW) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text, ...), without the words that an earlier document has in a row.

    A word goes if ``window`` words in a row that hold it also stand in a document with a smaller doc_id, an integer. Windows
    are judged on the texts as they came. Texts become their remaining words, joined by one space. Adds
    ``n_words``, the words that there were, and ``removed``, start and end of what went, in words from 0; columns of
    these names are replaced. A null text counts as empty, and a null doc_id comes before all others. Rows with equal doc_ids
    don't remove each other's words. Texts of fewer than ``window`` words keep all of them.
    """
    rows = docs.drop("n_words", "removed")
    packed = rows.select(
        F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )
    texts = packed.select(*_DOC, F.coalesce("row.text", F.lit("")).alias("text"))
    found = repeated_words(texts, run_dir, window)
    joined = packed.join(found, _DOC, "left").select(
        "row", _keep_rest(F.coalesce("row.text", F.lit("")), F.col("spans")).alias("rest")
    )
    return joined.select(
        *(F.col("rest.text") if c == "text" else F.col(f"row.`{c}`") for c in rows.columns), "rest.n_words", "rest.removed"
    )
