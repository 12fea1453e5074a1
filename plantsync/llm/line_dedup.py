"""Passages that stand in an earlier document too, found by aligning pairs of documents.

A passage is a run of at least ``min_words`` words; how blanks and line breaks
divide it doesn't matter, nor where in a line it starts or ends. Each run of
``min_words`` words has an anchor, the least of the shorter grams inside it, so
equal runs have equal anchors. Neighbouring runs with the same anchor form a
stretch. Documents without an anchor that occurs elsewhere are left out early.
For the others, each stretch leads to the first document that has it whole, and
where an anchor stands in different stretches, each single run leads to the first
document that has that run. No run that an earlier document has is missed, and a
frequent one makes one pair for each repetition.

Each pair is aligned by patience diff (words unique in both documents first, then
the gaps between them). Passages that moved or repeat don't fit into one alignment;
each of them is aligned again, with the place where the earlier document has it.
Only blocks that an alignment found are deleted from the later document.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from plantsync.llm.text import WORD_PATTERN, bound_batches, find_words, hash_runs, hash_words, slices, utf8
from plantsync.llm.winnowing import window_minima
from plantsync.sources import materialize

MIN_WORDS = 50
#: End of a block that takes in all words of a text.
TO_THE_END = 2**31 - 1
_LOW = np.uint64(0xFFFFFFFF)


def _ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first number, whose second numbers ascend."""
    tops: list[int] = []
    at: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before[k] = at[pile - 1] if pile else -1
        tops[pile : pile + 1] = [j]
        at[pile : pile + 1] = [k]
    out, k = [], at[-1] if at else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def _numbered(words: list[int], start: int) -> dict[tuple[int, int], int]:
    """The place of each word by its hash and how often the hash came before."""
    seen: dict[int, int] = defaultdict(int)
    places = {}
    for i, h in enumerate(words, start):
        places[h, seen[h]] = i
        seen[h] += 1
    return places


def _common_head(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differing = np.flatnonzero(a[:size] != b[:size])
    return int(differing[0]) if len(differing) else size


def align(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Places (later, earlier) of equal words in a patience alignment of two arrays of word hashes.

    Where a gap has no word that is unique on both sides, the first of its equal words go together, then the second.
    """
    later, earlier = np.asarray(later), np.asarray(earlier)
    out = []
    open_gaps = [(0, len(later), 0, len(earlier))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        head = _common_head(later[a:b], earlier[c:d])
        tail = _common_head(later[a + head : b][::-1], earlier[c + head : d][::-1])
        out += [np.arange(head)[:, None] + (a, c), np.arange(-tail, 0)[:, None] + (b, d)]
        a, b, c, d = a + head, b - tail, c + head, d - tail
        if a == b or c == d:
            continue
        x, y = later[a:b].tolist(), earlier[c:d].tolist()
        counts, others = Counter(x), Counter(y)
        place = {h: j for j, h in enumerate(y, c) if others[h] == 1}
        anchors = _ascending([(i, place[h]) for i, h in enumerate(x, a) if counts[h] == 1 and h in place])
        if not anchors:
            places = _numbered(y, c)
            anchors = _ascending([(i, places[k]) for k, i in _numbered(x, a).items() if k in places])
        if anchors:
            out.append(np.array(anchors))
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            open_gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    pairs = np.concatenate(out)
    return pairs[np.argsort(pairs[:, 0])]


def _runs(hashes: np.ndarray, min_words: int) -> np.ndarray:
    starts = np.arange(max(len(hashes) - min_words + 1, 0))
    return hash_runs(hashes, starts, starts + min_words)


def _inside(runs: np.ndarray, min_words: int) -> np.ndarray:
    """Which words stand in a marked run, given a mark for each run's first word."""
    edges = np.zeros(len(runs) + min_words, int)
    edges[: len(runs)] += runs
    edges[min_words:] -= runs
    return np.cumsum(edges)[:-1] > 0


def common_blocks(later: np.ndarray, earlier: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Start and end of the blocks of ``min_words`` words or more in ``later`` that alignments with ``earlier`` found.

    Only words of runs that both have are aligned, so that frequent words elsewhere don't displace a passage.
    """
    own, others = _runs(later, min_words), _runs(earlier, min_words)
    shared = np.isin(own, others)
    if not shared.any():
        return []
    found = np.zeros(len(later), bool)

    def accept(i: np.ndarray, j: np.ndarray) -> None:
        cuts = np.flatnonzero((np.diff(i) != 1) | (np.diff(j) != 1)) + 1
        for first, end in zip([0, *cuts], [*cuts, len(i)]):
            if end - first >= min_words:
                found[i[first] : i[end - 1] + 1] = True

    here = np.flatnonzero(_inside(shared, min_words))
    there = np.flatnonzero(_inside(np.isin(others, own), min_words))
    pairs = np.asarray(align(later[here], earlier[there]), int).reshape(-1, 2)
    accept(here[pairs[:, 0]], there[pairs[:, 1]])

    # Passages in another order, or there more than once: runs with a word that no block holds yet.
    missing = np.concatenate([[0], np.cumsum(~found)])
    left = np.flatnonzero(shared & (missing[min_words:] > missing[:-min_words]))
    if len(left):
        order = np.argsort(others, kind="stable")
        places = order[np.searchsorted(others[order], own[left])]
        at = 0
        while at < len(left):
            i, j = left[at], places[at]
            # The run and what follows it in both, as far as that is equal.
            size = _common_head(later[i:], earlier[j:])
            pairs = np.asarray(align(later[i : i + size], earlier[j : j + size]), int).reshape(-1, 2)
            accept(pairs[:, 0] + i, pairs[:, 1] + j)
            at = int(np.searchsorted(left, i + size - min_words, "right"))
    edges = np.flatnonzero(np.diff(found, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2]))


def _stretches(hashes: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the stretches in a slice of texts, and the first words of each one's first and last run."""
    gram = (min_words + 1) // 2
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(hashes)) + min_words <= ends)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    at = np.arange(len(hashes) - gram + 1)
    grams = hash_runs(hashes, at, at + gram)
    # A smaller low half for a later position: on equal hashes the rightmost wins.
    least = window_minima((grams & ~_LOW) | (_LOW - at.astype(np.uint64)), min_words - gram + 1)[starts]
    cuts = np.flatnonzero(least[1:] != least[:-1])
    first, last = np.concatenate([[0], cuts + 1]), np.concatenate([cuts, [len(starts) - 1]])
    return grams[(_LOW - (least[first] & _LOW)).astype(np.int64)], starts[first], starts[last]


def _hashed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of slices of texts, and where each text's words begin."""
    for part in slices(texts):
        words = find_words(*utf8(part))
        yield hash_words(words), words.offsets


def _each(texts: pa.Array) -> Iterator[np.ndarray]:
    for hashes, offsets in _hashed(texts):
        yield from np.split(hashes, offsets[1:-1])


def _stretch_hashes(min_words: int):
    def stretches(texts: pa.Array) -> pa.Array:
        """Anchor and hash of each stretch of a text."""
        anchors, wholes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for hashes, offsets in _hashed(texts):
            anchor, first, last = _stretches(hashes, offsets, min_words)
            anchors.append(anchor)
            wholes.append(hash_runs(hashes, first, last + min_words))
            counts.append(np.diff(np.searchsorted(first, offsets)))
        columns = [pa.array(np.concatenate(c).view(np.int64)) for c in (anchors, wholes)]
        rows = pa.StructArray.from_arrays(columns, names=["anchor", "stretch"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), rows)

    kind = StructType([StructField("anchor", LongType()), StructField("stretch", LongType())])
    return F.arrow_udf(stretches, ArrayType(kind))


def _run_hashes(min_words: int):
    def runs(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        """Hashes of the single runs in the given stretches of a text."""
        found = []
        for hashes, wanted in zip(_each(texts), stretches):
            _, first, last = _stretches(hashes, np.array([0, len(hashes)]), min_words)
            chosen = np.isin(hash_runs(hashes, first, last + min_words).view(np.int64), np.asarray(wanted.values))
            inside = np.repeat(chosen, last - first + 1)
            found.append(np.unique(_runs(hashes, min_words)[inside]).view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    return F.arrow_udf(runs, ArrayType(LongType()))


_SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _aligner(min_words: int):
    def blocks(later: pa.Array, earlier: pa.Array) -> pa.Array:
        # A source that several documents of a batch share is hashed once.
        sources = earlier.dictionary_encode()
        hashed = list(_each(sources.dictionary))
        found = [
            [{"start": a, "end": b} for a, b in common_blocks(x, hashed[source], min_words)]
            for x, source in zip(_each(later), sources.indices.to_pylist())
        ]
        return pa.array(found, _ARROW_SPANS)

    return F.arrow_udf(blocks, _SPANS)


def cut(text: str, blocks: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """The text without blocks of words (start, end), and the places of what was deleted, in code points.

    Of the blanks on both sides of a deleted passage, those with more line breaks stay.
    """
    words = [m.span() for m in re.finditer(WORD_PATTERN, text)]
    merged: list[list[int]] = []
    for a, b in sorted(blocks):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    kept, at, removed = [], 0, []
    for a, b in merged:
        b = min(b, len(words))
        start, end = words[a][0], words[b - 1][1]
        left = words[a - 1][1] if a else 0
        right = words[b][0] if b < len(words) else len(text)
        before, after = text[left:start], text[end:right]
        if a and b < len(words):
            blanks = max(before, after, key=lambda x: x.count("\n"))
        else:
            blanks = after if a else before if b < len(words) else ""
        kept += [text[at:left], blanks]
        at = right
        removed.append((start, end))
    return "".join([*kept, text[at:]]), removed


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("removed", _SPANS)]))
def _cut(texts: pa.Array, blocks: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, blocks):
        if not found.is_valid:
            out.append(None)
            continue
        rest, removed = cut(text.as_py(), [(b["start"], b["end"]) for b in found.as_py()])
        out.append({"text": rest, "removed": [{"start": a, "end": b} for a, b in removed]})
    return pa.array(out, pa.struct([("text", pa.string()), ("removed", _ARROW_SPANS)]))


def _first_with(rows: DataFrame, key: str) -> DataFrame:
    """The first document for each value of ``key``, and the last."""
    return rows.groupBy(key).agg(F.min("doc").alias("source"), F.max("doc").alias("newest"))


def _pairs(rows: DataFrame, firsts: DataFrame, key: str) -> DataFrame:
    repeated = firsts.where("source != newest").select(key, "source")
    return rows.join(repeated, key).where("doc != source").select("doc", "source")


def repeated_passages(docs: DataFrame, run_dir: str, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_hash, blocks, sources): words of each document that an earlier one has, where there are any.

    ``blocks`` are (start, end) in words from 0, and may overlap or end at ``TO_THE_END``; ``sources`` are the doc_ids that they
    were aligned with. Documents are ordered by doc_id, null first, then by a hash of
    the text; rows that repeat both are one document.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    stretches = _stretch_hashes(min_words)
    texts = docs.where("text is not null").select(
        F.xxhash64("doc_id", "text").alias("key"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text"
    )
    marks = materialize(
        spark, texts.select("key", "doc", F.array_distinct(stretches("text")["anchor"]).alias("anchors")), run_dir, "anchors"
    )
    # Of equal texts only the first document goes on; the others are repeated from start to end.
    firsts = marks.groupBy(F.col("doc.text_hash").alias("hash")).agg(F.min("doc").alias("source"))
    marks = marks.join(firsts, F.col("doc.text_hash").eqNullSafe(F.col("hash")))
    copies = marks.where("doc != source and size(anchors) > 0").select("doc", "source").distinct()
    anchors = marks.where("doc = source").select("key", F.explode("anchors").alias("anchor"))
    shared = materialize(
        spark, anchors.groupBy("anchor").count().where("count > 1").select("anchor"), run_dir, "shared_anchors"
    )
    involved = anchors.join(shared, "anchor", "left_semi").select("key").distinct()
    texts = materialize(
        spark, texts.join(involved, "key", "left_semi").dropDuplicates(["key", "doc"]).drop("key"), run_dir, "involved"
    )

    whole = texts.select("doc", F.inline(stretches("text")))
    firsts = materialize(
        spark,
        whole.groupBy("stretch").agg(F.min("anchor").alias("anchor"), F.min("doc").alias("source"), F.max("doc").alias("newest")),
        run_dir,
        "stretches",
    )
    differing = firsts.groupBy("anchor").count().where("count > 1")
    to_split = (
        firsts.join(differing, "anchor", "left_semi")
        .groupBy(F.col("source").alias("doc"))
        .agg(F.collect_list("stretch").alias("stretches"))
    )
    runs = materialize(
        spark,
        texts.join(to_split, "doc").select("doc", _run_hashes(min_words)("text", "stretches").alias("runs")),
        run_dir,
        "runs",
    ).select("doc", F.explode("runs").alias("run"))
    pairs = _pairs(whole, firsts, "stretch").unionByName(_pairs(runs, _first_with(runs, "run"), "run"))
    pairs = materialize(spark, pairs.distinct(), run_dir, "pairs")
    aligned = (
        pairs.join(texts, "doc")
        .join(texts.select(F.col("doc").alias("source"), F.col("text").alias("earlier")), "source")
        .select("doc", "source", _aligner(min_words)("text", "earlier").alias("blocks"))
        .where("size(blocks) > 0")
        .unionByName(copies.withColumn("blocks", F.array(F.struct(F.lit(0).alias("start"), F.lit(TO_THE_END).alias("end")))))
    )
    return aligned.groupBy("doc").agg(
        F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks"),
        F.array_sort(F.collect_list("source.doc_id")).alias("sources"),
    ).select("doc.*", "blocks", "sources")


def remove_repeated_passages(docs: DataFrame, run_dir: str, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text, ...), without the passages that earlier documents have.

    Adds ``removed`` (start and end of each deleted passage in the text as it was, in code points)
    and ``sources``, both empty where nothing was deleted; that text, null included, stays as it
    is. A text all of whose words are deleted becomes empty. Columns of these names in ``docs`` are replaced.
    """
    found = repeated_passages(docs, run_dir, min_words).select(
        F.struct("doc_id", "text_hash").alias("doc"), F.struct("blocks", "sources").alias("found")
    )
    rows = docs.drop("removed", "sources")
    packed = rows.select(
        F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"),
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"),
    )
    joined = packed.join(found, "doc", "left").select(
        "row", "found", _cut(F.when(F.col("found").isNotNull(), F.col("row.text")), F.col("found.blocks")).alias("rest")
    )
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(F.col("rest.text"))
    return joined.select(
        *(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in rows.columns),
        F.coalesce("rest.removed", F.array().cast(_SPANS)).alias("removed"),
        F.coalesce("found.sources", F.array().cast(ArrayType(docs.schema["doc_id"].dataType))).alias("sources"),
    )
