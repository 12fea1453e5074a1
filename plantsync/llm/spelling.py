"""Words that differ by one letter, and the frequent form that each rare one probably stands for.

Two words are near if one insertion, deletion or replacement of a code point turns one into the
other. The vocabulary is sorted twice: as written, and reversed. Where near words differ in their later
half, they stand in the same stretch of the first list, otherwise in the same stretch of the second.
Both lists are cut into blocks of bounded size, and every word is looked up in the blocks that its stretch covers.

A lookup scans the sorted words and keeps one row of the edit matrix for each letter, only the three cells
around the diagonal. The next word reuses the rows of the prefix that it shares with the one before. Once a
prefix is more than one edit away, all words with it are skipped, and so are whole blocks with such a prefix.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Null and empty texts
have none, repeated rows count each time, and other columns of the documents are not read. No words give no rows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from math import ceil
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from plantsync.llm.text import bound_batches, find_words, lower_ascii, slices, sum_counts, utf8, word_strings
from plantsync.sources import materialize

MIN_CHARS = 7
MIN_COUNT = 2
#: A form is at least this many times as frequent as the words that it replaces.
FORM_RATIO = 10
BLOCK_WORDS = 20_000
#: First and last word of each block are sent to all tasks, some MB at most; blocks of larger vocabularies grow.
MOST_BLOCKS = 32_768
_LAST = "\U0010ffff"


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of a UTF-8 text belong to A-Z, a-z or U+00C0 to U+00FF (the two bytes C3 xx)."""
    lead = data == 0xC3
    small = data | 32
    return lead | np.concatenate([[False], lead[:-1]])[: len(data)] | ((small >= 97) & (small <= 122))


def _counts(min_chars: int):
    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for texts in slices(batch.column(0), 1 << 20):
                data, offsets = utf8(texts)
                data, inside = lower_ascii(data), letters(data)
                words = find_words(data, offsets, inside)
                second = np.concatenate([[0], np.cumsum(data == 0xC3)])
                chars = words.ends - words.starts - (second[words.ends] - second[words.starts])
                found = word_strings(data, inside, words)
                n = np.bincount(found.indices.to_numpy()[chars >= min_chars], minlength=len(found.dictionary))
                used = np.flatnonzero(n)
                yield pa.table({"word": found.dictionary.take(pa.array(used)).cast(pa.string()), "n": n[used]})

    return lambda batches: sum_counts(tables(batches), ["word"])


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): words of at least ``min_chars`` letters that all texts together hold ``min_count`` times or more."""
    bound_batches(docs.sparkSession)
    parts = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_counts(min_chars), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _next_row(row: tuple[int, int, int], letter: str, padded: str, size: int) -> tuple[int, int, int]:
    """Edits between a prefix of ``size``, now longer by ``letter``, and the prefixes of a word of size, size + 1 and size + 2.

    ``padded`` is the word with blanks at the end, which equal no letter; what lies beyond the word never counts.
    """
    below, level, above = row
    x = below + (letter != padded[size - 1])
    if level < x:
        x = level + 1
    y = min(level + (letter != padded[size]), above + 1, x + 1)
    z = above + (letter != padded[size + 1])
    return x, y, (z if z <= y else y + 1)


def _pad(word: str) -> str:
    return word + "   "


def near_words(words: list[str], word: str, shared: int, start: int = 0, end: int | None = None) -> list[int]:
    """Places of all sorted ``words`` one edit away from ``word``, among those that begin with its first ``shared`` letters."""
    head, padded = word[:shared], _pad(word)
    at = bisect_left(words, head, start, end)
    end = bisect_right(words, head + _LAST, at, end)
    rows, before, found = [(1, 0, 1)], head, []
    while at < end:
        other = words[at]
        at += 1
        # The rows of the prefix that this word shares with the one before still hold.
        size = shared + len(rows) - 1
        while not other.startswith(before[:size]):
            size -= 1
        del rows[size - shared + 1 :]
        below, level, above = rows[-1]
        for letter in other[size : len(word) + 1]:
            # One letter more: edits to the prefixes of the word that are one shorter, as long and one longer.
            below += letter != padded[size - 1]
            if level < below:
                below = level + 1
            level += letter != padded[size]
            if above < level:
                level = above + 1
            if below < level:
                level = below + 1
            size += 1
            above += letter != padded[size]
            if level < above:
                above = level + 1
            if level > 1 and below > 1 and above > 1:
                if at < end and words[at].startswith(other[:size]):
                    at = bisect_right(words, other[:size] + _LAST, at, end)
                break
            rows.append((below, level, above))
        else:
            gap = len(word) - len(other)
            if gap == 0 and level == 1 or gap == -1 and below == 1 or gap == 1 and above == 1:
                found.append(at - 1)
        before = other
    return found


def _may_hold(prefix: str, word: str, shared: int) -> bool:
    """Whether words with a prefix can be one edit away from ``word``, whose first ``shared`` letters they have."""
    row, padded = (1, 0, 1), _pad(word)
    for size in range(shared, min(len(prefix), len(word) + 1)):
        row = _next_row(row, prefix[size], padded, size)
        if min(row) > 1:
            return False
    return len(prefix) <= len(word) + 1


def _shared(word: str) -> int:
    """Letters that a near word has in common at the start or at the end, whichever is longer."""
    return (len(word) - 1) // 2


def _router(edges: list[tuple[int, bool, str, str]]):
    """The blocks of a word's list that can hold near words."""
    lists = {side: sorted((first, last, block) for block, s, first, last in edges if s == side) for side in (False, True)}
    firsts = {side: [first for first, _, _ in blocks] for side, blocks in lists.items()}

    def route(sides: pa.Array, keys: pa.Array) -> pa.Array:
        out = []
        for side, key in zip(sides.to_pylist(), keys.to_pylist()):
            shared = _shared(key)
            head = key[:shared]
            low = max(bisect_right(firsts[side], head) - 1, 0)
            high = bisect_right(firsts[side], head + _LAST)
            blocks = lists[side][low:high]
            if len(blocks) > 2:
                blocks = [b for b in blocks if len(p := commonprefix(b[:2])) <= shared or _may_hold(p, key, shared)]
            out.append([block for _, _, block in blocks])
        return pa.array(out, pa.list_(pa.int32()))

    return F.arrow_udf(route, ArrayType(IntegerType()))


def _look_up(block: pa.Table, asked: pa.Table) -> pa.Table:
    """For each asked word, the number of near words in a block and the most frequent of them."""
    block = block.sort_by("key")
    words, counts = block["key"].to_pylist(), block["n"].to_pylist()
    near, form_n, form = [], [], []
    for key, backwards in zip(asked["key"].to_pylist(), asked["backwards"].to_pylist()):
        shared = _shared(key)
        found = near_words(words, key, shared) if words else []
        if backwards:  # words with the same start as well were found in the other list
            start = key[-1 : -shared - 1 : -1]
            found = [(-counts[i], words[i][::-1]) for i in found if words[i][-1 : -shared - 1 : -1] != start]
        else:
            found = [(-counts[i], words[i]) for i in found]
        near.append(len(found))
        best = min(found, default=(None, None))
        form_n.append(best[0] and -best[0])
        form.append(best[1])
    return pa.table(
        {
            "word": asked["word"], "n": asked["n"], "near": pa.array(near, pa.int64()),
            "form_n": pa.array(form_n, pa.int64()), "form": pa.array(form, pa.string()),
        }
    )


def find_forms(vocabulary: DataFrame, run_dir: str) -> DataFrame:
    """(word, n, n_near, form, form_n) for each row of a vocabulary (word, n): its near words, and the most frequent one.

    Of equally frequent ones the first in code-point order counts. Without a near word ``form`` is NULL.
    """
    spark = vocabulary.sparkSession
    vocabulary = materialize(spark, vocabulary.select("word", "n"), run_dir, "vocabulary")
    blocks = min(max(ceil(2 * vocabulary.count() / BLOCK_WORDS), 1), MOST_BLOCKS)
    both = vocabulary.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")).withColumn(
        "key", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    )
    # A range that holds the end of one list and the start of the other makes two blocks.
    block = 2 * F.spark_partition_id() + F.col("backwards").cast("int")
    ranges = both.repartitionByRange(blocks, "backwards", "key").withColumn("block", block)
    lists = materialize(spark, ranges, run_dir, "sorted")
    edges = lists.groupBy("block", "backwards").agg(F.min("key"), F.max("key")).collect()
    asked = lists.drop("block").withColumn("block", F.explode(_router([tuple(e) for e in edges])("backwards", "key")))
    found = (
        lists.select("block", "key", "n")
        .groupBy("block")
        .cogroup(asked.groupBy("block"))
        .applyInArrow(_look_up, "word string, n long, near long, form_n long, form string")
    )
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), "form")))
    return found.groupBy("word", "n").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", "best.form", (-F.col("best.n")).alias("form_n")
    )


def follow(links: DataFrame, run_dir: str) -> DataFrame:
    """(word, root): where the links (word, form) lead in the end. Each round doubles the steps taken; they may not form a circle."""
    spark = links.sparkSession
    roots, number = materialize(spark, links.select("word", F.col("form").alias("root")), run_dir, "roots-0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left")
        number += 1
        moved = materialize(spark, moved.select("word", F.coalesce("next", "root").alias("root"), "next"), run_dir, f"roots-{number}")
        roots = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return roots


def group_variants(docs: DataFrame, run_dir: str, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the documents that is long and frequent enough.

    ``form`` is the most frequent near word if it is ``FORM_RATIO`` times as frequent as the word, and
    ``root`` is where following the forms ends, the word itself if it has none.
    """
    spark = docs.sparkSession
    near = materialize(spark, find_forms(count_words(docs, min_chars, min_count), run_dir), run_dir, "near")
    replaced = F.col("form_n") >= FORM_RATIO * F.col("n")
    roots = follow(near.where(replaced), run_dir)
    return near.join(roots, "word", "left").select(
        "word", F.when(replaced, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"),
        "n", "n_near", F.when(replaced, F.col("form_n")).alias("form_n"),
    )
