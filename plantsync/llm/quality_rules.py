"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

``text_statistics`` measures whole texts. ``fit_cutoffs`` learns, for each
stratum (a language, say), how strictly the statistics may be cut: labelled
documents are halved; on the first half, levels of growing strictness are laid
through the good documents' own statistics; on the second half, each level's
share of rejected good documents gets an exact (Clopper-Pearson) upper bound.
Levels are tested from mild to strict and testing stops at the first that
fails, so one error budget serves all levels of a stratum; the budget is
divided by the number of strata (Bonferroni). Of the levels that hold, the
mildest one that rejects the most bad documents of the first half is used. With
probability ``1 - delta``, no stratum loses more than ``max_rejected`` of its
good documents to these cutoffs.

Null and empty texts have statistics of 0. A stratum with too few labelled
documents for any guarantee, a null stratum included, rejects nothing. Repeated
rows are measured alike. An empty label table gives no cutoffs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from plantsync.llm.text import bound_batches, find_words, hash_ngrams, hash_words, slices, utf8
from plantsync.sources import materialize

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_punctuation", "n_capitals",
)
#: Ratios that the learned cutoffs bound from above: numerator and denominator.
RATIOS = {
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_words"),
    "repetition": ("n_repeat_words", "n_words"),
}
#: Shares of good documents beyond each cutoff, from the mildest level to the strictest.
LEVELS = (0.0, 0.0005, 0.001, 0.002, 0.005, 0.01, 0.02)


def _sum_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _repeated(groups: np.ndarray, keys: np.ndarray, first_too: bool) -> np.ndarray:
    """Which entries have a key that occurs elsewhere (or earlier) in their own group."""
    order = np.lexsort((keys, groups))
    same = (groups[order][1:] == groups[order][:-1]) & (keys[order][1:] == keys[order][:-1])
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same  # the sort is stable: all but the first of equal keys
    if first_too:
        out[order[:-1]] |= same
    return out


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text of a slice."""
    data, text_offsets = utf8(texts)
    words = find_words(data, text_offsets)
    inside = (data != 32) & ((data < 9) | (data > 13))
    first_byte = (data & 0xC0) != 0x80
    letters_or_digits = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 48) & (data <= 57) | (data >= 128)

    grams, first = hash_ngrams(hash_words(words), words.offsets, REPEAT_WINDOW)
    again = first[_repeated(words.text_of_word()[first], grams, first_too=True)]
    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + REPEAT_WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0

    breaks = data == 10
    cut = np.zeros(len(data) + 1, bool)
    cut[text_offsets] = True
    cut[1:] |= breaks
    line_offsets = np.flatnonzero(cut)
    lines = find_words(data, line_offsets, ~breaks)  # one entry for each line that isn't empty
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    text_of_line = np.searchsorted(text_offsets, lines.starts, "right") - 1
    repeated_line = has_word & _repeated(text_of_line, hash_words(lines), first_too=False)

    return {
        "n_words": np.diff(words.offsets),
        "word_chars": _sum_per_text(inside & first_byte, text_offsets),
        "n_symbols": _sum_per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), text_offsets),
        "n_dup_lines": np.bincount(text_of_line[repeated_line], minlength=len(texts)),
        "n_repeat_words": _sum_per_text(covered, words.offsets),
        "n_punctuation": _sum_per_text(inside & ~letters_or_digits, text_offsets),
        "n_capitals": _sum_per_text((data >= 65) & (data <= 90), text_offsets),
    }


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _statistics(texts: pa.Array) -> pa.Array:
    parts = [measure(part) for part in slices(texts)]
    columns = [np.concatenate([p[name] for p in parts]) if parts else np.zeros(0) for name in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols`` of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, the words inside windows of eight that occur twice or
    more in the text; ``n_punctuation`` and ``n_capitals`` among ASCII characters.
    """
    return _statistics(text)


def fails_base_rules(stats: Column) -> Column:
    """Too short (under 20 words), or over 30 % of the words in repeated windows."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def ratio(stats: Column, name: str) -> Column:
    over, under = RATIOS[name]
    return stats[over] / F.greatest(stats[under], F.lit(1))


def rejection_bound(rejected: int, total: int, delta: float) -> float:
    """Exact upper confidence bound, at 1 - delta, of a share observed as rejected / total."""
    if rejected >= total:
        return 1.0

    def at_most(p: float) -> float:  # probability of so few rejections if the true share is p
        logs = [
            math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
            + k * math.log(p) + (total - k) * math.log1p(-p)
            for k in range(rejected + 1)
        ]
        return math.fsum(map(math.exp, logs))

    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if at_most(middle) > delta else (low, middle)
    return high


def fit_cutoffs(
    labelled: DataFrame, max_rejected: float = 0.05, delta: float = 0.05
) -> dict[str, dict[str, float]]:
    """Cutoffs by stratum from rows of (key, stratum, stats, good).

    ``stats`` is the struct of ``text_statistics`` and ``good`` 1 or 0; rows with
    a null among them are left out. A stratum without good rows to test on, or without bad rows to
    catch, gets no cutoffs. Only sums by stratum and level reach the driver.
    """
    rows = labelled.where("stratum is not null and good is not null").select(
        "stratum",
        (F.col("good") == 1).alias("good"),
        (F.pmod(F.xxhash64("key"), F.lit(2)) == 0).alias("tuning"),
        *(ratio(F.col("stats"), name).alias(name) for name in RATIOS),
    )
    shares = F.array(*(F.lit(1.0 - level) for level in LEVELS))
    tuned = (
        rows.where("tuning and good")
        .groupBy("stratum")
        # Ratios of four decimals have few values, so exact percentiles stay small and reruns agree.
        .agg(*(F.percentile(F.ceil(F.col(name) * 10_000) / 10_000, shares).alias(name) for name in RATIOS))
        .collect()
    )
    if not tuned:
        return {}
    cut = {
        name: F.create_map(*(x for r in tuned for x in (F.lit(r["stratum"]), F.array(*map(F.lit, r[name])))))
        for name in RATIOS
    }

    def beyond(level: int) -> Column:
        tests = [F.col(name) > F.try_element_at(cut[name], F.col("stratum"))[level] for name in RATIOS]
        return F.coalesce(F.greatest(*tests), F.lit(False)).cast("long")

    counted = (
        rows.where("good != tuning")  # good ones of the second half, bad ones of the first
        .groupBy("stratum", "good")
        .agg(F.count("*").alias("n"), *(F.sum(beyond(i)).alias(f"at{i}") for i in range(len(LEVELS))))
        .collect()
    )
    held = {r["stratum"]: r for r in counted if r["good"]}
    bad = {r["stratum"]: r for r in counted if not r["good"]}
    out = {}
    for row in tuned:
        stratum, best = row["stratum"], None
        if stratum not in bad:
            continue
        for i in range(len(LEVELS)):
            test = held.get(stratum)
            if not test or rejection_bound(test[f"at{i}"], test["n"], delta / len(tuned)) > max_rejected:
                break
            caught = bad[stratum][f"at{i}"]
            if best is None or caught > best[0] + 0.01 * bad[stratum]["n"]:
                best = caught, i
        if best:
            out[stratum] = {name: row[name][best[1]] for name in RATIOS}
    return out


def within_cutoffs(stats: Column, stratum: Column, cutoffs: dict[str, dict[str, float]]) -> Column:
    """Whether all ratios lie within their stratum's cutoffs; true where the stratum has none."""
    if not cutoffs:
        return F.lit(True)
    tests = []
    for name in RATIOS:
        limits = F.create_map(*(x for s, c in cutoffs.items() for x in (F.lit(s), F.lit(float(c[name])))))
        tests.append(ratio(stats, name) <= F.try_element_at(limits, stratum))
    return F.coalesce(F.least(*tests), F.lit(True))


def learn_from_documents(
    docs: DataFrame, labels: DataFrame, run_dir: str
) -> tuple[DataFrame, dict[str, dict[str, float]]]:
    """Statistics of each document (doc_id, lang, stats), written once under ``run_dir``, and cutoffs by language.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id and quality, 1 for good documents.
    """
    bound_batches(docs.sparkSession)
    stats = materialize(
        docs.sparkSession,
        docs.select("doc_id", "lang", text_statistics(F.col("text")).alias("stats")),
        run_dir,
        "statistics",
    )
    labelled = stats.where(~fails_base_rules(F.col("stats"))).join(labels.select("doc_id", "quality"), "doc_id")
    return stats, fit_cutoffs(
        labelled.select(F.col("doc_id").alias("key"), F.col("lang").alias("stratum"), "stats", F.col("quality").alias("good"))
    )


def judge_documents(docs: DataFrame, labels: DataFrame, run_dir: str) -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` of each row of ``docs``, by the base rules and the learned cutoffs."""
    stats, cutoffs = learn_from_documents(docs, labels, run_dir)
    failed = fails_base_rules(F.col("stats"))
    return stats.select(
        "doc_id",
        *(F.col("stats")[name].alias(name) for name in COUNTS[:5]),
        failed.alias("base_failed"),
        (~failed & within_cutoffs(F.col("stats"), F.col("lang"), cutoffs)).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, run_dir: str) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns."""
    _, cutoffs = learn_from_documents(docs, labels, run_dir)
    stats = F.col("stats")
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text_statistics(F.col("text")).alias("stats")
    )
    kept = packed.where(~fails_base_rules(stats) & within_cutoffs(stats, F.col("row.lang"), cutoffs))
    return kept.select("row.*")
