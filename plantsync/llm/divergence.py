"""How far the sources of a language differ in the terms that they use, and which terms mark a source.

A term is a run of letters; every character beyond ASCII counts as one, and only A-Z are
lower-cased. A language keeps the terms that enough of its documents hold. Shares are
smoothed and scaled to whole numbers, and all arithmetic is exact, so reruns agree to the last digit.

The terms that mark a source most are a dominance skyband. A term that a source uses more often,
that its language uses less often and that comes earlier in UTF-8 has at least as large a
divergence and wins a tie, so a term with ``top`` such dominators can't be among the first ``top``.
Each part of a source's vocabulary drops those, and what is left of all parts is ranked exactly.

Null texts, languages and sources count as ''. No documents give no rows; a document without terms
still makes its source occur. Repeated rows count each time, ties go by UTF-8, and other columns
of the documents are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantsync.llm.text import bound_batches, find_words, lower_ascii, slices, sum_counts, utf8, word_strings
from plantsync.sources import materialize

SCALE = 1_000_000_000
MIN_DOCS = 10
TOP_TERMS = 10
#: Terms of one source that are searched for dominated ones together.
PART_TERMS = 20_000

_GROUP = ["lang", "source"]
_COUNTS = "lang string, source string, term string, n long, docs long"


def _slice_counts(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> pa.Table:
    """Occurrences of each (lang, source, term) in some texts, and the number of texts that hold it."""
    data, offsets = utf8(texts)
    data = lower_ascii(data)
    inside = ((data >= 97) & (data <= 122)) | (data >= 128)
    words = find_words(data, offsets, inside)
    terms = word_strings(data, inside, words)
    code, size = terms.indices.to_numpy().astype(np.int64), max(len(terms.dictionary), 1)
    per_text, n = np.unique(words.text_of_word() * size + code, return_counts=True)
    text, code = np.divmod(per_text, size)
    langs, sources = langs.dictionary_encode(), sources.dictionary_encode()
    width = max(len(sources.dictionary), 1)
    group = langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy()
    cells, at = np.unique(group[text] * size + code, return_inverse=True)
    group, code = np.divmod(cells, size)
    return pa.table(
        {
            "lang": langs.dictionary.take(pa.array(group // width)),
            "source": sources.dictionary.take(pa.array(group % width)),
            "term": terms.dictionary.take(pa.array(code)).cast(pa.string()),
            "n": np.bincount(at, n, len(cells)).astype(np.int64),
            "docs": np.bincount(at, minlength=len(cells)),
        }
    )


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        start = 0
        for texts in slices(batch["text"], 1 << 20):
            size = len(texts)
            yield _slice_counts(batch["lang"].slice(start, size), batch["source"].slice(start, size), texts)
            start += size


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return sum_counts(_tables(batches), [*_GROUP, "term"])


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of every term, and documents that hold it."""
    bound_batches(docs.sparkSession)
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    parts = docs.select(*columns).mapInArrow(_count, _COUNTS)
    return parts.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: str, terms: str) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, from 1 on; NULL without terms."""
    wide = [x.cast("decimal(20,0)") for x in (n + 2, F.nullif(F.col(total) + 2 * F.col(terms), F.lit(0)))]
    return 1 + F.call_function("div", wide[0] * SCALE, wide[1])


def divergence(p: str | Column, q: str | Column) -> Column:
    """The divergence between two shares of a term, a whole number."""
    p, q = (F.col(x) if isinstance(x, str) else x for x in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


class TermShares:
    """Shares of the kept terms in every (lang, source) and in every language, written under ``run_dir``."""

    def __init__(self, docs: DataFrame, run_dir: str, min_docs: int = MIN_DOCS):
        spark = docs.sparkSession
        counts = materialize(spark, count_terms(docs), run_dir, "term_counts")
        kept = (
            counts.groupBy("lang", "term")
            .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs)
            .drop("docs")
        )
        found = materialize(spark, counts.drop("docs").join(kept, ["lang", "term"]), run_dir, "kept_terms")
        langs = found.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
            F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")
        )
        occurring = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in _GROUP)).distinct()
        groups = (
            occurring.join(found.groupBy(*_GROUP).agg(F.sum("n").alias("total")), _GROUP, "left")
            .join(langs, "lang", "left")
            .fillna(0, ["total", "terms", "lang_total"])
        )
        #: One row per (lang, source): its occurrences, its language's terms, and the share of an absent term.
        self.groups = materialize(
            spark, groups.withColumn("absent", _share(F.lit(0), "total", "terms")), run_dir, "groups"
        )
        #: One row per (lang, source) and kept term that it uses, with its share there and in the language.
        self.terms = found.join(self.groups, _GROUP).select(
            *_GROUP, "term", "n", "lang_n", "terms", "absent",
            _share(F.col("n"), "total", "terms").alias("p"), _share(F.col("lang_n"), "lang_total", "terms").alias("q"),
        )


def source_distances(shares: TermShares) -> DataFrame:
    """(lang, source, other, value): the divergence between two sources, summed over all kept terms of their language.

    Only terms that both sources use are compared one by one. The others meet the other source's
    share of an absent term, which is the same for all of them, so they are counted by share first.
    """
    a = shares.groups.select("lang", "source", "terms", F.col("absent").alias("a0"))
    b = shares.groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("b0"))
    none = divergence("a0", "b0")
    pairs = a.join(b, "lang").where("source != other")
    base = pairs.select(*_GROUP, "other", F.coalesce(F.col("terms") * none, F.lit(0)).alias("value"))
    by_share = shares.terms.groupBy(*_GROUP, "p", F.col("absent").alias("a0")).agg(F.count("*").alias("same"))
    alone = by_share.join(b, "lang").where("source != other").groupBy(*_GROUP, "other").agg(
        F.sum(F.col("same") * (divergence("p", "b0") - none)).alias("value")
    )
    one = shares.terms.select(*_GROUP, "term", F.col("p").alias("pa"), F.col("absent").alias("a0"))
    two = shares.terms.select(
        "lang", F.col("source").alias("other"), "term", F.col("p").alias("pb"), F.col("absent").alias("b0")
    )
    shared = one.join(two, ["lang", "term"]).where("source < other").groupBy(*_GROUP, "other").agg(
        F.sum(divergence("pa", "pb") - divergence("pa", "b0") - divergence("a0", "pb") + none).alias("value")
    )

    def turned(rows: DataFrame) -> DataFrame:
        return rows.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")

    parts = [base, alone, turned(alone), shared, turned(shared)]
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total.groupBy(*_GROUP, "other").agg(F.sum("value").alias("value"))


def skyband(n: np.ndarray, lang_n: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Rows that fewer than ``k`` others dominate by a higher ``n``, a lower ``lang_n`` and an earlier ``place``.

    Dominators come first in the order of all three, and ``k`` of them are in the skyband if there are ``k`` at all.
    """
    kept = np.zeros(len(n), np.int64)
    size = 0
    found_n, found_place = np.empty(len(n), np.int64), np.empty(len(n), np.int64)
    for row in np.lexsort((place, lang_n, -n)):
        dominated = (found_n[:size] <= lang_n[row]) & (found_place[:size] < place[row])
        if np.count_nonzero(dominated) < k:
            kept[size], found_n[size], found_place[size] = row, lang_n[row], place[row]
            size += 1
    return np.sort(kept[:size])


def _skyband_of(k: int):
    def keep(part: pa.Table) -> pa.Table:
        place = np.empty(part.num_rows, np.int64)
        place[pc.sort_indices(part["term"]).to_numpy()] = np.arange(part.num_rows)
        return part.take(pa.array(skyband(part["n"].to_numpy(), part["lang_n"].to_numpy(), place, k)))

    return keep


def marking_terms(shares: TermShares, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, term, value, rank): the terms whose share in a source exceeds that in its language most."""
    part = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / PART_TERMS)).alias("part")
    rows = shares.terms.where("p > q").select(*_GROUP, part, "term", "n", "lang_n", "p", "q")
    left = rows.groupBy(*_GROUP, "part").applyInArrow(_skyband_of(top), rows.schema)
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "term")
    ranked = left.select(*_GROUP, "term", divergence("p", "q").alias("value")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top)


def audit_sources(docs: DataFrame, run_dir: str, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources by their distance, part ``term`` the first ``top`` marking terms.
    """
    shares = TermShares(docs, run_dir, min_docs)
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "other")
    pairs = source_distances(shares).withColumn("rank", F.row_number().over(order))
    return pairs.select(*_GROUP, F.lit("pair").alias("part"), F.col("other").alias("item"), "value", "rank").unionByName(
        marking_terms(shares, top).select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )


# The same result as a DuckDB statement over the view ``documents``.
AUDIT_SOURCES_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         unnest(list_concat([NULL], regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'))) AS term
  FROM documents
),
kept AS (
  SELECT lang, term, count(*) AS lang_n FROM docs WHERE term IS NOT NULL
  GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
),
langs AS (SELECT lang, count(*) AS v, sum(lang_n) AS total FROM kept GROUP BY lang),
cells AS (
  SELECT g.lang, g.source, k.term, k.lang_n, count(d.term) AS n
  FROM (SELECT DISTINCT lang, source FROM docs) g JOIN kept k USING (lang)
  LEFT JOIN docs d ON d.lang = g.lang AND d.source = g.source AND d.term = k.term
  GROUP BY ALL
),
shares AS (
  SELECT c.*, 1 + 1000000000::HUGEINT * (n + 2) // (sum(n) OVER (PARTITION BY c.lang, source) + 2 * v)::HUGEINT AS p,
         1 + 1000000000::HUGEINT * (lang_n + 2) // (total + 2 * v)::HUGEINT AS q
  FROM cells c JOIN langs USING (lang)
),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM shares x JOIN shares y USING (lang, term)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b
    ON a.lang = b.lang AND a.source != b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT * FROM (
  SELECT lang, source, part, item, value::BIGINT AS value,
         row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
  FROM found
) WHERE part = 'pair' OR rank <= 10
"""
