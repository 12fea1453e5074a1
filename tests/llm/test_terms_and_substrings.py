"""Source divergence, spelling variants and repeated words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantsync.llm import divergence, queries, spelling, substring_dedup
from plantsync.sources import new_run_dir
from tests.helpers import duckdb_rows, multiset

DOCS = "doc_id long, text string, lang string, source string"


# -- source divergence ------------------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_audit_matches_sql(spark, data_root, folder):
    location = f"{data_root}/{folder}"
    got = queries.audit_sources(spark, location).collect()
    assert multiset(got) == multiset(duckdb_rows(location, divergence.AUDIT_SOURCES_SQL))


def test_skyband_holds_all_that_fewer_dominate():
    rng = np.random.default_rng(3)
    for size in (0, 1, 40):
        n, lang_n, place = rng.integers(1, 8, size), rng.integers(1, 8, size), rng.permutation(size)
        dominators = [
            sum(n[j] >= n[i] and lang_n[j] <= lang_n[i] and place[j] < place[i] for j in range(size)) for i in range(size)
        ]
        assert divergence.skyband(n, lang_n, place, 3).tolist() == [i for i in range(size) if dominators[i] < 3]


def test_source_audit_of_odd_documents(spark):
    rows = [(1, None, None, None), (2, "", "xx", "a"), (3, "12 34", "xx", "b"), (3, "12 34", "xx", "b")]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"term": F.lit(1), "n": F.lit("x"), "rank": F.lit(None)})
    got = divergence.audit_sources(docs, new_run_dir(spark, "t"))
    assert sorted(map(tuple, got.collect())) == [("xx", "a", "pair", "b", 0, 1), ("xx", "b", "pair", "a", 0, 1)]
    assert divergence.audit_sources(docs.limit(0), new_run_dir(spark, "t")).count() == 0


def test_source_audit_in_small_parts(spark, small_dir, monkeypatch):
    monkeypatch.setattr(divergence, "PART_TERMS", 7)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = divergence.audit_sources(docs, new_run_dir(spark, "t")).collect()
    assert multiset(got) == multiset(duckdb_rows(small_dir, divergence.AUDIT_SOURCES_SQL))


# -- spelling variants --------------------------------------------------------------------


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(texts: list[str | None]) -> set[tuple]:
    """All words compared with all others."""
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in n.items() if len(w) >= 7 and c > 1}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}
    out = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return out


@pytest.mark.parametrize("block", [3, 20_000])
def test_variants_equal_a_search_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(7)
    words = {"".join(rng.choice("abÉé") for _ in range(rng.choice([6, 7, 7, 8, 9]))) for _ in range(150)}
    counts = {w: rng.choice([1, 2, 3, 30, 400]) for w in sorted(words)}
    counts |= {"vocabulary": 5000, "vocabulry": 400, "vocabulr": 30, "vocbulr": 2, "ocabulary": 2}
    texts = [" ".join([w] * c) for w, c in counts.items()] + [None, "", "AB-ab,7", "É" * 900, "É" * 900, "É" * 899, "É" * 899]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = [tuple(r) for r in spelling.group_variants(docs, new_run_dir(spark, "t")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_variants(texts)


def test_no_words_have_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("",), ("short words",)], "text string")
    assert spelling.group_variants(docs, new_run_dir(spark, "t")).count() == 0


# -- repeated words -------------------------------------------------------------------------


def expected_rest(rows: list[tuple[int | None, str | None]], window: int) -> list[tuple]:
    """Every window compared with the smallest doc_id that has it."""
    split = [(-(2**63) if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in split:
        for k in range(len(w) - window + 1):
            g = tuple(w[k : k + window])
            first[g] = min(first.get(g, i), i)
    out = []
    for (i, w), (doc_id, _) in zip(split, rows):
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        out.append((doc_id, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return out


def test_repeated_words_equal_a_plain_search(spark):
    rng = random.Random(5)
    parts = [" ".join(rng.choice(letters) for _ in range(size)) for letters in ("ab", "abcdefgh", "a", "éü😀 x") for size in (5, 13, 14, 60, 300)]
    rows = [(i, rng.choice([" ", "\n", "\t\r\n "]).join(rng.choices(parts, k=rng.randint(0, 4)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, " \n"), (None, parts[3]), (None, parts[3]), (5, parts[8]), (80, "a " * 13), (81, "a " * 12)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, name int, removed int")
    out = substring_dedup.remove_repeated_words(docs, new_run_dir(spark, "t"))
    assert out.columns == ["doc_id", "text", "name", "n_words", "removed"]
    got = [(r[0], r[1], r[3], sum(s["end"] - s["start"] for s in r[4])) for r in out.collect()]
    assert Counter(got) == Counter(expected_rest(rows, 13))


def test_short_texts_and_no_texts_keep_their_words(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b")], "doc_id long, text string")
    for rows, want in ((docs, ["a b", "a b"]), (docs.limit(0), [])):
        out = substring_dedup.remove_repeated_words(rows, new_run_dir(spark, "t"))
        assert [r["text"] for r in out.collect()] == want
