"""Quality rules, URL rules and toxicity tags. All texts and URLs are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantsync.llm import quality_rules, toxicity, url_filter
from plantsync.llm.text import BATCH_BYTES, bound_batches
from plantsync.sources import new_run_dir

TEXTS = [None, "", " \n ", "a b\n\na b\n \n \nc", "x " * 30, "é#\n|", "a\vb\n\na\vb", "one two " * 9 + "three", "w" * 200_000]


def count_slowly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        repeated += line in seen and bool(re.search(r"[^\x20\x09-\x0D]", line))
        seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, repeated, len(covered)


def test_statistics_equal_a_plain_count(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = rows.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    for row in found.collect():
        assert tuple(row)[1:6] == count_slowly(TEXTS[row["doc_id"]])


def test_rejection_bound_is_exact():
    assert quality_rules.rejection_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)
    assert quality_rules.rejection_bound(5, 5, 0.05) == 1.0


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    good = [(i, f"plain words of document {i} " * 1 + " ".join(f"w{i}x{k}" for k in range(25)), "en", "own") for i in range(600)]
    bad = [(1000 + i, " ".join(f"w{i}x{k}!!" for k in range(30)), "en", "own") for i in range(100)]
    odd = [(2000, None, "en", "own"), (2001, good[0][1], None, "own"), (2001, good[0][1], None, "own")]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string, stats string")
    labels = docs.where("doc_id < 2000").select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    judged = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(docs, labels, new_run_dir(spark, "t")).collect()}
    assert all(judged[i] for i in range(600)) and not any(judged[1000 + i] for i in range(100))
    assert not judged[2000] and judged[2001]
    kept = quality_rules.keep_good_documents(docs, labels, new_run_dir(spark, "t"))
    assert kept.columns == docs.columns and kept.count() == 602
    assert quality_rules.judge_documents(docs.limit(0), labels, new_run_dir(spark, "t")).count() == 0
    without = quality_rules.judge_documents(docs, labels.limit(0), new_run_dir(spark, "t"))
    assert without.where("kept").count() == 702


@pytest.mark.parametrize("quality", [0, 1])
def test_languages_with_labels_of_one_kind(spark, quality):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.range(400).select(
        F.col("id").alias("doc_id"), F.concat(F.lit(good), F.lit(" w"), "id").alias("text"), F.lit("xx").alias("lang")
    )
    labels = docs.select("doc_id", F.lit(quality).alias("quality"))
    assert quality_rules.judge_documents(docs, labels, new_run_dir(spark, "t")).where("kept").count() == 400
    assert quality_rules.keep_good_documents(docs, labels, new_run_dir(spark, "t")).count() == 400


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(3000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = universe.where("key like '%7'")
    cascade = url_filter.build_cascade(listed, universe, new_run_dir(spark, "t"))
    assert len(cascade.levels) > 1
    assert universe.where(cascade.contains(F.col("key")) != F.col("key").endswith("7")).count() == 0
    nothing = url_filter.build_cascade(listed.limit(0), universe, new_run_dir(spark, "t"))
    assert universe.where(nothing.contains(F.col("key"))).count() == 0


def test_cascade_grows_with_the_logarithm_of_the_universe(spark):
    bits = []
    for size in (10_000, 1_000_000):
        universe = spark.range(size).select(F.concat(F.lit("host"), "id").alias("key"))
        cascade = url_filter.build_cascade(universe.where("key in ('host1', 'host2', 'host3', 'host4')"), universe, new_run_dir(spark, "t"))
        assert universe.where(cascade.contains(F.col("key"))).count() == 4
        bits.append(sum(32 * len(level.words) for level in cascade.levels))
    assert bits[1] <= bits[0] + 320


def test_url_verdicts_equal_a_plain_search(spark):
    rng = random.Random(3)
    host = lambda: ".".join(rng.choice(["a", "b", "com", "Net"]) for _ in range(rng.randrange(1, 4)))
    path = lambda: "".join(rng.choice(["/", "/x", "/xy", "x"]) for _ in range(rng.randrange(3)))
    rules = {(host().lower(), "/" + path()): rng.choice(["allow", "block"]) for _ in range(12)}
    urls = [f"http://{host()}{p if p[:1] == '/' else ''}{rng.choice(['', '?/x', '#a'])}" for p in (path() for _ in range(800))]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    for row in url_filter.judge_urls(table, rules, new_run_dir(spark, "t")).collect():
        h, p = re.fullmatch(r"http://([^/?#]*)([^?#]*).*", row["url"]).groups()
        fitting = [r for r in rules if f".{h.lower()}".endswith(f".{r[0]}") and p.startswith(r[1])]
        best = max(fitting, key=lambda r: (len(r[0] + r[1]), r[0] + r[1]), default=None)
        assert (row["host"], row["path"]) == (h.lower(), p)
        assert (row["rule"], row["verdict"]) == ("".join(best) if best else None, rules[best] if best else "allow")


def test_longest_rule_decides(spark):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow"}
    cases = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/de/": ("a.example.net", "/de/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://net/#en": ("net", "/", "net/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, rule string")
    out = url_filter.judge_urls(urls, rules, new_run_dir(spark, "t")).collect()
    assert len(out) == 2 * len(cases)
    for row in out:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == cases[row["url"]]


def test_toxic_words_are_learned_and_located(spark):
    filler = lambda i: " ".join(f"wo{chr(97 + i % 26)}{chr(97 + k)}rd" for k in range(20))
    rows = [(i, filler(i) + (" grobianisch end" if i % 4 == 0 else " end")) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (902, "É GROBIANISCH!"), (903, "kind words")], "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    tagged = docs.select("doc_id", toxicity.score_toxicity(docs, labels).alias("t")).select("doc_id", "t.*")
    found = {r["doc_id"]: r for r in tagged.collect()}
    assert all((found[i]["score"] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert found[900]["score"] == found[901]["score"] == 0 and found[903]["score"] < 0.5
    assert [tuple(s) for s in found[902]["spans"]] == [(2, 13)]


@pytest.mark.parametrize("counts", [[5], [200, 0, 1, 64, 65, 128], [500]])
def test_marginals_of_a_row_of_chains_equal_those_of_one_long_chain(counts):
    rng = np.random.default_rng(1)
    pairs = np.array([[1.0, -1.5], [-1.0, 2.0]])
    rows = np.array([-(-n // toxicity.CHAIN) for n in counts])
    scores = np.zeros((toxicity.CHAIN, rows.sum()))
    real = np.zeros(scores.shape, bool)
    want = np.zeros(scores.shape)
    for n, first in zip(counts, np.cumsum(rows) - rows):
        if not n:
            continue
        own = rng.normal(0, 0.5, n)
        whole, _ = toxicity._marginals(own[:, None], np.ones((n, 1), bool), pairs)
        for i in range(n):
            at = i % toxicity.CHAIN, first + i // toxicity.CHAIN
            scores[at], real[at], want[at] = own[i], True, whole[i, 0]
    got, _ = toxicity._marginals(scores, real, pairs, *toxicity._messages(scores, real, pairs, rows))
    assert np.allclose(got[real], want[real])


def test_short_chain_marginals_equal_a_sum_over_all_tags():
    scores, pairs = np.array([0.3, -1.0, 2.0, 0.1]), np.array([[0.5, -1.0], [0.2, 1.5]])
    weight, ones = 0.0, np.zeros(4)
    for tags in itertools.product((0, 1), repeat=4):
        w = np.exp(np.dot(scores, tags) + sum(pairs[a, b] for a, b in itertools.pairwise(tags)))
        weight, ones = weight + w, ones + w * np.array(tags)
    got, _ = toxicity._marginals(scores[:, None], np.ones((4, 1), bool), pairs)
    assert np.allclose(got[:, 0], ones / weight)


def test_toxic_words_are_learned_from_long_texts_too(spark):
    rows = [(i, " ".join(("grobianisch " if i % 2 else "") + f"wort{chr(97 + (i * k) % 26)}" for k in range(60))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scores = docs.select("doc_id", toxicity.score_toxicity(docs, labels, most_chars=200)["score"].alias("score")).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in scores)


def test_batches_sent_to_python_are_bounded_by_bytes(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    try:
        for own, want in (("64m", BATCH_BYTES), (1000, 1000)):
            spark.conf.set(name, own)
            bound_batches(spark)
            assert int(spark.conf.get(name).rstrip("b")) == want
    finally:
        spark.conf.set(name, before)
