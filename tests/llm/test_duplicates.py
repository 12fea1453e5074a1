"""Fingerprints, repeated passages and similar documents. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from plantsync.llm import jaccard_join, line_dedup, winnowing
from plantsync.llm.components import connected_components
from plantsync.sources import new_run_dir


def test_winnowing_equals_a_plain_search_and_meets_its_guarantee():
    rng = random.Random(1)
    texts = ["", "a", "é" * 30, "x" * 500, "".join(rng.choice("abc é😀") for _ in range(700)), "z" * 61, None]
    hashes, positions, offsets = winnowing.winnow(pa.array(texts))
    for k, text in enumerate(texts):
        points = np.zeros(max(len(text or ""), 20) + 1, np.uint32)
        points[: len(text or "")] = [ord(c) for c in text or ""]
        grams = (winnowing._gram_hashes(points, 20) >> np.uint64(32)).tolist()[: max(1, len(text or "") - 19)]
        want = []
        for a in range(max(1, len(grams) - 40)) if text else []:
            least = min(grams[a : a + 41])
            at = a + max(j for j, h in enumerate(grams[a : a + 41]) if h == least)
            if not want or want[-1] != (least, at):
                want.append((least, at))
        assert list(zip(hashes[offsets[k] : offsets[k + 1]].tolist(), positions[offsets[k] : offsets[k + 1]].tolist())) == want
    passage = "".join(rng.choice("abcdefgh ") for _ in range(60))
    both = winnowing.winnow(pa.array(["q" * 90 + passage + "r" * 50, "s" * 33 + passage + "t" * 80]))
    assert set(both[0][: both[2][1]].tolist()) & set(both[0][both[2][1] :].tolist())


def test_likeness(spark):
    rows = spark.createDataFrame([("same " * 20, "same " * 20), ("", ""), ("a", ""), (None, "b")], "a string, b string")
    prints = rows.select(winnowing.fingerprint(F.col("a")).alias("a"), winnowing.fingerprint(F.col("b")).alias("b"))
    assert [r[0] for r in prints.select(winnowing.likeness(F.col("a"), F.col("b"))).collect()] == [1, 1, 0, 0]


def passage(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(words))


def test_repeated_passages_leave_the_later_document(spark):
    p, long = passage(1), "\n".join(passage(s, 20) for s in range(50, 54))
    rows = [
        (1, f"header\n{p}\nfirst", 1), (2, f"header\nown\n{p}\nsecond", 1), (3, "header\nonly a header in common", 1),
        (4, f"{long}\nx", 1), (5, f"y\n{long}", 1), (6, None, 1), (7, "", 1), (8, p, 1), (8, p, 1), (None, "z", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed int")
    out = line_dedup.remove_repeated_passages(docs, new_run_dir(spark, "t"))
    got = sorted(((r["doc_id"], r["text"], r["sources"]) for r in out.collect()), key=str)
    want = [
        (1, rows[0][1], []), (2, "header\nown\nsecond", [1]), (3, rows[2][1], []), (4, rows[3][1], []),
        (5, "y", [4]), (6, None, []), (7, "", []), (8, "", [1]), (8, "", [1]), (None, "z", []),
    ]
    assert got == sorted(want, key=str)
    assert line_dedup.remove_repeated_passages(docs.limit(0), new_run_dir(spark, "t")).count() == 0


def test_passages_of_common_lines_moved_or_repeated(spark):
    short = [passage(s, 20) for s in range(60, 63)]  # each line first stands in a document of its own
    p, q = passage(70), passage(71)
    rows = [
        *((i, line) for i, line in enumerate(short)), (3, "\n".join(["a", *short])), (4, "\n".join([*short, "b"])),
        (5, f"{p}\nc\n{q}"), (6, f"{q}\nd\n{p}\ne\n{p}"),
    ]
    out = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), new_run_dir(spark, "t"))
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert got == dict(rows) | {4: "b", 6: "d\ne"}


def test_passages_inside_longer_lines(spark):
    p = passage(80, 50)
    rows = [(1, f"one {p} two\nthree"), (2, f"four five {p}\nsix"), (3, f"é {p.replace(' ', chr(10), 9)} seven"), (4, p[6:])]
    out = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), new_run_dir(spark, "t"))
    got = {r["doc_id"]: (r["text"], [tuple(x) for x in r["removed"]], r["sources"]) for r in out.collect()}
    assert got == {
        1: (rows[0][1], [], []), 2: ("four five\nsix", [(10, 10 + len(p))], [1]), 3: ("é seven", [(2, 2 + len(p))], [1]),
        4: (p[6:], [], []),
    }


def test_end_of_a_passage_that_only_a_later_source_has(spark):
    a, b, c = passage(90, 30), passage(91, 25), passage(92, 20)
    rows = [(1, f"{a}\n{b}"), (2, f"{a}\n{b}\n{c}"), (3, f"{a}\n{b}\n{c}")]
    out = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), new_run_dir(spark, "t"))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: rows[0][1], 2: c, 3: ""}


def test_short_common_lines_on_the_other_side_of_a_passage(spark):
    p = passage(93)
    rows = [(1, f"header\nfooter\n{p}"), (2, f"{p}\nheader\nfooter")]
    out = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), new_run_dir(spark, "t"))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: rows[0][1], 2: "header\nfooter"}


def test_alignment_follows_unique_lines():
    assert line_dedup.align([1, 2, 3, 4], [9, 2, 3, 8, 4]).tolist() == [[1, 1], [2, 2], [3, 4]]
    assert line_dedup.align([], [1]).tolist() == [] and line_dedup.align([5, 5], [5, 5, 5]).tolist() == [[0, 0], [1, 1]]


def test_blocks_equal_a_search_of_all_runs_and_come_from_alignments(monkeypatch):
    rng = random.Random(11)
    texts = []
    for _ in range(600):
        letters = rng.choice([2, 5, 30])
        parts = [[rng.randrange(letters) for _ in range(rng.choice([3, 7, 12]))] for _ in range(4)]
        texts.append([np.array(sum(rng.choices(parts, k=5), []), np.uint64) for _ in range(2)])
    wanted = []
    for later, earlier in texts:
        known = {tuple(earlier[i : i + 6]) for i in range(len(earlier) - 5)}
        wanted.append({i + k for i in range(len(later) - 5) if tuple(later[i : i + 6]) in known for k in range(6)})

    def found():
        return [{i for a, b in line_dedup.common_blocks(*pair, 6) for i in range(a, b)} for pair in texts]

    assert found() == wanted and sum(map(bool, wanted)) > 300
    monkeypatch.setattr(line_dedup, "align", lambda later, earlier: [])
    assert not any(found())


def test_repeated_passages_equal_an_exhaustive_search(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    known, want = set(), {}
    for doc_id, text in sorted(map(tuple, docs.collect())):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + k for i, run in enumerate(runs) if run in known for k in range(50)}
        want[doc_id] = [w for i, w in enumerate(words) if i not in gone]
        known.update(runs)
    out = line_dedup.remove_repeated_passages(docs, new_run_dir(spark, "t")).collect()
    assert {r["doc_id"]: re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "") for r in out} == want
    assert sum(map(bool, (r["sources"] for r in out))) > 5


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long"), new_run_dir(spark, "t")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(41)] + [(100, 100), (101, 100)]


def classes_slowly(rows, n, over, under):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    name = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and name[j] < name[i] and under * len(a & b) >= over * len(a | b):
                    name[i], changed = name[j], True
    return sorted((rows[i][0], len(sets[i]), name[i]) for i in range(len(rows)))


def test_similar_documents_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = ["", None, "Two Words", "two words", "one"]
    for family in range(6):
        words = passage(family, rng.choice([8, 60, 150])).split()
        for _ in range(25):
            edited = list(words)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
                edited[rng.randrange(len(edited))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(edited))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, size int")
    for n, threshold in ((3, (90, 100)), (5, (80, 100))):
        found = jaccard_join.similar_documents(docs, new_run_dir(spark, "t"), n, threshold)
        want = classes_slowly(rows, n, *threshold)
        assert sorted(map(tuple, found.collect())) == want
    kept = jaccard_join.keep_one_of_each(docs.unionByName(docs), new_run_dir(spark, "t"))
    assert kept.columns == docs.columns
    # The two texts without words are in the table twice and stay; of all others one of each class does.
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([0, 0, 1, 1] + [i for i, size, c in want if size and i == c])
    assert jaccard_join.similar_documents(docs.limit(0), new_run_dir(spark, "t")).count() == 0
