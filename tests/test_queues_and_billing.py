"""Running totals split over tasks, billing shared among lines, code suggestions and recovered progress. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plantsync import schemas
from plantsync.operators.backlog import attach_billed
from plantsync.operators.codes import code_remainders, suggest_code_corrections
from plantsync.operators.running import running_totals
from plantsync.plans import jobs, queries
from plantsync.sources import Tables, new_run_dir


def test_running_totals_go_on_where_a_key_is_cut(spark):
    rng = random.Random(2)
    rows = [("hot" if i % 3 else f"k{rng.randrange(5)}", i, rng.choice([None, *range(9)]), rng.randrange(10)) for i in range(3000)]
    table = spark.createDataFrame(rows, "key string, id int, at int, value int").repartition(8)
    totals = {"total": ("sum", F.col("value")), "least": ("min", F.when(F.col("value") > 2, F.col("value")))}
    out = running_totals(table, ["key"], [F.asc_nulls_last("at"), F.asc("id")], totals, new_run_dir(spark, "t"))
    got = {r["id"]: (r["total"], r["least"]) for r in out.collect()}
    want, sums, least = {}, Counter(), {}
    for key, i, _, value in sorted(rows, key=lambda r: (r[2] is None, r[2] or 0, r[1])):
        sums[key] += value
        if value > 2:
            least[key] = min(value, least.get(key, value))
        want[i] = (sums[key], least.get(key))
    assert got == want
    assert running_totals(table.limit(0), ["key"], [F.asc("id")], totals, new_run_dir(spark, "t")).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_code_suggestions_equal_a_search_of_all_pairs(spark):
    rng = random.Random(4)
    new = lambda: "".join(rng.choice("AaÑ1") for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 8, 9, 13]))) + rng.choice(["", " "])
    items = sorted({new() for _ in range(60)})
    boms = [new() for _ in range(150)] + ["QQQQQQQQQ", "QQQQQQQQQ "]
    found = suggest_code_corrections(
        spark.createDataFrame([("P", i, m) for i, m in enumerate(boms)], "product_id string, line_no int, material_id string"),
        spark.createDataFrame([(i, None) for i in items], "item_id string, item_desc string"),
    )
    known = {i.rstrip(" ") for i in items}
    want = set()
    for code, n in Counter(m.rstrip(" ") for m in boms).items():
        if code not in known:
            far = {i: edits(code, i.rstrip(" ")) for i in items}
            near = [(code, n, i, None, d) for i, d in far.items() if d == min(far.values()) <= 3]
            want |= set(near or [(code, n, None, None, None)])
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want and ("QQQQQQQQQ", 2, None, None, None) in want



def test_codes_that_only_share_parts_are_not_compared(spark):
    stored = spark.range(400).select(F.format_string("PLACA%05dEUR", F.col("id") * 101).alias("code"))
    asked = spark.range(400).select(F.format_string("PLACA%05dUSA", F.col("id") * 103 + 7).alias("code"))
    remainders = code_remainders(asked).withColumnRenamed("code", "asked")
    compared = remainders.join(code_remainders(stored), "remainder").select("asked", "code").distinct()
    near = asked.withColumnRenamed("code", "asked").crossJoin(stored).where(F.levenshtein("asked", "code") <= 3)
    assert near.join(compared, ["asked", "code"], "left_anti").isEmpty()
    # All 160,000 pairs have their first letters in common.
    assert compared.count() < 8_000


def test_an_order_and_product_with_many_lines_is_split(spark):
    lines = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("order_id"), F.lit("P ").alias("product_id"), F.lit("x" * 50).alias("d")
    )
    billing = spark.range(60_000).select(F.col("id").alias("order_id"), F.lit("P").alias("product_id"), F.lit(2).alias("qty"))
    run = new_run_dir(spark, "hot")
    lines.write.parquet(f"{run}/lines")
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        billed = billing.groupBy("order_id", "product_id").agg(F.sum("qty").alias("billed_qty"))
        joined = attach_billed(spark.read.parquet(f"{run}/lines"), billed)
        rows = joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert len(rows) == 60_000 and all(r["billed_qty"] == 2 for r in rows)
    assert "skew=true" in plan


def test_recovered_progress_is_written_and_the_rest_stays(spark, small_dir):
    t = Tables(spark, small_dir)
    result = jobs.recover_lost_progress(spark, t, new_run_dir(spark, "recover"))
    found = {r["id"]: r for r in spark.read.parquet(result.tables["recovered_progress"]).collect()}
    before = {r["id"]: r.asDict() for r in t["work_state"].collect()}
    after = {r["id"]: r.asDict() for r in spark.read.schema(schemas.WORK_STATE).parquet(result.tables["work_state"]).collect()}
    assert found and before.keys() == after.keys()
    for i, row in before.items():
        better = {k: found[i][k] for k in ("produced_qty", "target_qty")} if i in found else {}
        assert after[i] == row | better


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sorted_backlog_comes_in_order(spark, data_root, folder):
    rows = queries.sorted_backlog(spark, f"{data_root}/{folder}").select("order_id", "product_id", "process_id").collect()
    # NULL comes first; text sorts by its UTF-8 bytes.
    keys = [tuple((v is not None, v.encode() if isinstance(v, str) else v or 0) for v in r) for r in rows]
    assert len(keys) > 100 and keys == sorted(keys)
