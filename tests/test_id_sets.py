"""Compact id sets, and the jobs that tell rows apart by them instead of shuffling whole tables."""

from __future__ import annotations

import glob
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plantsync import schemas
from plantsync.operators import idsets, sync
from plantsync.operators.backlog import open_backlog, written_open_backlog
from plantsync.operators.dedup import with_row_ids
from plantsync.operators.running import running_totals
from plantsync.plans import jobs
from plantsync.sources.sinks import materialize, new_run_dir
from plantsync.sources.tables import Tables
from tests.helpers import multiset
from tests.test_edge_cases import _backlog_rows, _row


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("hashpartitioning")


@pytest.mark.parametrize("most", [idsets.MAX_WORDS_SENT, 0])
def test_id_set_holds_any_ids(spark, monkeypatch, most):
    monkeypatch.setattr(idsets, "MAX_WORDS_SENT", most)
    members = [0, 63, 64, 127, -1, -64, 5_000_000_000, 2**63 - 1, -(2**63), None, 63]
    others = [1, 62, 65, -2, 4_999_999_999, None]
    id_set = idsets.write_id_set(spark.createDataFrame([(i,) for i in members], "n long"), "n", new_run_dir(spark, "ids"), "set")
    rows = spark.createDataFrame([(i,) for i in members + others], "n long")
    found = {(r["n"], r["held"]) for r in idsets.mark_members(rows, "n", id_set, "held").collect()}
    assert found == {(i, i is not None and i in members) for i in members + others}


def test_seeding_finds_items_without_progress_by_a_set(spark, odd_dir):
    t = Tables(spark, odd_dir)
    items = t["work_items"].unionByName(t["work_items"].limit(3).withColumn("id", F.lit(None).cast("long")))
    state = t["work_state"]
    want = sync.seed_work_state(items, state, with_change=True)
    got = sync.seed_work_state(items, state, True, idsets.write_id_set(state, "id", new_run_dir(spark, "seed"), "set"))
    assert "LeftAnti" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert multiset(got.collect()) == multiset(want.collect())


def test_written_dispositions_equal_those_by_key(spark, odd_dir):
    rows = [
        _row(1, "P1", "R1", "CALADO", qty="3000000000"),  # unstorable, first
        _row(1, "P2", "R1", "CALADO"),
        _row(1, "P3", "R1", "CALADO", qty="3000000000"),  # unstorable, after the inserted row
        _row(2, "P1", "R1", "CALADO"),
        _row(2, "P1", "R1", "CALADO", qty="3000000000"),  # unstorable, key stored
        _row(3, "P1", "R9", " embalado "),
        _row(4, "P1", "R1", "PEGADO"),
        _row(4, "P1", "R1", "PEGADO"),
        _row(5, "P1", "R1", "PEGADO", qty="3000000000"),
        _row(None, "P1", "R1", "PEGADO"),
        _row(6, "P1", "R1", None),
    ]
    stored = spark.createDataFrame([(7, 2, "CALADO")], "id long, order_id long, stage string")
    stored = spark.createDataFrame([], schemas.WORK_ITEMS).unionByName(stored, allowMissingColumns=True)
    cases = [(_backlog_rows(spark, rows), stored), (open_backlog(Tables(spark, odd_dir)), Tables(spark, odd_dir)["work_items"])]
    for backlog, items in cases:
        run = new_run_dir(spark, "dispositions")
        backlog = materialize(spark, with_row_ids(backlog), run, "backlog")
        found = sync.written_dispositions(backlog, items, run)
        shown = ["order_id", "product_id", "process_id", "stage", "storable", "disposition"]
        want = sync.work_item_dispositions(backlog.drop("_rid"), items).select(*shown)
        assert multiset(found.select(*shown).collect()) == multiset(want.collect())


def test_backlog_by_sets_equals_that_by_joins(spark, odd_dir):
    t = Tables(spark, odd_dir)
    got = written_open_backlog(t, new_run_dir(spark, "backlog"))
    # Lines and bills of closed orders are left out without a join of whole tables.
    assert "LeftSemi" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert multiset(got.collect()) == multiset(open_backlog(t).collect())


def test_backlog_by_sets_needs_no_bloom_filters_of_orders_and_documents(spark):
    rows = {
        "sales_orders": [{"order_id": n, "status": status, "customer_id": 1} for n, status in ((20000, "A "), (20001, "C"))],
        "order_lines": [{"order_id": n, "line_no": 1, "product_id": "BX1", "qty": Decimal(5)} for n in (20000, 20001, 20002)],
        "billing_docs": [{"doc_id": 7, "doc_type": kind, "order_id": 20000} for kind in "FS"],
        "billing_lines": [{"doc_id": 7, "product_id": "BX1 ", "billed_qty": Decimal(2)}],
    }
    location = new_run_dir(spark, "tables")
    for name in (*rows, "customer_accounts", "routings", "processes"):
        materialize(spark, spark.createDataFrame(rows.get(name, []), schemas.ALL_TABLES[name]), location, name)
    # With these settings small tables are planned as large ones are.
    large = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    }
    before = {key: spark.conf.get(key) for key in large}
    try:
        for key, value in large.items():
            spark.conf.set(key, value)
        got = written_open_backlog(Tables(spark, location), new_run_dir(spark, "backlog"))
        found = [tuple(r) for r in got.select("order_id", "status", "pending_qty", "stage").collect()]
        plan = got._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    filtered = set(re.findall(r"might_contain\(.*?xxhash64\((\w+)#", plan))
    assert not filtered & {"order_id", "doc_id"}
    assert found == [(20000, "A ", 3, "OTRO")]


def test_repeated_cycles_write_the_backlog_once(spark, small_dir):
    run = new_run_dir(spark, "fixpoint")
    assert jobs.run_cycles_to_fixpoint(spark, Tables(spark, small_dir), run).count() > 1
    assert len(glob.glob(f"{run}/**/open_backlog.parquet", recursive=True)) == 1


def test_running_totals_group_only_keys_that_reach_into_other_ranges(spark):
    # Key 0 spans several ranges; all others are short.
    rows = spark.range(4000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id") % 500).alias("k"), F.col("id").alias("n"))
    run = new_run_dir(spark, "running")
    found = running_totals(rows, ["k"], [F.col("n")], {"total": ("sum", F.col("n"))}, run)
    sums, want = {}, set()
    for k, n in sorted(map(tuple, rows.collect())):
        sums[k] = sums.get(k, 0) + n
        want.add((k, n, sums[k]))
    assert set(map(tuple, found.collect())) == want
    assert "_last" in found._jdf.queryExecution().optimizedPlan().toString()
