"""The change feed applied to old tables, and a stream of extracts that is stopped in every batch."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plantsync import schemas
from plantsync.operators import idsets
from plantsync.operators.changes import table_changes, written_table_changes
from plantsync.operators.backlog import open_backlog
from plantsync.plans import jobs
from plantsync.sources import Tables, new_run_dir
from plantsync.sources.sinks import materialize


def test_table_changes(spark):
    kind = "a long, b string, c string"
    before = [(1, "x", None), (2, "x", "1"), (3, "x", None), (4, "x", "y"), (5, "d", "d"), (5, "d", "d"), (None, "n", "n")]
    after = [(1, "x", None), (2, "x", "2"), (3, "x", "z"), (5, "d", "d"), (6, None, None), (None, "n", "n")]
    out = table_changes(spark.createDataFrame(before, kind), spark.createDataFrame(after, kind), ["a"])
    assert sorted(map(tuple, out.collect()), key=lambda r: r[1]) == [
        ("update", 2, "x", "2"), ("update", 3, "x", "z"), ("delete", 4, None, None), ("update", 5, "d", "d"), ("insert", 6, None, None)
    ]


@pytest.mark.parametrize("most", [idsets.MAX_WORDS_SENT, 0])
def test_changes_by_id_set_move_only_rows_that_both_tables_hold(spark, monkeypatch, most):
    monkeypatch.setattr(idsets, "MAX_WORDS_SENT", most)
    kind = "a long, b string, c string"
    before = [(i, "x", None) for i in range(200)] + [(300, "d", "d"), (300, "d", "d"), (301, "x", "x"), (None, "n", "1"), (-5, "x", "")]
    after = [(i, "x", "new" if i % 50 == 0 else None) for i in range(100, 400) if i != 301] + [(None, "n", "2"), (2**62, "x", "x")]
    run = new_run_dir(spark, "changes")
    before, after = (materialize(spark, spark.createDataFrame(rows, kind), run, n) for n, rows in (("old", before), ("new", after)))
    found = written_table_changes(before, after, "a", run, "shared")
    want = table_changes(before, after, ["a"])
    assert found.columns == want.columns
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, want.collect()))


def test_the_feed_compares_only_rows_that_stay(spark, small_dir):
    run = new_run_dir(spark, "feed")
    tables = Tables(spark, small_dir)
    jobs.cycle_change_feed(spark, tables, run)
    kept = spark.read.schema(schemas.WORK_ITEMS).parquet(f"{run}/purge/work_items.parquet").join(tables["work_items"], "id", "left_semi")
    shared = spark.read.parquet(f"{run}/work_items_shared_set.parquet")
    assert shared.agg(F.sum(F.bit_count("_bits"))).first()[0] == kept.count() < tables["work_items"].count()


def test_the_feed_turns_the_old_tables_into_the_new_ones(spark, odd_dir):
    run = new_run_dir(spark, "feed")
    tables = Tables(spark, odd_dir)
    result = jobs.cycle_change_feed(spark, tables, run)
    new = {name: f"{run}/purge" for name in ("work_items", "work_state", "work_history")} | {"board_recipes": f"{run}/recipes"}
    kinds = Counter()
    for name, keys in jobs.FEED_KEYS.items():
        changes = spark.read.parquet(result.tables[f"{name}_changes"])
        kinds.update((name, r["change"]) for r in changes.select("change").collect())
        keys_changed = changes.select(*(F.col(k).alias(f"_{k}") for k in keys))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        columns = schemas.REPORTING_TABLES[name].names
        followed = tables[name].join(keys_changed, same, "left_anti").select(*columns).unionByName(
            changes.where("change != 'delete'").select(*columns)
        )
        written = spark.read.schema(schemas.REPORTING_TABLES[name]).parquet(f"{new[name]}/{name}.parquet")
        assert Counter(map(tuple, followed.collect())) == Counter(map(tuple, written.collect())), name
    feed = Counter((r["table_name"], r["change"]) for r in spark.read.parquet(result.tables["change_feed"]).collect())
    assert feed == kinds and {("work_items", "insert"), ("work_items", "delete"), ("work_state", "update")} <= set(feed)


def test_a_sync_stores_and_moves_values_once(spark, small_dir):
    run = new_run_dir(spark, "once")
    tables = Tables(spark, small_dir)
    jobs.sync_work_items(spark, tables, run)
    found = spark.read.parquet(f"{run}/work_item_dispositions.parquet")
    assert found.where("(disposition = 'inserted') != (_sort is not null)").isEmpty()
    # The header's texts join the lines that are left when the billed ones are gone.
    assert "LeftSemi" in open_backlog(tables)._jdf.queryExecution().optimizedPlan().toString()
