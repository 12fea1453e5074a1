"""Properties of the jobs over the small test tables: replay, restart, invariance, plans."""

from __future__ import annotations

from pyspark.sql import functions as F
from plantsync.operators import backlog as bl
from plantsync.operators import sync
from plantsync.plans import jobs, queries
from plantsync.sources import Tables, new_run_dir
from tests.helpers import multiset


def test_sync_inserts_one_row_per_new_key_without_gaps(spark, small_dir):
    t = Tables(spark, small_dir)
    stored = t["work_items"]
    last = sync.last_stored_id(stored)
    nxt = queries.sync_work_items(spark, small_dir)
    new = nxt.where(F.col("id") > last)
    keys = sync.new_work_item_keys(bl.open_backlog(t), stored)
    ids = sorted(r.id for r in new.select("id").collect())
    assert ids == list(range(last + 1, last + 1 + len(ids)))
    assert new.select("order_id", "stage").distinct().count() == len(ids)
    assert len(ids) <= keys.count()
    assert nxt.count() == stored.count() + len(ids)


def test_second_sync_changes_nothing(spark, small_dir):
    first = queries.sync_work_items(spark, small_dir)
    second = queries.replay_work_item_sync(spark, small_dir)
    assert multiset(first.collect()) == multiset(second.collect())


def test_first_run_numbers_from_one(spark, small_dir):
    df = queries.sync_work_items_first_run(spark, small_dir)
    ids = sorted(r.id for r in df.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_recipe_replay_reports_no_changes(spark, small_dir):
    again = queries.replay_recipe_sync(spark, small_dir)
    assert {r.action for r in again.collect()} <= {"unchanged", "target_only"}


def test_recipe_sync_one_row_per_key(spark, odd_dir):
    df = queries.sync_recipes(spark, odd_dir)
    assert df.count() == df.select("product_id", "material_id").distinct().count()


def test_fixpoint_ends_with_a_quiet_cycle(spark, odd_dir):
    rows = queries.run_cycles_to_fixpoint(spark, odd_dir).orderBy("cycle").collect()
    counts = [tuple(r)[1:] for r in rows]
    assert all(v == 0 for v in counts[-1])
    assert all(any(v > 0 for v in c) for c in counts[:-1])


def test_backlog_ignores_input_partitioning(spark, odd_dir):
    t = Tables(spark, odd_dir)
    shuffled = t.with_tables(
        order_lines=t["order_lines"].repartition(5, "line_no"),
        billing_lines=t["billing_lines"].repartition(3),
    )
    assert multiset(bl.open_backlog(t).collect()) == multiset(bl.open_backlog(shuffled).collect())


def test_dispositions_cover_every_row(spark, odd_dir):
    summary = queries.work_item_load_summary(spark, odd_dir).first()
    assert summary.inserted + summary.skipped_stage + summary.duplicate + summary.rejected == summary.processed
    assert summary.processed == queries.open_backlog(spark, odd_dir).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_or_cartesian_product(spark, small_dir):
    for name in ["open_backlog", "work_item_dispositions", "board_bom", "recipe_changes", "purge_completed", "board_demand"]:
        plan = _plan(getattr(queries, name)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(queries.open_orders(spark, small_dir))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(order_id,13215)" in plan


def test_first_row_per_key_plans_use_no_window(spark, small_dir):
    for name in ["first_row_per_work_key", "last_bom_row_per_key"]:
        plan = _plan(getattr(queries, name)(spark, small_dir))
        assert "Window" not in plan, name


def test_cycle_counts_agree_with_the_reports(spark, odd_dir):
    counts = queries.run_cycle(spark, odd_dir).first()
    load = queries.work_item_load_summary(spark, odd_dir).first()
    recipes = queries.recipe_change_summary(spark, odd_dir).first()
    assert counts.items_inserted == load.inserted
    assert (counts.recipes_inserted, counts.recipes_updated) == (recipes.inserted, recipes.updated)
    # Every purged item had exactly one (done) progress row.
    assert counts.items_removed == counts.state_removed


def test_recipe_job_summary_matches_the_report(spark, odd_dir):
    out = new_run_dir(spark, "recipe_summary")
    jobs.sync_recipes(spark, Tables(spark, odd_dir), out)
    written = spark.read.parquet(f"{out}/recipe_change_summary.parquet").collect()
    assert [tuple(r) for r in written] == [tuple(r) for r in queries.recipe_change_summary(spark, odd_dir).collect()]
