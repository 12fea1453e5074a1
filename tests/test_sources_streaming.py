"""Sources, sinks and the incremental runner's restart rules."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from plantsync import schemas
from plantsync.plans import jobs
from plantsync.sources import Tables, append_jdbc, new_run_dir, read_jdbc, read_target, write_snapshot
from tests.helpers import multiset


def test_missing_target_reads_empty_and_typed(spark):
    df = read_target(spark, new_run_dir(spark, "absent"), "work_items")
    assert df.count() == 0 and df.schema == schemas.WORK_ITEMS


def test_snapshot_refuses_an_existing_location(spark):
    out = new_run_dir(spark, "snap")
    df = spark.createDataFrame([(1,)], "x int")
    write_snapshot(df, out, "t")
    with pytest.raises(Exception):
        write_snapshot(df, out, "t")


def test_declared_schema_rejects_a_type_mismatch(spark):
    out = new_run_dir(spark, "mismatch")
    spark.createDataFrame([("x", "y")], "order_id string, status string").write.parquet(f"{out}/sales_orders.parquet")
    with pytest.raises(Exception):
        Tables(spark, out)["sales_orders"].collect()


def test_jdbc_round_trip_with_partitioned_read(spark, small_dir):
    # An embedded in-memory database of this process only: no server, no port.
    url = f"jdbc:derby:memory:plantsync{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    orders = Tables(spark, small_dir)["sales_orders"].select("order_id", "status", "customer_id")
    append_jdbc(orders, url, "SALES_ORDERS", props)
    bounds = orders.agg(F.min("order_id"), F.max("order_id")).first()
    back = read_jdbc(spark, url, "SALES_ORDERS", props, "order_id", bounds[0], bounds[1], 4)
    back = back.select(*[F.col(c.upper()).alias(c) for c in orders.columns])
    assert back.rdd.getNumPartitions() == 4
    assert multiset(back.collect()) == multiset(orders.collect())


def test_command_line_runs_a_job(spark, small_dir):
    from plantsync.__main__ import main

    report = main(["recipes", "--tables", small_dir])
    assert report["counts"]["recipes_inserted"] >= 0
    assert spark.read.parquet(f"{report['location']}/board_recipes.parquet").count() > 0


def test_command_line_takes_the_site_list_of_corrections(spark, small_dir, tmp_path):
    from plantsync.__main__ import main

    board = spark.read.parquet(main(["recipes", "--tables", small_dir])["tables"]["board_recipes"])
    stored = {r[0] for r in spark.read.parquet(f"{small_dir}/board_recipes.parquet").select("material_id").collect()}
    code = next(r[0] for r in board.select("material_id").distinct().collect() if r[0] not in stored)
    (tmp_path / "codes.csv").write_text(f"old,new\n{code},NEWCODE\n")
    report = main(["recipes", "--tables", small_dir, "--corrections", str(tmp_path / "codes.csv")])
    found = {r[0] for r in spark.read.parquet(report["tables"]["board_recipes"]).select("material_id").collect()}
    assert "NEWCODE" in found and code not in found


def test_purge_cascades_to_history(spark):
    from plantsync.sources import Tables

    items = spark.createDataFrame([(1, 5, "2020-01-01"), (2, 5, "2020-01-01")], "id long, order_id long, due_date string")
    items = items.select(*[F.col(f.name) if f.name in items.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in schemas.WORK_ITEMS.fields])
    state = spark.createDataFrame([(1, "LISTO"), (2, "EN PROCESO")], "id long, state string")
    state = state.select(*[F.col(f.name) if f.name in state.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in schemas.WORK_STATE.fields])
    history = spark.createDataFrame([(i, item, *[None] * 5) for i, item in ((10, 1), (11, 2), (12, 7))], schemas.WORK_HISTORY)
    t = Tables(spark, None, {"work_items": items, "work_state": state})
    res = jobs.purge_completed(spark, t, new_run_dir(spark, "purge_history"), "2026-12-31", work_history=history)
    kept = spark.read.parquet(res.tables["work_history"])
    assert sorted(r.history_id for r in kept.collect()) == [11, 12]  # item 1 purged; orphan history 12 stays
    assert res.counts == {"work_items_removed": 1, "work_state_removed": 1, "work_history_removed": 1}


def test_append_and_ensure_table(spark):
    from plantsync.sources import append_rows, ensure_table

    out = new_run_dir(spark, "append")
    ensure_table(spark, out, "board_recipes", schemas.BOARD_RECIPES)
    ensure_table(spark, out, "board_recipes", schemas.BOARD_RECIPES)  # present: left alone
    rows = spark.createDataFrame([("P", "M", "d", None)], schemas.BOARD_RECIPES)
    append_rows(rows, out, "board_recipes")
    append_rows(rows, out, "board_recipes")
    assert read_target(spark, out, "board_recipes").count() == 2


def test_loaded_tables_keep_their_rules_and_quarantine_the_rest(spark, odd_dir):
    from plantsync.operators.checks import target_constraint_violations
    from plantsync.sources import append_rows

    tables, run = Tables(spark, odd_dir), new_run_dir(spark, "load")
    # Made up: a recipe whose code is too long for the table.
    long = spark.createDataFrame([("P" * 256, "M", None, None)], schemas.BOARD_RECIPES)
    tables = tables.with_tables(board_recipes=tables["board_recipes"].unionByName(long))
    result = jobs.load_reporting_tables(spark, tables, run)
    loaded = Tables(spark, f"{run}/loaded")
    names = ("work_items", "work_state", "board_recipes")
    assert target_constraint_violations(*(loaded[name] for name in names)).count() == 0
    reasons = set()
    for name in names:
        apart = spark.read.parquet(f"{run}/{name}_quarantined.parquet")
        reasons |= {r["outcome"] for r in apart.select("outcome").distinct().collect()}
        both = loaded[name].unionByName(apart.drop("outcome"))
        assert both.exceptAll(tables[name]).count() == 0 and both.count() == tables[name].count()
    assert reasons == {"too_long", "duplicate_key", "orphan"}
    # A new progress row that names no state is pending; a NULL state stays NULL.
    append_rows(spark.createDataFrame([(-1, 5)], "id long, target_qty int"), f"{run}/loaded", "work_state")
    append_rows(spark.createDataFrame([(-2, None)], "id long, state string"), f"{run}/loaded", "work_state")
    new = spark.read.parquet(result.tables["work_state"]).where("id < 0").orderBy("id").select("id", "state", "target_qty")
    assert [tuple(r) for r in new.collect()] == [(-2, None, None), (-1, "PENDIENTE", 5)]
