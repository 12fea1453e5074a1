"""Runs that follow other runs, values at the edge of their types, and the tables that queries write.

All orders, items and recipes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plantsync import schemas
from plantsync.operators import recipes, reports, sync
from plantsync.plans import queries
from plantsync.sources import Tables, new_run_dir


def rows_of(spark, schema, *rows):
    """Rows given by name, all other columns null."""
    return spark.createDataFrame([tuple(r.get(name) for name in schema.names) for r in rows], schema)


def test_oversized_recipe_quantity_is_rejected_and_the_stored_row_stays(spark):
    board = spark.createDataFrame(
        [
            ("P", 1, "M", "placa", Decimal("12345678.5")), ("P", 1, "N", "placa", Decimal("2.0005")),
            ("P", 1, "O", "placa", Decimal("12345678.5")),
        ],
        "product_id string, line_no int, material_id string, material_desc string, material_qty decimal(18,6)",
    )
    stored = spark.createDataFrame([("P", "M", "placa", Decimal("7.000"))], schemas.BOARD_RECIPES)
    after, diff = recipes.upsert_recipes(board, stored)
    # Every source key appears with what happens to it.
    assert {r["material_id"]: r["action"] for r in diff.collect()} == {"M": "unchanged", "N": "insert", "O": "rejected"}
    assert {r["material_id"]: r["material_qty"] for r in after.collect()} == {"M": Decimal("7.000"), "N": Decimal("2.001")}
    rejected = {r["material_id"]: r["reason"] for r in recipes.recipe_rejects(board).collect()}
    assert rejected == dict.fromkeys("MO", "material_qty exceeds decimal(10,3)")


def test_hot_work_key_is_reduced_before_its_shuffle_and_split_after(spark):
    t = Tables(spark, None)
    order = F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id"))
    backlog = spark.range(60_000).select(
        order.alias("order_id"), F.lit("A").alias("status"), F.lit(dt.datetime(2026, 1, 1)).alias("order_date"),
        F.lit(dt.datetime(2026, 2, 1)).alias("due_date"), F.lit("m").alias("memo"), F.concat(F.lit("P"), "id").alias("product_id"),
        F.lit(5).cast("decimal(18,3)").alias("ordered_qty"), F.lit(0).cast("decimal(18,3)").alias("billed_qty"),
        F.lit(5).cast("decimal(18,3)").alias("pending_qty"), F.lit(1).cast("decimal(18,2)").alias("unit_price"),
        F.lit("l").alias("line_desc"), F.lit("c").alias("customer_name"), F.lit("X").alias("process_id"),
        F.lit("CORTE").alias("stage"), F.lit("d").alias("process_desc"), F.lit(1.0).alias("run_time"),
    )
    path = new_run_dir(spark, "hot")
    backlog.write.parquet(path)
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        found = sync.work_item_dispositions(spark.read.parquet(path), t["work_items"])
        counts = {r["disposition"]: r["count"] for r in found.groupBy("disposition").count().collect()}
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    keys = len({1 if i % 3 == 0 else i for i in range(60_000)})
    assert counts == {"inserted": keys, "duplicate": 60_000 - keys}
    assert "skew=true" in plan


def test_missing_column_of_an_extract_is_an_error(spark):
    folder = new_run_dir(spark, "short")
    spark.createDataFrame([(1, "P")], "doc_id long, product_id string").write.parquet(f"{folder}/billing_lines.parquet")
    with pytest.raises(ValueError, match="billed_qty"):
        Tables(spark, folder)["billing_lines"]


def test_very_large_demand_and_run_times(spark):
    pending = spark.createDataFrame([("P", Decimal(10**16)), ("P", Decimal("0.5"))], "product_id string, pending_qty decimal(20,3)")
    board = spark.createDataFrame([("P", "M", Decimal("2.000001"))], "product_id string, material_id string, material_qty decimal(18,6)")
    found = reports.board_demand(pending, board).first()
    assert found["demand"] == Decimal("20000010000000001.000001")
    steps = spark.createDataFrame([("S", Decimal(1000), 1e12), ("S", Decimal(1000), 2.0)], "stage string, pending_qty decimal(18,3), run_time double")
    assert tuple(reports.stage_work_hours(steps).first()) == ("S", 2, 1, Decimal("2.000000"))


def test_queries_write_the_next_tables(spark, small_dir):
    t = Tables(spark, small_dir)
    removed = queries.purge_completed(spark, small_dir)
    assert set(r["table_name"] for r in removed.select("table_name").distinct().collect()) <= {"work_items", "work_state"}
    seeded = queries.seed_work_state(spark, small_dir)
    for query in (seeded, queries.dedup_board_recipes(spark, small_dir)):
        written = query.inputFiles()[0].rsplit("/", 2)[0]
        name = "work_state" if query is seeded else "board_recipes"
        rows = spark.read.parquet(f"{written}/{name}.parquet").count()
        assert rows == (seeded.count() if query is seeded else query.where("kept").count())
    items = {r["id"] for r in removed.where("table_name = 'work_items'").collect()}
    history = queries.work_history_purge(spark, small_dir)
    expected = t["work_history"].where(F.col("work_item_id").isin(list(items))).count()
    assert history.columns == ["history_id", "work_item_id"] and history.count() == expected
