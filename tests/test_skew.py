"""Hot keys: one order holds a third of all order lines, one document a third of all billing lines.

The tables are derived from the small test tables with Spark and written to a
fresh folder; adaptive execution is forced to split skewed partitions, and the
results must still equal the SQL statements.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantsync.plans import queries
from plantsync.plans.oracle import ORACLE_SQL
from plantsync.sources import Tables, new_run_dir
from tests.helpers import duckdb_rows, multiset

HOT_QUERIES = [
    "billed_totals",
    "open_backlog",
    "allot_billing_to_lines",
    "line_lead_times",
    "work_item_dispositions",
    "assign_work_item_ids",
    "first_row_per_work_key",
    "sync_work_items",
    "board_demand",
    "customer_backlog",
    "dedup_board_recipes",
    "recipe_change_summary",
    "sync_recipes",
]


@pytest.fixture(scope="module")
def hot_dir(spark, small_dir):
    t = Tables(spark, small_dir)
    hot_order = (
        t["sales_orders"]
        .where((F.rtrim("status") == "A") & (F.col("order_id") >= 13215) & ~F.col("order_id").isin(13344, 13388, 13427, 13433))
        .agg(F.min("order_id"))
        .first()[0]
    )
    hot_doc = (
        t["billing_docs"].where((F.col("order_id") == hot_order) & (F.col("doc_type") == "F")).agg(F.min("doc_id")).first()[0]
    )
    out = new_run_dir(spark, "hot_keys")
    lines = t["order_lines"].withColumn(
        "order_id", F.when(F.xxhash64("line_no", "product_id", "order_id") % 3 == 0, F.lit(hot_order)).otherwise(F.col("order_id"))
    )
    billing = t["billing_lines"].withColumn(
        "doc_id", F.when(F.xxhash64("doc_id", "product_id") % 3 == 0, F.lit(hot_doc)).otherwise(F.col("doc_id"))
    )
    # A third of the stored recipes become copies of a single row.
    recipes = t["board_recipes"]
    first = recipes.orderBy("product_id", "material_id").limit(1).collect()[0]
    recipes = recipes.select(
        *[
            F.when(F.xxhash64(*recipes.columns) % 3 == 0, F.lit(first[c]).cast(recipes.schema[c].dataType))
            .otherwise(F.col(c))
            .alias(c)
            for c in recipes.columns
        ]
    )
    replaced = {"order_lines": lines, "billing_lines": billing, "board_recipes": recipes}
    for name in ["sales_orders", "customer_accounts", "order_lines", "routings", "processes", "billing_docs",
                 "billing_lines", "bom_lines", "item_master", "work_items", "work_state", "board_recipes"]:
        # Several files per table, so scans have several map tasks whose outputs a skewed partition can be split by.
        replaced.get(name, t[name]).repartition(8).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture()
def forced_skew_split(spark):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", HOT_QUERIES)
def test_hot_keys_give_the_same_result(spark, hot_dir, forced_skew_split, name):
    got = getattr(queries, name)(spark, hot_dir).collect()
    assert multiset(got) == multiset(duckdb_rows(hot_dir, ORACLE_SQL[name]))


def test_skewed_joins_are_split(spark, hot_dir, forced_skew_split):
    df = queries.open_backlog(spark, hot_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "skewed" in plan
