"""Merging work items that were stored more than once for one order and stage.

The kept id of an item is the smallest one. All other tables follow a small table of (id, item_id, items), which
holds every stored id once, so no join meets an item's rows as a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged_ids(work_items: DataFrame) -> DataFrame:
    """(id, item_id, items): the id that each stored id is merged into, and how many rows its item has.

    Items are equal if order and stage are; a NULL stage counts as ''.
    """
    stage = F.coalesce("stage", F.lit(""))
    found = work_items.groupBy(F.col("order_id").alias("_order"), stage.alias("_stage")).agg(
        F.min("id").alias("item_id"), F.count(F.lit(1)).alias("items")
    )
    same_key = F.col("order_id").eqNullSafe(F.col("_order")) & stage.eqNullSafe(F.col("_stage"))
    return work_items.select("id", "order_id", "stage").join(found, same_key).select("id", "item_id", "items")


def merge_items(work_items: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept items, merged items with the id of the kept one as ``merged_into``)."""
    marked = work_items.join(ids.select("id", "item_id"), "id")
    kept = marked.where("id = item_id").select(*work_items.columns)
    return kept, marked.where("id != item_id").select(*work_items.columns, F.col("item_id").alias("merged_into"))


def merge_progress(work_state: DataFrame, ids: DataFrame) -> DataFrame:
    """Every progress row with ``item_id``, the id to store it under, and ``kept``, true for one row of each item.

    That is the row that got furthest: the largest produced quantity, NULL lowest, then the smallest id.
    Rows without a work item keep their id.
    """
    owned = work_state.join(ids.select("id", "item_id"), "id", "left")
    furthest = (
        owned.where("item_id is not null")
        .groupBy("item_id")
        .agg(F.max_by("id", F.struct("produced_qty", -F.col("id"))).alias("_furthest"))
        .select("_furthest")
    )
    kept = F.col("item_id").isNull() | F.col("_furthest").isNotNull()
    return owned.join(furthest, F.col("id") == F.col("_furthest"), "left").select(
        *work_state.columns, F.coalesce("item_id", "id").alias("item_id"), kept.alias("kept")
    )


def merge_history(work_history: DataFrame, ids: DataFrame) -> DataFrame:
    """The history with every entry under the kept id of its item; entries without a work item stay."""
    moved = ids.where("id != item_id").select(F.col("id").alias("work_item_id"), "item_id")
    return work_history.join(moved, "work_item_id", "left").withColumn(
        "work_item_id", F.coalesce("item_id", "work_item_id")
    ).select(*work_history.columns)


def merge_report(ids: DataFrame, work_items: DataFrame, work_state: DataFrame, work_history: DataFrame) -> DataFrame:
    """One row for each item of the merged tables: the stored rows that it came from, its progress and its history."""
    entries = work_history.groupBy(F.col("work_item_id").alias("id")).agg(F.count(F.lit(1)).alias("entries"))
    return (
        work_items.select("id", "order_id", F.coalesce("stage", F.lit("")).alias("stage"))
        .join(ids.where("id = item_id").select("id", "items"), "id")
        .join(work_state.select("id", "state", "produced_qty", "target_qty"), "id", "left")
        .join(entries, "id", "left")
        .select("id", "order_id", "stage", "items", "state", "produced_qty", "target_qty",
                F.coalesce("entries", F.lit(0)).alias("history_entries"))
    )


# The same report as a DuckDB statement.
MERGE_DUPLICATE_WORK_ITEMS_SQL = """
WITH ids AS (
  SELECT id, order_id, coalesce(stage, '') AS stage, min(id) OVER (PARTITION BY order_id, coalesce(stage, '')) AS item
  FROM work_items
), progress AS (
  SELECT item, state, produced_qty, target_qty FROM work_state JOIN ids USING (id)
  QUALIFY row_number() OVER (PARTITION BY item ORDER BY produced_qty DESC NULLS LAST, id) = 1
), entries AS (
  SELECT item, count(*) AS n FROM work_history h JOIN ids ON ids.id = h.work_item_id GROUP BY item
), items AS (
  SELECT item, order_id, stage, count(*) AS items FROM ids GROUP BY item, order_id, stage
)
SELECT item AS id, order_id, stage, items, state, produced_qty, target_qty, coalesce(n, 0) AS history_entries
FROM items LEFT JOIN progress USING (item) LEFT JOIN entries USING (item)
"""
