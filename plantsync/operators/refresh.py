"""Bringing stored work items up to date with the current backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantsync.operators.sync import WORK_ITEM_COLUMNS, WORK_KEY, WORK_STATE_COLUMNS, seed_work_state

_KEPT = ("id", *WORK_KEY)
_VALUES = [c for c in WORK_ITEM_COLUMNS if c not in _KEPT]


def refresh_items(work_items: DataFrame, current: DataFrame, backlog: DataFrame) -> DataFrame:
    """Stored items with today's values, what happened to each (``action``), and whether its ordered quantity changed.

    ``current`` has the row that a first load would insert for each (order, stage). An item with such a row takes
    its values: ``updated`` or ``unchanged``. One whose stage is known, but whose key is no longer in the backlog
    at all, has nothing pending: ``closed``. Others stay, as those that the load skips or rejects.
    """
    stage = F.coalesce("stage", F.lit(""))
    now = current.select(
        F.col("order_id").alias("_order"), F.col("stage").alias("_stage"), F.struct(*_VALUES).alias("_now")
    )
    live = backlog.select(F.col("order_id").alias("_order"), F.col("stage").alias("_stage")).distinct()
    # Every current row is one of the backlog, so the items meet both in one join.
    live = live.join(now, ["_order", "_stage"], "left")
    joined = work_items.join(live, (F.col("order_id") == F.col("_order")) & (stage == F.col("_stage")), "left")
    known = F.col("_now").isNotNull()
    closed = ~known & (stage != "") & F.col("_stage").isNull()
    action = (
        F.when(known & ~F.struct(*_VALUES).eqNullSafe(F.col("_now")), "updated")
        .when(closed, "closed")
        .otherwise("unchanged")
    )
    fresh = {c: F.when(known, F.col(f"_now.{c}")).otherwise(F.col(c)) for c in _VALUES}
    fresh["pending_qty"] = F.when(closed, F.lit(0)).otherwise(fresh["pending_qty"])
    reordered = known & ~F.col("ordered_qty").eqNullSafe(F.col("_now.ordered_qty"))
    return joined.select(
        *(fresh.get(c, F.col(c)).alias(c) for c in WORK_ITEM_COLUMNS), action.alias("action"), reordered.alias("reordered")
    )


def refresh_progress(refreshed: DataFrame, work_state: DataFrame) -> DataFrame:
    """The next progress rows: seeded, with the new target where an item's ordered quantity changed."""
    targets = refreshed.where("reordered").select("id", F.col("ordered_qty").alias("_target"), F.lit(True).alias("_new"))
    target = F.when(F.col("_new"), F.col("_target")).otherwise(F.col("target_qty"))
    seeded = seed_work_state(refreshed, work_state)
    return seeded.join(targets, "id", "left").withColumn("target_qty", target).select(*WORK_STATE_COLUMNS)


# The refreshed items as a DuckDB statement. It needs the rows of a first load as ``first_load``, the backlog as
# ``open_backlog`` and the rows that a sync inserts as ``inserted``.
REFRESH_WORK_ITEMS_SQL = f"""
WITH stored AS (
  SELECT w.id, w.order_id, w.stage, c.order_id IS NOT NULL AS known,
         coalesce(w.stage, '') != '' AND (w.order_id, w.stage) NOT IN (SELECT (order_id, stage) FROM open_backlog) AS gone,
         struct_pack({", ".join(f"{c} := w.{c}" for c in _VALUES)}) AS before,
         struct_pack({", ".join(f"{c} := c.{c}" for c in _VALUES)}) AS today
  FROM work_items w LEFT JOIN first_load c ON c.order_id = w.order_id AND c.stage = coalesce(w.stage, '')
), refreshed AS (
  SELECT id, order_id, stage, CASE WHEN known THEN today ELSE before END AS v, NOT known AND gone AS closed,
         known AND before IS DISTINCT FROM today AS updated,
         known AND before.ordered_qty IS DISTINCT FROM today.ordered_qty AS reordered
  FROM stored
), items AS (
  SELECT id, order_id, stage, unnest(v), reordered, closed,
         CASE WHEN updated THEN 'updated' WHEN closed THEN 'closed' ELSE 'unchanged' END AS action
  FROM refreshed
  UNION ALL BY NAME
  SELECT *, false AS reordered, false AS closed, 'inserted' AS action FROM inserted
)
SELECT {", ".join("CASE WHEN closed THEN 0 ELSE pending_qty END" if c == "pending_qty" else f"i.{c}" for c in WORK_ITEM_COLUMNS)},
       CASE WHEN reordered OR s.produced_qty IS NULL OR s.target_qty IS NULL THEN ordered_qty ELSE s.target_qty END,
       action
FROM items i LEFT JOIN work_state s ON s.id = i.id
"""
