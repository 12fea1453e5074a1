"""The work queue of each production stage, what it means for orders, and the flow of work through the stages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantsync.functions.dates import EPOCH_TEXT, parse_iso_date
from plantsync.operators.retention import is_done
from plantsync.operators.running import running_totals


def known_due_date(column: str = "due_date") -> Column:
    """The stored due date, NULL where it can't be read or is the day that stands for a missing one."""
    return F.nullif(parse_iso_date(column), F.lit(EPOCH_TEXT).cast("date"))


def work_hours() -> Column:
    """Hours of a work item, from its pending quantity and the hours per thousand units; NULL counts as 0."""
    product = F.coalesce(F.col("pending_qty").cast("long") * F.col("run_time"), F.lit(0).cast("long"))
    return product.cast("decimal(19,0)") * F.lit(Decimal("0.001"))


def production_queue(work_items: DataFrame, work_state: DataFrame, run_dir: str) -> DataFrame:
    """Every open work item's place in the queue of its stage by due date, and the hours of work before it.

    There are few stages, so each queue holds a large part of all items; its running sum is split over tasks.
    """
    done = work_state.where(is_done()).select("id")
    waiting = work_items.join(done, "id", "left_anti").select(
        "id", F.coalesce("stage", F.lit("")).alias("stage"), known_due_date().alias("due"), work_hours().alias("hours")
    )
    totals = {"position": ("sum", F.lit(1).cast("long")), "hours_through": ("sum", F.col("hours"))}
    queued = running_totals(waiting, ["stage"], [F.asc_nulls_last("due"), F.asc("id")], totals, run_dir)
    return queued.select(
        "id", "stage", "due", "position", F.col("hours").cast("decimal(38,3)").alias("hours"),
        (F.col("hours_through") - F.col("hours")).cast("decimal(38,3)").alias("hours_ahead"),
    )


def finished_on(work_history: DataFrame) -> DataFrame:
    """(id, finished): when each work item was first reported done."""
    done = work_history.where(F.col("work_item_id").isNotNull() & is_done())
    return done.groupBy(F.col("work_item_id").alias("id")).agg(F.min("changed_at").alias("finished"))


def order_delivery_forecast(
    queue: DataFrame, work_items: DataFrame, work_history: DataFrame, as_of: dt.date, days: int = 365
) -> DataFrame:
    """When each order with open work leaves production, from its places in ``production_queue`` and each stage's pace.

    A stage's pace is the number of its items first done in the last ``days`` days. An item waits until the stage has done
    all items up to its place; an order waits for its last item, and for ever (NULL) if a stage has done nothing.
    """
    first = F.date_sub(F.lit(as_of), days - 1)
    recent = finished_on(work_history).where(F.to_date("finished").between(first, F.lit(as_of)))
    pace = work_items.join(recent, "id", "left_semi").groupBy(F.coalesce("stage", F.lit("")).alias("stage")).agg(
        F.count("*").alias("pace")
    )
    wait = F.ceil(F.col("position").cast("decimal(20,0)") * days / F.col("pace")).cast("long")
    waiting = queue.join(work_items.select("id", "order_id"), "id").join(pace, "stage", "left").withColumn("wait", wait)
    orders = waiting.groupBy("order_id").agg(
        F.count("*").alias("open_items"),
        F.when(F.count("wait") == F.count("*"), F.max("wait")).alias("wait_days"),
        F.min("due").alias("due"),
    )
    late = F.date_diff(F.lit(as_of), "due") + F.col("wait_days")
    return orders.withColumn("late_days", late.cast("long"))


def stage_flow_by_day(work_items: DataFrame, work_history: DataFrame) -> DataFrame:
    """Per stage, state and day with a change: items that entered and left the state, and those in it at the end of the day.

    An item's state at the end of a day is that of its latest history entry until then, by time and then entry number.
    """
    entries = work_history.where("work_item_id is not null and state is not null")
    latest = F.max(F.struct("changed_at", "history_id", F.rtrim("state").alias("state")))
    ends = entries.groupBy(F.col("work_item_id").alias("id"), F.to_date("changed_at").alias("day")).agg(latest["state"].alias("state"))
    # One row for each item and day is left, so an item with very many entries is small by now.
    before = F.lag("state").over(Window.partitionBy("id").orderBy("day"))
    moved = ends.withColumn("before", before).where("before is null or before != state")
    stages = work_items.select("id", F.coalesce("stage", F.lit("")).alias("stage"))
    steps = F.array(F.struct("state", F.lit(1).alias("step")), F.struct(F.col("before").alias("state"), F.lit(-1).alias("step")))
    per_day = (
        moved.join(stages, "id").select("stage", "day", F.inline(steps)).where("state is not null")
        .groupBy("stage", "state", "day")
        .agg(F.count_if(F.col("step") > 0).alias("entered"), F.count_if(F.col("step") < 0).alias("exited"))
    )
    so_far = Window.partitionBy("stage", "state").orderBy("day")
    return per_day.withColumn("items", F.sum(F.col("entered") - F.col("exited")).over(so_far))


# The same result as a DuckDB statement.
PRODUCTION_QUEUE_SQL = r"""
WITH waiting AS (
  SELECT id, coalesce(stage, '') AS stage,
         nullif(CASE WHEN regexp_matches(trim(due_date, E' \t\n\r'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     THEN TRY_CAST(trim(due_date, E' \t\n\r') AS DATE) END, DATE '1970-01-01') AS due,
         coalesce(pending_qty::BIGINT * run_time, 0) AS thousandths
  FROM work_items w
  WHERE NOT EXISTS (SELECT 1 FROM work_state s WHERE s.id = w.id AND rtrim(s.state) = 'LISTO')
)
SELECT id, stage, due, row_number() OVER places AS position, thousandths / 1000 AS hours,
       (sum(thousandths) OVER places - thousandths) / 1000 AS hours_ahead
FROM waiting WINDOW places AS (PARTITION BY stage ORDER BY due NULLS LAST, id)
"""

ORDER_DELIVERY_FORECAST_SQL = f"""
WITH queue AS ({PRODUCTION_QUEUE_SQL}),
done AS (
  SELECT work_item_id AS id, min(changed_at) AS finished FROM work_history WHERE rtrim(state) = 'LISTO' GROUP BY 1
),
pace AS (
  SELECT coalesce(w.stage, '') AS stage, count(*) AS pace FROM work_items w JOIN done d USING (id)
  WHERE d.finished::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' GROUP BY 1
),
waits AS (
  SELECT w.order_id, q.due, (q.position * 365 + p.pace - 1) // p.pace AS wait
  FROM queue q JOIN work_items w USING (id) LEFT JOIN pace p ON p.stage = q.stage
)
SELECT order_id, count(*) AS open_items, CASE WHEN count(wait) = count(*) THEN max(wait) END AS wait_days, min(due) AS due,
       DATE '2026-12-31' - min(due) + CASE WHEN count(wait) = count(*) THEN max(wait) END AS late_days
FROM waits GROUP BY order_id
"""

STAGE_FLOW_BY_DAY_SQL = """
WITH ends AS (
  SELECT h.work_item_id AS id, coalesce(w.stage, '') AS stage, h.changed_at::DATE AS day, rtrim(h.state) AS state
  FROM work_history h JOIN work_items w ON w.id = h.work_item_id WHERE h.state IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY h.work_item_id, h.changed_at::DATE ORDER BY h.changed_at DESC, h.history_id DESC) = 1
),
moved AS (SELECT *, lag(state) OVER (PARTITION BY id ORDER BY day) AS before FROM ends),
steps AS (
  SELECT stage, state, day, 1 AS entered, 0 AS exited FROM moved WHERE before IS DISTINCT FROM state
  UNION ALL SELECT stage, before, day, 0, 1 FROM moved WHERE before != state
)
SELECT stage, state, day, sum(entered) AS entered, sum(exited) AS exited,
       sum(sum(entered) - sum(exited)) OVER (PARTITION BY stage, state ORDER BY day) AS items
FROM steps GROUP BY stage, state, day
"""
