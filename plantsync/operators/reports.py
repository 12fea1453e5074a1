"""Run reports and reconciliation audits over the ERP extracts and reporting tables.

All are grouped aggregations or semi/anti joins: partial aggregation runs
map-side, so a hot key costs one partial row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantsync.functions.numbers import percent
from plantsync.functions.text import code_key
from plantsync.operators.sync import WORK_KEY, skipped_stage, stored_work_keys


def _count() -> F.Column:
    return F.count(F.lit(1))


# -- backlog sync reports ----------------------------------------------------


def backlog_order_profile(backlog: DataFrame) -> DataFrame:
    """Per order: distinct products (NULL as '') and step rows."""
    return backlog.groupBy("order_id").agg(
        F.count_distinct(F.coalesce(F.col("product_id"), F.lit(""))).alias("products"),
        _count().alias("steps"),
    )


def backlog_batch_totals(backlog: DataFrame, work_items: DataFrame) -> DataFrame:
    """One row: backlog rows, their distinct orders, distinct stored keys."""
    b = backlog.agg(_count().alias("backlog_rows"), F.count_distinct("order_id").alias("backlog_orders"))
    k = stored_work_keys(work_items).agg(_count().alias("stored_keys"))
    # Both sides are single-row aggregates.
    return b.crossJoin(k)


def load_counts() -> list[F.Column]:
    """The load report's counts over dispositions (plain counts, so usable in ``observe``)."""
    d = F.col("disposition")
    return [
        _count().alias("processed"),
        F.count_if(d == "inserted").alias("inserted"),
        F.count_if(d == "skipped_stage").alias("skipped_stage"),
        F.count_if(d == "duplicate").alias("duplicate"),
        F.count_if(d == "rejected").alias("rejected"),
    ]


def work_item_load_summary(dispositions: DataFrame) -> DataFrame:
    """One row: processed, each disposition's count and the insert percentage."""
    agg = dispositions.agg(*load_counts())
    return agg.withColumn("insert_percent", percent("inserted", "processed"))


def seed_counts(with_change: bool = False) -> list[F.Column]:
    """The seeding report's counts by action; with ``with_change``, also the resets that changed a row."""
    a = F.col("action")
    cols = [
        F.count_if(a == "inserted").alias("inserted"),
        F.count_if(a == "reset").alias("reset"),
        F.count_if(a == "untouched").alias("untouched"),
    ]
    if with_change:
        cols.append(F.count_if((a == "reset") & F.col("changed")).alias("reset_changed"))
    return cols


def seed_state_summary(next_state: DataFrame) -> DataFrame:
    """Rows of the next work_state by action; with a ``changed`` column, also
    the resets that really changed a row."""
    return next_state.agg(*seed_counts("changed" in next_state.columns))


def recipe_change_summary(diff: DataFrame, dedup_flags: DataFrame) -> DataFrame:
    a = F.col("action")
    counts = diff.agg(
        F.count_if(a == "insert").alias("inserted"),
        F.count_if(a == "update").alias("updated"),
        F.count_if(a == "unchanged").alias("unchanged"),
        F.count_if(a == "target_only").alias("target_only"),
    )
    dups = dedup_flags.agg(F.count_if(~F.col("kept")).alias("duplicates_removed"))
    return counts.crossJoin(dups)


def delete_summary(parts: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows removed from and kept in each table of a cascade delete."""
    out = None
    for name, (kept, removed) in parts.items():
        r = removed.agg(_count().alias("removed"))
        k = kept.agg(_count().alias("kept"))
        row = r.crossJoin(k).select(F.lit(name).alias("table_name"), "removed", "kept")
        out = row if out is None else out.unionByName(row)
    return out


# -- backlog audits -----------------------------------------------------------


def stage_workload(backlog: DataFrame) -> DataFrame:
    return backlog.groupBy("stage").agg(
        _count().alias("steps"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("pending_qty").cast("decimal(38,3)").alias("pending_qty"),
    )


def stage_work_hours(backlog: DataFrame) -> DataFrame:
    """Estimated hours of open work per stage.

    A process's run time is hours per thousand units, so a step needs
    ``pending_qty * run_time / 1000`` hours; steps without a run time, or with
    one of 10^12 or more, count in ``steps`` but add no hours (``untimed_steps`` counts them).
    """
    # Exact decimal arithmetic, rounded once: decimal(19,3) x decimal(18,6) is exact at scale 9,
    # and times 0.001 at scale 12; only the final cast rounds (half up) to 6 decimals.
    run_time = F.col("run_time").try_cast("decimal(18,6)")
    unit_hours = F.col("pending_qty").cast("decimal(19,3)") * run_time
    per_thousand = F.lit(0.001).cast("decimal(4,3)")
    return backlog.groupBy("stage").agg(
        _count().alias("steps"),
        F.count_if(run_time.isNull()).alias("untimed_steps"),
        (F.sum(unit_hours).cast("decimal(30,9)") * per_thousand).cast("decimal(38,6)").alias("hours"),
    )


def unbilled_value_by_order(pending: DataFrame) -> DataFrame:
    value = F.col("pending_qty") * F.col("unit_price")
    return pending.groupBy("order_id").agg(
        _count().alias("lines"),
        F.sum("pending_qty").cast("decimal(38,3)").alias("pending_qty"),
        F.sum(value).cast("decimal(38,5)").alias("pending_value"),
    )


def pending_by_product(pending: DataFrame) -> DataFrame:
    return pending.groupBy("product_id").agg(
        _count().alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("pending_qty").cast("decimal(38,3)").alias("pending_qty"),
    )


def customer_backlog(pending: DataFrame, customer_accounts: DataFrame) -> DataFrame:
    """Per customer of the pending lines' headers; aggregated before the name lookup."""
    per = pending.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        _count().alias("lines"),
        F.sum("pending_qty").cast("decimal(38,3)").alias("pending_qty"),
    )
    names = customer_accounts.select("customer_id", "customer_name")
    return per.join(names, "customer_id", "left").select("customer_id", "customer_name", "orders", "lines", "pending_qty")


def board_demand(pending: DataFrame, last_board_rows: DataFrame) -> DataFrame:
    """Boards needed for the open backlog per corrected material.

    Pending quantity is summed per product first, so the join pairs one row
    per product with its board rows instead of every line.
    """
    per_product = pending.where(F.col("product_id").isNotNull()).groupBy(code_key("product_id").alias("_p")).agg(
        F.sum("pending_qty").alias("_qty"), _count().alias("_lines")
    )
    boards = last_board_rows.select(code_key("product_id").alias("_p"), "product_id", "material_id", "material_qty")
    j = per_product.join(boards, "_p", "inner")
    # The whole and the fractional part of a board quantity are multiplied apart: both products are
    # exact for totals of up to 22 digits before the point. Rounded once, at the end.
    total, qty = F.col("_qty").cast("decimal(25,3)"), F.col("material_qty").cast("decimal(18,6)")
    whole = F.when(qty < 0, F.ceil(qty)).otherwise(F.floor(qty)).cast("decimal(12,0)")
    demand = F.sum(total * whole).cast("decimal(38,9)") + F.sum(total * (qty - whole).cast("decimal(6,6)")).cast("decimal(38,9)")
    return j.groupBy("material_id").agg(
        demand.cast("decimal(38,6)").alias("demand"),
        F.count_distinct("product_id").alias("products"),
        F.sum("_lines").cast("long").alias("pairs"),
    )


def over_billed_lines(order_lines: DataFrame, sales_orders: DataFrame, billed: DataFrame) -> DataFrame:
    lines = order_lines.join(sales_orders.select("order_id"), "order_id", "left_semi")
    b = billed.select(F.col("order_id").alias("_bo"), F.col("product_id").alias("_bp"), "billed_qty")
    j = lines.join(b, (lines["order_id"] == b["_bo"]) & (code_key(lines["product_id"]) == b["_bp"]), "inner")
    return j.where(F.col("qty") < F.col("billed_qty")).select("order_id", "line_no", "product_id", "qty", "billed_qty")


def billing_without_order_line(billed: DataFrame, order_lines: DataFrame) -> DataFrame:
    b = billed.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    asked = order_lines.select(F.col("order_id").alias("_lo"), code_key("product_id").alias("_lp"))
    return b.join(asked, (b["order_id"] == asked["_lo"]) & (b["product_id"] == asked["_lp"]), "left_anti")


def lines_without_header(order_lines: DataFrame, sales_orders: DataFrame) -> DataFrame:
    return order_lines.join(sales_orders.select("order_id"), "order_id", "left_anti").select(
        "order_id", "line_no", "product_id", "qty", "unit_price", "line_desc"
    )


def orders_missing_customer(open_orders: DataFrame, customer_accounts: DataFrame) -> DataFrame:
    return open_orders.join(customer_accounts.select("customer_id"), "customer_id", "left_anti").select(
        "order_id", "customer_id", "order_date"
    )


def unknown_route_processes(routings: DataFrame, processes: DataFrame) -> DataFrame:
    known = processes.select(code_key("process_id").alias("_k"))
    r = routings.join(known, code_key(routings["process_id"]) == known["_k"], "left_anti")
    return r.groupBy("process_id").agg(_count().alias("routing_rows"), F.count_distinct("product_id").alias("products"))


def billing_doc_number_collisions(billing_docs: DataFrame, billing_lines: DataFrame) -> DataFrame:
    shared = (
        billing_docs.groupBy("doc_id")
        .agg(F.count_distinct("doc_type").alias("doc_types"), _count().alias("headers"))
        .where(F.col("doc_types") >= 2)
    )
    # Lines are counted per number before the join, so a hot number is one row.
    lines = billing_lines.groupBy("doc_id").agg(_count().alias("lines"))
    return shared.join(lines, "doc_id", "left").select(
        "doc_id", "doc_types", "headers", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")
    )


def bom_codes_missing_items(bom_lines: DataFrame, item_master: DataFrame, has_correction_col) -> DataFrame:
    items = item_master.select(code_key("item_id").alias("_k"))
    missing = bom_lines.join(items, code_key(bom_lines["material_id"]) == items["_k"], "left_anti")
    return missing.select("product_id", "line_no", "material_id", has_correction_col.alias("has_correction"))


# -- reporting-table audits --------------------------------------------------


def stored_key_duplicates(work_items: DataFrame) -> DataFrame:
    return (
        work_items.groupBy("order_id", F.coalesce(F.col("stage"), F.lit("")).alias("stage"))
        .agg(_count().alias("items"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("items") >= 2)
    )


def backlog_keys(backlog: DataFrame) -> DataFrame:
    return backlog.where(~skipped_stage()).select(*WORK_KEY).distinct()


def stale_work_items(work_items: DataFrame, backlog: DataFrame) -> DataFrame:
    keys = backlog.select(*WORK_KEY).distinct()
    items = work_items.select("id", "order_id", F.coalesce(F.col("stage"), F.lit("")).alias("stage"), F.col("stage").alias("_raw_stage"))
    return items.join(keys, list(WORK_KEY), "left_anti").select("id", "order_id", F.col("_raw_stage").alias("stage"))


def requeued_after_purge(removed_items: DataFrame, kept_items: DataFrame, backlog: DataFrame) -> DataFrame:
    """Purged items whose key the next sync would insert again."""
    pending_keys = backlog_keys(backlog)
    still_held = stored_work_keys(kept_items)
    removed = removed_items.select("id", "order_id", F.coalesce(F.col("stage"), F.lit("")).alias("stage"), F.col("stage").alias("_raw_stage"))
    return (
        removed.join(pending_keys, list(WORK_KEY), "left_semi")
        .join(still_held, list(WORK_KEY), "left_anti")
        .select("id", "order_id", F.col("_raw_stage").alias("stage"))
    )


# -- production tracking ------------------------------------------------------


def work_item_progress(work_items: DataFrame, work_state: DataFrame) -> DataFrame:
    """Progress per stage and state: items, produced and target quantities.

    The stage reads '' when NULL and the state is right-trimmed; items without
    a progress row have a NULL state. Grouped after the id join, partial
    aggregation keeps a hot stage cheap.
    """
    st = work_state.select(F.col("id").alias("_sid"), "state", "produced_qty", "target_qty")
    j = work_items.select("id", "stage").join(st, F.col("id") == F.col("_sid"), "left")
    return j.groupBy(
        F.coalesce(F.col("stage"), F.lit("")).alias("stage"), F.rtrim("state").alias("state")
    ).agg(
        _count().alias("items"),
        F.sum("produced_qty").cast("long").alias("produced_qty"),
        F.sum("target_qty").cast("long").alias("target_qty"),
    )


def overdue_work_items(work_items: DataFrame, work_state: DataFrame, as_of, done: str = "LISTO") -> DataFrame:
    """Unfinished work items whose stored due date lies before ``as_of``.

    Unfinished: no progress row, or a state other than done (NULL included).
    Due dates that cannot be read are left to the due-date audit.
    """
    from plantsync.functions.dates import parse_iso_date

    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    st = work_state.select(F.col("id").alias("_sid"), "state")
    items = work_items.select("id", "order_id", "stage", parse_iso_date("due_date").alias("due"))
    j = items.where(F.col("due") < F.lit(as_of)).join(st, F.col("id") == F.col("_sid"), "left")
    unfinished = F.col("_sid").isNull() | ~F.coalesce(F.rtrim("state") == F.lit(done), F.lit(False))
    return j.where(unfinished).select(
        "id", "order_id", "stage", "due", F.datediff(F.lit(as_of), F.col("due")).alias("days_late"), "state"
    )
