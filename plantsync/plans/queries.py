"""Named queries over one folder of tables: each takes ``(spark, location)``.

``location`` holds the ERP extracts and reporting tables as
``<name>.parquet``. Queries that run a job write its outputs under a new run
folder inside the session's ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsync import schemas
from plantsync.operators import backlog as bl
from plantsync.operators import billing, checks, codes, queue, recipes, reports, sync
from plantsync.operators.classify import classify_processes as _classify
from plantsync.plans import jobs, repairs
from plantsync.session import configure
from plantsync.sources.sinks import materialize, new_run_dir, write_snapshot
from plantsync.sources.tables import Tables, table_path
from plantsync.streaming.progress import current_progress, follow_history

AS_OF = jobs.DEFAULT_AS_OF


def _tables(spark: SparkSession, location: str) -> Tables:
    configure(spark)
    return Tables(spark, location)


def _backlog(t: Tables) -> DataFrame:
    return bl.open_backlog(t)


# -- backlog extract ------------------------------------------------------------


def open_orders(spark, location):
    return bl.filter_open_orders(_tables(spark, location)["sales_orders"])


def billed_totals(spark, location):
    t = _tables(spark, location)
    return bl.billed_totals(t["billing_docs"], t["billing_lines"])


def pending_order_lines(spark, location):
    t = _tables(spark, location)
    return bl.pending_lines_of(t).select("order_id", "line_no", "product_id", "ordered_qty", "billed_qty", "pending_qty")


def order_lines_enriched(spark, location):
    t = _tables(spark, location)
    return bl.order_lines_enriched(t["order_lines"], t["sales_orders"], t["customer_accounts"])


def routing_steps(spark, location):
    t = _tables(spark, location)
    return bl.routing_steps(t["routings"], t["processes"])


def classify_processes(spark, location):
    return _classify(_tables(spark, location)["processes"])


def backlog_without_routing(spark, location):
    t = _tables(spark, location)
    pending = bl.pending_lines_of(t)
    routed = t["routings"].select(F.rtrim("product_id").alias("_rp"))
    return pending.join(routed, F.rtrim(pending["product_id"]) == routed["_rp"], "left_anti").select(
        "order_id", "line_no", "product_id", "pending_qty"
    )


def open_backlog(spark, location):
    return _backlog(_tables(spark, location))


def sorted_backlog(spark, location):
    return bl.sort_backlog(_backlog(_tables(spark, location)))


# -- extract and table checks ---------------------------------------------------------


def validate_erp_extracts(spark, location):
    t = _tables(spark, location)
    res = jobs.validate_extracts(spark, t, new_run_dir(spark, "validate_erp_extracts"))
    return spark.read.parquet(res.tables["validate_erp_extracts"])


def orders_missing_customer(spark, location):
    t = _tables(spark, location)
    return reports.orders_missing_customer(bl.filter_open_orders(t["sales_orders"]), t["customer_accounts"])


def stored_key_duplicates(spark, location):
    return reports.stored_key_duplicates(_tables(spark, location)["work_items"])


def target_constraint_violations(spark, location):
    t = _tables(spark, location)
    return checks.target_constraint_violations(t["work_items"], t["work_state"], t["board_recipes"])


# -- work-item load -------------------------------------------------------------------


def new_work_item_keys(spark, location):
    t = _tables(spark, location)
    return sync.new_work_item_keys(_backlog(t), t["work_items"])


def first_row_per_work_key(spark, location):
    return sync.first_row_per_work_key(_backlog(_tables(spark, location))).select(*bl.BACKLOG_COLUMNS)


def _stored_backlog(spark, t: Tables, job: str) -> DataFrame:
    """The backlog written once and read back, for operators that read it twice."""
    return materialize(spark, _backlog(t), new_run_dir(spark, job), "open_backlog")


def work_item_dispositions(spark, location):
    t = _tables(spark, location)
    d = sync.work_item_dispositions(_stored_backlog(spark, t, "work_item_dispositions"), t["work_items"])
    # The backlog's own product and process values, not the conformed ones.
    return d.select("order_id", "_sort.product_id", "_sort.process_id", "stage", "disposition")


def assign_work_item_ids(spark, location):
    t = _tables(spark, location)
    items = t["work_items"]
    # Numbering reads its input more than once (size, ranges, rows), so the
    # dispositions are written once and read back.
    run = new_run_dir(spark, "assign_work_item_ids")
    backlog = materialize(spark, _backlog(t), run, "open_backlog")
    d = materialize(spark, sync.work_item_dispositions(backlog, items), run, "dispositions")
    ins = sync.inserted_work_items(d, sync.last_stored_id(items), keep_sort=True)
    return ins.select("id", "order_id", "stage", F.col("_sort.product_id").alias("product_id"))


def backlog_order_profile(spark, location):
    return reports.backlog_order_profile(_backlog(_tables(spark, location)))


def backlog_batch_totals(spark, location):
    t = _tables(spark, location)
    return reports.backlog_batch_totals(_backlog(t), t["work_items"])


def work_item_load_summary(spark, location):
    t = _tables(spark, location)
    backlog = _stored_backlog(spark, t, "work_item_load_summary")
    return reports.work_item_load_summary(sync.work_item_dispositions(backlog, t["work_items"]))


def seed_work_state(spark, location):
    """Write the next work_state to a new location; its rows with what the seeding did to each."""
    t = _tables(spark, location)
    run = new_run_dir(spark, "seed_work_state")
    seeded = materialize(spark, sync.seed_work_state(t["work_items"], t["work_state"]), run, "seed_work_state")
    write_snapshot(seeded.drop("action"), run, "work_state")
    return seeded


def seed_state_summary(spark, location):
    t = _tables(spark, location)
    return reports.seed_state_summary(sync.seed_work_state(t["work_items"], t["work_state"]))


def sync_work_items(spark, location):
    t = _tables(spark, location)
    res = jobs.sync_work_items(spark, t, new_run_dir(spark, "sync_work_items"))
    return spark.read.schema(schemas.WORK_ITEMS).parquet(res.tables["work_items"])


def sync_work_items_first_run(spark, location):
    t = _tables(spark, location).with_tables(
        work_items=spark.createDataFrame([], schemas.WORK_ITEMS),
        work_state=spark.createDataFrame([], schemas.WORK_STATE),
    )
    res = jobs.sync_work_items(spark, t, new_run_dir(spark, "sync_work_items_first_run"), last_id=0)
    return spark.read.schema(schemas.WORK_ITEMS).parquet(res.tables["work_items"])


def replay_work_item_sync(spark, location):
    t = _tables(spark, location)
    run = new_run_dir(spark, "replay_work_item_sync")
    first = jobs.sync_work_items(spark, t, f"{run}/first")
    again = t.with_tables(
        work_items=spark.read.schema(schemas.WORK_ITEMS).parquet(first.tables["work_items"]),
        work_state=spark.read.schema(schemas.WORK_STATE).parquet(first.tables["work_state"]),
    )
    second = jobs.sync_work_items(spark, again, f"{run}/second")
    return spark.read.schema(schemas.WORK_ITEMS).parquet(second.tables["work_items"])


def _apply_work_item_sync(spark, tables, out_dir):
    return jobs.sync_work_items(spark, tables, out_dir)


def _apply_recipe_sync(spark, tables, out_dir):
    return jobs.sync_recipes(spark, tables, out_dir)


# -- retention ------------------------------------------------------------------------


def purge_completed(spark, location):
    """Run the purge on work items and their state; one row per row that it removed from either."""
    no_history = spark.createDataFrame([], schemas.WORK_HISTORY)
    run = new_run_dir(spark, "purge_completed")
    jobs.purge_completed(spark, _tables(spark, location), run, AS_OF, work_history=no_history)
    return spark.read.parquet(table_path(run, "purge_completed"))


def work_history_purge(spark, location):
    """Run the purge with the work history; the history rows that went with their work items."""
    t = _tables(spark, location)
    run = new_run_dir(spark, "work_history_purge")
    jobs.purge_completed(spark, t, run, AS_OF)
    gone = spark.read.parquet(table_path(run, "purge_ids"))
    return t["work_history"].select("history_id", "work_item_id").join(
        gone.select(F.col("id").alias("work_item_id")), "work_item_id", "left_semi"
    ).select("history_id", "work_item_id")


def stale_work_items(spark, location):
    t = _tables(spark, location)
    return reports.stale_work_items(t["work_items"], _backlog(t))


# -- recipes --------------------------------------------------------------------------


def board_items(spark, location):
    return recipes.board_items(_tables(spark, location)["item_master"])


def bom_with_items(spark, location):
    t = _tables(spark, location)
    return recipes.bom_with_items(t["bom_lines"], t["item_master"])


def corrected_bom_codes(spark, location):
    return recipes.corrected_bom_codes(_tables(spark, location)["bom_lines"])


def board_bom(spark, location):
    t = _tables(spark, location)
    return recipes.board_bom(t["bom_lines"], t["item_master"])


def board_bom_distinct(spark, location):
    t = _tables(spark, location)
    return recipes.board_bom(t["bom_lines"], t["item_master"], distinct=True)


def last_bom_row_per_key(spark, location):
    t = _tables(spark, location)
    return recipes.last_bom_row_per_key(recipes.board_bom(t["bom_lines"], t["item_master"]))


def recipe_changes(spark, location):
    t = _tables(spark, location)
    board = recipes.board_bom(t["bom_lines"], t["item_master"])
    _, diff = recipes.upsert_recipes(board, t["board_recipes"])
    return diff.select("product_id", "material_id", "action")


def recipe_change_summary(spark, location):
    t = _tables(spark, location)
    board = recipes.board_bom(t["bom_lines"], t["item_master"])
    _, diff = recipes.upsert_recipes(board, t["board_recipes"])
    return reports.recipe_change_summary(diff, recipes.dedup_board_recipes(t["board_recipes"]))


def dedup_board_recipes(spark, location):
    """Write the kept rows as the next recipe table; every stored row with whether it was kept."""
    run = new_run_dir(spark, "dedup_board_recipes")
    flags = recipes.dedup_board_recipes(_tables(spark, location)["board_recipes"])
    flags = materialize(spark, flags, run, "dedup_board_recipes")
    write_snapshot(flags.where("kept").drop("kept"), run, "board_recipes")
    return flags


def recipes_only_in_target(spark, location):
    t = _tables(spark, location)
    src = recipes.last_bom_row_per_key(recipes.board_bom(t["bom_lines"], t["item_master"])).select(*recipes.RECIPE_KEY)
    return t["board_recipes"].select(*recipes.RECIPE_KEY).distinct().join(src, list(recipes.RECIPE_KEY), "left_anti")


def sync_recipes(spark, location):
    t = _tables(spark, location)
    res = jobs.sync_recipes(spark, t, new_run_dir(spark, "sync_recipes"))
    return spark.read.schema(schemas.BOARD_RECIPES).parquet(res.tables["board_recipes"])


def replay_recipe_sync(spark, location):
    t = _tables(spark, location)
    first = jobs.sync_recipes(spark, t, new_run_dir(spark, "replay_recipe_sync"))
    stored = spark.read.schema(schemas.BOARD_RECIPES).parquet(first.tables["board_recipes"])
    board = recipes.board_bom(t["bom_lines"], t["item_master"])
    _, diff = recipes.upsert_recipes(board, stored)
    return diff.select("product_id", "material_id", "action")


def bom_codes_missing_items(spark, location):
    t = _tables(spark, location)
    return reports.bom_codes_missing_items(t["bom_lines"], t["item_master"], recipes.has_correction("material_id"))


def correction_merges(spark, location):
    t = _tables(spark, location)
    return recipes.correction_merges(recipes.board_bom(t["bom_lines"], t["item_master"], keep_original=True))


# -- reconciliation audits ------------------------------------------------------------------


def over_billed_lines(spark, location):
    t = _tables(spark, location)
    billed = bl.billed_totals(t["billing_docs"], t["billing_lines"])
    return reports.over_billed_lines(t["order_lines"], t["sales_orders"], billed)


def billing_without_order_line(spark, location):
    t = _tables(spark, location)
    billed = bl.billed_totals(t["billing_docs"], t["billing_lines"])
    return reports.billing_without_order_line(billed, t["order_lines"])


def lines_without_header(spark, location):
    t = _tables(spark, location)
    return reports.lines_without_header(t["order_lines"], t["sales_orders"])


def unknown_route_processes(spark, location):
    t = _tables(spark, location)
    return reports.unknown_route_processes(t["routings"], t["processes"])


def stage_workload(spark, location):
    return reports.stage_workload(_backlog(_tables(spark, location)))


def stage_work_hours(spark, location):
    return reports.stage_work_hours(_backlog(_tables(spark, location)))


def unbilled_value_by_order(spark, location):
    return reports.unbilled_value_by_order(bl.pending_lines_of(_tables(spark, location)))


def billing_doc_number_collisions(spark, location):
    t = _tables(spark, location)
    return reports.billing_doc_number_collisions(t["billing_docs"], t["billing_lines"])


def pending_by_product(spark, location):
    return reports.pending_by_product(bl.pending_lines_of(_tables(spark, location)))


def customer_backlog(spark, location):
    t = _tables(spark, location)
    return reports.customer_backlog(bl.pending_lines_of(t), t["customer_accounts"])


def board_demand(spark, location):
    t = _tables(spark, location)
    last = recipes.last_bom_row_per_key(recipes.board_bom(t["bom_lines"], t["item_master"]))
    return reports.board_demand(bl.pending_lines_of(t), last)


# -- the service cycle --------------------------------------------------------------------


def run_cycle(spark, location):
    t = _tables(spark, location)
    _, counts, _ = jobs.run_cycle(spark, t, new_run_dir(spark, "run_cycle"), AS_OF)
    schema = ", ".join(f"{k} bigint" for k, _ in jobs.CYCLE_COUNTS)
    return spark.createDataFrame([tuple(counts[k] for k, _ in jobs.CYCLE_COUNTS)], schema)


def cycle_change_feed(spark, location):
    """Run a cycle; the keys of all rows that it changed in any reporting table."""
    run = new_run_dir(spark, "cycle_change_feed")
    return spark.read.parquet(jobs.cycle_change_feed(spark, _tables(spark, location), run, AS_OF).tables["change_feed"])


def run_cycles_to_fixpoint(spark, location):
    t = _tables(spark, location)
    return jobs.run_cycles_to_fixpoint(spark, t, new_run_dir(spark, "run_cycles_to_fixpoint"), AS_OF)


# -- production tracking ----------------------------------------------------------------


def work_item_progress(spark, location):
    t = _tables(spark, location)
    return reports.work_item_progress(t["work_items"], t["work_state"])


def overdue_work_items(spark, location):
    t = _tables(spark, location)
    return reports.overdue_work_items(t["work_items"], t["work_state"], AS_OF)


def production_queue(spark, location):
    t = _tables(spark, location)
    return queue.production_queue(t["work_items"], t["work_state"], new_run_dir(spark, "production_queue"))


def order_delivery_forecast(spark, location):
    t = _tables(spark, location)
    return queue.order_delivery_forecast(production_queue(spark, location), t["work_items"], t["work_history"], AS_OF)


def stage_flow_by_day(spark, location):
    t = _tables(spark, location)
    return queue.stage_flow_by_day(t["work_items"], t["work_history"])


def outdated_work_items(spark, location):
    t = _tables(spark, location)
    return sync.outdated_work_items(t["work_items"], _stored_backlog(spark, t, "outdated_work_items"))


def stream_work_progress(spark, location):
    """Follow the work history as a stream; the progress of every work item after it."""
    t = _tables(spark, location)
    run = new_run_dir(spark, "stream_work_progress")
    seeded = materialize(spark, sync.seed_work_state(t["work_items"], t["work_state"]), run, "seed_work_state")
    # As a pattern, the path may name a single file as well as a folder.
    history = table_path(location, "work_histor[y]")
    for stream in follow_history(spark, history, seeded, f"{run}/stream"):
        stream.awaitTermination()
    rows = seeded.select("id", "state", "produced_qty", "target_qty")
    return current_progress(spark, rows, f"{run}/stream")


# -- billing of single lines ---------------------------------------------------------------


def allot_billing_to_lines(spark, location):
    t = _tables(spark, location)
    billed = bl.billed_totals(t["billing_docs"], t["billing_lines"])
    return billing.allot_billing_to_lines(t["order_lines"], billed, new_run_dir(spark, "allot_billing_to_lines"))


def line_lead_times(spark, location):
    t = _tables(spark, location)
    return billing.line_lead_times(
        t["order_lines"], t["sales_orders"], t["billing_docs"], t["billing_lines"], new_run_dir(spark, "line_lead_times")
    )


# -- repairs ---------------------------------------------------------------------------------


def suggest_code_corrections(spark, location):
    t = _tables(spark, location)
    return codes.suggest_code_corrections(t["bom_lines"], t["item_master"])


def load_reporting_tables(spark, location):
    """Load the reporting tables into new ones; every row with what became of it."""
    run = new_run_dir(spark, "load_reporting_tables")
    jobs.load_reporting_tables(spark, _tables(spark, location), run)
    return spark.read.parquet(table_path(run, "load_outcomes"))


def recover_lost_progress(spark, location):
    """Write the next work_state with the recovered quantities; the rows that were recovered."""
    run = new_run_dir(spark, "recover_lost_progress")
    return spark.read.parquet(jobs.recover_lost_progress(spark, _tables(spark, location), run).tables["recovered_progress"])


def merge_duplicate_work_items(spark, location):
    """Store each order and stage once in new tables; one row for each item."""
    run = new_run_dir(spark, "merge_duplicate_work_items")
    repairs.merge_duplicate_work_items(spark, _tables(spark, location), run)
    return spark.read.parquet(table_path(run, "merge_report"))


def refresh_work_items(spark, location):
    """Bring the work items up to date in new tables; all of them, with what happened to each."""
    run = new_run_dir(spark, "refresh_work_items")
    return repairs.refreshed_with_targets(spark, repairs.refresh_work_items(spark, _tables(spark, location), run))
