"""Jobs that put stored reporting tables right: merge duplicates, refresh values, follow a changed correction list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsync.operators.backlog import DEFAULT_PARAMS, BacklogParams
from plantsync.operators.merging import merge_history, merge_items, merge_progress, merge_report, merged_ids
from plantsync.operators.recipes import (
    board_bom,
    dropped_by_corrections,
    next_recipes,
    upsert_recipes,
)
from plantsync.operators.refresh import refresh_items, refresh_progress
from plantsync.operators.sync import (
    WORK_ITEM_COLUMNS,
    WORK_KEY,
    WORK_STATE_COLUMNS,
    inserted_work_items,
    last_stored_id,
    stored_work_keys,
    written_dispositions,
)
from plantsync.plans.jobs import JobResult, write_backlog
from plantsync.sources.corrections import read_corrections
from plantsync.sources.sinks import materialize, write_snapshot
from plantsync.sources.tables import Tables, table_path


def merge_duplicate_work_items(spark: SparkSession, tables: Tables, out_dir: str) -> JobResult:
    """Store each (order, stage) once: write the next ``work_items``, ``work_state`` and ``work_history``.

    ``merged_work_items`` and ``replaced_work_state`` hold the rows that gave way, ``merge_report`` one row for each item.
    """
    items = tables["work_items"].select(*WORK_ITEM_COLUMNS)
    state = tables["work_state"].select(*WORK_STATE_COLUMNS)
    ids = materialize(spark, merged_ids(items), out_dir, "merged_ids")
    kept, merged = merge_items(items, ids)
    marked = materialize(spark, merge_progress(state, ids), out_dir, "marked_work_state")
    moved = marked.where("kept").withColumn("id", F.col("item_id")).select(*WORK_STATE_COLUMNS)
    nxt = {
        "work_items": materialize(spark, kept, out_dir, "work_items"),
        "work_state": materialize(spark, moved, out_dir, "work_state"),
        "work_history": materialize(spark, merge_history(tables["work_history"], ids), out_dir, "work_history"),
    }
    write_snapshot(merged, out_dir, "merged_work_items")
    write_snapshot(marked.where("not kept").drop("kept"), out_dir, "replaced_work_state")
    write_snapshot(merge_report(ids, **nxt), out_dir, "merge_report")
    return JobResult(out_dir, {name: table_path(out_dir, name) for name in nxt})


def refresh_work_items(
    spark: SparkSession, tables: Tables, out_dir: str, last_id: int | None = None, params: BacklogParams = DEFAULT_PARAMS
) -> JobResult:
    """Bring the stored work items up to date with the backlog, add the new ones and seed their progress.

    Writes the next ``work_items`` and ``work_state``, and ``refreshed_items`` with the action of each item.
    Recorded progress stays; only the target follows a changed ordered quantity.
    """
    items = tables["work_items"].select(*WORK_ITEM_COLUMNS)
    if last_id is None:
        last_id = max(last_stored_id(items), tables.last_id)
    backlog = write_backlog(spark, tables, out_dir, params)
    loaded = written_dispositions(backlog, items.limit(0), out_dir).where("disposition = 'inserted'")
    current = materialize(spark, loaded, out_dir, "current_items")
    unseen = materialize(
        spark, current.join(stored_work_keys(items), list(WORK_KEY), "left_anti"), out_dir, "unseen_items"
    )
    added = inserted_work_items(unseen, last_id).withColumns({"action": F.lit("inserted"), "reordered": F.lit(False)})
    refreshed = materialize(
        spark, refresh_items(items, current, backlog).unionByName(added), out_dir, "refreshed_items"
    )
    res = JobResult(out_dir)
    res.tables["work_items"] = write_snapshot(refreshed.select(*WORK_ITEM_COLUMNS), out_dir, "work_items")
    state = tables["work_state"].select(*WORK_STATE_COLUMNS)
    res.tables["work_state"] = write_snapshot(refresh_progress(refreshed, state), out_dir, "work_state")
    res.counts = {f"items_{r['action']}": r["count"] for r in refreshed.groupBy("action").count().collect()}
    res.last_id = last_id + res.counts.get("items_inserted", 0)
    return res


def refreshed_with_targets(spark: SparkSession, result: JobResult) -> DataFrame:
    """The items of a refresh with their target quantity and what happened to each."""
    items = spark.read.parquet(table_path(result.location, "refreshed_items")).drop("reordered")
    targets = spark.read.parquet(result.tables["work_state"]).select("id", "target_qty")
    return items.join(targets, "id", "left").select(*WORK_ITEM_COLUMNS, "target_qty", "action")


def change_correction_list(spark: SparkSession, tables: Tables, former: str, new: str, out_dir: str) -> JobResult:
    """Make the stored recipes follow a new list of code corrections; ``former`` and ``new`` are the lists' files.

    A recipe sync with the new list comes first. Then the keys go that a bill of materials has under the former list
    and not under the new one. Writes the next ``board_recipes``, and ``correction_changes`` with all changed recipes.
    """
    bom, master, stored = tables["bom_lines"], tables["item_master"], tables["board_recipes"]
    boards = [board_bom(bom, master, read_corrections(spark, path)) for path in (former, new)]
    _, diff = upsert_recipes(boards[1], stored)
    changes = materialize(spark, dropped_by_corrections(diff, *boards), out_dir, "recipe_changes")
    res = JobResult(out_dir)
    res.tables["board_recipes"] = write_snapshot(next_recipes(changes.where("action != 'delete'")), out_dir, "board_recipes")
    changed = changes.where(F.col("action").isin("insert", "update", "delete")).withColumnRenamed("action", "change")
    write_snapshot(
        changed.select("product_id", "material_id", "change", "material_desc", "material_qty"), out_dir, "correction_changes"
    )
    return res
