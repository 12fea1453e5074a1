"""Merged duplicates, refreshed items, changed correction lists and progress from a stream. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from plantsync import schemas
from plantsync.plans import jobs, repairs
from plantsync.sources import Tables, new_run_dir, table_path
from plantsync.sources.corrections import read_corrections
from plantsync.streaming.progress import current_progress, follow_history
from tests.helpers import multiset


def table(spark, name, *rows):
    """Rows given as dicts, in the schema of a table; columns left out are NULL."""
    schema = schemas.ALL_TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def written(spark, result):
    return {name: spark.read.schema(schemas.ALL_TABLES[name]).parquet(path) for name, path in result.tables.items()}


def test_merging_keeps_the_furthest_progress_and_all_history(spark):
    items = [(7, 1, None), (3, 1, ""), (5, 1, "CORTE"), (6, 1, "CORTE"), (9, 2, "CORTE"), (8, 1, "corte")]
    state = [(3, None), (7, 0), (5, 4), (6, 4), (99, 1)]
    history = [(1, 7), (2, 7), (3, 3), (4, 99), (5, None), (6, 6)]
    t = Tables(spark, None, {
        "work_items": table(spark, "work_items", *({"id": i, "order_id": o, "stage": s} for i, o, s in items)),
        "work_state": table(spark, "work_state", *({"id": i, "produced_qty": q, "notes": f"of {i}"} for i, q in state)),
        "work_history": table(spark, "work_history", *({"history_id": h, "work_item_id": i} for h, i in history)),
    })
    run = new_run_dir(spark, "merge")
    first = repairs.merge_duplicate_work_items(spark, t, run)
    out = written(spark, first)
    assert {(r["id"], r["stage"]) for r in out["work_items"].collect()} == {(3, ""), (5, "CORTE"), (9, "CORTE"), (8, "corte")}
    assert {(r["id"], r["notes"]) for r in out["work_state"].collect()} == {(3, "of 7"), (5, "of 5"), (99, "of 99")}
    assert {(r["history_id"], r["work_item_id"]) for r in out["work_history"].collect()} == {
        (1, 3), (2, 3), (3, 3), (4, 99), (5, None), (6, 5)
    }
    gone = spark.read.parquet(table_path(run, "merged_work_items")).collect()
    assert {(r["id"], r["merged_into"]) for r in gone} == {(7, 3), (6, 5)}
    assert {r["id"] for r in spark.read.parquet(table_path(run, "replaced_work_state")).collect()} == {3, 6}
    again = written(spark, repairs.merge_duplicate_work_items(spark, t.with_tables(**out), new_run_dir(spark, "merge")))
    for name, rows in out.items():
        assert multiset(rows.collect()) == multiset(again[name].collect())


def test_a_second_refresh_changes_neither_table(spark, small_dir):
    t = Tables(spark, small_dir)
    first = repairs.refresh_work_items(spark, t, new_run_dir(spark, "refresh"))
    out = written(spark, first)
    assert first.counts["items_updated"] and first.counts["items_closed"] and first.counts["items_inserted"]
    produced = {r["id"]: r["produced_qty"] for r in out["work_state"].collect()}
    stored = t["work_state"].where("produced_qty is not null and target_qty is not null").collect()
    assert stored and all(produced[r["id"]] == r["produced_qty"] for r in stored)
    second = repairs.refresh_work_items(spark, t.with_tables(**out), new_run_dir(spark, "refresh"))
    again = written(spark, second)
    assert not {"items_updated", "items_inserted"} & set(second.counts)
    for name, rows in out.items():
        assert multiset(rows.collect()) == multiset(again[name].collect())


def correction_file(spark, *pairs):
    path = new_run_dir(spark, "corrections")
    spark.createDataFrame(pairs, "old string, new string").coalesce(1).write.option("header", True).csv(path)
    return path


def test_recipes_follow_a_changed_correction_list(spark):
    boards = ["A", "B", "C", "D", "E"]
    lines = [("P", 1, "A", 1), ("P", 2, "B", 2), ("P", 3, "C", 3), ("Q", 1, "D", 10**9), ("R", 1, "E", 5)]
    t = Tables(spark, None, {
        "item_master": table(spark, "item_master", *({"item_id": b, "item_desc": f"placa {b}"} for b in boards)),
        "bom_lines": spark.createDataFrame(lines, "product_id string, line_no int, material_id string, material_qty int")
        .withColumn("material_qty", F.col("material_qty").cast("decimal(18,6)")),
        "board_recipes": table(spark, "board_recipes", {"product_id": "Z", "material_id": "A"}),
    })
    former = correction_file(spark, ("E", "F"))
    synced = written(spark, jobs.sync_recipes(spark, t, new_run_dir(spark, "recipes"), read_corrections(spark, former)))
    # B stays, as A's line becomes one of B; C goes; the quantity of D can't be stored under either code.
    new = correction_file(spark, ("A ", "B"), ("B", "G"), ("C", "G"), ("D", "H"))
    run = new_run_dir(spark, "change")
    result = repairs.change_correction_list(spark, t.with_tables(**synced), former, new, run)
    changes = {tuple(r)[:4] for r in spark.read.parquet(table_path(run, "correction_changes")).collect()}
    assert changes == {
        ("P", "A", "delete", "placa A"), ("P", "B", "update", "placa A"), ("P", "C", "delete", "placa C"),
        ("P", "G", "insert", "placa C"), ("R", "E", "insert", "placa E"), ("R", "F", "delete", "placa E"),
    }
    left = {(r["product_id"], r["material_id"]) for r in written(spark, result)["board_recipes"].collect()}
    assert left == {("P", "B"), ("P", "G"), ("R", "E"), ("Z", "A")}


@pytest.mark.parametrize("pairs", [[("A", "B"), ("A ", "C")], [("A", None)], [(None, "B")]])
def test_bad_correction_lists_are_refused(spark, pairs):
    with pytest.raises(ValueError, match="correction"):
        read_corrections(spark, correction_file(spark, *pairs))


def test_progress_is_the_same_in_any_order_and_after_a_stop(spark):
    rng = random.Random(6)
    start = dt.datetime(2026, 1, 1)
    entries = [
        (n, rng.choice([None, *range(12)]), start + dt.timedelta(hours=rng.randrange(40)),
         rng.choice([None, "EN PROCESO", "LISTO "]), rng.choice([None, 0, 5, 9]), None, None)
        for n in range(300)
    ]
    progress = spark.createDataFrame([(i, "PENDIENTE", 1, 2) for i in range(5, 14)], "id long, state string, produced_qty int, target_qty int")
    want = {i: ["PENDIENTE", 1, None] for i in range(5, 14)}
    for _, item, at, state, produced, *_ in sorted(entries, key=lambda e: (e[2], e[0])):
        if item in want:
            old = want[item]
            want[item] = [state or old[0], old[1] if produced is None else produced, at]
    run = new_run_dir(spark, "progress")
    rng.shuffle(entries)
    # The second part holds some entries of the first again.
    for part in (entries[:180], entries[120:]):
        spark.createDataFrame(part, schemas.WORK_HISTORY).repartition(4).write.mode("append").parquet(f"{run}/history")
        for stream in follow_history(spark, f"{run}/history", progress, f"{run}/stream", files_per_batch=1):
            stream.awaitTermination()
    got = current_progress(spark, progress, f"{run}/stream").collect()
    assert len(got) == 9 and {r["id"]: [r["state"], r["produced_qty"], r["last_change"]] for r in got} == want
    strays = {r["history_id"] for r in spark.read.parquet(f"{run}/stream/strays").collect()}
    assert strays == {n for n, item, *_ in entries if item not in want}
