"""Small hand-built inputs for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from plantsync import schemas
from plantsync.functions import iso_date, months_before, parse_iso_date, percent, trim_text
from plantsync.operators import dedup, recipes, sync
from plantsync.operators.classify import classify_keywords


def test_stage_rules_order_and_case(spark):
    rows = [
        ("TROQUELADO CON PEGADO",),  # two keywords: the earlier rule wins
        ("IMPRESIÓN DIGITAL",),  # accents are kept; IMPR still matches
        ("embalaje y troquelado",),  # packing rule shadows the later ones
        ("pegado especial",),
        ("",),
        (None,),
        ("BODEGA",),
    ]
    df = spark.createDataFrame(rows, "d string").select(classify_keywords("d").alias("s"))
    assert [r.s for r in df.collect()] == ["PEGADO", "IMPRESION", "OTRO", "PEGADO", "OTRO", "OTRO", "OTRO"]


def test_trim_removes_tabs_and_unicode_spaces(spark):
    df = spark.createDataFrame([("\t PR01 ﻿",), ("  ",), (None,)], "c string")
    assert [r[0] for r in df.select(trim_text("c")).collect()] == ["PR01", "", None]


def test_strict_iso_dates(spark):
    df = spark.createDataFrame(
        [("2024-03-15",), (" 2024-03-15",), ("2024-02-30",), ("15/03/2024",), ("",), (None,), ("2024-3-5",)],
        "d string",
    )
    got = [r[0] for r in df.select(parse_iso_date("d")).collect()]
    assert got == [dt.date(2024, 3, 15), dt.date(2024, 3, 15), None, None, None, None, None]


def test_month_arithmetic_clamps_to_month_end(spark):
    r = spark.range(1).select(
        months_before("2026-12-31", 6).alias("a"), months_before("2026-08-31", 6).alias("b")
    ).first()
    assert (r.a, r.b) == (dt.date(2026, 6, 30), dt.date(2026, 2, 28))


def test_iso_date_default_and_percent(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 6, 23, 59), 1, 3), (None, 0, 0)], "t timestamp_ntz, a long, b long")
    got = df.select(iso_date("t"), percent("a", "b")).collect()
    assert got[0][0] == "2024-05-06" and got[0][1] == 33.33
    assert got[1][0] == "1970-01-01" and got[1][1] is None


def _backlog_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_id bigint, status string, order_date timestamp_ntz, due_date timestamp_ntz, memo string, "
        "product_id string, ordered_qty decimal(18,3), billed_qty decimal(28,3), pending_qty decimal(29,3), "
        "unit_price decimal(18,2), line_desc string, customer_name string, process_id string, stage string, "
        "process_desc string, run_time double",
    )


def _row(order, product, process, stage, qty="1", price="1.00", run_time=1.0):
    ts = dt.datetime(2024, 1, 1)
    q = Decimal(qty)
    return (order, "A", ts, ts, None, product, q, None, q, Decimal(price), "d", "c", process, stage, "x", run_time)


def test_first_storable_row_wins(spark):
    rows = [
        _row(1, "P1", "R1", "CALADO", qty="3000000000"),  # unstorable, first: rejected
        _row(1, "P2", "R1", "CALADO"),  # first storable: inserted
        _row(1, "P3", "R1", "CALADO"),  # after it: duplicate
        _row(2, "P1", "R1", "CALADO"),  # stored key: duplicate
        _row(3, "P1", "R9", " embalado "),  # skipped stage
        _row(4, "P1", "R1", "PEGADO"),  # exact copies: one inserted
        _row(4, "P1", "R1", "PEGADO"),
        _row(5, "P1", "R1", "PEGADO", qty="3000000000"),  # no storable row: rejected
    ]
    backlog = _backlog_rows(spark, rows)
    stored = spark.createDataFrame([(7, 2, "CALADO")], "id long, order_id long, stage string")
    stored = stored.select(*[F.col(c) if c in stored.columns else F.lit(None).cast(t).alias(c) for c, t in
                             [(f.name, f.dataType.simpleString()) for f in schemas.WORK_ITEMS.fields]])
    disp = sync.work_item_dispositions(backlog, stored)
    got = sorted((r.order_id, r.product_id, r.disposition) for r in disp.collect())
    assert got == [
        (1, "P1", "rejected"),
        (1, "P2", "inserted"),
        (1, "P3", "duplicate"),
        (2, "P1", "duplicate"),
        (3, "P1", "skipped_stage"),
        (4, "P1", "duplicate"),
        (4, "P1", "inserted"),
        (5, "P1", "rejected"),
    ]
    ins = sync.inserted_work_items(disp, 7).orderBy("id").collect()
    assert [(r.id, r.order_id, r.product_id) for r in ins] == [(8, 1, "P2"), (9, 4, "P1")]


def test_assign_ids_matches_a_global_row_number(spark):
    df = spark.range(0, 5000).select(
        ((F.col("id") * 7919) % 1000).alias("k"), (F.col("id") % 13).cast("string").alias("s"), F.col("id").alias("u")
    )
    got = dedup.assign_ids(df, ["k", "s", "u"], 100, rows_per_range=400)
    want = df.withColumn("id", F.row_number().over(Window.orderBy("k", "s", "u")) + 100)
    assert sorted(got.select("id", "u").collect()) == sorted(want.select("id", "u").collect())


def test_flag_first_per_key_keeps_exactly_one(spark):
    df = spark.createDataFrame(
        [("P", "M", "b", Decimal("1.000")), ("P", "M", None, Decimal("2.000")), ("P", "M", None, Decimal("2.000")),
         ("Q", "M", "a", None), ("Q", "M", "a", None)],
        schemas.BOARD_RECIPES,
    )
    flags = recipes.dedup_board_recipes(df).collect()
    kept = sorted((r.product_id, r.material_desc) for r in flags if r.kept)
    assert kept == [("P", None), ("Q", "a")]
    assert len(flags) == 5


def test_seed_state_actions(spark):
    items = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id long, ordered_qty int")
    state = spark.createDataFrame(
        [(2, "EN PROCESO", None, 5, "B1"), (3, "LISTO", 1, None, None), (9, "LISTO", 1, 1, None)],
        "id long, state string, produced_qty int, target_qty int, board string",
    ).select("id", "state", "produced_qty", "target_qty", "board", *[F.lit(None).cast(t).alias(c) for c, t in
             [("boards_used", "int"), ("total_time", "decimal(10,2)"), ("notes", "string"), ("user_name", "string")]])
    out = {r.id: r for r in sync.seed_work_state(items, state).collect()}
    assert (out[1].action, out[1].state, out[1].produced_qty, out[1].target_qty) == ("inserted", "PENDIENTE", 0, 10)
    assert (out[2].action, out[2].state, out[2].produced_qty, out[2].target_qty, out[2].board) == ("reset", "EN PROCESO", 0, 20, "B1")
    assert (out[3].action, out[3].target_qty) == ("reset", None)
    assert out[9].action == "untouched"


def test_recipe_diff_is_null_safe_and_ignores_outer_spaces(spark):
    s = spark.createDataFrame(
        [("P", "A", "PLACA X", Decimal("1.000")), ("P", "B", "PLACA Y", None), ("P", "C", "PLACA Z", Decimal("2.000")),
         ("P", "D", "new", Decimal("1.000"))],
        schemas.BOARD_RECIPES,
    )
    t = spark.createDataFrame(
        [("P", "A", " PLACA X ", Decimal("1.000")), ("P", "B", "PLACA Y", None), ("P", "C", "PLACA Z", Decimal("2.500")),
         ("P", "E", "old", None)],
        schemas.BOARD_RECIPES,
    )
    got = {r.material_id: r.action for r in recipes.diff_recipes(s, t).collect()}
    assert got == {"A": "unchanged", "B": "unchanged", "C": "update", "D": "insert", "E": "target_only"}


def test_code_corrections_apply_once_without_chaining(spark):
    df = spark.createDataFrame([("PLA26200170D41 ",), ("PLA16600170D41",), ("OTHER ",)], "m string")
    got = [r[0] for r in df.select(recipes.correct_code("m")).collect()]
    assert got == ["PLA16600170D41", "PLA15800190D47", "OTHER"]
