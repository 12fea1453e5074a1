"""Loading work items: insert-if-absent by (order, stage), and seeding progress rows.

The load mirrors a row-by-row loader without running one. Candidate rows are
positioned in load order within their key; the first *storable* row of a key
that the table does not hold yet is inserted, earlier rows of that key are
rejected and later ones are duplicates. That is decided per key with one
aggregation (the smallest storable sort value), reduced before its shuffle, and
a join back that adaptive execution can split, so a key holding very many rows
doesn't land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantsync.functions.numbers import null_default
from plantsync.functions.text import trim_text, upper_text
from plantsync.operators.conform import WORK_ITEM_SPEC, conform_rows, unstorable
from plantsync.operators.dedup import ROW_ID, assign_ids, first_per_key, with_row_ids
from plantsync.operators.idsets import mark_members, write_id_set
from plantsync.schemas import WORK_ITEMS, WORK_STATE
from plantsync.sources.sinks import materialize

WORK_KEY = ("order_id", "stage")
# Load order within a key (after the key's order id): product, process, then
# quantity, price and description to break ties.
LOAD_ORDER = ("order_id", "product_id", "process_id", "ordered_qty", "unit_price", "line_desc")
SKIPPED_STAGES = ("EMBALADO",)
PENDING_STATE = "PENDIENTE"
WORK_ITEM_COLUMNS = tuple(f.name for f in WORK_ITEMS.fields)
WORK_STATE_COLUMNS = tuple(f.name for f in WORK_STATE.fields)


def stored_work_keys(work_items: DataFrame) -> DataFrame:
    """Distinct (order, stage) keys a work-item table holds; a NULL stage counts as ''."""
    return work_items.select("order_id", F.coalesce(F.col("stage"), F.lit("")).alias("stage")).distinct()


def first_row_per_work_key(backlog: DataFrame, keys: Sequence[str] = WORK_KEY) -> DataFrame:
    """The backlog row representing each key: first by product, process, quantity, price, description."""
    order = [c for c in LOAD_ORDER if c not in keys]
    return first_per_key(backlog, keys, order)


def load_candidates(backlog: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Backlog rows conformed to the work-item types, with their load-order sort value and the columns of ``keep``."""
    sort = F.struct(*[F.col(c) for c in LOAD_ORDER], F.col("stage"))
    return conform_rows(backlog.withColumn("_sort", sort), WORK_ITEM_SPEC, keep=("_sort", *keep))


def _position(sort: str = "") -> Column:
    """Position in load order within a key; the row id separates exact copies."""
    return F.struct(*[F.col(f"{sort}{c}").alias(c) for c in LOAD_ORDER if c not in WORK_KEY], F.col(ROW_ID))


def load_keys(rows: DataFrame, work_items: DataFrame, skipped: Sequence[str] = SKIPPED_STAGES) -> DataFrame:
    """What decides the load of each (order, stage): whether it is stored, and the row id of its first storable row.

    ``rows`` are backlog rows with row ids. ``_w`` is the position of that first row, for keys with unstorable rows.
    """
    cand = load_candidates(rows, keep=(ROW_ID,)).withColumn("_skip", skipped_stage(skipped))
    whole_key = F.col("order_id").isNotNull() & F.col("stage").isNotNull()
    loadable = cand.where(~F.col("_skip") & whole_key)
    stored = work_items.select("order_id", F.coalesce(F.col("stage"), F.lit("")).alias("stage"))
    # One aggregation, reduced before its shuffle, decides every key.
    per_key = (
        loadable.select(
            *WORK_KEY,
            F.when(F.col("storable"), _position("_sort.")).alias("_pos"),
            F.lit(False).alias("_held"),
            (~F.col("storable")).alias("_unfit"),
        )
        .unionByName(stored.withColumns({"_pos": F.lit(None), "_held": F.lit(True), "_unfit": F.lit(False)}))
        .groupBy(F.col("order_id").alias("_order"), F.col("stage").alias("_stage"))
        .agg(F.min("_pos").alias("_w"), F.max("_held").alias("_stored"), F.max("_unfit").alias("_unfit"))
    )
    # The row id tells the inserted row; only unstorable rows are compared with its position.
    return per_key.select(
        "_order",
        "_stage",
        "_stored",
        F.col(f"_w.{ROW_ID}").alias("_winner"),
        F.when(F.col("_unfit"), F.col("_w")).alias("_w"),
        "_unfit",
    )


def work_item_dispositions(
    backlog: DataFrame,
    work_items: DataFrame,
    skipped: Sequence[str] = SKIPPED_STAGES,
) -> DataFrame:
    """Every backlog row with what the load does to it, plus its conformed values.

    disposition is ``skipped_stage``, ``duplicate`` (key stored, or after the
    key's inserted row), ``inserted`` (the key's first storable row) or
    ``rejected`` (unstorable and before it, or the key has no storable row).
    Pass a stored backlog (the jobs write it first): row ids separate exact
    copies and must not change between the two reads of it.
    """
    rows = with_row_ids(backlog)
    return _judge_by_key(rows, load_keys(rows, work_items, skipped), skipped)


def _judge_by_key(rows: DataFrame, per_key: DataFrame, skipped: Sequence[str]) -> DataFrame:
    # A null-safe join shuffles both sides by keys of its own, which lets adaptive execution split a hot one.
    same_key = rows["order_id"].eqNullSafe(per_key["_order"]) & rows["stage"].eqNullSafe(per_key["_stage"])
    # The rows are conformed after the join, which so moves each value once.
    joined = rows.join(per_key, same_key, "left").withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False)))
    marked = load_candidates(joined, keep=(ROW_ID, "_winner", "_w", "_stored")).withColumn("_skip", skipped_stage(skipped))
    disposition = (
        F.when(F.col("_skip"), F.lit("skipped_stage"))
        .when(F.col("_stored"), F.lit("duplicate"))
        .when(F.col("_winner").isNull(), F.lit("rejected"))
        .when(F.col(ROW_ID) == F.col("_winner"), F.lit("inserted"))
        .when(~F.col("storable") & (_position("_sort.") < F.col("_w")), F.lit("rejected"))
        .otherwise(F.lit("duplicate"))
    )
    return marked.select(*WORK_ITEM_COLUMNS[1:], "storable", "_sort", disposition.alias("disposition"))


def written_dispositions(
    rows: DataFrame, work_items: DataFrame, run_dir: str, skipped: Sequence[str] = SKIPPED_STAGES
) -> DataFrame:
    """``work_item_dispositions`` of a stored backlog that holds its row ids, hardly moving its rows.

    What decides each key is written under ``run_dir`` first. A storable row with a whole key is inserted or a duplicate
    (unless its stage is skipped), which the set of inserted row ids tells. Only other rows meet their keys.
    """
    per_key = load_keys(rows, work_items, skipped)
    inserts = ~F.col("_stored") & F.col("_winner").isNotNull()
    keys = per_key.where(inserts | F.col("_unfit") | F.col("_order").isNull())
    keys = materialize(rows.sparkSession, keys, run_dir, "load_keys")
    first = write_id_set(keys.where(inserts), "_winner", run_dir, "inserted_row_set")
    plain = ~unstorable() & F.col("order_id").isNotNull() & F.col("stage").isNotNull()
    cand = mark_members(load_candidates(rows.where(plain), keep=(ROW_ID,)), ROW_ID, first, "_first")
    disposition = (
        F.when(skipped_stage(skipped), F.lit("skipped_stage")).when(F.col("_first"), F.lit("inserted")).otherwise(F.lit("duplicate"))
    )
    told = cand.select(*WORK_ITEM_COLUMNS[1:], "storable", "_sort", disposition.alias("disposition"))
    return told.unionByName(_judge_by_key(rows.where(~plain), keys, skipped))


def skipped_stage(stages: Sequence[str] = SKIPPED_STAGES) -> Column:
    """True for rows whose trimmed, upper-cased stage is one of ``stages`` (NULL as '')."""
    s = upper_text(trim_text(null_default("stage", "")))
    return s.isin([x.upper() for x in stages])


def new_work_item_keys(backlog: DataFrame, work_items: DataFrame, skipped: Sequence[str] = SKIPPED_STAGES) -> DataFrame:
    """Distinct (order, stage) keys of the backlog the table does not hold yet."""
    keys = backlog.where(~skipped_stage(skipped)).select(*WORK_KEY).distinct()
    return keys.join(stored_work_keys(work_items), list(WORK_KEY), "left_anti")


def last_stored_id(work_items: DataFrame) -> int:
    """The largest stored id, 0 for an empty table."""
    v = work_items.agg(F.max("id")).first()[0]
    return int(v) if v is not None else 0


def inserted_work_items(
    dispositions: DataFrame, last_id: int, keep_sort: bool = False, inserted: int | None = None
) -> DataFrame:
    """The rows a load inserts, with ids continuing the stored sequence in load order.

    ``keep_sort`` keeps the backlog values the rows were ordered by (``_sort``);
    ``inserted`` is the number of inserted rows when already known.
    """
    rows = dispositions.where(F.col("disposition") == "inserted")
    # Order, stage and description are stored as they came, but for a missing description, which goes first.
    raw = ("product_id", "process_id", "ordered_qty", "unit_price")
    flat = rows.select(
        *[F.col(f"_sort.{c}").alias(f"_raw_{c}") for c in raw],
        F.col("_sort.line_desc").isNotNull().alias("_described"),
        *WORK_ITEM_COLUMNS[1:],
        "_sort",
    )
    order = ["order_id", *(f"_raw_{c}" for c in raw), "_described", "line_desc", "stage"]
    numbered = assign_ids(flat, order, last_id, total=inserted)
    return numbered.select(*WORK_ITEM_COLUMNS, *(["_sort"] if keep_sort else []))


def seed_work_state(
    work_items: DataFrame, work_state: DataFrame, with_change: bool = False, state_ids: DataFrame | None = None
) -> DataFrame:
    """The next work_state with an ``action`` column.

    A work item without a state row gets one (pending, produced 0, target =
    ordered quantity): ``inserted``. A state row of an existing item with a
    NULL produced or target quantity gets both reset the same way: ``reset``.
    Everything else is ``untouched``, state rows without an item included.
    ``with_change`` adds ``changed``: whether the row differs from the stored
    one (a reset to a NULL ordered quantity leaves the row as it was).
    With ``state_ids``, the ids of ``work_state`` as ``write_id_set`` stores
    them, items without a state row are found without a shuffle.
    """
    items = work_items.select(F.col("id").alias("_item_id"), F.col("ordered_qty").alias("_ordered"))
    state = work_state.select(*WORK_STATE_COLUMNS)
    missing_qty = F.col("produced_qty").isNull() | F.col("target_qty").isNull()
    # Complete progress rows stay as they are, so only the others and the ids meet the items.
    broken = state.where(missing_qty).join(items, F.col("id") == F.col("_item_id"), "left")
    reset = F.when(F.col("_item_id").isNotNull(), "reset").otherwise("untouched")
    if state_ids is None:
        stateless = items.join(state.select("id"), F.col("id") == F.col("_item_id"), "left_anti")
    else:
        stateless = mark_members(items, "_item_id", state_ids, "_has_state").where(~F.col("_has_state")).drop("_has_state")
    j = (
        state.where(~missing_qty).withColumn("action", F.lit("untouched"))
        .unionByName(broken.withColumn("action", reset), allowMissingColumns=True)
        .unionByName(stateless.withColumn("action", F.lit("inserted")), allowMissingColumns=True)
    )
    ins = F.col("action") == "inserted"
    rst = F.col("action") == "reset"
    extra = []
    if with_change:
        changed = ins | (
            rst & ~(F.col("produced_qty").eqNullSafe(F.lit(0)) & F.col("target_qty").eqNullSafe(F.col("_ordered").cast("int")))
        )
        extra.append(changed.alias("changed"))
    return j.select(
        F.when(ins, F.col("_item_id")).otherwise(F.col("id")).alias("id"),
        F.when(ins, F.lit(PENDING_STATE)).otherwise(F.col("state")).alias("state"),
        F.when(ins | rst, F.lit(0)).otherwise(F.col("produced_qty")).cast("int").alias("produced_qty"),
        F.when(ins | rst, F.col("_ordered")).otherwise(F.col("target_qty")).cast("int").alias("target_qty"),
        "board",
        "boards_used",
        "total_time",
        "notes",
        "user_name",
        "action",
        *extra,
    )


def recovered_progress(work_items: DataFrame, work_state: DataFrame, work_history: DataFrame) -> DataFrame:
    """The progress rows that the seeding would reset, with the quantities that can be recovered for them.

    A missing produced quantity is the last one that the item's history knows, by time and then entry number, or 0.
    A missing target is the item's ordered quantity. ``source`` tells where the produced quantity comes from.
    """
    broken = work_state.where("produced_qty is null or target_qty is null").select("id", "produced_qty", "target_qty")
    # The latest entry is found by an aggregate that is reduced before its shuffle: some items have very many entries.
    latest = F.max(F.struct("changed_at", "history_id", F.col("produced_qty").alias("known_qty")))
    known = work_history.where("work_item_id is not null and produced_qty is not null").groupBy(
        F.col("work_item_id").alias("id")
    ).agg(latest.alias("latest"))
    joined = broken.join(work_items.select("id", "ordered_qty"), "id").join(known, "id", "left")
    source = F.when(F.col("produced_qty").isNotNull(), "stored").when(F.col("latest").isNotNull(), "history").otherwise("none")
    return joined.select(
        "id",
        F.coalesce("produced_qty", "latest.known_qty", F.lit(0)).cast("int").alias("produced_qty"),
        F.coalesce("target_qty", "ordered_qty").cast("int").alias("target_qty"),
        source.alias("source"),
    )


def outdated_work_items(work_items: DataFrame, backlog: DataFrame) -> DataFrame:
    """Stored work items that differ from the row that a first load would insert for their key today.

    Pass a stored backlog, as for ``work_item_dispositions``.
    """
    compared = ("product_id", "ordered_qty", "pending_qty", "due_date")
    loaded = work_item_dispositions(backlog, work_items.limit(0)).where("disposition = 'inserted'")
    current = loaded.select(
        F.col("order_id").alias("_order"), F.col("stage").alias("_stage"), *(F.col(c).alias(f"current_{c}") for c in compared)
    )
    same_key = (F.col("order_id") == F.col("_order")) & (F.coalesce("stage", F.lit("")) == F.col("_stage"))
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"current_{c}"))
    return work_items.join(current, same_key).where(~same).select(
        "id", "order_id", "stage", *compared, *(f"current_{c}" for c in compared)
    )


# The same results as DuckDB statements; the one for outdated items needs the rows of a first load as ``first_load``.
RECOVER_LOST_PROGRESS_SQL = """
WITH latest AS (
  SELECT work_item_id AS id, produced_qty FROM work_history WHERE work_item_id IS NOT NULL AND produced_qty IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY work_item_id ORDER BY changed_at DESC, history_id DESC) = 1
)
SELECT s.id, coalesce(s.produced_qty, h.produced_qty, 0) AS produced_qty, coalesce(s.target_qty, i.ordered_qty) AS target_qty,
       CASE WHEN s.produced_qty IS NOT NULL THEN 'stored' WHEN h.id IS NOT NULL THEN 'history' ELSE 'none' END AS source
FROM work_state s JOIN work_items i USING (id) LEFT JOIN latest h USING (id)
WHERE s.produced_qty IS NULL OR s.target_qty IS NULL
"""

OUTDATED_WORK_ITEMS_SQL = """
SELECT w.id, w.order_id, w.stage, w.product_id, w.ordered_qty, w.pending_qty, w.due_date,
       c.product_id AS current_product_id, c.ordered_qty AS current_ordered_qty, c.pending_qty AS current_pending_qty,
       c.due_date AS current_due_date
FROM work_items w JOIN first_load c ON c.order_id = w.order_id AND c.stage = coalesce(w.stage, '')
WHERE (w.product_id, w.ordered_qty, w.pending_qty, w.due_date)
      IS DISTINCT FROM (c.product_id, c.ordered_qty, c.pending_qty, c.due_date)
"""
