"""The three maintenance jobs and the service cycle that runs them in turn.

Each job reads the current tables, computes the next state of its reporting
tables and writes every output under one new run directory; the inputs are
never touched, so a failed or interrupted run is recovered by running it
again. Intermediate results that several outputs share are written once
(``materialize``) so a lost executor recomputes from that table, not from the
whole plan.
"""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import ROUND_HALF_UP, Decimal
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plantsync import schemas
from plantsync.schemas import ERP_KEYS
from plantsync.operators.backlog import DEFAULT_PARAMS, BacklogParams, written_open_backlog
from plantsync.operators.changes import table_changes, written_table_changes
from plantsync.operators.checks import (
    LOADED,
    enforce,
    quarantine_null_keys,
    target_constraint_violations,
    with_load_outcomes,
)
from plantsync.operators.checks import validate_extracts as validate_extract_tables
from plantsync.operators.conform import backlog_rejects
from plantsync.operators.dedup import with_row_ids
from plantsync.operators.idsets import write_id_set
from plantsync.operators.recipes import (
    BOARD_CODE_CORRECTIONS,
    RECIPE_COLUMNS,
    board_bom,
    dedup_board_recipes,
    diff_recipes,
    next_recipes,
    recipe_rejects,
    recipe_source,
    recipe_target,
)
from plantsync.operators.reports import load_counts, seed_counts
from plantsync.operators.retention import RETENTION_MONTHS, cascade_delete, purge_ids, stored_due_date_audit
from plantsync.operators.sync import (
    WORK_ITEM_COLUMNS,
    WORK_STATE_COLUMNS,
    inserted_work_items,
    last_stored_id,
    recovered_progress,
    seed_work_state,
    written_dispositions,
)
from plantsync.sources.sinks import append_rows, ensure_table, materialize, write_snapshot
from plantsync.sources.tables import Tables, table_path

DEFAULT_AS_OF = dt.date(2026, 12, 31)


def _percent(part: int, total: int) -> float | None:
    """``part * 100 / total`` rounded half up to two decimals; None when total is 0."""
    if not total:
        return None
    return float((Decimal(part) * 100 / Decimal(total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _read(spark: SparkSession, location: str, name: str, schema=None) -> DataFrame:
    schema = schema or schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(location, name))


@dataclass
class JobResult:
    """Where a run wrote its tables, with its one-row reports already computed."""

    location: str
    tables: dict[str, str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    last_id: int | None = None


def write_backlog(spark: SparkSession, tables: Tables, out_dir: str, params: BacklogParams = DEFAULT_PARAMS) -> DataFrame:
    """The open backlog, written with an id for each row, so that later steps can name its rows."""
    return materialize(spark, with_row_ids(written_open_backlog(tables, out_dir, params)), out_dir, "open_backlog")


def sync_work_items(
    spark: SparkSession,
    tables: Tables,
    out_dir: str,
    last_id: int | None = None,
    params: BacklogParams = DEFAULT_PARAMS,
    seed_state: bool = True,
    backlog: DataFrame | None = None,
) -> JobResult:
    """Backlog sync: insert unseen (order, stage) work items, then seed their state.

    Writes ``work_items``, ``work_state``, ``backlog_rejects``,
    ``work_item_dispositions`` and the two summaries under ``out_dir``.
    Missing reporting tables read as empty, which is the first run. ``backlog``
    is that of the same ERP tables where ``write_backlog`` has written it already.
    """
    work_items = tables["work_items"].select(*WORK_ITEM_COLUMNS)
    work_state = tables["work_state"].select(*WORK_STATE_COLUMNS)
    if last_id is None:
        # A purge may have removed the items with the largest ids since they were handed out.
        last_id = max(last_stored_id(work_items), tables.last_id)

    if backlog is None:
        backlog = write_backlog(spark, tables, out_dir, params)
    res = JobResult(out_dir)
    with ThreadPoolExecutor(max_workers=2) as side:
        # Side outputs are written while the load goes on.
        pending = [side.submit(write_snapshot, backlog_rejects(backlog), out_dir, "backlog_rejects")]
        # The load report is observed while the dispositions are written: no extra pass.
        load = Observation("load")
        found = written_dispositions(backlog, work_items, out_dir).observe(load, *load_counts())
        # Only inserted rows are put in load order later on.
        found = found.withColumn("_sort", F.when(F.col("disposition") == "inserted", F.col("_sort")))
        disp = materialize(spark, found, out_dir, "work_item_dispositions")
        summary = dict(load.get)
        summary["insert_percent"] = _percent(summary["inserted"], summary["processed"])
        res.counts.update({f"items_{k}": v for k, v in summary.items()})
        n_inserted = int(summary["inserted"])
        inserted = materialize(
            spark, inserted_work_items(disp, last_id, inserted=n_inserted), out_dir, "inserted_work_items"
        )
        res.tables["work_items"] = write_snapshot(work_items.unionByName(inserted), out_dir, "work_items")
        items_w = _read(spark, out_dir, "work_items")
        # Ids run on from last_id without gaps, so the new last id needs no scan.
        res.last_id = last_id + n_inserted

        if seed_state:
            seeding = Observation("seed")
            state_ids = write_id_set(work_state, "id", out_dir, "state_id_set")
            seeded = seed_work_state(items_w, work_state, with_change=True, state_ids=state_ids)
            seeded = seeded.observe(seeding, *seed_counts(True))
            res.tables["work_state"] = write_snapshot(seeded.select(*WORK_STATE_COLUMNS), out_dir, "work_state")
            res.counts.update({f"state_{k}": v for k, v in seeding.get.items()})
        else:
            res.tables["work_state"] = write_snapshot(work_state, out_dir, "work_state")
        # Orphan state rows and stored duplicates predate the run and the sync
        # does not repair them, so the work tables' violations are reported.
        state_w = _read(spark, out_dir, "work_state")
        empty_recipes = spark.createDataFrame([], schemas.BOARD_RECIPES)
        pending.append(side.submit(
            write_snapshot, target_constraint_violations(items_w, state_w, empty_recipes), out_dir, "constraint_violations"
        ))
        for write in pending:
            write.result()  # a failed side output fails the run
    return res


def load_reporting_tables(spark: SparkSession, tables: Tables, out_dir: str) -> JobResult:
    """Set up the reporting tables: load the rows that keep the declared rules, and quarantine the others.

    The rules are checked before anything is written to a table; a violation that no row can be set aside for, such as
    a repeated work-item id, fails the load. Quarantined rows go whole to ``<table>_quarantined``, with their
    outcome; ``load_outcomes`` lists every row. Missing tables read as empty.
    """
    names = ("work_items", "work_state", "board_recipes")
    checked = with_load_outcomes(*(tables[name].select(*schemas.ALL_TABLES[name].names) for name in names))
    checked = {name: materialize(spark, rows, out_dir, f"{name}_checked") for name, rows in checked.items()}
    good = {name: rows.where(F.col("outcome") == LOADED).drop("outcome") for name, rows in checked.items()}
    enforce(target_constraint_violations(*(good[name] for name in names)), "load")
    res = JobResult(out_dir)
    outcomes = None
    for name, rows in checked.items():
        ensure_table(spark, f"{out_dir}/loaded", name, schemas.ALL_TABLES[name])
        res.tables[name] = append_rows(good[name], f"{out_dir}/loaded", name)
        write_snapshot(rows.where(F.col("outcome") != LOADED), out_dir, f"{name}_quarantined")
        keys = [c for c in ("id", "product_id", "material_id") if c in FEED_KEYS[name]]
        listed = rows.select(F.lit(name).alias("table_name"), *keys, "outcome")
        outcomes = listed if outcomes is None else outcomes.unionByName(listed, allowMissingColumns=True)
    write_snapshot(outcomes.select("table_name", "id", "product_id", "material_id", "outcome"), out_dir, "load_outcomes")
    return res


def recover_lost_progress(spark: SparkSession, tables: Tables, out_dir: str) -> JobResult:
    """Progress recovery: write the next ``work_state`` with quantities from the history, and the rows recovered.

    Run it before a sync, whose seeding would set the same rows to 0. All other rows and columns stay.
    """
    state = tables["work_state"].select(*WORK_STATE_COLUMNS)
    found = materialize(
        spark, recovered_progress(tables["work_items"], state, tables["work_history"]), out_dir, "recovered_progress"
    )
    better = found.select("id", F.struct("produced_qty", "target_qty").alias("_better"))
    quantities = {c: F.coalesce(f"_better.{c}", c) for c in ("produced_qty", "target_qty")}
    nxt = state.join(better, "id", "left").withColumns(quantities).select(*WORK_STATE_COLUMNS)
    paths = {"recovered_progress": table_path(out_dir, "recovered_progress"), "work_state": write_snapshot(nxt, out_dir, "work_state")}
    return JobResult(out_dir, paths)


def purge_completed(
    spark: SparkSession,
    tables: Tables,
    out_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    months: int = RETENTION_MONTHS,
    work_history: DataFrame | None = None,
) -> JobResult:
    """Retention purge: write the kept tables, the removed rows and the reports.

    History rows of purged items go too; the history table is the one given,
    else the location's (empty when it has none).
    """
    work_items = tables["work_items"].select(*WORK_ITEM_COLUMNS)
    work_state = tables["work_state"].select(*WORK_STATE_COLUMNS)
    if work_history is None:
        work_history = tables["work_history"]
    ids = materialize(spark, purge_ids(work_items, work_state, as_of, months), out_dir, "purge_ids")
    id_set = write_id_set(ids, "id", out_dir, "purge_id_set")
    parts = cascade_delete(ids, work_items, work_state, work_history, id_set)
    res = JobResult(out_dir)
    removed = None
    writes = []
    kept_counts = {name: Observation(f"kept_{name}") for name in parts}
    removed_counts = Observation("removed")
    # The kept tables, the removed rows and the audit only read the written id
    # set and the inputs, so they are written side by side; their row counts
    # are observed during the writes rather than read back afterwards.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for name, (kept, gone) in parts.items():
            observed = kept.observe(kept_counts[name], F.count(F.lit(1)).alias("rows"))
            writes.append((name, pool.submit(write_snapshot, observed, out_dir, name)))
            key = "history_id" if name == "work_history" else "id"
            r = gone.select(F.lit(name).alias("table_name"), F.col(key).alias("id"))
            removed = r if removed is None else removed.unionByName(r)
        per_table = [F.count_if(F.col("table_name") == n).alias(n) for n in parts]
        writes.append(
            (None, pool.submit(write_snapshot, removed.observe(removed_counts, *per_table), out_dir, "purge_completed"))
        )
        writes.append((None, pool.submit(write_snapshot, stored_due_date_audit(work_items), out_dir, "stored_due_date_audit")))
        for name, fut in writes:
            path = fut.result()
            if name is not None:
                res.tables[name] = path
    gone_by_table = removed_counts.get
    rows = [(name, int(gone_by_table[name]), int(kept_counts[name].get["rows"])) for name in parts]
    summary = spark.createDataFrame(rows, "table_name string, removed bigint, kept bigint")
    write_snapshot(summary, out_dir, "purge_summary")
    for name, gone, _ in rows:
        res.counts[f"{name}_removed"] = gone
    return res


def sync_recipes(
    spark: SparkSession,
    tables: Tables,
    out_dir: str,
    corrections=BOARD_CODE_CORRECTIONS,
) -> JobResult:
    """Recipe sync: upsert corrected board recipes, one row per key."""
    stored = tables["board_recipes"].select(*RECIPE_COLUMNS)
    board = board_bom(tables["bom_lines"], tables["item_master"], corrections)
    changes, dups = Observation("recipe_changes"), Observation("recipe_duplicates")
    a = F.col("action")
    diff = materialize(
        spark,
        diff_recipes(recipe_source(board), recipe_target(stored)).observe(
            changes,
            F.count_if(a == "insert").alias("inserted"),
            F.count_if(a == "update").alias("updated"),
            F.count_if(a == "unchanged").alias("unchanged"),
            F.count_if(a == "target_only").alias("target_only"),
        ),
        out_dir,
        "recipe_changes",
    )
    nxt = next_recipes(diff)
    enforce(target_constraint_violations(
        spark.createDataFrame([], schemas.WORK_ITEMS), spark.createDataFrame([], schemas.WORK_STATE), nxt
    ), "board_recipes")
    res = JobResult(out_dir)
    with ThreadPoolExecutor(max_workers=2) as side:
        # The next table and the duplicate report are independent writes.
        table = side.submit(write_snapshot, nxt, out_dir, "board_recipes")
        flags = materialize(
            spark,
            dedup_board_recipes(stored).observe(dups, F.count_if(~F.col("kept")).alias("duplicates_removed")),
            out_dir,
            "dedup_board_recipes",
        )
        rejected = Observation("recipe_rejects")
        rejects = side.submit(
            write_snapshot,
            recipe_rejects(board).observe(rejected, F.count(F.lit(1)).alias("rows")),
            out_dir,
            "recipe_rejects",
        )
        removed = side.submit(
            write_snapshot, flags.where(~F.col("kept")).drop("kept"), out_dir, "removed_recipe_duplicates"
        )
        counts = {**changes.get, **dups.get}
        summary = spark.createDataFrame(
            [tuple(int(counts[k]) for k in RECIPE_SUMMARY_COLUMNS)],
            ", ".join(f"{k} bigint" for k in RECIPE_SUMMARY_COLUMNS),
        )
        write_snapshot(summary, out_dir, "recipe_change_summary")
        res.counts.update({f"recipes_{k}": int(counts[k]) for k in RECIPE_SUMMARY_COLUMNS})
        res.tables["board_recipes"] = table.result()
        removed.result()
        rejects.result()
        res.counts["recipes_rejected"] = int(rejected.get["rows"])
    return res


RECIPE_SUMMARY_COLUMNS = ("inserted", "updated", "unchanged", "target_only", "duplicates_removed")


def validate_extracts(spark: SparkSession, tables: Tables, out_dir: str, names=None) -> JobResult:
    """Check each ERP extract on read and set aside rows missing a key part.

    Writes ``validate_erp_extracts`` (one row per table) and one quarantine
    table, ``null_key_rows``, holding every such row as JSON with its table
    name, in a single write.
    """
    names = list(names or ERP_KEYS)
    res = JobResult(out_dir)
    quarantined = None
    for name in names:
        _, bad = quarantine_null_keys(name, tables[name])
        rows = bad.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*bad.columns)).alias("row"))
        quarantined = rows if quarantined is None else quarantined.unionByName(rows)
    res.tables["null_key_rows"] = write_snapshot(quarantined, out_dir, "null_key_rows")
    res.tables["validate_erp_extracts"] = write_snapshot(
        validate_extract_tables(tables, names), out_dir, "validate_erp_extracts"
    )
    return res


CYCLE_COUNTS = (
    ("items_inserted", "items_inserted"),
    ("state_inserted", "state_inserted"),
    # Resets that leave a row as it was (ordered quantity NULL) change nothing
    # and are not counted here, so a cycle that changes no table reports zeros.
    ("state_reset", "state_reset_changed"),
    ("items_removed", "work_items_removed"),
    ("state_removed", "work_state_removed"),
    ("recipes_inserted", "recipes_inserted"),
    ("recipes_updated", "recipes_updated"),
)


def run_cycle(
    spark: SparkSession,
    tables: Tables,
    run_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    last_id: int | None = None,
    corrections=BOARD_CODE_CORRECTIONS,
    backlog: DataFrame | None = None,
) -> tuple[Tables, dict[str, int], int]:
    """Backlog sync with state seeding, then retention purge, then recipe sync.

    The recipe sync reads and writes none of the work-item tables, so it runs
    in a second thread while the sync and purge run; Spark schedules the jobs
    of both side by side and the results are those of running them in turn.

    Returns the tables the next cycle reads, this cycle's counts and the last
    id handed out (passed on, so purged ids are never reused).
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        recipes = pool.submit(sync_recipes, spark, tables, f"{run_dir}/recipes", corrections)
        s = sync_work_items(spark, tables, f"{run_dir}/sync", last_id, backlog=backlog)
        after_sync = tables.with_tables(
            work_items=_read(spark, s.location, "work_items"),
            work_state=_read(spark, s.location, "work_state"),
        )
        p = purge_completed(spark, after_sync, f"{run_dir}/purge", as_of)
        r = recipes.result()
    nxt = tables.with_tables(
        work_items=_read(spark, p.location, "work_items"),
        work_state=_read(spark, p.location, "work_state"),
        work_history=_read(spark, p.location, "work_history"),
        board_recipes=_read(spark, r.location, "board_recipes"),
    )
    raw = {**s.counts, **p.counts, **r.counts}
    counts = {out: int(raw.get(src, 0) or 0) for out, src in CYCLE_COUNTS}
    return nxt, counts, s.last_id


def cycle_job(
    spark: SparkSession, tables: Tables, out_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, corrections=BOARD_CODE_CORRECTIONS
) -> JobResult:
    """``run_cycle`` as a job whose result names the path of each reporting table."""
    _, counts, last_id = run_cycle(spark, tables, out_dir, as_of, corrections=corrections)
    paths = {name: table_path(f"{out_dir}/purge", name) for name in ("work_items", "work_state", "work_history")}
    paths["board_recipes"] = table_path(f"{out_dir}/recipes", "board_recipes")
    return JobResult(out_dir, paths, counts, last_id)


#: Key columns of each reporting table, as the change feed shows them.
FEED_KEYS = {
    "work_items": ("id",),
    "work_state": ("id",),
    "board_recipes": ("product_id", "material_id"),
    "work_history": ("history_id",),
}


def cycle_change_feed(spark: SparkSession, tables: Tables, run_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> JobResult:
    """Run a cycle and write what it changed: ``<table>_changes`` with the new rows, and ``change_feed`` with all keys.

    A copy of a table follows by dropping the rows of all changed keys and adding those of inserts and updates.
    """
    after, counts, last_id = run_cycle(spark, tables, run_dir, as_of)
    res = JobResult(run_dir, counts=counts, last_id=last_id)
    feed = None
    for name, keys in FEED_KEYS.items():
        if len(keys) == 1:
            changes = written_table_changes(tables[name], after[name], keys[0], run_dir, f"{name}_shared_set")
        else:
            changes = table_changes(tables[name], after[name], keys)
        changes = materialize(spark, changes, run_dir, f"{name}_changes")
        res.tables[f"{name}_changes"] = table_path(run_dir, f"{name}_changes")
        shown = [F.col(keys[0]).alias("id")] if len(keys) == 1 else [F.col(k) for k in keys]
        rows = changes.select(F.lit(name).alias("table_name"), *shown, "change")
        feed = rows if feed is None else feed.unionByName(rows, allowMissingColumns=True)
    feed = feed.select("table_name", "id", "product_id", "material_id", "change")
    res.tables["change_feed"] = write_snapshot(feed, run_dir, "change_feed")
    return res


def run_cycles_to_fixpoint(
    spark: SparkSession,
    tables: Tables,
    run_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Repeat the cycle on its own outputs until one changes nothing; one row per cycle.

    No cycle changes the ERP tables, so all load the same backlog, which is written once.
    """
    backlog = write_backlog(spark, tables, run_dir)
    rows = []
    last_id = None
    for cycle in itertools.count(1):
        tables, counts, last_id = run_cycle(spark, tables, f"{run_dir}/cycle={cycle:04d}", as_of, last_id, backlog=backlog)
        rows.append((cycle, *[counts[k] for k, _ in CYCLE_COUNTS]))
        if not any(counts.values()):
            break
    schema = "cycle int, " + ", ".join(f"{k} bigint" for k, _ in CYCLE_COUNTS)
    return spark.createDataFrame(rows, schema)
