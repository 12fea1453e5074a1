"""What changed in a table from one state to the next, by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantsync.operators.idsets import mark_members, write_shared_id_set


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key that changed: its columns, with ``change`` (insert, update or delete) in front.

    Inserts and updates carry the new row, deletes only the key. Rows differ if any column does; NULL equals NULL. A key that
    ``before`` holds more than once is an update, as one row replaces several. ``after`` must hold each key once.
    """
    columns = after.columns
    old = before.select(*keys, F.struct(*columns).alias("old"), F.lit(None).alias("new"))
    new = after.select(*keys, F.lit(None).alias("old"), F.struct(*columns).alias("new"))
    both = old.unionByName(new).groupBy(*keys).agg(
        F.count("old").alias("n_old"), F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new")
    )
    change = (
        F.when(F.col("n_old") == 0, "insert")
        .when(F.col("new").isNull(), "delete")
        .when((F.col("n_old") > 1) | ~F.col("old").eqNullSafe(F.col("new")), "update")
    )
    return both.withColumn("change", change).where("change is not null").select(
        "change", *keys, *(F.col(f"new.{c}").alias(c) for c in columns if c not in keys)
    )


def written_table_changes(before: DataFrame, after: DataFrame, key: str, run_dir: str, name: str) -> DataFrame:
    """``table_changes`` of two stored tables with an id as key, moving only the rows whose id both hold.

    The set of these ids is written under ``run_dir`` as ``name``. It tells all other rows to be inserts or deletes while
    the tables are read.
    """
    shared = write_shared_id_set(before, after, key, run_dir, name)
    # Rows without an id are compared like those with a shared one.
    compared = F.col("_shared") | F.col(key).isNull()
    old, new = (mark_members(rows, key, shared, "_shared") for rows in (before.select(*after.columns), after))
    both = table_changes(old.where(compared).drop("_shared"), new.where(compared).drop("_shared"), [key])
    inserts = new.where(~compared).drop("_shared").withColumn("change", F.lit("insert"))
    deletes = old.where(~compared).select(key, F.lit("delete").alias("change"))
    return both.unionByName(inserts).unionByName(deletes, allowMissingColumns=True)
