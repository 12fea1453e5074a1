"""Data checks: extract validation on read, and the reporting tables' declared constraints.

Parquet enforces no key, NOT NULL, length or reference, so these run as
queries before a write. Each returns a table of findings; ``enforce`` turns
findings into a failed write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from plantsync.operators.recipes import dedup_board_recipes
from plantsync.schemas import ERP_KEYS

MAX_CODE_LENGTH = 255

VIOLATION_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rule", StringType()),
        StructField("id", LongType()),
        StructField("product_id", StringType()),
        StructField("material_id", StringType()),
        StructField("rows", LongType()),
    ]
)


def _count():
    return F.count(F.lit(1))


def null_key(df: DataFrame, keys: Sequence[str]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def validate_extract(name: str, df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row: row count, rows repeating an earlier identical row, rows missing a key part.

    Identical rows are counted with one grouped aggregation over all columns
    (NULL equals NULL in grouping); the totals are summed from the groups.
    """
    keys = list(keys if keys is not None else ERP_KEYS[name])
    groups = df.groupBy(*df.columns).agg(_count().alias("_n"), F.first(null_key(df, keys)).alias("_nk"))
    return groups.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("_nk"), F.col("_n")).otherwise(0)), F.lit(0)).cast("long").alias("null_key_rows"),
    )


def validate_extracts(tables: Mapping[str, DataFrame], names: Sequence[str] | None = None) -> DataFrame:
    names = list(names or ERP_KEYS)
    out = None
    for n in names:
        r = validate_extract(n, tables[n])
        out = r if out is None else out.unionByName(r)
    return out


def quarantine_null_keys(name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with every key part, rows missing one)."""
    nk = null_key(df, ERP_KEYS[name])
    return df.where(~nk), df.where(nk)


def _violation(df: DataFrame, table: str, rule: str, id_col=None, product=None, material=None, rows=None) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        (id_col if id_col is not None else F.lit(None)).cast("long").alias("id"),
        (product if product is not None else F.lit(None)).cast("string").alias("product_id"),
        (material if material is not None else F.lit(None)).cast("string").alias("material_id"),
        (rows if rows is not None else F.lit(1)).cast("long").alias("rows"),
    )


def target_constraint_violations(work_items: DataFrame, work_state: DataFrame, board_recipes: DataFrame) -> DataFrame:
    """Key, NOT NULL, length and reference violations of the three reporting tables."""
    parts = []
    for name, df in (("work_items", work_items), ("work_state", work_state)):
        dup = df.where(F.col("id").isNotNull()).groupBy("id").agg(_count().alias("_n")).where(F.col("_n") > 1)
        parts.append(_violation(dup, name, "duplicate_key", id_col=F.col("id"), rows=F.col("_n")))
    rk = ["product_id", "material_id"]
    dup = board_recipes.where(F.col("product_id").isNotNull() & F.col("material_id").isNotNull()).groupBy(*rk).agg(
        _count().alias("_n")
    ).where(F.col("_n") > 1)
    parts.append(_violation(dup, "board_recipes", "duplicate_key", product=F.col("product_id"), material=F.col("material_id"), rows=F.col("_n")))

    wi_null = work_items.where(F.col("id").isNull() | F.col("order_id").isNull())
    parts.append(_violation(wi_null, "work_items", "null_key", id_col=F.col("id")))
    ws_null = work_state.where(F.col("id").isNull())
    parts.append(_violation(ws_null, "work_state", "null_key", id_col=F.col("id")))
    br_null = board_recipes.where(F.col("product_id").isNull() | F.col("material_id").isNull())
    parts.append(_violation(br_null, "board_recipes", "null_key", product=F.col("product_id"), material=F.col("material_id")))

    too_long = board_recipes.where(
        (F.length("product_id") > MAX_CODE_LENGTH) | (F.length("material_id") > MAX_CODE_LENGTH)
    )
    parts.append(_violation(too_long, "board_recipes", "too_long", product=F.col("product_id"), material=F.col("material_id")))

    orphan = work_state.where(F.col("id").isNotNull()).join(work_items.select("id"), "id", "left_anti")
    parts.append(_violation(orphan, "work_state", "orphan", id_col=F.col("id")))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOADED = "loaded"


def with_load_outcomes(work_items: DataFrame, work_state: DataFrame, board_recipes: DataFrame) -> dict[str, DataFrame]:
    """The three reporting tables with ``outcome``: ``loaded``, or the first rule that keeps a row out.

    ``too_long`` and ``duplicate_key`` keep out recipes, ``orphan`` progress rows without a work item.
    """
    long = (F.length("product_id") > MAX_CODE_LENGTH) | (F.length("material_id") > MAX_CODE_LENGTH)
    recipe = F.when(long, "too_long").when(~F.col("kept"), "duplicate_key").otherwise(LOADED)
    ids = work_items.select(F.col("id").alias("_item")).distinct()
    progress = F.when(F.col("_item").isNull(), "orphan").otherwise(LOADED)
    return {
        "work_items": work_items.withColumn("outcome", F.lit(LOADED)),
        "work_state": work_state.join(ids, F.col("id") == F.col("_item"), "left").withColumn("outcome", progress).drop("_item"),
        "board_recipes": dedup_board_recipes(board_recipes).withColumn("outcome", recipe).drop("kept"),
    }


class ConstraintViolation(Exception):
    pass


def enforce(violations: DataFrame, what: str = "table") -> None:
    """Fail when any violation exists (one bounded job: it stops at the first row)."""
    first = violations.limit(1).collect()
    if first:
        raise ConstraintViolation(f"{what} violates its constraints, e.g. {first[0].asDict()}")


# The outcomes of ``with_load_outcomes`` as a DuckDB statement.
LOAD_OUTCOMES_SQL = """
SELECT 'work_items' AS table_name, id, NULL AS product_id, NULL AS material_id, 'loaded' AS outcome FROM work_items
UNION ALL
SELECT 'work_state', id, NULL, NULL, CASE WHEN id IN (SELECT id FROM work_items) THEN 'loaded' ELSE 'orphan' END FROM work_state
UNION ALL
SELECT 'board_recipes', NULL, product_id, material_id,
       CASE WHEN length(product_id) > 255 OR length(material_id) > 255 THEN 'too_long'
            WHEN row_number() OVER (PARTITION BY product_id, material_id
                                    ORDER BY material_desc NULLS FIRST, material_qty NULLS FIRST) > 1 THEN 'duplicate_key'
            ELSE 'loaded' END
FROM board_recipes
"""
