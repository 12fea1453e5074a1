"""Deduplication and ordered id assignment, written to survive hot keys.

"First row per key" is an aggregation, ``min(struct(order columns, rest))``,
not a window: partial aggregation collapses every key map-side before the
shuffle, so a key holding a large share of the rows costs no more than any
other. Struct ordering compares field by field with NULL before any value,
i.e. ascending NULLs first.

Flagging which row of a key survives needs the rows themselves. Each row
gets an id (``monotonically_increasing_id`` over the input), the surviving
row is ``min(struct(order columns, rest, id))`` per key, found by
aggregation and joined back. The id separates exact copies, so exactly one
row per key is flagged without sorting a key's rows, and a group of copies
holding a large share of the table costs no more than any other. The ids are
stable under recomputation when the input is a stored table, which is how
the jobs call these operators.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rest(df: DataFrame, used: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in used]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool = False) -> DataFrame:
    """One row per key: the first (or last) by ``order_by`` ascending, NULLs first.

    Remaining columns break ties, so the pick is deterministic.
    """
    rest = _rest(df, [*keys, *order_by])
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    agg = F.max(packed) if last else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_pick"))
    return out.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in [*order_by, *rest]]).select(*df.columns)


ROW_ID = "_rid"


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique row id; stable under recomputation when ``df`` reads a stored table."""
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def flag_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag: str = "kept",
) -> DataFrame:
    """Every row, with ``flag`` true for exactly one row per key.

    The kept row is the first by ``order_by`` then the remaining columns,
    ascending with NULLs first; of identical rows one is kept. NULL key parts
    form their own keys.
    """
    rest = _rest(df, [*keys, *order_by])
    src = with_row_ids(df)
    packed = F.struct(*[F.col(c) for c in [*order_by, *rest, ROW_ID]])
    key_alias = [f"_k{i}" for i in range(len(keys))]
    best = src.groupBy(*[F.col(k).alias(a) for k, a in zip(keys, key_alias)]).agg(F.min(packed).alias("_best"))
    cond = None
    for k, a in zip(keys, key_alias):
        c = src[k].eqNullSafe(best[a])
        cond = c if cond is None else cond & c
    joined = src.join(best, cond, "left")
    return joined.select(*df.columns, packed.eqNullSafe(F.col("_best")).alias(flag))


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    last_id: int,
    id_col: str = "id",
    rows_per_range: int = 50_000,
    total: int | None = None,
) -> DataFrame:
    """Number rows ``last_id + 1, last_id + 2, ...`` in ``order_by`` order, without gaps.

    The rows are cut into ranges of the leading (numeric) sort column by
    approximate quantiles; each range is numbered by its own window, and a
    running sum over the small per-range count table gives each range its
    offset. No step moves all rows to one partition. ``order_by`` must order
    the rows totally for the ids to be deterministic. ``total``, when the
    caller already knows the row count, saves counting the input again.
    """
    from pyspark.ml.feature import Bucketizer

    lead = order_by[0]
    order = [F.asc_nulls_first(c) for c in order_by]
    if total is None:
        total = df.count()
    if total == 0:
        return df.withColumn(id_col, F.lit(None).cast("long")).select(id_col, *df.columns)
    n_ranges = 1 + math.ceil(total / rows_per_range)
    bucketed = df.withColumn("_lead", F.coalesce(F.col(lead).cast("double"), F.lit(-math.inf)))
    probs = [i / n_ranges for i in range(1, n_ranges)]
    # The error shrinks with the ranges, so that they stay even however many there are.
    cuts = bucketed.approxQuantile("_lead", probs, 0.25 / n_ranges)
    splits = sorted({-math.inf, 0.0, *cuts, math.inf})
    bucketed = Bucketizer(splits=splits, inputCol="_lead", outputCol="_bucket").transform(bucketed)
    numbered = bucketed.withColumn("_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # The count table has one row per range (a bounded, small number), so a
    # window over all of it and a broadcast of it are safe.
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = numbered.join(F.broadcast(offsets), "_bucket", "inner")
    ident = F.lit(last_id) + F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos")
    return out.select(ident.cast("long").alias(id_col), *df.columns)
