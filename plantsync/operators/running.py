"""Running totals within keys of any size.

A window over a key moves all rows of the key to one task. Here the rows are cut into contiguous
ranges of (key, order) first, so a key with very many rows spans several. Each range is totalled on its own, and
a range that begins in the middle of a key adds what the earlier ranges of that key hold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantsync.sources.sinks import materialize


def _add(before: Column, here: Column) -> Column:
    return F.coalesce(before, F.lit(0)) + here


#: How a total over rows is taken, and how those of two ranges become one.
_KINDS = {"sum": (F.sum, _add), "min": (F.min, F.least)}


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    totals: Mapping[str, tuple[str, Column]],
    run_dir: str,
    name: str = "ranges",
) -> DataFrame:
    """``rows`` with a column for each of ``totals``: its sum or min over the key's rows up to and including this one.

    ``totals`` maps a column name to ("sum" or "min", value). Keys must not be NULL, nor the values of
    a sum. The ranges are written under ``run_dir``, as they are read twice.
    """
    values = {c: value for c, (_, value) in totals.items()}
    ranges = rows.repartitionByRange(*keys, *order_by).withColumns({**values, "_range": F.spark_partition_id()})
    # Sorted rows take less room, in the files and when they are moved range by range.
    ranges = materialize(rows.sparkSession, ranges.sortWithinPartitions(*keys, *order_by), run_dir, name)
    # Only the first and the last key of a range can reach into others.
    key = F.struct(*keys)
    ends = ranges.groupBy("_range").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    outer = ranges.join(F.broadcast(ends), "_range").where((key == F.col("_first")) | (key == F.col("_last")))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = outer.groupBy(*keys, "_range").agg(F.count("*").alias("_n"), *(_KINDS[kind][0](c).alias(c) for c, (kind, _) in totals.items()))
    before = whole.select(
        *keys, "_range", F.sum("_n").over(earlier).alias("_n"),
        *(_KINDS[kind][0](c).over(earlier).alias(f"_before_{c}") for c, (kind, _) in totals.items()),
    ).where("_n is not null").drop("_n")
    here = Window.partitionBy(*keys, "_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    totalled = ranges.repartition("_range").withColumns({c: _KINDS[kind][0](c).over(here) for c, (kind, _) in totals.items()})
    # Only the first key of a range can have begun earlier: at most one row for each range.
    joined = totalled.join(F.broadcast(before), [*keys, "_range"], "left")
    return joined.select(*rows.columns, *(_KINDS[kind][1](F.col(f"_before_{c}"), F.col(c)).alias(c) for c, (kind, _) in totals.items()))
