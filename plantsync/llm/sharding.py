"""Contiguous shards of nearly equal size, cut from a global prefix sum.

The rows are put in one order over all partitions. Each partition sums its own
sizes; the running totals of the partitions before it turn these into global
offsets, and the range of all bytes is cut at equal targets. No row meets all
others in one task: only one total per partition is gathered.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from plantsync.sources import materialize


def _running_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, rows, total = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        ends = total + np.cumsum(sizes)
        places = rows + np.arange(len(sizes))
        for name, values in (("part", np.full(len(sizes), part)), ("place", places), ("before", ends - sizes)):
            batch = batch.append_column(name, pa.array(values, pa.int64()))
        yield batch
        if len(sizes):
            rows, total = rows + len(sizes), int(ends[-1])


def shard_by_size(rows: DataFrame, order: list[str], shards: int, run_dir: str) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (its place in the shard, from 0) to rows with a ``size``.

    Shards follow each other in ``order``; a row belongs to the shard in which its
    middle lies, so shard sizes differ from the target by at most one row's size. A null
    size counts as 0. Ties in ``order`` are broken in any way, once: the ordered
    rows are written under ``run_dir`` before they are cut. An empty input gives no
    rows. ``rows`` must have none of the columns shard, slot, part, place, before.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("size", F.coalesce(F.col("size"), F.lit(0)).cast("long"))
    kept = StructType(
        [*rows.schema.fields, *(StructField(name, LongType()) for name in ("part", "place", "before"))]
    )
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_running_sums, kept)
    ordered = materialize(spark, ordered, run_dir, "ordered")

    totals = (
        ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("part").collect()
    )
    total = sum(t["bytes"] for t in totals)
    if not totals:
        return ordered.drop("part", "place", "before").withColumns(
            {"shard": F.lit(0), "slot": F.lit(0).cast("long")}
        )
    base_bytes, base_rows, bytes_seen, rows_seen = {}, {}, 0, 0
    for t in totals:  # one entry for each partition of the ordered rows
        base_bytes[t["part"]], base_rows[t["part"]] = bytes_seen, rows_seen
        bytes_seen, rows_seen = bytes_seen + t["bytes"], rows_seen + t["rows"]
    bases = spark.createDataFrame(
        [(p, base_bytes[p], base_rows[p]) for p in base_bytes], "part long, base_bytes long, base_rows long"
    )
    middle = 2 * (F.col("before") + F.col("base_bytes")) + F.col("size")
    placed = ordered.join(F.broadcast(bases), "part").withColumns(
        {
            "shard": F.least(F.floor(middle * shards / F.lit(max(1, 2 * total))), F.lit(shards - 1)).cast("int"),
            "row": F.col("place") + F.col("base_rows"),
        }
    )
    firsts = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("row").alias("first")).collect()}
    first = F.create_map(*(x for s, n in firsts.items() for x in (F.lit(s), F.lit(n))))
    return placed.withColumn("slot", F.col("row") - first[F.col("shard")]).drop(
        "part", "place", "before", "base_bytes", "base_rows", "row"
    )
