"""Progress of work items kept current from the stream of history entries, in whatever order they arrive.

Each batch is reduced to the latest known values of every item that it names, and those are appended to a log.
The latest of the log's rows holds whatever the order and number of batches were, and a batch that is written
again after a stop changes nothing. So no entry is too late, and the stream keeps no state that grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantsync.schemas import WORK_HISTORY

_LOG = "id long, state struct<at: timestamp_ntz, entry: long, value: string>, " \
       "produced_qty struct<at: timestamp_ntz, entry: long, value: int>, last_change timestamp_ntz"


def latest_values(entries: DataFrame) -> DataFrame:
    """The last known state and produced quantity of each item in some history entries, and the time of its last entry."""

    def latest(column: str):
        value = F.struct(F.col("changed_at").alias("at"), F.col("history_id").alias("entry"), F.col(column).alias("value"))
        return F.max(F.when(F.col(column).isNotNull(), value)).alias(column)

    return entries.where("work_item_id is not null").groupBy(F.col("work_item_id").alias("id")).agg(
        latest("state"), latest("produced_qty"), F.max("changed_at").alias("last_change")
    )


def follow_history(
    spark: SparkSession, history: str, progress: DataFrame, out_dir: str, trigger: dict | None = None, files_per_batch: int = 1_000
) -> list[StreamingQuery]:
    """Start following the history files at ``history``; a later call with the same ``out_dir`` goes on from there.

    ``history`` is a folder or a pattern. Entries that belong to no row of ``progress`` also go to ``out_dir/strays``.
    """
    trigger = trigger or {"availableNow": True}

    def entries() -> DataFrame:
        return spark.readStream.schema(WORK_HISTORY).option("maxFilesPerTrigger", files_per_batch).parquet(history)

    def log(batch: DataFrame, _: int) -> None:
        latest_values(batch).write.mode("append").parquet(f"{out_dir}/latest")

    known = progress.select(F.col("id").alias("work_item_id"), F.lit(True).alias("known"))
    strays = entries().join(known, "work_item_id", "left").where("known is null").select(*WORK_HISTORY.names)
    return [
        entries().writeStream.foreachBatch(log).option("checkpointLocation", f"{out_dir}/_latest").trigger(**trigger).start(),
        strays.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/_strays").trigger(**trigger)
        .start(f"{out_dir}/strays"),
    ]


def current_progress(spark: SparkSession, progress: DataFrame, out_dir: str) -> DataFrame:
    """The progress rows with the latest values that the stream has seen; a value that no entry names stays."""
    spark.createDataFrame([], _LOG).write.mode("ignore").parquet(f"{out_dir}/latest")
    seen = spark.read.schema(_LOG).parquet(f"{out_dir}/latest").groupBy("id").agg(
        *(F.max(c).alias(f"_{c}") for c in ("state", "produced_qty", "last_change"))
    )
    newest = {c: F.coalesce(f"_{c}.value", c) for c in ("state", "produced_qty")}
    return progress.join(seen, "id", "left").withColumns(newest).select(*progress.columns, F.col("_last_change").alias("last_change"))


# The final result as a DuckDB statement, with the seeded progress rows as ``seeded``.
WORK_PROGRESS_SQL = """
SELECT s.id,
       coalesce((SELECT h.state FROM work_history h WHERE h.work_item_id = s.id AND h.state IS NOT NULL
                 ORDER BY changed_at DESC, history_id DESC LIMIT 1), s.state) AS state,
       coalesce((SELECT h.produced_qty FROM work_history h WHERE h.work_item_id = s.id AND h.produced_qty IS NOT NULL
                 ORDER BY changed_at DESC, history_id DESC LIMIT 1), s.produced_qty) AS produced_qty,
       s.target_qty, (SELECT max(changed_at) FROM work_history h WHERE h.work_item_id = s.id) AS last_change
FROM seeded s
"""
