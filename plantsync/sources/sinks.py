"""Writing reporting tables.

Parquet has no UPDATE, DELETE or MERGE, so every job computes the next state
of a table and writes it to a new location. A path that is being read is never
overwritten: Spark would delete its files before reading them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsync import schemas
from plantsync.sources.tables import table_path


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and run outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder for run outputs"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for the outputs of one run of ``job``."""
    return f"{work_root(spark)}/plantsync/{job}/{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, location: str, name: str) -> str:
    """Write a table to a location that must not exist yet; return its path.

    Runs leave many tables behind, so they are compressed with zstd, which takes less room than Spark's default.
    """
    path = table_path(location, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def append_rows(df: DataFrame, location: str, name: str) -> str:
    """Append rows to a declared table, creating it when absent.

    Columns that the rows lack get their declared default, or NULL; all are stored with the declared type.
    """
    path = table_path(location, name)
    defaults = schemas.DEFAULTS.get(name, {})
    columns = [
        (F.col(f.name) if f.name in df.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in schemas.ALL_TABLES[name].fields
    ]
    df.select(*columns).write.mode("append").parquet(path)
    return path


def ensure_table(spark: SparkSession, location: str, name: str, schema) -> str:
    """Create an empty typed table if it is absent; an existing one is left alone."""
    path = table_path(location, name)
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, location: str, name: str) -> DataFrame:
    """Write ``df`` under ``location`` and read it back, cutting its lineage.

    Used between the steps of a job so that a lost executor recomputes from
    the written table instead of from the whole plan.
    """
    path = write_snapshot(df, location, name)
    return spark.read.schema(df.schema).parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append typed rows to a table of a relational target over JDBC, in parallel per partition."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
