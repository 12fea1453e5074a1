"""Reading ERP extracts and reporting tables.

Each table lives at ``{location}/{name}.parquet`` (a file or a folder of
part files, as Spark writes them). Tables are always read with their declared
schema, so a column whose stored type differs fails the read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantsync import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan one table with its declared schema; a declared column that the table lacks is an error."""
    schema = schema or schemas.ALL_TABLES[name]
    path = table_path(location, name)
    missing = sorted(set(schema.names) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_target(
    spark: SparkSession,
    location: str | None,
    name: str,
    schema: StructType | None = None,
    cols: Iterable[str] | None = None,
) -> DataFrame:
    """Read a reporting table, or an empty typed frame when it does not exist yet."""
    schema = schema or schemas.ALL_TABLES[name]
    df = None
    if location is not None:
        try:
            df = spark.read.schema(schema).parquet(table_path(location, name))
            df.schema  # resolve the path now so a missing table is detected here
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            df = None
    if df is None:
        df = empty_table(spark, schema)
    return df.select(*cols) if cols is not None else df


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a table of a relational source over JDBC, in parallel ranges of a numeric key."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


class Tables(Mapping[str, DataFrame]):
    """The tables of one location, read lazily with their declared schemas.

    ``overrides`` replaces single tables, e.g. the next ``work_items`` of a
    run that has not been written yet. Reporting tables that do not exist
    read as empty typed frames. ``last_id`` is the largest work-item id that
    earlier runs handed out, as far as known.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        overrides: Mapping[str, DataFrame] | None = None,
        last_id: int = 0,
    ):
        self.spark = spark
        self.last_id = last_id
        self.location = location
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in schemas.REPORTING_TABLES:
                self._cache[name] = read_target(self.spark, self.location, name)
            else:
                if self.location is None:
                    raise KeyError(name)
                self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]

    def __iter__(self):
        return iter(schemas.ALL_TABLES)

    def __len__(self) -> int:
        return len(schemas.ALL_TABLES)

    def with_tables(self, **replacements: DataFrame) -> "Tables":
        merged = dict(self._cache)
        merged.update(replacements)
        return Tables(self.spark, self.location, merged, self.last_id)
