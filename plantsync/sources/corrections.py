"""The site's list of code corrections, kept in a file outside the code."""

from __future__ import annotations

from pyspark.sql import SparkSession

SCHEMA = "old string, new string"


def read_corrections(spark: SparkSession, path: str) -> tuple[tuple[str, str], ...]:
    """Pairs of an old and a new code from a CSV file with the header ``old,new``.

    Trailing spaces don't count. A pair that lacks a code is an error, and so are two new codes for one old code.
    The list is kept by hand, so it is small.
    """
    pairs: dict[str, str] = {}
    for row in spark.read.schema(SCHEMA).option("header", True).option("enforceSchema", False).csv(path).collect():
        old, new = ((code or "").rstrip(" ") for code in row)
        if not old or not new:
            raise ValueError(f"{path}: a correction lacks a code: {tuple(row)}")
        if pairs.setdefault(old, new) != new:
            raise ValueError(f"{path}: two corrections for code {old!r}")
    return tuple(pairs.items())
