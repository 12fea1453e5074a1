"""Comparison helpers for tests."""

from __future__ import annotations

import decimal
import os
from collections import Counter

import duckdb


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def duckdb_rows(location: str, sql: str):
    con = duckdb.connect()
    for name in os.listdir(location):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{location}/{name}'")
    return con.execute(sql).fetchall()
