"""Every query that plain SQL can state, compared with its DuckDB statement."""

from __future__ import annotations

import pytest

from plantsync.plans import queries
from plantsync.plans.oracle import ORACLE_SQL
from tests.helpers import duckdb_rows, multiset


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_root, folder, name):
    location = f"{data_root}/{folder}"
    got = getattr(queries, name)(spark, location).collect()
    expected = duckdb_rows(location, ORACLE_SQL[name])
    assert multiset(got) == multiset(expected)
