"""Jobs compared with their DuckDB SQL on the sf0.01 tables and the odd-rows copy (UTC session)."""

import pytest

from stellarlake.plans import jobs
from stellarlake.plans.duckdb_sql import DUCKDB_SQL
from tests.compare import duckdb_rows, normalized
from tests.conftest import data_dir


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, scale):
    tables_dir = data_dir(scale)
    got = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, DUCKDB_SQL[name])
    assert [c.lower() for c in cols] == got.columns
    assert normalized(got.collect()) == normalized(expected)
