"""Every query with a DuckDB statement of its result matches it, on the
small and medium table sets and on the odd-rows set."""

from __future__ import annotations

import pytest

from pricewise import jobs
from pricewise.sql import ORACLE_SQL
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows

SETS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", sorted(n for n in ORACLE_SQL if hasattr(jobs, n)))
def test_query_matches_sql(spark, data_dir, table_set, name):
    base = f"{data_dir}/{table_set}"
    got = rows_of_spark(getattr(jobs, name)(spark, base))
    want = rows_of_duck(duck(base), ORACLE_SQL[name])
    ok, why = same_rows(got, want)
    assert ok, why
