"""Each query that has reference SQL returns the same bag of rows as DuckDB running that SQL
over the same tables, on a regular scale and on the copy with nulls, repeats and odd rows."""

from __future__ import annotations

import pytest

from quadlens.plans import queries
from tests.conftest import SQL_DIR, bag, data_dir, duckdb_rows

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    df = getattr(queries, name)(spark, tables)
    got = df.collect()
    cols, want = duckdb_rows(tables, (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == cols
    assert bag(got) == bag(want)
