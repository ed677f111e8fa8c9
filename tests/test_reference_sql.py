"""Each query with reference SQL returns the same multiset of rows as DuckDB,
value for value: money is exact and statistics come from exact sums."""

from __future__ import annotations

import pytest

from frostmart.plans import reference_sql
from tests.compare import diff, duckdb_rows
from tests.jobs_index import JOBS

NAMES = [n for n in reference_sql.available() if n in JOBS]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_root, folder_name, name):
    folder = data_root / folder_name
    if not folder.exists():
        folder = data_root.parent / folder_name
    if not folder.exists():
        pytest.skip(f"no {folder_name} tables")
    df = JOBS[name](spark, str(folder))
    got = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(str(folder), reference_sql.query_sql(name))
    assert not diff(df.columns, got, cols, expected, exact=True)
