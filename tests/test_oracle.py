"""Every job with reference SQL returns the same rows as that SQL run on DuckDB."""

import os

import pytest

from caskflow import jobs
from caskflow.oracle import oracle_queries
from tests.compare import duckdb_rows, rows_match
from tests.conftest import data_dir

CHECKED = sorted(name for name in oracle_queries() if hasattr(jobs, name))


def _folders():
    found = []
    for sub in ("sf0.01", "odd"):
        if os.path.isdir(os.path.join(data_dir(), sub)):
            found.append(sub)
    return found


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_dir(), folder)
    result = getattr(jobs, name)(spark, path)
    columns = result.columns
    got = [tuple(r) for r in result.collect()]
    expected = duckdb_rows(path, oracle_queries()[name], columns)
    ok, why = rows_match(got, expected)
    assert ok, f"{name} on {folder}: {why}"
