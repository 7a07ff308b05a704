"""Tests comparing jobs with their reference SQL in DuckDB on typical, edge-case and empty tables."""

import pytest

from tests.statements import STATEMENTS
from tests.support import assert_same_rows, run_duckdb_query
from tunerank.cli import JOBS


@pytest.fixture(scope="module")
def folders(small_dir, odd_dir, empty_dir):
    return {"small": small_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.mark.overlap
@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_job_matches_reference_sql(spark, folders, name, tables):
    expected = run_duckdb_query(STATEMENTS[name], folders[tables])
    assert expected.num_rows or tables == "empty"
    assert_same_rows(JOBS[name](spark, folders[tables]), expected)
