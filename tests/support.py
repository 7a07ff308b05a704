"""Helpers for building input tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tunerank.schemas import TABLES


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a data directory as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding error cannot change the order."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        return [
            (0, 0) if row[i] is None else (2, 0) if row[i] != row[i] else (1, row[i])
            for i in column_order
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and using a relative tolerance for floats."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} instead of {expected.schema.types}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def collect_by_key(df: DataFrame, *columns: str) -> dict:
    """Collect the last column into a dict keyed by the preceding columns, asserting that keys are unique."""
    rows = df.select(*columns).collect()
    values_by_key = {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in rows}
    assert len(values_by_key) == len(rows), "keys repeat"
    return values_by_key
