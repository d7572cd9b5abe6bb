"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

import math
from pathlib import Path

import duckdb

from stocktake.schemas import TABLE_SCHEMAS
from stocktake.sources.tables import table_path


def run_sql(query, data_dir, tables=TABLE_SCHEMAS):
    """Run the query in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in tables:
            path = Path(table_path(data_dir, table))
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir, tables=TABLE_SCHEMAS):
    """Assert that columns and rows match the query result, ignoring row order and floating-point rounding."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir, tables)
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _approx_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table):
    def sort_key(row):
        return repr(
            [str(value) for value in row.values() if not isinstance(value, float)]
        )

    return sorted(table.to_pylist(), key=sort_key)


def _approx_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
