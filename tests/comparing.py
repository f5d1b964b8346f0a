"""Assertions for comparing job output with expected rows or a DuckDB reference query."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
# Percentage columns rounded to two decimals, mapped to their (numerator, denominator) columns.
_ROUNDED_PERCENT_COLUMNS = {
    "cover_crop_percent": ("cover_crop_acres", "row_crop_acres"),
    "tillage_percent_estimated": ("tillage_acres", "row_crop_acres"),
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so floating-point noise won't reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _is_rounding_tie(row: dict, column: str, expected: object) -> bool:
    """Return whether two rounded percentages differ only because the exact value is their midpoint."""
    numerator, denominator = (
        row.get(source) for source in _ROUNDED_PERCENT_COLUMNS.get(column, (None, None))
    )
    if None in (numerator, row[column], expected) or not denominator:
        return False
    is_midpoint = math.isclose(
        numerator / denominator * 100, (row[column] + expected) / 2, rel_tol=1e-11
    )
    return is_midpoint and abs(row[column] - expected) < 0.0101


def assert_rows(
    result: DataFrame, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the result matches the expected rows, with a float tolerance of 1e-9."""
    double_mask = [data_type == "double" for _, data_type in result.dtypes]
    actual_rows = [tuple(row) for row in result.collect()]
    expected_rows = [
        tuple(
            float(value) if is_double and value is not None else value
            for value, is_double in zip(row, double_mask, strict=True)
        )
        for row in expected
    ]
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    columns = result.columns
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        row = dict(zip(columns, actual_row, strict=True))
        for column, value in zip(columns, expected_row, strict=True):
            matches = _values_match(row[column], value) or _is_rounding_tie(
                row, column, value
            )
            assert matches, f"{column}: found {actual_row}, expected {expected_row}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the DuckDB query's output."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [_DUCKDB_TYPES[str(data_type)] for data_type in expected.types]
        assert result.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows(result, expected.fetchall())
