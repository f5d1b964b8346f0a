"""Helpers for referencing columns and embedding small Python values in a query plan."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, map_from_entries, try_element_at

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a small nested value, such as fitted coefficients by year.

    Spark does not inline nested literals in generated code, so rerunning a plan with different
    values does not trigger recompilation.
    """
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def look_up(mapping: dict[int, object], key: ColumnOrName, value_type: str) -> Column:
    """Look up an integer key column in a small dict, returning null for unmatched keys."""
    entries = [
        {"key": entry_key, "value": value} for entry_key, value in mapping.items()
    ]
    entries_col = nested_literal(
        entries, f"array<struct<key: bigint, value: {value_type}>>"
    )
    return try_element_at(map_from_entries(entries_col), as_column(key).cast("bigint"))
