"""Helpers to validate, normalise and select column names."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

# Characters stripped from CSV header names: byte-order mark, quotes, spaces and tabs.
_HEADER_STRIP_CHARS = '\ufeff" \t'
# Matches a space or a camelCase word boundary.
_WORD_BOUNDARY = re.compile(r" |(?<=[a-z0-9])(?=[A-Z])")


def column_name(header: str) -> str:
    """Convert to snake_case: ``LOD Map Acres`` and ``lodMapAcres`` become ``lod_map_acres``."""
    return _WORD_BOUNDARY.sub("_", header.strip(_HEADER_STRIP_CHARS)).lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Convert all column names to snake_case."""
    return df.toDF(*map(column_name, df.columns))


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position. Raises ``ValueError`` if the column count differs."""
    if len(df.columns) != len(names):
        raise ValueError(
            f"expected the {len(names)} columns {list(names)}, found {df.columns}"
        )
    return df.toDF(*names)


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {missing}")


def select_column_range(df: DataFrame, first_col: str, last_col: str) -> DataFrame:
    """Select an inclusive range of columns, in reverse order if ``last_col`` comes first."""
    require_columns(df, [first_col, last_col], "the table")
    start = df.columns.index(first_col)
    end = df.columns.index(last_col)
    step = 1 if start <= end else -1
    return df.select(*[df.columns[index] for index in range(start, end + step, step)])
