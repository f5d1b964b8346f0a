"""Helpers to union DataFrames and pivot from long to wide format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import NumericType, StringType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Raises ``TypeError`` if a column is a string in one input and numeric in another: Spark would
    cast the strings, and codes would lose their leading zeros.
    """
    dfs = list(dfs)
    fields = [field for df in dfs for field in df.schema]
    string_cols = {
        field.name for field in fields if isinstance(field.dataType, StringType)
    }
    numeric_cols = {
        field.name for field in fields if isinstance(field.dataType, NumericType)
    }
    if string_cols & numeric_cols:
        raise TypeError(
            f"text in one table and numbers in another: {sorted(string_cols & numeric_cols)}"
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def spread(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Mapping[str, str | None],
) -> DataFrame:
    """Pivot to one row per key. ``columns`` maps each output column to its ``pivot_col`` value.

    Missing cells are null and unlisted pivot values are ignored. Duplicate rows for a cell fail
    the job, whereas a plain pivot would silently keep one of them.
    """
    if not columns:
        return df.select(*keys).distinct()
    key_json = to_json(struct(*keys))

    def build_pivot_column(name: str) -> Column:
        is_match = col(pivot_col).eqNullSafe(columns[name])
        duplicate_error = raise_error(
            concat(lit(f"more than one row for {name} at "), key_json)
        )
        value = F.max(when(is_match, col(value_col)))
        return (
            when(count_if(is_match) > 1, duplicate_error).otherwise(value).alias(name)
        )

    return df.groupBy(*keys).agg(*map(build_pivot_column, columns))


def collect_pivot_values(df: DataFrame, pivot_col: str) -> list[str]:
    """Collect a column's sorted distinct values for use as pivot columns.

    Like Spark's own pivot, this fails if there are more than ``spark.sql.pivotMaxValues``.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = df.select(pivot_col).distinct().limit(max_values + 1).collect()
    if len(rows) > max_values:
        raise ValueError(
            f"{pivot_col} has over {max_values} values; see spark.sql.pivotMaxValues"
        )
    return sorted(row[pivot_col] for row in rows)
