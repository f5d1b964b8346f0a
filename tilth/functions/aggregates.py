"""Aggregate functions with explicit null handling.

Spark's built-in sum ignores nulls, so a partial total would look complete. The reports return
null for such totals (``strict_``); the audits sum the non-null values (``known_``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tilth.functions.columns import ColumnOrName, as_column


def all_non_null(value: ColumnOrName) -> Column:
    """Check whether every value in the group is non-null."""
    return F.count(value) == F.count("*")


def strict_sum(value: ColumnOrName) -> Column:
    """Return the group's sum, or null if any value is null."""
    return when(all_non_null(value), F.sum(value))


def strict_mean(value: ColumnOrName) -> Column:
    """Return the group's unweighted mean, or null if any value is null."""
    return when(all_non_null(value), avg(value))


def sum_where(value: ColumnOrName, condition: Column) -> Column:
    """Return the sum over rows matching the condition, or null if none has a non-null value."""
    return F.sum(when(condition, as_column(value)))


def strict_sum_where(value: ColumnOrName, condition: Column) -> Column:
    """Return the sum over matching rows, or null if none match or any matching value is null."""
    return when(~bool_or(condition & isnull(value)), sum_where(value, condition))


def known_sum(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the non-null values in rows matching the optional condition, defaulting to 0."""
    total = F.sum(value) if condition is None else sum_where(value, condition)
    return coalesce(total, lit(0.0))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the non-null value with the highest count, breaking ties by smallest value.

    Expects pre-aggregated input with one row per value.
    """
    value = as_column(value)
    return min_by(value, when(value.isNotNull(), struct(-as_column(count), value)))
