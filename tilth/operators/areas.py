"""Aggregations of mapped areas.

Input rows have ``acres``, ``cropland_acres`` and ``reported_percent``. Cropland is the total for
the row's region (watershed or district), repeated on every row, so it is averaged within a region
and only summed across regions. Any null input makes the total null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tilth.functions.aggregates import strict_mean, strict_sum
from tilth.functions.columns import ColumnOrName
from tilth.functions.numbers import amount_from_percent


def aggregate_area_totals(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Aggregate measures within a region. The result keeps their names and can be re-aggregated."""
    return df.groupBy(*keys).agg(
        strict_sum("acres").alias("acres"),
        strict_mean("cropland_acres").alias("cropland_acres"),
        strict_sum("reported_percent").alias("reported_percent"),
    )


def roll_up(df: DataFrame, keys: Sequence[str], region_col: str) -> DataFrame:
    """Aggregate measures across regions, counting each region's cropland once.

    ``estimated_acres`` is derived from the reported percentages. Only regions that have rows for a
    key contribute to its cropland total.
    """
    estimated_acres = amount_from_percent("cropland_acres", "reported_percent")
    return (
        aggregate_area_totals(df, [*keys, region_col])
        .groupBy(*keys)
        .agg(
            strict_sum("acres").alias("acres"),
            strict_sum(estimated_acres).alias("estimated_acres"),
            strict_sum("cropland_acres").alias("cropland_acres"),
        )
    )
