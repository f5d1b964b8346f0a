"""Pivot winter-cover classes into columns named after the labels in the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from tilth.functions.aggregates import strict_sum
from tilth.functions.labels import acres_column_name
from tilth.operators.reshape import collect_pivot_values, spread

_KEYS = ("huc8", "year", "crop")


def cover_class_cells(cover: DataFrame) -> DataFrame:
    """Sum acres per pivot cell. Acres are null where multiple labels map to the same cell."""
    totals = cover.groupBy(*_KEYS, "winter_cover").agg(
        strict_sum("area_acres").alias("acres")
    )
    label_count = count("*")
    return totals.groupBy(
        *_KEYS, acres_column_name("winter_cover").alias("column_name")
    ).agg(
        label_count.alias("label_count"),
        when(label_count == 1, F.max("acres")).alias("acres"),
    )


def wide_cover_table(cells: DataFrame) -> DataFrame:
    """Pivot cells to one row per watershed, year and crop, with pivot columns sorted by name."""
    pivot_columns = {name: name for name in collect_pivot_values(cells, "column_name")}
    return spread(cells, _KEYS, "column_name", "acres", pivot_columns)
