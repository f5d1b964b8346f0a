"""Parse numeric measures and standardise column names in export rows before aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tilth import domain
from tilth.functions.numbers import parse_millions, parse_percent
from tilth.operators.reshape import union_by_name

MEASURES = ("acres", "cropland_acres", "reported_percent")
CLASS_COLUMNS = {domain.COVER: "winter_cover", domain.TILLAGE: "tillage_method"}


def measure_watershed_rows(rows: DataFrame) -> DataFrame:
    """Add measure columns to watershed rows, whose areas are already numeric and in acres."""
    return rows.withColumns(
        {
            "acres": col("area_acres"),
            "cropland_acres": parse_millions("lod_map_acres"),
            "reported_percent": parse_percent("pct_of_row_crop_acres"),
        }
    )


def measure_district_rows(rows: DataFrame) -> DataFrame:
    """Add measure columns to district rows, whose areas are strings in millions of acres."""
    pct_column = (
        "pct_of_crop_acres"
        if "winter_cover" in rows.columns
        else "pct_of_row_crop_acres"
    )
    return rows.withColumns(
        {
            "acres": parse_millions("area_acres"),
            "cropland_acres": parse_millions("lod_map_acres"),
            "reported_percent": parse_percent(pct_column),
        }
    )


def with_class_label(rows: DataFrame) -> DataFrame:
    """Rename the cover or tillage class column to ``class_label``."""
    return rows.withColumnsRenamed(dict.fromkeys(CLASS_COLUMNS.values(), "class_label"))


def union_practices(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Union cover and tillage rows, with ``practice`` and ``class_label`` columns."""
    return union_by_name(
        with_class_label(rows).withColumn("practice", lit(practice))
        for practice, rows in ((domain.COVER, cover), (domain.TILLAGE, tillage))
    )
