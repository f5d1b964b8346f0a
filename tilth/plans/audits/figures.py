"""Validity and consistency checks for numeric values in the exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, when

from tilth import domain
from tilth.functions.aggregates import most_frequent, sum_where
from tilth.functions.labels import is_cover_crop
from tilth.functions.numbers import parse_millions, percent_of
from tilth.plans.measures import (
    union_practices,
    measure_district_rows,
    measure_watershed_rows,
)


def find_inconsistent_cropland(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Return statistics for watersheds with conflicting, missing or non-positive cropland acres."""
    acres, row_count = col("acres"), col("rows")
    # Group by the raw string first to avoid parsing the same value for every row that repeats it.
    value_counts = (
        union_practices(cover, tillage)
        .filter(col("huc8").isNotNull())
        .groupBy("huc8", "lod_map_acres")
        .agg(F.count("*").alias("rows"))
        .groupBy("huc8", parse_millions("lod_map_acres").alias("acres"))
        .agg(F.sum(row_count).alias("rows"))
    )
    watershed_stats = value_counts.groupBy("huc8").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(acres.isNull(), row_count).otherwise(0)).alias("missing_rows"),
        F.count(acres).alias("distinct_values"),
        F.min(acres).alias("min_acres"),
        F.max(acres).alias("max_acres"),
        (F.sum(acres * row_count) / sum_where(row_count, acres.isNotNull())).alias(
            "mean_acres"
        ),
        most_frequent(acres, row_count).alias("usual_acres"),
    )
    return watershed_stats.filter(
        "distinct_values > 1 OR missing_rows > 0 OR min_acres <= 0"
    )


def count_percent_mismatches(
    cover: DataFrame, tillage: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Count rows per file whose reported and recomputed percentages differ beyond ``tolerance``.

    The tolerance is in percentage points. Only rows with an area, positive cropland acres and a
    reported percentage are checked.
    """
    expected_percent = when(
        col("cropland_acres") > 0, percent_of("acres", "cropland_acres")
    )
    return (
        measure_watershed_rows(union_practices(cover, tillage))
        .withColumn("gap", F.abs(col("reported_percent") - expected_percent))
        .groupBy("practice", "source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.count("gap").alias("checked_rows"),
            count_if(col("gap") > tolerance).alias("mismatched_rows"),
            F.max("gap").alias("largest_gap"),
        )
    )


def compare_mapped_areas(
    cover: DataFrame, tillage: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Reconcile total acres between the cover and tillage maps by watershed and year.

    Both maps describe the same land, so a ratio far from 1 suggests a duplicate or partial load.
    """
    ratio = col("cover_acres") / col("tillage_acres")
    status = (
        when(col("tillage_acres").isNull(), "cover_only")
        .when(col("cover_acres").isNull(), "tillage_only")
        .when(ratio.between(1 - tolerance, 1 + tolerance), "balanced")
        .otherwise("unbalanced")
    )
    return (
        union_practices(cover, tillage)
        .filter(
            col("huc8").isNotNull() & col("year").isNotNull() & (col("area_acres") > 0)
        )
        .groupBy("huc8", "year")
        .agg(
            sum_where("area_acres", col("practice") == domain.COVER).alias(
                "cover_acres"
            ),
            sum_where("area_acres", col("practice") == domain.TILLAGE).alias(
                "tillage_acres"
            ),
        )
        .withColumns({"ratio": ratio, "status": status})
    )


def find_district_errors(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Find districts with missing or mis-scaled values, with error counts by year and class.

    A single missing value makes the statewide aggregate null, and a value given in thousands
    ("K" suffix) is overstated by a factor of 1,000.
    """
    row_count = F.count("*")
    has_k_suffix = col("area_acres").endswith("K") | col("lod_map_acres").endswith("K")
    errors = {
        "missing_areas": row_count - F.count("acres"),
        "missing_croplands": row_count - F.count("cropland_acres"),
        "missing_percents": row_count - F.count("reported_percent"),
        "rows_in_thousands": count_if(has_k_suffix),
    }
    district_measures = map(
        measure_district_rows, (cover.filter(is_cover_crop()), tillage)
    )
    return (
        union_practices(*district_measures)
        .groupBy("practice", "year", "class_label", "crd_name")
        .agg(
            row_count.alias("row_count"),
            *[count.alias(name) for name, count in errors.items()]
        )
        .filter(greatest(*errors) > 0)
    )
