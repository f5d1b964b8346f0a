"""State reports: district rollups, summaries of published percentages, and reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tilth import domain
from tilth.functions.aggregates import strict_sum
from tilth.functions.labels import is_cover_crop, residue_class
from tilth.functions.numbers import (
    amount_from_percent,
    parse_percent,
    percent_of,
    round_half_even,
)
from tilth.operators.areas import roll_up
from tilth.operators.joins import natural_join
from tilth.operators.reshape import union_by_name
from tilth.plans.measures import union_practices, measure_district_rows

# Maps each column of the unified schema to its names in the individual state reports.
_UNIFIED_COLUMNS = {
    "class_label": ("winter_cover", "tillage_method"),
    "class_acres": (
        "cover_crop_acres",
        "tillage_acres",
        "acres_cover_crop",
        "acres_tillage",
    ),
    "class_acres_estimated": ("cover_crop_acres_estimated", "tillage_acres_estimated"),
    "row_crop_acres": ("row_crop_acres",),
    "class_percent": ("cover_crop_percent", "tillage_percent"),
    "class_percent_estimated": (
        "cover_crop_percent_estimated",
        "tillage_percent_estimated",
    ),
}


def _percent_of_cropland(acres_column: str) -> Column:
    return round_half_even(percent_of(acres_column, "cropland_acres"))


def _state_rollup(
    districts: DataFrame, class_column: str, prefix: str, state: str
) -> DataFrame:
    totals = roll_up(
        measure_district_rows(districts), ["year", class_column], "crd_name"
    )
    return totals.select(
        lit(state).alias("state"),
        "year",
        class_column,
        col("acres").alias(f"{prefix}_acres"),
        col("estimated_acres").alias(f"{prefix}_acres_estimated"),
        col("cropland_acres").alias("row_crop_acres"),
        _percent_of_cropland("acres").alias(f"{prefix}_percent"),
        _percent_of_cropland("estimated_acres").alias(f"{prefix}_percent_estimated"),
    )


def cover_crop_rollup(
    district_cover: DataFrame, state: str = domain.STATE
) -> DataFrame:
    """Aggregate district cover-crop areas to state level by year.

    The ``_estimated`` columns are derived from the reported percentages instead of the areas.
    """
    return _state_rollup(
        district_cover.filter(is_cover_crop()), "winter_cover", "cover_crop", state
    )


def tillage_rollup(district_tillage: DataFrame, state: str = domain.STATE) -> DataFrame:
    """Compute state tillage by year and source class, from both areas and reported percentages.

    Cropland only includes districts that report the class, so it can differ between classes.
    """
    return _state_rollup(district_tillage, "tillage_method", "tillage", state)


def cover_crop_summary(
    published: DataFrame, cropland_acres: float = domain.STATE_CROPLAND_ACRES
) -> DataFrame:
    """Return each published cover-crop percentage and its equivalent acres, without aggregating."""
    percent = parse_percent("cover_crop_percent").alias("cover_crop_percent")
    acres = amount_from_percent(lit(cropland_acres), "cover_crop_percent")
    percents = published.filter(is_cover_crop()).select("year", "winter_cover", percent)
    return percents.withColumn("acres_cover_crop", acres)


def tillage_summary(
    published: DataFrame, cropland_acres: float = domain.STATE_CROPLAND_ACRES
) -> DataFrame:
    """Sum published tillage percentages by year and residue class, and add the equivalent acres."""
    percent = strict_sum(parse_percent("tillage_percent"))
    return published.groupBy("year", residue_class().alias("tillage_method")).agg(
        amount_from_percent(lit(cropland_acres), percent).alias("acres_tillage"),
        percent.alias("tillage_percent"),
    )


def union_state_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union rollups and summaries under one schema, with each row's source in ``report``.

    The cropland and estimate columns are null for summary rows.
    """
    renames = {
        old: new for new, old_names in _UNIFIED_COLUMNS.items() for old in old_names
    }
    return union_by_name(
        df.withColumnsRenamed(renames).withColumn("report", lit(name))
        for name, df in reports.items()
    ).select("report", "year", *_UNIFIED_COLUMNS)


def reconcile(
    computed_cover: DataFrame,
    computed_tillage: DataFrame,
    published_cover: DataFrame,
    published_tillage: DataFrame,
    tolerance: float = 0.5,
) -> DataFrame:
    """Compare the cover and tillage rollups with published percentages by year and source class.

    The status is 'match' if the values are within ``tolerance`` percentage points, 'missing' if
    either is absent, and 'mismatch' otherwise.
    """

    def union_percents(
        cover: DataFrame, tillage: DataFrame, output_column: str
    ) -> DataFrame:
        percent = coalesce("cover_crop_percent", "tillage_percent").alias(output_column)
        return union_practices(cover, tillage).select(
            "practice", "year", "class_label", percent
        )

    computed = union_percents(computed_cover, computed_tillage, "computed_percent")
    published = union_percents(
        published_cover.filter(is_cover_crop()), published_tillage, "text"
    )
    difference = round_half_even(col("computed_percent") - col("published_percent"))
    abs_diff = F.abs("difference")
    status = (
        when(abs_diff.isNull(), "missing")
        .when(abs_diff <= tolerance, "match")
        .otherwise("mismatch")
    )
    return (
        natural_join(computed, published, "full")
        .withColumn("published_percent", parse_percent("text"))
        .withColumn("difference", difference)
        .withColumn("status", status)
        .drop("practice", "text")
    )
