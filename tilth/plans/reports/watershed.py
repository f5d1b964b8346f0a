"""Cover-crop and tillage reports by watershed.

These reports use the unioned exports as is: codes and labels are not cleaned, rows are not
deduplicated, and any null input makes its aggregate null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tilth import domain
from tilth.functions.aggregates import strict_sum
from tilth.functions.labels import is_cover_crop, report_crop, residue_class
from tilth.functions.numbers import percent_of, round_half_even
from tilth.operators.areas import aggregate_area_totals
from tilth.plans.measures import measure_watershed_rows

TILLAGE_CELL = ("huc8", "year", "tillage_method", "crop")


def cover_crop_metrics() -> list[Column]:
    """Build the three cover-crop metrics from aggregated ``acres`` and ``cropland_acres``."""
    return [
        col("acres").alias("cover_crop_acres"),
        col("cropland_acres").alias("row_crop_acres"),
        round_half_even(percent_of("acres", "cropland_acres")).alias(
            "cover_crop_percent"
        ),
    ]


def prepare_report_rows(df: DataFrame) -> DataFrame:
    """Add numeric measures to watershed rows and map crops to their reporting categories."""
    return measure_watershed_rows(df).withColumn("crop", report_crop("crop"))


def cover_crop_report(cover: DataFrame) -> DataFrame:
    """Compute cover-crop acres and their percentage of cropland by watershed, year and crop.

    The percentage is computed from the acres, not read from the export. Supports streaming input.
    """
    totals = aggregate_area_totals(
        prepare_report_rows(cover.filter(is_cover_crop())), ["huc8", "year", "crop"]
    )
    return totals.select(
        col("huc8").alias("id_huc8"), "year", "crop", *cover_crop_metrics()
    )


def tillage_cells(tillage: DataFrame) -> DataFrame:
    """Aggregate by watershed, year, source class and crop as the base for the tillage reports."""
    return aggregate_area_totals(prepare_report_rows(tillage), TILLAGE_CELL)


def source_class_report(cells: DataFrame) -> DataFrame:
    """Return unrounded tillage acres and reported percentages with the original class labels."""
    return cells.select(
        "huc8",
        "crop",
        "tillage_method",
        "year",
        col("acres").alias("area_acres"),
        col("reported_percent").alias("pct_of_row_crop_acres"),
    )


def merge_classes(cells: DataFrame) -> DataFrame:
    """Re-aggregate cells by residue class, grouping unrecognized labels under a null class.

    Cropland becomes the mean of the per-cell means, which differs from the row-level mean.
    """
    return aggregate_area_totals(
        cells.withColumn("tillage_method", residue_class()), TILLAGE_CELL
    )


def tillage_report(cells: DataFrame) -> DataFrame:
    """Return acres by residue class, with both the reported and the computed percentage."""
    return merge_classes(cells).select(
        col("huc8").alias("id_huc8"),
        "year",
        "tillage_method",
        "crop",
        col("acres").alias("tillage_acres"),
        col("cropland_acres").alias("row_crop_acres"),
        col("reported_percent").alias("tillage_percent"),
        round_half_even(percent_of("acres", "cropland_acres")).alias(
            "tillage_percent_estimated"
        ),
    )


def tillage_acres(tillage: DataFrame) -> DataFrame:
    """Compute only the tillage report's acres. Omitting cropland allows a single aggregation."""
    return tillage.groupBy(
        col("huc8").alias("id_huc8"),
        "year",
        residue_class().alias("tillage_method"),
        report_crop("crop").alias("crop"),
    ).agg(strict_sum("area_acres").alias("tillage_acres"))


def high_residue_report(
    cells: DataFrame,
    crops: Sequence[str] = domain.MODEL_CROPS,
    mark: str = domain.HIGH_RESIDUE_MARKER,
) -> DataFrame:
    """Build the model input: unrounded totals across ``crops`` per high-residue source class."""
    filtered = cells.filter(
        col("crop").isin(*crops) & col("tillage_method").contains(mark)
    )
    return aggregate_area_totals(filtered, ["huc8", "tillage_method", "year"]).select(
        "huc8",
        "tillage_method",
        "year",
        col("acres").alias("area_acres"),
        col("cropland_acres").alias("lod_map_acres"),
        col("reported_percent").alias("pct_of_row_crop_acres"),
        percent_of("acres", "cropland_acres").alias("pct_of_row_crop_acres_estimated"),
    )
