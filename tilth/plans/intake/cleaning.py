"""Parse, validate and repair values in the combined export rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, nullif, when

from tilth import domain
from tilth.functions.aggregates import known_sum
from tilth.functions.codes import is_valid_code, repair_code
from tilth.functions.labels import report_crop, residue_class
from tilth.functions.numbers import amount_from_percent, parse_millions, parse_percent
from tilth.operators.reshape import union_by_name
from tilth.plans.measures import (
    MEASURES,
    measure_district_rows,
    measure_watershed_rows,
    with_class_label,
)
from tilth.sources.schemas import CODE_DIGITS


def clean_numbers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the given watershed and district tables, with numbers parsed and areas in acres."""

    def clean_table(name: str, df: DataFrame) -> DataFrame:
        is_watershed = "huc8" in df.columns
        add_measures = measure_watershed_rows if is_watershed else measure_district_rows
        return with_class_label(add_measures(df)).select(
            lit(name).alias("source_table"),
            col("huc8" if is_watershed else "crd_name").alias("place"),
            "year",
            "crop" if "crop" in df.columns else lit(None).cast("string").alias("crop"),
            "class_label",
            *MEASURES,
        )

    return union_by_name(clean_table(name, df) for name, df in tables.items())


def code_repairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Map each table's distinct codes to a repaired code and status: 'ok', 'repaired' or 'invalid'.

    Rows are grouped by code first, so the repair runs once per code rather than once per row.
    """

    def repair_distinct_codes(name: str, df: DataFrame, column: str) -> DataFrame:
        codes = df.groupBy(col(column).alias("raw_code")).agg(
            count("*").alias("row_count")
        )
        repaired = repair_code("raw_code", CODE_DIGITS[column])
        return codes.filter(col("raw_code").isNotNull()).withColumns(
            {"source_table": lit(name), "repaired_code": repaired}
        )

    repaired = col("repaired_code")
    status = when(repaired.isNull(), "invalid").when(repaired == col("raw_code"), "ok")
    return union_by_name(
        repair_distinct_codes(name, df, column)
        for name, df in tables.items()
        for column in CODE_DIGITS
        if column in df.columns
    ).select(
        "source_table",
        "raw_code",
        "repaired_code",
        status.otherwise("repaired").alias("status"),
        "row_count",
    )


def _tillage_checks() -> dict[str, Column]:
    """Return validation rules for tillage rows with parsed measures, keyed by failure reason."""
    return {
        "code": is_valid_code("huc8"),
        "year": col("year").between(*domain.MAPPED_YEARS),
        "crop": col("crop").isin(*domain.CROPS),
        "class": residue_class().isNotNull(),
        "area": col("acres") >= 0,
        "cropland": col("lod_map_acres").endswith("M") & (col("cropland_acres") > 0),
        "percent": col("reported_percent").between(0, 100),
    }


def flag_invalid_tillage_rows(tillage: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed checks, or null for valid rows.

    A null value fails its check.
    """
    failures = [
        when(check, None).otherwise(name) for name, check in _tillage_checks().items()
    ]
    reasons = nullif(concat_ws(",", *failures), lit(""))
    return measure_watershed_rows(tillage).select(
        *tillage.columns, reasons.alias("reasons")
    )


def estimate_missing_areas(tillage: DataFrame) -> DataFrame:
    """Return tillage totals for groups with null areas, imputed from cropland and percent.

    The estimate is null if any row with a null area also lacks its cropland or percent.
    """
    group_keys = ["huc8", "year", "crop", "tillage_method"]
    is_missing = col("area_acres").isNull()
    imputed = amount_from_percent(
        parse_millions("lod_map_acres"), parse_percent("pct_of_row_crop_acres")
    )
    all_estimated = count("estimate") == count_if(is_missing)
    return (
        tillage.withColumns(
            {"crop": report_crop("crop"), "estimate": when(is_missing, imputed)}
        )
        .groupBy(*group_keys)
        .agg(
            count_if(is_missing).alias("missing_rows"),
            known_sum("area_acres").alias("known_acres"),
            when(all_estimated, F.sum("estimate")).alias("estimated_acres"),
        )
        .filter(col("missing_rows") > 0)
        .withColumn("filled_acres", col("known_acres") + col("estimated_acres"))
    )
