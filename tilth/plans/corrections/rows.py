"""Corrections for watershed rows whose intended value is unambiguous.

- Codes that were parsed as numbers are repaired, and two-digit years are expanded.
- Crop and class labels are normalised to their canonical spelling.
- Missing or negative areas are imputed from the row's cropland and percent, or set to null if
  that is not possible.
- Only the latest export of each watershed-year is kept. Rows with a null code or year belong to
  no watershed-year, so they are never superseded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    isnull,
    struct,
    when,
)

from tilth import domain
from tilth.functions.aggregates import known_sum, strict_sum
from tilth.functions.codes import repair_code
from tilth.functions.labels import (
    is_cover_crop,
    report_crop,
    residue_class,
    canonicalise_label,
)
from tilth.functions.numbers import amount_from_percent, parse_millions, parse_percent
from tilth.operators.joins import null_safe_join
from tilth.plans.editions import WATERSHED_YEAR, distinct_exports
from tilth.plans.measures import union_practices, with_class_label
from tilth.plans.reports.wide import watershed_wide_report
from tilth.sources.schemas import EXPORT_METADATA_COLUMNS
from tilth.workspace import checkpoint_rows

_CLASS_LABELS = (
    domain.COVER_CROP,
    *domain.RESIDUE_CLASSES.values(),
    domain.MULCH_TILL,
    domain.NO_TILL,
)


def _corrected_keys() -> dict[str, Column]:
    """Repair codes and expand two-digit years, leaving uncorrectable values unchanged."""
    year = col("year")
    first_year, last_year = domain.MAPPED_YEARS
    century = first_year - first_year % 100
    return {
        "huc8": coalesce(repair_code("huc8"), "huc8"),
        "year": when(
            year.between(first_year % 100, last_year % 100), year + century
        ).otherwise(year),
    }


def _corrected_labels() -> dict[str, Column]:
    """Canonicalise crop and class labels, leaving unknown labels unchanged."""
    return {
        "crop": canonicalise_label("crop", domain.CROPS),
        "class_label": canonicalise_label("class_label", _CLASS_LABELS),
    }


def _with_corrected_acres(df: DataFrame) -> DataFrame:
    """Add ``acres``, imputing missing or negative areas from the row's cropland and percent.

    The imputed value is null if the cropland or percent is also missing or invalid.
    """
    area = col("area_acres")
    cropland = col("cropland")
    percent = col("percent")
    is_invalid_area = area.isNull() | (area < 0)
    unit_divisor = when(col("lod_map_acres").endswith("K"), 1000).otherwise(1)
    imputed_area = when(
        (cropland > 0) & (percent >= 0), amount_from_percent(cropland, percent)
    )
    return df.withColumns(
        {
            "cropland": when(
                is_invalid_area, parse_millions("lod_map_acres") / unit_divisor
            ),
            "percent": when(is_invalid_area, parse_percent("pct_of_row_crop_acres")),
        }
    ).withColumn("acres", when(is_invalid_area, imputed_area).otherwise(area))


def _has_watershed_year() -> Column:
    return col("huc8").isNotNull() & col("year").isNotNull()


def count_corrections(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Count affected rows and sum their corrected acres by practice and ``correction``.

    A row is counted under every correction that applies to it, even if its export is superseded.
    """
    corrected = _corrected_keys() | _corrected_labels()
    conditions = {name: ~equal_null(value, name) for name, value in corrected.items()}
    conditions |= {
        "missing_area": isnull("area_acres"),
        "negative_area": col("area_acres") < 0,
    }
    corrections = array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )
    export_totals = (
        _with_corrected_acres(union_practices(cover, tillage))
        .withColumns({"corrections": corrections, **_corrected_keys()})
        .groupBy(
            "practice",
            *WATERSHED_YEAR,
            struct(*EXPORT_METADATA_COLUMNS).alias("export"),
            "corrections"
        )
        .agg(count("*").alias("rows"), F.sum("acres").alias("acres"))
    )
    totals = checkpoint_rows(export_totals)
    keys = ["practice", *WATERSHED_YEAR]
    latest = (
        totals.filter(_has_watershed_year())
        .groupBy(keys)
        .agg(F.max("export").alias("newest"))
    )
    superseded_label = when(col("export") < col("newest"), "superseded_export")
    return (
        null_safe_join(totals, latest, keys, "left")
        .withColumn(
            "correction", explode(array_append("corrections", superseded_label))
        )
        .filter(col("correction").isNotNull())
        .groupBy("practice", "correction")
        .agg(F.sum("rows").alias("row_count"), known_sum("acres").alias("known_acres"))
    )


def _latest_export_cells(df: DataFrame, report_class: Column) -> DataFrame:
    """Sum corrected acres by watershed, year, class and crop, excluding superseded exports."""
    export = when(_has_watershed_year(), struct(*EXPORT_METADATA_COLUMNS)).alias(
        "export"
    )
    export_totals = (
        _with_corrected_acres(with_class_label(df))
        .withColumns(_corrected_keys() | _corrected_labels())
        .withColumns({"class_label": report_class, "crop": report_crop("crop")})
        .groupBy(*WATERSHED_YEAR, "class_label", "crop", export)
        .agg(strict_sum("acres").alias("acres"))
    )
    exports = distinct_exports(df).withColumns(_corrected_keys())
    latest = exports.groupBy(*WATERSHED_YEAR).agg(
        F.max(struct(*EXPORT_METADATA_COLUMNS)).alias("newest")
    )
    cells = null_safe_join(export_totals, latest, WATERSHED_YEAR, "left")
    return cells.filter(equal_null("export", "newest")).drop("export", "newest")


def corrected_wide_report(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Build the wide watershed report from corrected rows, using only the latest exports.

    Codes are repaired first, so an export with a malformed code still supersedes an older one.
    """
    cover_cells = _latest_export_cells(cover, col("class_label")).filter(
        is_cover_crop("class_label")
    )
    tillage_cells = _latest_export_cells(tillage, residue_class("class_label"))
    return watershed_wide_report(
        cover_cells.toDF("id_huc8", "year", "winter_cover", "crop", "cover_crop_acres"),
        tillage_cells.toDF(
            "id_huc8", "year", "tillage_method", "crop", "tillage_acres"
        ),
    )
