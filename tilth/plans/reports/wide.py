"""Wide-format reports with an acres column for cover crop and for each tillage class.

Cover crop is treated as an extra class and pivoted with the others. This takes one shuffle, whereas
a separate pivot and full join would take three. A cell with no input rows is null, never zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tilth import domain
from tilth.functions.aggregates import strict_sum
from tilth.functions.labels import is_cover_crop, residue_class
from tilth.functions.numbers import parse_millions
from tilth.operators.headers import select_column_range
from tilth.operators.joins import natural_join
from tilth.operators.reshape import spread, union_by_name
from tilth.plans.reports import watershed

# Map each output column to its pivot label. Unclassified tillage has a null label.
COVER_COLUMN = {"acres_cover_crop": domain.COVER_CROP}
RESIDUE_COLUMNS = {
    f"acres_{name}_tillage": label for name, label in domain.RESIDUE_CLASSES.items()
}
TILLAGE_COLUMNS = RESIDUE_COLUMNS | {"acres_na": None}
WATERSHED_COLUMNS = COVER_COLUMN | dict(sorted(TILLAGE_COLUMNS.items()))


def watershed_wide_report(
    cover_report: DataFrame, tillage_report: DataFrame
) -> DataFrame:
    """Pivot both watershed reports to one row per watershed, year and crop in either input."""
    keys = ["id_huc8", "year", "crop"]
    cover = cover_report.select(
        *keys,
        lit(domain.COVER_CROP).alias("label"),
        col("cover_crop_acres").alias("acres"),
    )
    tillage = select_column_range(
        tillage_report, "id_huc8", "tillage_acres"
    ).withColumnsRenamed({"tillage_method": "label", "tillage_acres": "acres"})
    return spread(
        union_by_name([cover, tillage]), keys, "label", "acres", WATERSHED_COLUMNS
    )


def tillage_to_spread(tillage: DataFrame) -> DataFrame:
    """Build the tillage report from source rows for pivoting, when it is not stored separately."""
    # Match the cover report's partitioning so merging classes and pivoting need no extra shuffle.
    cells = watershed.tillage_cells(tillage).repartition("huc8", "year", "crop")
    return watershed.tillage_report(cells)


def watershed_wide_report_from_rows(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Build the wide report from source rows without storing the two intermediate reports."""
    return watershed_wide_report(
        watershed.cover_crop_report(cover), tillage_to_spread(tillage)
    )


def district_wide_report(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Pivot both district exports to one row per district and year in either input."""
    keys = ["crd_name", "year"]
    acres = parse_millions("area_acres").alias("acres")
    labelled = union_by_name(
        [
            cover.filter(is_cover_crop()).select(
                *keys, col("winter_cover").alias("label"), acres
            ),
            tillage.select(*keys, residue_class().alias("label"), acres),
        ]
    )
    totals = labelled.groupBy(*keys, "label").agg(strict_sum("acres").alias("acres"))
    return spread(totals, keys, "label", "acres", COVER_COLUMN | TILLAGE_COLUMNS)


def state_wide_report(
    cover_summary: DataFrame, tillage_summary: DataFrame
) -> DataFrame:
    """Combine both state summaries in wide format, including every year in either input.

    Uses a full join because the cover summary is not aggregated: a year published twice
    produces two rows.
    """
    tillage = spread(
        tillage_summary, ["year"], "tillage_method", "acres_tillage", RESIDUE_COLUMNS
    )
    return natural_join(cover_summary.select("year", *COVER_COLUMN), tillage, "full")
