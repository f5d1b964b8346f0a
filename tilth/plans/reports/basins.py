"""Cover-crop rollups over the hydrologic unit hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, left, lit

from tilth import domain
from tilth.functions.aggregates import sum_where
from tilth.functions.codes import is_valid_code
from tilth.functions.labels import is_cover_crop
from tilth.operators.areas import aggregate_area_totals
from tilth.plans.measures import measure_watershed_rows
from tilth.plans.reports.watershed import cover_crop_metrics

_LEVELS = [domain.REGION_DIGITS, domain.SUBREGION_DIGITS, domain.BASIN_DIGITS]


def roll_up_to_basins(cover_df: DataFrame) -> DataFrame:
    """Aggregate yearly cover crop by region, subregion and basin; ``level`` is the code length.

    Each watershed's cropland is counted once. A watershed-year with a null measure is counted as
    incomplete and excluded from the sums, so it cannot make an entire region's total null.
    """
    valid_df = cover_df.filter(
        is_cover_crop() & col("year").isNotNull() & is_valid_code("huc8")
    )
    watersheds_df = aggregate_area_totals(
        measure_watershed_rows(valid_df), ["huc8", "year"]
    )
    is_complete = col("acres").isNotNull() & col("cropland_acres").isNotNull()
    rollup_df = (
        watersheds_df.withColumn("level", explode(lit(_LEVELS)))
        .groupBy("level", left("huc8", "level").alias("unit_code"), "year")
        .agg(
            count_if(is_complete).alias("watersheds"),
            count_if(~is_complete).alias("incomplete_watersheds"),
            sum_where("acres", is_complete).alias("acres"),
            sum_where("cropland_acres", is_complete).alias("cropland_acres"),
        )
    )
    return rollup_df.select(
        "level",
        "unit_code",
        "year",
        "watersheds",
        "incomplete_watersheds",
        *cover_crop_metrics()
    )
