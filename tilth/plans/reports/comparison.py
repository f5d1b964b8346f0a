"""Compare observed cover-crop acres with independently recorded cost-share data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, length, when

from tilth import domain
from tilth.functions.aggregates import strict_sum
from tilth.functions.labels import is_cover_crop
from tilth.operators.joins import natural_join
from tilth.plans.funding import cover_crop_funding

_OBSERVED = "cover_crop_huc8_observed"
_COST_SHARE = "cover_crop_huc8_cost_share"


def observed_acres(cover_df: DataFrame) -> DataFrame:
    """Sum cover-crop acres across all crops by ``id_huc8`` and ``year`` as ``observed_acres``.

    Accepts either the unioned cover export rows or the cover-crop report.
    """
    if "cover_crop_acres" not in cover_df.columns:
        column_mapping = {"huc8": "id_huc8", "area_acres": "cover_crop_acres"}
        cover_df = cover_df.filter(is_cover_crop()).withColumnsRenamed(column_mapping)
    total_acres = strict_sum("cover_crop_acres").alias("observed_acres")
    return cover_df.groupBy("id_huc8", "year").agg(total_acres)


def funded_amounts(cost_share_df: DataFrame) -> DataFrame:
    """Sum all cover-crop cost-share records by ``id_huc8`` and ``year`` as ``amount``."""
    funding_df = cover_crop_funding(cost_share_df)
    return funding_df.groupBy("id_huc8", "year").agg(
        strict_sum("amount").alias("amount")
    )


def compare_with_cost_share(
    cover_df: DataFrame,
    cost_share_df: DataFrame,
    years: domain.YearSpan = domain.COMPARED_YEARS,
) -> DataFrame:
    """Left join observed cover-crop acres to cost-share amounts on watershed and year."""
    # Filter both sides, since Spark does not propagate predicates across a null-safe outer join.
    year_filter = col("year").between(*years)
    joined_df = natural_join(
        observed_acres(cover_df).filter(year_filter),
        funded_amounts(cost_share_df).filter(year_filter),
        "left",
    )
    return joined_df.withColumnsRenamed(
        {"observed_acres": _OBSERVED, "amount": _COST_SHARE}
    )


def _bin_start(col_name: str) -> Column:
    """Round down to a power of two, returning 0 for values below 1 and null for null."""
    # Round first so floating-point error cannot push a sum on a bin edge into the lower bin.
    value = F.round(col_name, 6)
    return when(value < 1, 0.0).otherwise(F.pow(2, length(F.bin(floor(value))) - 1))


def scatter_bins(comparison_df: DataFrame) -> DataFrame:
    """Count comparison points in power-of-two bins to keep the scatter plot data small.

    Each bin includes its centroid for plotting. Nulls go in a separate bin with a null lower bound.
    """
    return comparison_df.groupBy(
        _bin_start(_OBSERVED).alias("observed_from"),
        _bin_start(_COST_SHARE).alias("funded_from"),
    ).agg(
        count("*").alias("watershed_years"),
        avg(_OBSERVED).alias("mean_observed"),
        avg(_COST_SHARE).alias("mean_funded"),
    )
