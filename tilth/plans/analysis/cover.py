"""Trends, rankings and distributions computed from yearly cover-crop shares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    median,
    percentile_approx,
    row_number,
    try_divide,
)

from tilth.functions.numbers import percent_of
from tilth.plans.panels import with_region

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# A MAD below this many percentage points is rounding noise and cannot be used to score outliers.
_MIN_MAD = 1e-6


def yearly_change(shares: DataFrame) -> DataFrame:
    """Return each share with its year-over-year change and three-year rolling mean.

    The change is null if the previous calendar year is missing. The mean excludes missing years.
    """
    window = Window.partitionBy("huc8").orderBy("year")
    prev_year_window = window.rangeBetween(-1, -1)
    rolling_window = window.rangeBetween(-2, 0)
    share = col("share_percent")
    return shares.select(
        "huc8",
        "year",
        share,
        (share - F.max(share).over(prev_year_window)).alias("change_points"),
        avg(share).over(rolling_window).alias("three_year_mean"),
        count(share).over(rolling_window).cast("int").alias("years_in_mean"),
    )


def top_adopters(shares: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` watersheds by share per region and year, with the regional share.

    Shares are compared at nine decimal places, and ties are broken by ascending HUC8 code.
    """
    regional_shares = with_region(shares)
    keys = ["region_code", "year"]
    rank_window = Window.partitionBy(keys).orderBy(
        F.round("share_percent", 9).desc(), "huc8"
    )
    # Spark applies this limit in each task before the shuffle, so no task sorts a whole region.
    ranked = regional_shares.withColumn("rank_no", row_number().over(rank_window))
    ranked = ranked.filter(col("rank_no") <= places)
    # Small enough to broadcast: at most 100 two-digit region codes per mapped year.
    region_totals = regional_shares.groupBy(keys).agg(
        percent_of(F.sum("practice_acres"), F.sum("mapped_acres")).alias(
            "region_percent"
        )
    )
    return ranked.join(broadcast(region_totals), keys).select(
        *keys, "rank_no", "huc8", "share_percent", "region_percent"
    )


def find_outlier_years(
    shares: DataFrame, min_years: int = 5, threshold: float = 5.0
) -> DataFrame:
    """Find years whose share is more than ``threshold`` MADs from the watershed's median.

    ``spread`` is the median absolute deviation (MAD), which is robust to a single extreme year.
    """
    watershed_window = Window.partitionBy("huc8")
    deviation = col("share_percent") - col("median_percent")
    return (
        shares.select(
            "huc8",
            "year",
            "share_percent",
            median("share_percent").over(watershed_window).alias("median_percent"),
            count("*").over(watershed_window).alias("years"),
        )
        .withColumn("spread", median(F.abs(deviation)).over(watershed_window))
        .filter((col("years") >= min_years) & (col("spread") >= _MIN_MAD))
        .withColumn("score", try_divide(deviation, "spread"))
        .filter(F.abs("score") > threshold)
        .drop("years")
    )


def share_quantiles(shares: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate share quantiles by region and year, and by year alone (with a null region).

    The estimates use mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = percentile_approx(
        "share_percent", list(_QUANTILES.values()), accuracy
    )
    quantile_cols = [percentiles[i].alias(name) for i, name in enumerate(_QUANTILES)]
    return (
        with_region(shares)
        .groupingSets([["region_code", "year"], ["year"]], "region_code", "year")
        .agg(count("*").alias("watersheds"), *quantile_cols)
    )
