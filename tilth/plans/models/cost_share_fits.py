"""Regressions of observed cover-crop acres on cost share, using only positive areas and amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    exp,
    explode,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from tilth import domain
from tilth.functions.labels import is_cover_crop
from tilth.operators.huber import fit_huber, linear_prediction
from tilth.operators.reshape import union_by_name
from tilth.plans.funding import cover_crop_funding
from tilth.workspace import checkpoint_rows

_KEYS = ["id_huc8", "year"]


def _observed_acres(cover_df: DataFrame, years: domain.YearSpan) -> DataFrame:
    return (
        cover_df.filter(
            is_cover_crop() & (col("area_acres") > 0) & col("year").between(*years)
        )
        .groupBy(col("huc8").alias("id_huc8"), "year")
        .agg(F.sum("area_acres").alias("observed_acres"))
    )


def _funded_amounts(cost_share_df: DataFrame, years: domain.YearSpan) -> DataFrame:
    return (
        cover_crop_funding(cost_share_df)
        .filter((col("amount") > 0) & col("year").between(*years))
        .groupBy(_KEYS)
        .agg(F.sum("amount").alias("funded_amount"))
    )


def lagged_regressions(
    cover_df: DataFrame,
    cost_share_df: DataFrame,
    max_lag: int = 3,
    years: domain.YearSpan = domain.COMPARED_YEARS,
) -> DataFrame:
    """Compute the least-squares fit and correlation of observed acres on lagged cost share.

    Returns one row per lag from 0 to ``max_lag`` years, including lags with no matched pairs.
    Statistics that are undefined because a variable has zero variance are null.
    """
    lagged_df = (
        _funded_amounts(
            cost_share_df, domain.YearSpan(years.first - max_lag, years.last)
        )
        .withColumn("lag_years", explode(sequence(lit(0), lit(max_lag))))
        .withColumn("year", col("year") + col("lag_years"))
    )
    all_lags_df = cover_df.sparkSession.range(0, max_lag + 1, numPartitions=1)
    all_lags_df = all_lags_df.select(col("id").cast("int").alias("lag_years"))
    funded = col("funded_amount")
    observed = col("observed_acres")
    funding_varies = F.min(funded) < F.max(funded)
    both_vary = funding_varies & (F.min(observed) < F.max(observed))
    stddev_product = stddev_pop(funded) * stddev_pop(observed)
    correlation = try_divide(covar_pop(funded, observed), stddev_product)
    return (
        union_by_name(
            [_observed_acres(cover_df, years).join(lagged_df, _KEYS), all_lags_df]
        )
        .groupBy("lag_years")
        .agg(
            count(funded).alias("pairs"),
            when(funding_varies, regr_slope(observed, funded)).alias("slope"),
            when(funding_varies, regr_intercept(observed, funded)).alias("intercept"),
            when(both_vary, correlation).alias("correlation"),
        )
    )


def robust_expected_acres(
    cover_df: DataFrame,
    cost_share_df: DataFrame,
    threshold: float = 0.5,
    years: domain.YearSpan = domain.COMPARED_YEARS,
) -> DataFrame:
    """Predict acres from cost share for each watershed-year with both funding and observed acres.

    Fits a single log-log regression with Huber loss to limit the influence of outliers.
    With fewer than two distinct amounts the fit is undefined, and ``expected_acres`` is null.
    """
    pairs_df = checkpoint_rows(
        _observed_acres(cover_df, years).join(
            _funded_amounts(cost_share_df, years), _KEYS
        )
    )
    log_funded = log("funded_amount")
    min_log, max_log = pairs_df.agg(F.min(log_funded), F.max(log_funded)).first()
    if min_log == max_log:
        return pairs_df.withColumn("expected_acres", lit(None).cast("double"))
    # Min-max scaling keeps the fit well conditioned even when the amounts are nearly equal.
    training_df = pairs_df.withColumns(
        {
            "funding": (log_funded - min_log) / (max_log - min_log),
            "acres": log("observed_acres"),
        }
    )
    coefficients = fit_huber(training_df, ["funding"], "acres", threshold, lit(0), [0])[
        0
    ]
    prediction = exp(linear_prediction(lit(coefficients), ["funding"]))
    return training_df.select(*pairs_df.columns, prediction.alias("expected_acres"))
