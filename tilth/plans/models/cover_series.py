"""Time series models of cover-crop share. Each function takes the yearly cover shares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    when,
)

from tilth import domain
from tilth.functions.columns import look_up
from tilth.operators.fixed_effects import fit_panel
from tilth.operators.huber import fit_huber, linear_prediction
from tilth.workspace import checkpoint_rows

BACKTEST_YEARS = domain.YearSpan(2014, 2018)

# Differences below this many percentage points are floating-point error from summation order.
_SHARE_TOLERANCE = 1e-11
# Forecast error, in percentage points, at which Huber loss switches from quadratic to linear.
_HUBER_THRESHOLD = 0.5
_HISTORY_FEATURES = ("last_percent", "recent_median")


def linear_trends(shares_df: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares trend to each watershed's share and evaluate it at the last mapped year.

    A constant series has slope 0 and a null ``r_squared``.
    """
    last_year = domain.MAPPED_YEARS.last
    share = col("share_percent")
    year_offset = col("year") - last_year
    varies = F.max(share) - F.min(share) > _SHARE_TOLERANCE
    return (
        shares_df.groupBy("huc8")
        .agg(
            count("*").cast("int").alias("years_observed"),
            when(varies, regr_slope(share, year_offset))
            .otherwise(0.0)
            .alias("slope_points"),
            regr_intercept(share, year_offset).alias(f"fitted_{last_year}"),
            when(varies, regr_r2(share, year_offset)).alias("r_squared"),
        )
        .filter(col("years_observed") >= min_years)
    )


def adjusted_yearly_means(shares_df: DataFrame) -> DataFrame:
    """Return each year's raw mean share and its fixed-effects estimate over all watersheds.

    The adjusted mean is null for every year unless common watersheds connect all years.
    """
    shares_df = checkpoint_rows(shares_df.select("huc8", "year", "share_percent"))
    fit = fit_panel(shares_df, "huc8", "share_percent", domain.MAPPED_YEARS)
    adjusted_mean = when(lit(fit.all_linked), fit.explained() + fit.mean_level)
    return (
        shares_df.groupBy("year")
        .agg(count("*").alias("watersheds"), avg("share_percent").alias("raw_mean"))
        .withColumn("adjusted_mean", adjusted_mean)
    )


def _with_history_features(shares_df: DataFrame) -> DataFrame:
    """Build lag features from prior years, dropping each watershed's first observation."""
    window = Window.partitionBy("huc8").orderBy("year")
    lag1, lag2, lag3 = (
        lag("share_percent", offset).over(window) for offset in (1, 2, 3)
    )
    median = greatest(least(lag1, lag2), least(greatest(lag1, lag2), lag3))
    return shares_df.select(
        "huc8",
        "year",
        col("share_percent").alias("actual_percent"),
        lag1.alias("last_percent"),
        when(lag3.isNull(), least(lag1, lag2)).otherwise(median).alias("recent_median"),
    ).filter(col("last_percent").isNotNull())


def forecast_shares(
    shares_df: DataFrame, years: domain.YearSpan = BACKTEST_YEARS
) -> DataFrame:
    """Run an expanding-window backtest over ``years``, returning forecast and actual shares.

    The forecast is linear in a watershed's previous share and the (lower) median of its previous
    three, which is robust to a single mapping error. A separate model is trained for each year on
    earlier years only, using Huber loss to limit the influence of such errors on training too.
    """
    features_df = checkpoint_rows(_with_history_features(shares_df))
    training_df = features_df.withColumn(
        "target_year", explode(sequence(*map(lit, years)))
    )
    training_df = training_df.filter(col("year") < col("target_year"))
    models = fit_huber(
        training_df,
        _HISTORY_FEATURES,
        "actual_percent",
        _HUBER_THRESHOLD,
        col("target_year"),
        years.years,
    )
    prediction = linear_prediction(
        look_up(models, "year", "array<double>"), _HISTORY_FEATURES
    )
    # Fall back to the previous share for years with no training data.
    forecast = least(
        greatest(coalesce(prediction, "last_percent"), lit(0.0)), lit(100.0)
    )
    backtest_df = features_df.filter(col("year").between(*years))
    return backtest_df.withColumn("forecast_percent", forecast).drop("recent_median")
