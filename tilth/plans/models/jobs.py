"""Jobs that fit models to the exports and cost-share data."""

from pyspark.sql import DataFrame, SparkSession

from tilth.plans.models import (
    added_acres,
    balancing,
    cost_share_fits,
    cover_series,
    profiles,
)
from tilth.plans.panels import cover_shares, tillage_profiles
from tilth.sources.schemas import (
    COST_SHARE,
    DISTRICT_TILLAGE,
    STATE_TILLAGE,
    WATERSHED_COVER,
    WATERSHED_TILLAGE,
)
from tilth.sources.tables import DataDir, read_table, read_tables


def _read_cover_shares(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return cover_shares(read_table(spark, data_dir, WATERSHED_COVER))


def _read_tillage_profiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return tillage_profiles(read_table(spark, data_dir, WATERSHED_TILLAGE))


def balance_district_tillage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rake district tillage acres to the published state class distribution, preserving totals."""
    districts_df, published_df = read_tables(
        spark, data_dir, DISTRICT_TILLAGE, STATE_TILLAGE
    )
    return balancing.balance_to_published(districts_df, published_df)


def cover_crop_trends(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit a linear trend to each watershed's cover-crop share."""
    return cover_series.linear_trends(_read_cover_shares(spark, data_dir))


def watershed_year_effects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute yearly mean cover-crop shares, adjusted for changes in watershed coverage."""
    return cover_series.adjusted_yearly_means(_read_cover_shares(spark, data_dir))


def forecast_cover_share(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Backtest year-ahead forecasts of watershed cover-crop share over the last five years."""
    return cover_series.forecast_shares(_read_cover_shares(spark, data_dir))


def cost_share_regression(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Regress cover-crop acres on cost share at lags of zero to three years."""
    cover_df, cost_share_df = read_tables(spark, data_dir, WATERSHED_COVER, COST_SHARE)
    return cost_share_fits.lagged_regressions(cover_df, cost_share_df)


def robust_cost_share_fit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict cover-crop acres from cost share using a regression that is robust to outliers."""
    cover_df, cost_share_df = read_tables(spark, data_dir, WATERSHED_COVER, COST_SHARE)
    return cost_share_fits.robust_expected_acres(cover_df, cost_share_df)


def cost_share_adoption_effect(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the cover-crop acres attributable to cost share in each watershed."""
    input_dfs = read_tables(
        spark, data_dir, WATERSHED_COVER, WATERSHED_TILLAGE, COST_SHARE
    )
    return added_acres.estimate_added_acres(*input_dfs)


def similar_watersheds(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find each watershed's five nearest neighbours by tillage profile."""
    return profiles.find_peers(_read_tillage_profiles(spark, data_dir))


def cluster_tillage_profiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group watersheds into four clusters by tillage profile."""
    return profiles.cluster_profiles(_read_tillage_profiles(spark, data_dir))
