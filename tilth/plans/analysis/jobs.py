"""Analysis jobs for practice adoption and cost-share funding."""

from pyspark.sql import DataFrame, SparkSession

from tilth.plans.analysis import benchmarks, cost_share, cover, crops, tillage
from tilth.plans.panels import cover_shares
from tilth.sources.schemas import (
    COST_SHARE,
    STATE_COVER,
    STATE_TILLAGE,
    WATERSHED_COVER,
    WATERSHED_TILLAGE,
)
from tilth.sources.tables import DataDir, read_table, read_tables


def _read_cover_shares(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return cover_shares(read_table(spark, data_dir, WATERSHED_COVER))


def cover_crop_yearly_change(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each watershed's year-over-year cover-crop share change and three-year mean."""
    return cover.yearly_change(_read_cover_shares(spark, data_dir))


def top_adopting_watersheds(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank the ten watersheds with the highest cover-crop share in each region and year."""
    return cover.top_adopters(_read_cover_shares(spark, data_dir))


def cover_share_outliers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flag outliers in each watershed's cover-crop shares as likely mapping errors."""
    return cover.find_outlier_years(_read_cover_shares(spark, data_dir))


def approx_share_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate quantiles of watershed cover-crop shares for each region and year."""
    return cover.share_quantiles(_read_cover_shares(spark, data_dir))


def practice_adoption_by_crop(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare cover-crop and conservation tillage adoption rates by crop."""
    return crops.adoption_by_crop(
        *read_tables(spark, data_dir, WATERSHED_COVER, WATERSHED_TILLAGE)
    )


def watershed_state_benchmark(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each watershed's yearly cover-crop and tillage shares with the statewide shares."""
    tables = WATERSHED_COVER, WATERSHED_TILLAGE, STATE_COVER, STATE_TILLAGE
    return benchmarks.compare_with_state(*read_tables(spark, data_dir, *tables))


def dominant_tillage_transitions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count year-over-year watershed transitions between dominant tillage classes."""
    return tillage.class_transitions(read_table(spark, data_dir, WATERSHED_TILLAGE))


def conservation_streaks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find each watershed's longest streak of years with mostly conservation tillage."""
    return tillage.longest_streaks(read_table(spark, data_dir, WATERSHED_TILLAGE))


def high_residue_model_grid(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a gap-filled yearly series of high-residue tillage per watershed as model input."""
    return tillage.high_residue_grid(read_table(spark, data_dir, WATERSHED_TILLAGE))


def cost_share_by_practice(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate current cost-share records by watershed, practice and year, with running totals."""
    return cost_share.totals_by_practice(read_table(spark, data_dir, COST_SHARE))


def approx_funded_subwatersheds(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate yearly and cumulative distinct subwatershed counts for each funded practice."""
    return cost_share.estimate_distinct_subwatersheds(
        read_table(spark, data_dir, COST_SHARE)
    )


def cost_share_before_after(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare cover-crop shares before and after first funding against never-funded watersheds."""
    records = read_table(spark, data_dir, COST_SHARE)
    return cost_share.shares_around_first_funding(
        _read_cover_shares(spark, data_dir), records
    )
