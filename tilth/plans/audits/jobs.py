"""Data quality audit jobs for the source exports used by the reports."""

from pyspark.sql import DataFrame, SparkSession

from tilth.plans.audits import coverage, figures, names, versions
from tilth.sources.schemas import (
    COST_SHARE,
    DISTRICT_COVER,
    DISTRICT_TILLAGE,
    WATERSHED_COVER,
    WATERSHED_TILLAGE,
)
from tilth.sources.tables import DataDir, read_table, read_tables


def _watershed_tables(spark: SparkSession, data_dir: DataDir) -> list[DataFrame]:
    return read_tables(spark, data_dir, WATERSHED_COVER, WATERSHED_TILLAGE)


def duplicate_exports(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find files that duplicate an earlier export and cause acres to be double-counted."""
    return versions.find_duplicate_files(*_watershed_tables(spark, data_dir))


def latest_export_cover_crop(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report cover crops from the latest exports only, alongside acres from superseded exports."""
    return versions.latest_cover_crop_report(
        read_table(spark, data_dir, WATERSHED_COVER)
    )


def export_revisions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the records each tillage export added, removed or changed since the previous export."""
    return versions.find_revisions(read_table(spark, data_dir, WATERSHED_TILLAGE))


def cropland_denominator_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find watersheds with inconsistent or invalid cropland acres, the percentage denominator."""
    return figures.find_inconsistent_cropland(*_watershed_tables(spark, data_dir))


def reported_percent_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate each file's reported percentages against its area and cropland acres."""
    return figures.count_percent_mismatches(*_watershed_tables(spark, data_dir))


def cover_tillage_area_balance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check that total acres in the cover and tillage maps agree within a tolerance."""
    return figures.compare_mapped_areas(*_watershed_tables(spark, data_dir))


def district_fault_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find districts whose missing or mis-scaled values make a state aggregate null or inflated."""
    return figures.find_district_errors(
        *read_tables(spark, data_dir, DISTRICT_COVER, DISTRICT_TILLAGE)
    )


def label_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each label with its most frequent spelling, since exact matching separates variants."""
    return names.find_label_variants(*_watershed_tables(spark, data_dir))


def watershed_directory(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a lookup table of each watershed's name and data coverage for labelling reports."""
    return names.build_watershed_directory(*_watershed_tables(spark, data_dir))


def panel_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the year ranges for which a watershed's cover or tillage exports need backfilling."""
    return coverage.missing_years(*_watershed_tables(spark, data_dir))


def cost_share_unmatched(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report cost-share funding excluded from the comparison with observed acres."""
    return coverage.unmatched_cost_share(
        *read_tables(spark, data_dir, WATERSHED_COVER, COST_SHARE)
    )
