"""Jobs that produce corrected figures for comparison with the reports on uncorrected exports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tilth.plans.corrections.rows import corrected_wide_report, count_corrections
from tilth.plans.reports.writer import WATERSHED_WIDE, ReportWriter
from tilth.sources.schemas import WATERSHED_COVER, WATERSHED_TILLAGE
from tilth.sources.tables import DataDir, read_tables

_CORRECTED_WIDE = replace(WATERSHED_WIDE, name="corrected_practices_wide")


def corrected_practices_wide(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the main report using corrected values and the latest export per watershed-year."""
    cover, tillage = read_tables(spark, data_dir, WATERSHED_COVER, WATERSHED_TILLAGE)
    report = corrected_wide_report(cover, tillage)
    return ReportWriter(spark, out_dir).store(_CORRECTED_WIDE, report)


def correction_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the rows and acres affected by each correction type."""
    return count_corrections(
        *read_tables(spark, data_dir, WATERSHED_COVER, WATERSHED_TILLAGE)
    )
