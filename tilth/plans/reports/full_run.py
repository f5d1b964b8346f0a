"""Build all stored reports in a single resumable run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from tilth import __version__
from tilth.operators.reshape import union_by_name
from tilth.plans.reports import state, watershed, wide, writer
from tilth.plans.reports.writer import Report, ReportWriter
from tilth.session import run_concurrently
from tilth.sources import schemas
from tilth.sources.tables import DataDir, read_validated_tables, require_table_path

_INPUTS = (
    schemas.WATERSHED_COVER,
    schemas.WATERSHED_TILLAGE,
    schemas.DISTRICT_COVER,
    schemas.DISTRICT_TILLAGE,
    schemas.STATE_COVER,
    schemas.STATE_TILLAGE,
)
_UNUSED_COLUMNS = ("huc8_name", *schemas.EXPORT_METADATA_COLUMNS)


def input_fingerprint(spark: SparkSession, data_dir: DataDir) -> str:
    """Fingerprint the library version and each input file's path, size and modification time."""
    paths = [require_table_path(spark, data_dir, table) for table in _INPUTS]
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return f"{__version__} {files_df.agg(digest).first()[0]}"


def build_reports(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None, publish_dir: str | None
) -> tuple[dict[Report, DataFrame], dict[Report, dict]]:
    """Write and publish the seven reports, returning the stored DataFrames and control totals.

    All inputs are validated before anything is written. An output is marked complete only once
    fully written, so a restart skips outputs completed from the same inputs and rewrites the rest.
    Control totals are collected only for the reports written by this run.
    """
    input_dfs = read_validated_tables(
        spark, data_dir, *_INPUTS, optional=_UNUSED_COLUMNS
    )
    (
        cover_df,
        tillage_df,
        district_cover_df,
        district_tillage_df,
        state_cover_df,
        state_tillage_df,
    ) = input_dfs

    report_writer = ReportWriter(
        spark, out_dir, publish_dir, input_fingerprint(spark, data_dir), counting=True
    )
    tillage_builders = {
        writer.SOURCE_CLASSES: watershed.source_class_report,
        writer.TILLAGE: watershed.tillage_report,
    }
    summaries = state.cover_crop_summary(state_cover_df), state.tillage_summary(
        state_tillage_df
    )
    reports = {
        writer.COVER_CROP: watershed.cover_crop_report(cover_df),
        writer.COVER_ROLLUP: state.cover_crop_rollup(district_cover_df),
        writer.TILLAGE_ROLLUP: state.tillage_rollup(district_tillage_df),
        writer.STATE_WIDE: wide.state_wide_report(*summaries),
    }
    tillage_reports, other_reports = run_concurrently(
        spark,
        lambda: report_writer.store_from_cells(
            watershed.tillage_cells(tillage_df), tillage_builders
        ),
        lambda: report_writer.store_all(reports),
    )
    stored_dfs = tillage_reports | other_reports
    wide_df = wide.watershed_wide_report(
        stored_dfs[writer.COVER_CROP], stored_dfs[writer.TILLAGE]
    )
    stored_dfs[writer.WATERSHED_WIDE] = report_writer.store(
        writer.WATERSHED_WIDE, wide_df
    )
    return stored_dfs, report_writer.counted


def describe_reports(
    stored_dfs: dict[Report, DataFrame], write_metrics: dict[Report, dict]
) -> DataFrame:
    """Return one row per report with its row count and sum of non-null acres as a control total.

    A stored report is scanned only if its totals were not captured in ``write_metrics``.
    """

    def describe_report(report: Report, df: DataFrame) -> DataFrame:
        totals_df = df.agg(*report.control_totals())
        if report in write_metrics:
            literals = [
                lit(write_metrics[report][c]).cast(dtype).alias(c)
                for c, dtype in totals_df.dtypes
            ]
            totals_df = df.sparkSession.range(1, numPartitions=1).select(literals)
        return totals_df.select(lit(report.name).alias("report"), "*")

    return union_by_name(
        describe_report(report, df) for report, df in stored_dfs.items()
    )
