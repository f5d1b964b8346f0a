"""Jobs that build the watershed, district and state reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tilth import domain
from tilth.operators.joins import natural_join
from tilth.operators.ordering import with_row_number
from tilth.plans.reports import (
    basins,
    comparison,
    full_run,
    state,
    watershed,
    wide,
    writer,
)
from tilth.plans.reports.writer import ReportWriter
from tilth.sources.csv_files import write_csv
from tilth.sources.deliveries import delivered_exports
from tilth.sources.exports import export_rows
from tilth.sources.schemas import (
    COST_SHARE,
    COVER_REPORT,
    DISTRICT_COVER,
    DISTRICT_TILLAGE,
    STATE_COVER,
    STATE_TILLAGE,
    TILLAGE_REPORT,
    WATERSHED_COVER,
    WATERSHED_TILLAGE,
    Table,
)
from tilth.sources.tables import (
    DataDir,
    as_inputs,
    find_table_path,
    read_validated_tables,
    read_table,
    read_tables,
)
from tilth.workspace import resolve_output_path


def _read_or_build_report(
    spark: SparkSession,
    data_dir: DataDir,
    report: Table,
    stacked: Table,
    build: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read the report if it has an explicit path or exists without ``stacked``; else build it."""
    only_report_exists = not find_table_path(
        spark, data_dir, stacked
    ) and find_table_path(spark, data_dir, report)
    if report.name in as_inputs(data_dir).paths or only_report_exists:
        return read_table(spark, data_dir, report)
    return build(read_table(spark, data_dir, stacked))


def cover_crop_from_files(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Build and write the cover-crop report from the raw export files."""
    with delivered_exports(spark, data_dir, domain.COVER) as exports:
        report_df = watershed.cover_crop_report(export_rows(exports))
        return ReportWriter(spark, out_dir).store(writer.COVER_CROP, report_df)


def tillage_from_files(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Build and write the three-class tillage report from the raw export files.

    Also publishes the source-class table and writes the model input, all from a single scan of
    the files.
    """
    report_writer = ReportWriter(spark, out_dir, publish_dir)
    builders = {
        writer.TILLAGE: watershed.tillage_report,
        writer.SOURCE_CLASSES: watershed.source_class_report,
        writer.HIGH_RESIDUE: watershed.high_residue_report,
    }
    with delivered_exports(spark, data_dir, domain.TILLAGE) as exports:
        cells_df = watershed.tillage_cells(export_rows(exports))
        return report_writer.store_from_cells(cells_df, builders)[writer.TILLAGE]


def combined_reports_from_files(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Build and write the main report and the cost-share comparison from the raw export files.

    The cover and tillage reports are written first, then read back and joined. A report with an
    explicit input path is read from that path instead, so no exports are read if both have one.
    Returns the main report left joined to the comparison on watershed and year.
    """
    cost_share_df = read_table(spark, data_dir, COST_SHARE)
    explicit_paths = as_inputs(data_dir).paths
    if COVER_REPORT.name in explicit_paths:
        cover_df = read_table(spark, data_dir, COVER_REPORT)
    else:
        cover_df = cover_crop_from_files(spark, data_dir, out_dir)
    if TILLAGE_REPORT.name in explicit_paths:
        tillage_df = read_table(spark, data_dir, TILLAGE_REPORT)
    else:
        tillage_df = tillage_from_files(spark, data_dir, out_dir, publish_dir)
    reports = {
        writer.WATERSHED_WIDE: wide.watershed_wide_report(cover_df, tillage_df),
        writer.COMPARISON: comparison.compare_with_cost_share(cover_df, cost_share_df),
    }
    stored_dfs = ReportWriter(spark, out_dir).store_all(reports)
    return natural_join(
        stored_dfs[writer.WATERSHED_WIDE], stored_dfs[writer.COMPARISON], "left"
    )


def watershed_cover_crop(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write cover-crop acres and their percentage of cropland by watershed, year and crop."""
    report_df = watershed.cover_crop_report(
        read_table(spark, data_dir, WATERSHED_COVER)
    )
    return ReportWriter(spark, out_dir).store(writer.COVER_CROP, report_df)


def watershed_tillage_original(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Publish tillage acres by watershed, crop and year using the original source classes."""
    cells_df = watershed.tillage_cells(read_table(spark, data_dir, WATERSHED_TILLAGE))
    report_df = watershed.source_class_report(cells_df)
    return ReportWriter(spark, out_dir, publish_dir).store(
        writer.SOURCE_CLASSES, report_df
    )


def watershed_tillage(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write tillage acres and percentages in three residue classes by watershed, year and crop."""
    cells_df = watershed.tillage_cells(read_table(spark, data_dir, WATERSHED_TILLAGE))
    builders = {writer.TILLAGE: watershed.tillage_report}
    return ReportWriter(spark, out_dir).store_from_cells(cells_df, builders)[
        writer.TILLAGE
    ]


def sorted_tillage_report(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write tillage acres to CSV in publication order, with row numbers starting at 1."""
    acres_df = watershed.tillage_acres(read_table(spark, data_dir, WATERSHED_TILLAGE))
    numbered_df = with_row_number(writer.TILLAGE.in_order(acres_df))
    write_csv(
        numbered_df, resolve_output_path(spark, out_dir, "sorted_tillage_report.csv")
    )
    return numbered_df


def high_residue_share(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute high-residue tillage on corn and beans as a cropland percentage for model input."""
    cells_df = watershed.tillage_cells(read_table(spark, data_dir, WATERSHED_TILLAGE))
    return watershed.high_residue_report(cells_df)


def watershed_practices_wide(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the main wide report of cover crop and tillage classes by watershed, year and crop.

    Either input can be a report written by an earlier job instead of the unioned export rows.
    """
    cover_df = _read_or_build_report(
        spark, data_dir, COVER_REPORT, WATERSHED_COVER, watershed.cover_crop_report
    )
    tillage_df = _read_or_build_report(
        spark, data_dir, TILLAGE_REPORT, WATERSHED_TILLAGE, wide.tillage_to_spread
    )
    report_df = wide.watershed_wide_report(cover_df, tillage_df)
    return ReportWriter(spark, out_dir).store(writer.WATERSHED_WIDE, report_df)


def cost_share_comparison(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare observed cover-crop acres with cost share by watershed and year, for 2012 to 2017.

    The acres can come from the stored cover-crop report instead of the unioned export rows.
    """
    cover_df = _read_or_build_report(
        spark, data_dir, COVER_REPORT, WATERSHED_COVER, lambda df: df
    )
    return comparison.compare_with_cost_share(
        cover_df, read_table(spark, data_dir, COST_SHARE)
    )


def cost_share_scatter(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Bin observed acres against cost share so the comparison can be plotted at any data volume."""
    return comparison.scatter_bins(cost_share_comparison(spark, data_dir))


def basin_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up watershed cover crop to basins, subregions and regions."""
    return basins.roll_up_to_basins(read_table(spark, data_dir, WATERSHED_COVER))


def district_practices_wide(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a wide report of cover-crop and tillage class acres by district and year."""
    cover_df, tillage_df = read_tables(
        spark, data_dir, DISTRICT_COVER, DISTRICT_TILLAGE
    )
    return wide.district_wide_report(cover_df, tillage_df)


def state_cover_crop_rollup(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the state rollup of district cover crop, from both areas and reported percentages."""
    report_df = state.cover_crop_rollup(read_table(spark, data_dir, DISTRICT_COVER))
    return ReportWriter(spark, out_dir).store(writer.COVER_ROLLUP, report_df)


def state_tillage_rollup(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the state rollup of district tillage, from both areas and reported percentages."""
    report_df = state.tillage_rollup(read_table(spark, data_dir, DISTRICT_TILLAGE))
    return ReportWriter(spark, out_dir).store(writer.TILLAGE_ROLLUP, report_df)


def state_cover_crop_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Convert the state's published cover-crop percentages to acres."""
    return state.cover_crop_summary(read_table(spark, data_dir, STATE_COVER))


def state_tillage_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Convert the state's published tillage percentages to acres in three residue classes."""
    return state.tillage_summary(read_table(spark, data_dir, STATE_TILLAGE))


def state_practices_wide(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Write and publish the wide state report of cover crop and tillage classes by year."""
    report_df = wide.state_wide_report(
        state_cover_crop_summary(spark, data_dir),
        state_tillage_summary(spark, data_dir),
    )
    return ReportWriter(spark, out_dir, publish_dir).store(writer.STATE_WIDE, report_df)


def state_reports_from_files(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Build all state reports from the two district exports and the two published summaries.

    All four inputs are validated before any write. Writes both rollups and the wide state report,
    and publishes the latter. Returns the union of the rollups and summaries.
    """
    tables = DISTRICT_COVER, DISTRICT_TILLAGE, STATE_COVER, STATE_TILLAGE
    cover_df, tillage_df, state_cover_df, state_tillage_df = read_validated_tables(
        spark, data_dir, *tables, optional=["crop"]
    )
    summaries = {
        "state_cover_crop_summary": state.cover_crop_summary(state_cover_df),
        "state_tillage_summary": state.tillage_summary(state_tillage_df),
    }
    rollups = {
        writer.COVER_ROLLUP: state.cover_crop_rollup(cover_df),
        writer.TILLAGE_ROLLUP: state.tillage_rollup(tillage_df),
    }
    wide_reports = {writer.STATE_WIDE: wide.state_wide_report(*summaries.values())}
    stored_dfs = ReportWriter(spark, out_dir, publish_dir).store_all(
        rollups | wide_reports
    )
    return state.union_state_reports(
        {report.name: stored_dfs[report] for report in rollups} | summaries
    )


def reconcile_state_percent(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile percentages rolled up from the districts with the published state percentages."""
    cover_df, tillage_df = read_tables(
        spark, data_dir, DISTRICT_COVER, DISTRICT_TILLAGE
    )
    rollups = state.cover_crop_rollup(cover_df), state.tillage_rollup(tillage_df)
    return state.reconcile(
        *rollups, *read_tables(spark, data_dir, STATE_COVER, STATE_TILLAGE)
    )


def run_all_reports(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Build and publish all seven stored reports, and return their row counts and total acres.

    Rerun with the same directories to resume an interrupted run.
    """
    stored_dfs, write_metrics = full_run.build_reports(
        spark, data_dir, out_dir, publish_dir
    )
    return full_run.describe_reports(stored_dfs, write_metrics)
