"""Ingestion jobs for delivered files and combined export rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tilth.plans.intake import cleaning, files, widening
from tilth.session import default_settings
from tilth.sources.csv_files import read_csv, write_csv
from tilth.sources.deliveries import delivered_exports, read_delivered_files
from tilth.sources.exports import export_rows
from tilth.sources.schemas import (
    COST_SHARE,
    DISTRICT_COVER,
    DISTRICT_TILLAGE,
    WATERSHED_COVER,
    WATERSHED_TILLAGE,
    Table,
)
from tilth.sources.sinks import write_partitioned_tables, write_table
from tilth.sources.tables import DataDir, read_table
from tilth.workspace import resolve_output_path


def _read_tables_by_name(
    spark: SparkSession, data_dir: DataDir, *tables: Table
) -> dict[str, DataFrame]:
    return {table.name: read_table(spark, data_dir, table) for table in tables}


def _quarantine(df: DataFrame, reason_column: str, path: str) -> DataFrame:
    """Write ``verdict=quarantine`` and ``verdict=clean`` under the path, and return the first."""
    verdict = when(col(reason_column).isNull(), "clean").otherwise("quarantine")
    tagged = df.withColumn("verdict", verdict)
    return write_partitioned_tables(tagged, path, "verdict", ["quarantine", "clean"])[
        "quarantine"
    ]


def export_file_inventory(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the delivered files, with each export's header, missing columns and record count."""
    return files.build_file_inventory(read_delivered_files(spark, data_dir))


def stack_export_files(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Union all delivered exports by column name and write them as one typed table."""
    path = resolve_output_path(spark, out_dir, "stacked_exports.parquet")
    with delivered_exports(spark, data_dir) as exports:
        return write_table(export_rows(exports), path)


def quarantine_export_records(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write export records partitioned by validity and return the malformed ones with a reason."""
    path = resolve_output_path(spark, out_dir, "export_records.parquet")
    with delivered_exports(spark, data_dir) as exports:
        malformed = _quarantine(files.flag_malformed_records(exports), "reason", path)
    return malformed.drop("header", "fields")


def clean_numeric_columns(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write watershed and district rows as one table, with numbers parsed and areas in acres."""
    tables = _read_tables_by_name(
        spark,
        data_dir,
        WATERSHED_COVER,
        WATERSHED_TILLAGE,
        DISTRICT_COVER,
        DISTRICT_TILLAGE,
    )
    path = resolve_output_path(spark, out_dir, "measured_rows.parquet")
    return write_table(cleaning.clean_numbers(tables), path)


def repair_watershed_codes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map codes corrupted by numeric parsing back to their full digit strings."""
    tables = _read_tables_by_name(
        spark, data_dir, WATERSHED_COVER, WATERSHED_TILLAGE, COST_SHARE
    )
    return cleaning.code_repairs(tables)


def validate_tillage_rows(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write tillage rows partitioned by validity and return the invalid ones with their reasons."""
    flagged = cleaning.flag_invalid_tillage_rows(
        read_table(spark, data_dir, WATERSHED_TILLAGE)
    )
    path = resolve_output_path(spark, out_dir, "checked_tillage_rows.parquet")
    return _quarantine(flagged, "reasons", path).select(
        "source_file",
        "huc8",
        "year",
        "crop",
        "tillage_method",
        "area_acres",
        "lod_map_acres",
        "pct_of_row_crop_acres",
        "reasons",
    )


def fill_missing_areas(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate null tillage totals by imputing each missing area from its reported percent."""
    return cleaning.estimate_missing_areas(
        read_table(spark, data_dir, WATERSHED_TILLAGE)
    )


def csv_round_trip(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the cost-share records to CSV and read them back as a downstream job would."""
    path = resolve_output_path(spark, out_dir, "cost_share_handoff.csv")
    write_csv(read_table(spark, data_dir, COST_SHARE), path)
    return read_csv(spark, path, COST_SHARE)


def widen_cover_classes(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write winter-cover acres pivoted by label and return the cells, including name collisions."""
    cells = widening.cover_class_cells(read_table(spark, data_dir, WATERSHED_COVER))
    cells = write_table(
        cells, resolve_output_path(spark, out_dir, "cover_class_cells.parquet")
    )
    # Two labels may produce column names that differ only in the case of an accented letter.
    with default_settings(spark, {"spark.sql.caseSensitive": "true"}):
        pivoted = widening.wide_cover_table(cells)
        write_table(
            pivoted, resolve_output_path(spark, out_dir, "cover_classes_wide.parquet")
        )
    return cells
