"""Incremental table update jobs. Each job resumes when rerun with the same output folder."""

from pyspark.sql import DataFrame, SparkSession

from tilth import domain
from tilth.plans.upkeep import cost_share, main_report, tillage_report, tillage_rows
from tilth.session import run_concurrently
from tilth.sources.arrivals import process_new_files
from tilth.sources.deliveries import delivered_exports, read_export_modification_times
from tilth.sources.exports import export_rows
from tilth.sources.schemas import COST_SHARE, WATERSHED_COVER, WATERSHED_TILLAGE
from tilth.sources.sinks import write_table
from tilth.sources.store import Store
from tilth.sources.tables import DataDir, read_table, read_tables
from tilth.workspace import resolve_output_path, scratch_folder


def merge_new_exports(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Merge delivered tillage files into the stored rows, replacing whole watershed-years."""
    store = Store(spark, resolve_output_path(spark, out_dir, "merged_tillage"))
    with (
        scratch_folder(spark) as scratch,
        delivered_exports(spark, data_dir, domain.TILLAGE) as exports,
    ):
        _, records = run_concurrently(
            spark,
            lambda: tillage_rows.seed_store(
                store, read_table(spark, data_dir, WATERSHED_TILLAGE)
            ),
            lambda: write_table(export_rows(exports), f"{scratch}/records"),
        )
        tillage_rows.merge_records(
            store,
            records,
            read_export_modification_times(spark, data_dir, domain.TILLAGE),
        )
    return tillage_rows.describe_store(store)


def publish_delivery_changes(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Apply a delivery to the published main report and return the changes.

    The latest file for a watershed and year replaces all of its cover or tillage values. The source
    tables are only read on the first run. The changes are published alongside the report.
    """
    store_dir = resolve_output_path(spark, out_dir, "main_report")
    publish_dir = publish_dir or resolve_output_path(spark, out_dir, "published")
    store = Store(spark, store_dir)

    def publish_pending() -> DataFrame:
        if store.version == 0:
            source_tables = read_tables(
                spark, data_dir, WATERSHED_COVER, WATERSHED_TILLAGE
            )
            main_report.initialize_store(store, *source_tables, store_dir, publish_dir)
        report = main_report.read_current_report(store)
        published, _ = main_report.publish_edition(
            store, report, store_dir, publish_dir
        )
        return published

    def stage_delivery(scratch: str) -> tuple[DataFrame, DataFrame]:
        with delivered_exports(spark, data_dir) as exports:
            records = write_table(export_rows(exports), f"{scratch}/records")
            return records, write_table(
                read_export_modification_times(spark, data_dir), f"{scratch}/times"
            )

    with scratch_folder(spark) as scratch:
        # Changes are computed against the published report, so publish any pending version first.
        # Doing so concurrently keeps the executors busy while the delivery's many files are listed.
        old_report, delivery = run_concurrently(
            spark, publish_pending, lambda: stage_delivery(scratch)
        )
        new_report = main_report.apply_delivery(store, old_report, *delivery)
    _, changes = main_report.publish_edition(store, new_report, store_dir, publish_dir)
    return changes


def cost_share_upsert(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected cost-share rows into the current table, ignoring duplicates."""
    store = Store(spark, resolve_output_path(spark, out_dir, "current_cost_share"))
    process_new_files(spark, data_dir, COST_SHARE, store, cost_share.apply_log)
    return store.read(cost_share.CURRENT_RECORDS)


def incremental_tillage_refresh(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load unprocessed months into the stored three-class tillage report."""
    store = Store(spark, resolve_output_path(spark, out_dir, "monthly_tillage"))
    process_new_files(
        spark, data_dir, WATERSHED_TILLAGE, store, tillage_report.load_new_months
    )
    return store.read(tillage_report.TILLAGE_REPORT)
