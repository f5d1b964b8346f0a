"""Streaming jobs. Each processes new data since its last run with the same output directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tilth.sources.deliveries import delivered_exports
from tilth.sources.schemas import COST_SHARE, WATERSHED_COVER, WATERSHED_TILLAGE
from tilth.sources.store import Store
from tilth.sources.tables import DataDir, read_table, stream_table
from tilth.streaming import (
    cost_share,
    cover_crop,
    ingest,
    latest_tillage,
    pairs,
    quality,
)
from tilth.workspace import resolve_output_path


def stream_export_ingest(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Append records from newly delivered exports to the output table exactly once."""
    output_path = resolve_output_path(spark, out_dir, "stream_export_ingest")
    with delivered_exports(
        spark, data_dir, inbox=posixpath.join(output_path, "inbox")
    ) as exports:
        ingest.start(exports, output_path).awaitTermination()
    return ingest.summarize_rows(ingest.read_stored_rows(spark, output_path))


def stream_cover_crop(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the watershed cover-crop report from streamed export rows."""
    output_path = resolve_output_path(spark, out_dir, "stream_cover_crop")
    cover_crop.start(
        stream_table(spark, data_dir, WATERSHED_COVER), output_path
    ).awaitTermination()
    return Store(spark, output_path).read(cover_crop.REPORT)


def stream_latest_tillage(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert tillage totals from each watershed-year's latest export, in any arrival order."""
    output_path = resolve_output_path(spark, out_dir, "stream_latest_tillage")
    tillage = stream_table(spark, data_dir, WATERSHED_TILLAGE)
    latest_tillage.start(tillage, output_path).awaitTermination()
    return Store(spark, output_path).read(latest_tillage.LATEST_TILLAGE)


def stream_cost_share_comparison(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Compare cover-crop cost share with observed acres, applying new and corrected records."""
    output_path = resolve_output_path(spark, out_dir, "stream_cost_share_comparison")
    cover = read_table(spark, data_dir, WATERSHED_COVER)
    cost_share.start(
        stream_table(spark, data_dir, COST_SHARE), cover, output_path
    ).awaitTermination()
    return Store(spark, output_path).read(cost_share.COMPARISON)


def stream_export_quality(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Count incoming tillage rows that fail data quality checks, by export date."""
    output_path = resolve_output_path(spark, out_dir, "stream_export_quality")
    quality.start(
        stream_table(spark, data_dir, WATERSHED_TILLAGE), output_path
    ).awaitTermination()
    return Store(spark, output_path).read(quality.FAULTS_BY_DAY)


def stream_export_pairs(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Pair each watershed's cover and tillage exports made within 24 hours of each other."""
    output_path = resolve_output_path(spark, out_dir, "stream_export_pairs")
    cover = stream_table(spark, data_dir, WATERSHED_COVER)
    tillage = stream_table(spark, data_dir, WATERSHED_TILLAGE)
    pairs.start(cover, tillage, output_path).awaitTermination()
    return Store(spark, output_path).read(pairs.PAIRS)
