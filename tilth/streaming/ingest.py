"""Append records from newly delivered exports to a single table."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.aggregates import known_sum
from tilth.sources.exports import EXPORT_ROWS, export_rows
from tilth.streaming.runner import build_stream_writer


def start(
    exports_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start ingesting a stream of export files. Spark's file sink appends records exactly once."""
    path = posixpath.join(output_dir, EXPORT_ROWS.name)
    return build_stream_writer(export_rows(exports_df), output_dir, every).start(
        path, format="parquet"
    )


def read_stored_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the typed records that the stream has written so far."""
    return spark.read.schema(EXPORT_ROWS.ddl).parquet(
        posixpath.join(output_dir, EXPORT_ROWS.name)
    )


def summarize_rows(df: DataFrame) -> DataFrame:
    """Count records and sum known acres by file, watershed and year."""
    return df.groupBy("file_path", "huc8", "year").agg(
        count("*").alias("record_count"), known_sum("area_acres").alias("known_acres")
    )
