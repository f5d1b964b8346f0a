"""Incremental ingestion of a table's files, skipping those that were already processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from tilth.operators.joins import natural_join
from tilth.sources.schemas import Table
from tilth.sources.store import KeyedTable, Store
from tilth.sources.tables import DataDir, read_table, require_table_path

PROCESSED_FILES = KeyedTable(
    "read_files", {"path": "string", "length": "bigint", "modified": "bigint"}
)


def process_new_files(
    spark: SparkSession,
    data_dir: DataDir,
    table: Table,
    store: Store,
    apply_rows: Callable[[Store, DataFrame], object],
) -> None:
    """Pass the rows of new or modified files to ``apply_rows``, adding an ``input_file`` column.

    Files are identified by path, size and modification time. They are marked as processed only
    after their rows are applied, so a failure causes a replay: ``apply_rows`` must be idempotent.
    """
    path = require_table_path(spark, data_dir, table)
    listing = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True
    ).select("path", "length", unix_millis("modificationTime").alias("modified"))
    unprocessed = natural_join(listing, store.read(PROCESSED_FILES), "anti")
    if files := [file.path for file in unprocessed.collect()]:
        rows = read_table(spark, data_dir, table, files)
        apply_rows(store, rows.withColumn("input_file", col("_metadata.file_path")))
        store.write(PROCESSED_FILES, unprocessed)
        store.commit(store.progress)
