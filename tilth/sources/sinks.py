"""Write typed tables and publish them by name.

An existing table is replaced only after the new one is complete, so a failed write loses no data.
"""

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tilth.folders import Folder
from tilth.session import default_settings
from tilth.sources.csv_files import write_csv


def read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` using the schema of ``rows``."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return the stored rows."""
    with Folder(rows.sparkSession, path).replacement() as staging_path:
        rows.write.parquet(staging_path)
    return read_back(rows, path)


def write_partitioned_tables(
    rows: DataFrame, path: str, partition_column: str, values: Sequence[str]
) -> dict[str, DataFrame]:
    """Write one Parquet table per partition value and return the stored tables.

    Tables are written to ``path/COLUMN=VALUE`` in a single pass and commit, so each row ends up
    in exactly one of them. A value with no rows gets an empty table.
    """
    folder = Folder(rows.sparkSession, path)
    empty_df = rows.drop(partition_column).limit(0)
    # One concurrent writer per value lets tasks skip sorting by the partition column.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(len(values) + 1)}
    with default_settings(
        rows.sparkSession, writer_conf
    ), folder.replacement() as staging_path:
        rows.write.partitionBy(partition_column).parquet(staging_path)
    tables = {}
    for value in values:
        partition_dir = f"{partition_column}={value}"
        read_or_create = read_back if folder.has(partition_dir) else write_table
        tables[value] = read_or_create(empty_df, folder.child(partition_dir))
    return tables


def get_published_path(destination: str, name: str, file_format: str = "csv") -> str:
    """Validate the table name and return its path in a shared destination."""
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
        raise ValueError(
            f"a table's name is letters, digits, '_' and '-', not {name!r}"
        )
    return posixpath.join(destination, f"{name}.{file_format}")


def publish(
    rows: DataFrame, destination: str, name: str, file_format: str = "csv"
) -> str:
    """Overwrite only the named table in a shared destination and return its path."""
    path = get_published_path(destination, name, file_format)
    if file_format == "csv":
        write_csv(rows, path)
    else:
        options = {"compression": "zstd"} if file_format == "parquet" else {}
        with Folder(rows.sparkSession, path).replacement() as staging_path:
            rows.write.save(staging_path, format=file_format, **options)
    return path
