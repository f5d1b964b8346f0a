"""Unpacking of deliveries stored as an archive table with one row per file."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    replace,
    substr,
    try_url_decode,
    url_encode,
    when,
)

from tilth.sources.task_files import TaskFolder

# Spark skips names that begin with "." or "_" and cannot open those containing a colon, and ".."
# would allow path traversal. Such paths are percent-encoded and unpacked with this prefix.
_ESCAPE_PREFIX = "escaped~"
_NEEDS_ESCAPING_PATTERN = rf"(\A|/)([._/]|\z)|[:\x00]|\._COPYING_\z|\A{_ESCAPE_PREFIX}"


def _to_unpacked_path(file_path: Column) -> Column:
    encoded = replace(url_encode(file_path), lit("."), lit("%2E"))
    escaped = concat(lit(_ESCAPE_PREFIX), encoded)
    return when(file_path.rlike(_NEEDS_ESCAPING_PATTERN), escaped).otherwise(file_path)


def to_archive_path(unpacked_path: Column) -> Column:
    """Decode an escaped path to its original archive path. Other paths are returned unchanged."""
    decoded = try_url_decode(substr(unpacked_path, lit(len(_ESCAPE_PREFIX) + 1)))
    return coalesce(
        when(unpacked_path.startswith(_ESCAPE_PREFIX), decoded), unpacked_path
    )


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Extract the files of an archive table into a folder. The writes run on the executors."""
    target = TaskFolder.of(archive.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            ):
                with target.create(name) as stream:
                    stream.write(content.as_py())
            yield batch.select(["name"])

    files = archive.select(
        _to_unpacked_path(col("file_path")).alias("name"),
        col("file_text").cast("binary").alias("content"),
    )
    files.mapInArrow(write_files, "name string").write.save(
        format="noop", mode="append"
    )
