"""Discover and load a delivery's files as ``file_path``, ``modified_at`` and ``file_text``.

A delivery is a directory of CSV exports, mixed with summaries, notes and backups. In a data
directory it is either the ``export_files`` subdirectory or an archive table of that name with one
row per file.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from tilth import domain
from tilth.folders import Folder
from tilth.operators.reshape import union_by_name
from tilth.session import default_settings
from tilth.sources.archive import to_archive_path, unpack_archive
from tilth.sources.schemas import EXPORT_FILES
from tilth.sources.tables import (
    FILE_STREAM_OPTIONS,
    DataDir,
    as_inputs,
    read_table,
    stream_table,
)
from tilth.sources.task_files import TaskFolder
from tilth.workspace import scratch_folder

# Recursive lookup disables partition discovery for subdirectories such as "year=2020".
_BINARY_FILE_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": True,
}


def _get_file_name_markers(practice: str | None) -> list[str]:
    return [
        marker
        for name, marker in domain.EXPORT_FILENAME_MARKERS.items()
        if practice in (name, None)
    ]


def is_export(practice: str | None = None) -> Column:
    """Return whether ``file_path`` is an export for the given practice (either one if None)."""
    file_path = col("file_path")
    return reduce(
        or_, map(file_path.contains, _get_file_name_markers(practice))
    ) & ~file_path.contains("/")


def _build_file_name_glob(practice: str | None) -> str:
    return f"*{{{','.join(_get_file_name_markers(practice))}}}*"


def _get_relative_path(folder: Folder, file_uri: Column) -> Column:
    """Convert a file URI to a path relative to ``folder``."""
    depth = folder.absolute_path().rstrip("/").count("/") + 1
    path = regexp_replace(file_uri, "^[^/]*(//[^/]*)?", "")
    relative_path = split(path, "/", depth + 1)[depth]
    return to_archive_path(url_decode(replace(relative_path, lit("+"), lit("%2B"))))


def _select_file_columns(files_df: DataFrame, folder: Folder) -> DataFrame:
    modified_at = convert_timezone(None, lit("UTC"), "_metadata.file_modification_time")
    return files_df.select(
        _get_relative_path(folder, col("_metadata.file_path")).alias("file_path"),
        modified_at.alias("modified_at"),
        col("content").cast("string").alias("file_text"),
        col("length").alias("file_bytes"),
    )


def read_exports(
    spark: SparkSession,
    path: str,
    practice: str | None = None,
    *,
    streaming: bool = False,
) -> DataFrame:
    """Read a directory's top-level exports for one or both practices, including ``file_bytes``.

    Filtering uses the file listing, so other files are never opened. Each export is read in full
    by one task, and exceeding ``spark.sql.sources.binaryFile.maxLength`` fails the job. Export
    names starting with "_" or "." raise an error, since Spark would silently skip them. With
    ``streaming``, each file is processed once, as it arrives.
    """
    if hidden_files := Folder(spark, path).matching_files(
        f"[_.]{_build_file_name_glob(practice)}"
    ):
        raise ValueError(
            f"rename these exports in {path}, as Spark cannot read them: {hidden_files}"
        )
    return _read_visible_exports(spark, path, practice, streaming)


def _read_visible_exports(
    spark: SparkSession, path: str, practice: str | None, streaming: bool
) -> DataFrame:
    folder = Folder(spark, path)
    name_glob = _build_file_name_glob(practice)
    depth = folder.uri().rstrip("/").count("/") + 1
    is_top_level = regexp_count("_metadata.file_path", lit("/")) == depth
    reader = (
        spark.readStream.options(**FILE_STREAM_OPTIONS) if streaming else spark.read
    )
    files_df = reader.load(
        path, pathGlobFilter=name_glob, **_BINARY_FILE_OPTIONS
    ).filter(is_top_level)
    return _select_file_columns(files_df, folder).filter(is_export(practice))


def _list_file_paths(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path`` of every file Spark lists, including empty files that a scan skips.

    The DataFrame is built in the JVM to avoid transferring the listing to Python.
    """
    file_uris = spark.read.load(path, **_BINARY_FILE_OPTIONS)._jdf.inputFiles()
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uri_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(file_uris)
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uri_seq, encoder).toDF(), spark
    )
    return uris_df.select(
        _get_relative_path(Folder(spark, path), col("value")).alias("file_path")
    )


def _find_delivery_folder(spark: SparkSession, data_dir: DataDir) -> str | None:
    inputs = as_inputs(data_dir)
    if path := inputs.paths.get(EXPORT_FILES.name):
        return None if path.rstrip("/").endswith(".parquet") else path
    if inputs.folder and Folder(spark, inputs.folder).has_folder(EXPORT_FILES.name):
        return Folder(spark, inputs.folder).child(EXPORT_FILES.name)
    return None


def read_delivered_files(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read all delivered files. In a directory, only exports are opened; others get empty text."""
    path = _find_delivery_folder(spark, data_dir)
    if path is None:
        return read_table(spark, data_dir, EXPORT_FILES)
    exports = read_exports(spark, path)
    hidden_files = spark.createDataFrame(
        Folder(spark, path).matching_files("[_.]*"), "string"
    )
    other_files = (
        _list_file_paths(spark, path)
        .union(hidden_files)
        .join(exports, "file_path", "anti")
    )
    return union_by_name([exports, other_files.withColumn("file_text", lit(""))])


def read_export_modification_times(
    spark: SparkSession, data_dir: DataDir, practice: str | None = None
) -> DataFrame:
    """Return each delivered export's ``file_path`` and ``modified_at`` without opening it."""
    path = _find_delivery_folder(spark, data_dir)
    files_df = (
        read_exports(spark, path, practice)
        if path
        else read_delivered_files(spark, data_dir)
    )
    return files_df.filter(is_export(practice)).select("file_path", "modified_at")


def _get_small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for many small files.

    By default, Spark assigns about 30 files to each read task and one to each listing task.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
    }


def _unpack_new_exports(exports: DataFrame, folder: str) -> None:
    """Unpack the archived exports that are not already in ``folder``."""
    spark = exports.sparkSession
    Folder(spark, folder).make()
    unpack_archive(
        exports.join(_list_file_paths(spark, folder), "file_path", "anti"), folder
    )


@contextmanager
def delivered_exports(
    spark: SparkSession,
    data_dir: DataDir,
    practice: str | None = None,
    *,
    inbox: str | None = None,
) -> Iterator[DataFrame]:
    """Yield the delivery's exports as a DataFrame that is only valid inside the ``with`` block.

    Archived exports are unpacked to a scratch directory and read like any other delivery. If the
    file system does not support unpacking, the archive rows are used directly.

    Passing ``inbox`` yields a streaming DataFrame. The file source tracks files by path, so every
    run unpacks the archive's new exports into that same directory.
    """
    streaming = inbox is not None
    with default_settings(spark, _get_small_file_settings(spark)), ExitStack() as stack:
        folder = _find_delivery_folder(spark, data_dir)
        if folder is None:
            folder = inbox or stack.enter_context(scratch_folder(spark))
            export_filter = is_export(practice) & (col("file_text") != "")
            if not TaskFolder.of(spark, folder).is_supported():
                load = stream_table if streaming else read_table
                exports = load(spark, data_dir, EXPORT_FILES).filter(export_filter)
                yield exports.withColumn(
                    "file_bytes", octet_length("file_text").cast("bigint")
                )
                return
            unpack = _unpack_new_exports if streaming else unpack_archive
            unpack(
                read_table(spark, data_dir, EXPORT_FILES).filter(export_filter), folder
            )
            # Unpacking escapes hidden file names, so the hidden-file check can be skipped.
            yield _read_visible_exports(spark, folder, practice, streaming)
        else:
            yield read_exports(spark, folder, practice, streaming=streaming)
