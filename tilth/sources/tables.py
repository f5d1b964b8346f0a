"""Locate and read input tables.

In a data directory, a table resolves to ``NAME.parquet``, falling back to ``NAME.csv``. Either may
be a single file or a directory. Use ``Inputs`` to override the path of individual tables.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tilth.folders import Folder, escape_glob_path
from tilth.functions.codes import id_as_text
from tilth.operators.headers import require_columns
from tilth.session import new_session_with_settings
from tilth.sources.csv_files import read_csv
from tilth.sources.schemas import CODE_DIGITS, STACKED_TABLES, Table

# File stream source options. By default Spark ignores files a week older than the latest one, so
# the age limit is effectively disabled. The batch size caps the work lost to an interruption.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": 256 * 2**30}
# A row in STACKED_TABLES takes about 10 bytes in Parquet, but its group takes about 250 during
# aggregation. Input size therefore bounds task memory, and the default 128 MB would need gigabytes.
_STACKED_BYTES_PER_TASK = 16 * 2**20


@dataclass(frozen=True)
class Inputs:
    """Input locations for a job. Every job accepts this in place of a data directory path.

    ``paths`` maps table names to explicit paths, which are read as CSV unless they end in
    ``.parquet``. Other tables are looked up in ``folder``. ``plain_csv`` lists the tables with no
    line breaks in their fields, whose files can therefore be split across tasks.
    """

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    plain_csv: Collection[str] = ()


DataDir = str | Inputs


def as_inputs(data_dir: DataDir) -> Inputs:
    """Wrap a directory path in ``Inputs``, or return an existing ``Inputs`` unchanged."""
    return data_dir if isinstance(data_dir, Inputs) else Inputs(data_dir)


def find_table_path(spark: SparkSession, data_dir: DataDir, table: Table) -> str | None:
    """Return the table's path, or None if it is not among the inputs."""
    inputs = as_inputs(data_dir)
    if table.name in inputs.paths or inputs.folder is None:
        return inputs.paths.get(table.name)
    folder = Folder(spark, inputs.folder)
    candidate_names = (f"{table.name}.parquet", f"{table.name}.csv")
    return next(
        (folder.child(name) for name in candidate_names if folder.has(name)), None
    )


def require_table_path(spark: SparkSession, data_dir: DataDir, table: Table) -> str:
    """Return the table's path, or raise ``FileNotFoundError`` if it is not among the inputs."""
    if path := find_table_path(spark, data_dir, table):
        return path.rstrip("/")
    raise FileNotFoundError(
        f"{data_dir} has neither {table.name}.parquet nor {table.name}.csv"
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns present in ``df`` and cast them to their declared types."""
    actual_types = dict(df.dtypes)
    columns = []
    for name, data_type in table.columns.items():
        if actual_types.get(name) == data_type:
            columns.append(name)
        elif actual_types.get(name) == "double" and name in CODE_DIGITS:
            columns.append(id_as_text(name).alias(name))
        elif name in actual_types:
            columns.append(df[name].cast(data_type))
    return df.select(*columns)


def _read_in_small_partitions(spark: SparkSession, pattern: str) -> DataFrame:
    """Read a Parquet table with a capped input partition size. Row groups are never split."""
    session_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    scan_conf = {
        "spark.sql.files.maxPartitionBytes": str(
            min(session_max_bytes, _STACKED_BYTES_PER_TASK)
        )
    }
    df = new_session_with_settings(spark, scan_conf).read.parquet(pattern)
    # A scan is partitioned using the config of the session that created it. The union rebinds the
    # DataFrame to the caller's session, whose config applies to all downstream steps.
    return spark.createDataFrame([], df.schema).limit(0).union(df)


def read_table(
    spark: SparkSession, data_dir: DataDir, table: Table, files: Sequence[str] = ()
) -> DataFrame:
    """Read a table, optionally restricted to the given files.

    A missing column only fails the jobs that use it.
    """
    path = require_table_path(spark, data_dir, table)
    file_paths = [escape_glob_path(file) for file in files]
    if not path.endswith(".parquet"):
        multi_line = table.name not in as_inputs(data_dir).plain_csv
        return read_csv(spark, file_paths or path, table, multi_line)
    source = Folder(spark, path)
    if table in STACKED_TABLES and not file_paths:
        return conform_to_schema(
            _read_in_small_partitions(spark, source.pattern()), table
        )
    options = {"basePath": path} if file_paths and source.has_folder() else {}
    return conform_to_schema(
        spark.read.options(**options).parquet(*file_paths or [source.pattern()]), table
    )


def read_tables(
    spark: SparkSession, data_dir: DataDir, *tables: Table
) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_validated_tables(
    spark: SparkSession,
    data_dir: DataDir,
    *tables: Table,
    optional: Collection[str] = (),
) -> list[DataFrame]:
    """Read multiple tables, failing fast if a declared column is missing and not ``optional``."""
    dfs = read_tables(spark, data_dir, *tables)
    for table, df in zip(tables, dfs, strict=True):
        require_columns(
            df, [name for name in table.columns if name not in optional], table.name
        )
    return dfs


def stream_table(spark: SparkSession, data_dir: DataDir, table: Table) -> DataFrame:
    """Read a Parquet table as a stream of its existing files followed by newly added ones."""
    path = require_table_path(spark, data_dir, table)
    if not path.endswith(".parquet"):
        raise ValueError(f"a stream takes Parquet, not {path}")
    if not Folder(spark, path).has_folder():
        # File streams require a directory or glob, so express a single-file table as a glob.
        path = f"{path.removesuffix('.parquet')}{{.parquet}}"
    return (
        spark.readStream.schema(table.ddl).options(**FILE_STREAM_OPTIONS).parquet(path)
    )
