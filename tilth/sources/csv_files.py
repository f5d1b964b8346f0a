"""Read and write CSV files that share a header, using Spark's built-in CSV data source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, rtrim

from tilth import domain
from tilth.folders import Folder
from tilth.functions.csv_text import missing_as_null, trim_padding
from tilth.operators.headers import normalize_headers, rename_by_position
from tilth.sources.schemas import Table

# Spreadsheet-style CSV dialect: a header row, with quotes escaped by doubling them.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Multiline CSV files are not splittable, so this caps how much a single task has to read back.
_RECORDS_PER_FILE = 2_000_000


def _assign_column_names(raw_df: DataFrame, table: Table) -> DataFrame:
    """Rename columns to match the table schema. Extra columns are named by position."""
    if table.by_position:
        return rename_by_position(raw_df, list(table.columns))
    names = normalize_headers(raw_df).columns
    name_by_index = {names.index(name): name for name in table.columns if name in names}
    return raw_df.toDF(
        *[name_by_index.get(index, f"_{index}") for index in range(len(names))]
    )


def _drop_blank_lines(df: DataFrame) -> DataFrame:
    """Drop lines of only spaces. Spark skips empty lines but parses these as one-field records."""
    first, *others = df.columns
    return df.filter(
        ~rtrim(first).eqNullSafe("") | coalesce(*others, lit(None)).isNotNull()
    )


def read_csv(
    spark: SparkSession, path: str | list[str], table: Table, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file, list of files or directory, and cast columns to the declared types.

    Fields are trimmed; empty, "NA" and unparseable values become null. Undeclared columns are
    dropped. Mismatched headers across files fail the job rather than misaligning columns.

    Disable ``multi_line`` if no field contains a line break, so large files can be split.
    """
    # Using a tab as nullValue keeps quoted empty fields as strings, distinct from missing fields.
    reader = spark.read.options(multiLine=multi_line, nullValue="\t", **_CSV_OPTIONS)
    if isinstance(path, list):
        patterns, is_single_file = path, len(path) == 1
    else:
        source = Folder(spark, path)
        patterns, is_single_file = [source.pattern()], source.has(
            ""
        ) and not source.has_folder()
    if any("\\" in pattern for pattern in patterns):
        # Spark expands even escaped glob characters when inferring the header in multiline mode.
        reader = reader.schema(spark.read.options(**_CSV_OPTIONS).csv(patterns).schema)
    skip_header_check = is_single_file or table.by_position
    raw_df = _assign_column_names(
        reader.csv(patterns, enforceSchema=skip_header_check), table
    )
    return _drop_blank_lines(raw_df).select(
        *[
            missing_as_null(trim_padding(name)).try_cast(data_type).alias(name)
            for name, data_type in table.columns.items()
            if name in raw_df.columns
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory with CSV files, each with a header and nulls written as "NA".

    Sort order is preserved when the files are read in name order. A failed write leaves the
    existing files intact.
    """
    writer = df.write.options(
        maxRecordsPerFile=_RECORDS_PER_FILE,
        timestampNTZFormat=_TIME_FORMAT,
        **_CSV_OPTIONS,
    )
    with Folder(df.sparkSession, path).replacement() as staging_path:
        writer.csv(staging_path, nullValue=domain.MISSING_TEXT, lineSep="\n")
