"""Parse delivered watershed exports into rows, using each file's own header.

Columns are resolved against the header in the task that reads the file. Parsing takes one scan and
no shuffle however many column orders a delivery has, and streams handle new orders as they arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    posexplode_outer,
    transform,
    when,
)

from tilth import domain
from tilth.functions.columns import ColumnOrName
from tilth.functions.csv_text import (
    field_text,
    missing_as_null,
    split_fields,
    split_csv_records,
)
from tilth.functions.labels import underscored
from tilth.functions.numbers import DECIMAL_PATTERN, YEAR_PATTERN, is_full_match
from tilth.sources.schemas import Table

# Watershed export headers, with underscores for spaces. Each export has one of the CLASS_HEADERS.
HEADERS = (
    "Huc8",
    "Huc8_Name",
    "Crop",
    "Winter_Cover",
    "Tillage_Method",
    "Year",
    "Area_Acres",
    "LOD_Map_Acres",
    "Pct_of_Row_Crop_Acres",
)
CLASS_HEADERS = {domain.COVER: "Winter_Cover", domain.TILLAGE: "Tillage_Method"}
COLUMNS = tuple(header.lower() for header in HEADERS)
EXPORT_ROWS = Table(
    "export_rows",
    dict.fromkeys(("file_path", *COLUMNS), "string")
    | {"year": "int", "area_acres": "double"},
)


def get_expected_headers(practice: str) -> list[str]:
    """Return the headers expected in a complete export for the given practice."""
    excluded_headers = set(CLASS_HEADERS.values()) - {CLASS_HEADERS[practice]}
    return [header for header in HEADERS if header not in excluded_headers]


def parse_header_names(header: ColumnOrName) -> Column:
    """Return the header's column names with spaces replaced by underscores."""
    return transform(header, underscored)


def split_files(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``header`` (header fields) and ``records`` (data records)."""
    split_df = files.withColumn("records", split_csv_records("file_text")).drop(
        "file_text"
    )
    header = transform(split_fields(get("records", 0)), field_text)
    return split_df.withColumns(
        {
            "header": coalesce(header, array()),
            "records": F.slice("records", 2, array_size("records")),
        }
    )


def parse_text_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with known columns as strings (null if empty, "NA" or missing).

    Each row also has ``file_path``, a 1-based ``record_no``, its file's ``header`` and its raw
    ``fields``. If a header name is duplicated, the first occurrence is used.
    """
    parsed_df = split_files(files).withColumns(
        {
            "names": parse_header_names("header"),
            "records": transform("records", split_fields),
        }
    )
    column_indexes = {
        header.lower(): array_position("names", header) - 1 for header in HEADERS
    }
    # An outer explode stops Spark from splitting each file again just to check for an empty array.
    exploded_records = posexplode_outer("records").alias("index", "fields")
    records_df = parsed_df.withColumns(column_indexes).select("*", exploded_records)
    record_no = col("index").cast("bigint") + 1
    return (
        records_df.filter(col("fields").isNotNull())
        .withColumns({name: get("fields", name) for name in COLUMNS})
        .withColumns({name: field_text(name) for name in COLUMNS})
        .withColumns({name: missing_as_null(name) for name in COLUMNS})
        .select("file_path", record_no.alias("record_no"), "header", "fields", *COLUMNS)
    )


def cast_numeric_columns(records_df: DataFrame) -> DataFrame:
    """Cast ``year`` and ``area_acres`` to numeric types. Unparseable values become null."""
    year, area = col("year"), col("area_acres")
    return records_df.withColumns(
        {
            "year": when(is_full_match(year, YEAR_PATTERN), year).cast("int"),
            "area_acres": when(is_full_match(area, DECIMAL_PATTERN), area).cast(
                "double"
            ),
        }
    )


def export_rows(files: DataFrame) -> DataFrame:
    """Parse the files into a single typed DataFrame that includes each record's ``file_path``."""
    return cast_numeric_columns(parse_text_records(files)).select(*EXPORT_ROWS.columns)
