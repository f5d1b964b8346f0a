"""Validate delivered files and their records before processing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    size,
    transform,
    when,
)

from tilth import domain
from tilth.functions.csv_text import field_text
from tilth.functions.numbers import DECIMAL_PATTERN, YEAR_PATTERN, is_full_match
from tilth.sources.deliveries import is_export
from tilth.sources.exports import (
    get_expected_headers,
    parse_header_names,
    split_files,
    parse_text_records,
)


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List all files, with the practice, header, missing columns and record count for exports."""
    practices = domain.EXPORT_FILENAME_MARKERS
    practice = col("practice")
    expected_headers = coalesce(
        *[when(practice == name, lit(get_expected_headers(name))) for name in practices]
    )
    inferred_practice = coalesce(*[when(is_export(name), name) for name in practices])
    return (
        files.withColumn("practice", inferred_practice)
        .withColumn("file_text", when(practice.isNotNull(), col("file_text")))
        .transform(split_files)
        .withColumn("names", when(practice.isNotNull(), parse_header_names("header")))
        .select(
            "file_path",
            "practice",
            array_join("names", ",").alias("header"),
            array_join(array_except(expected_headers, "names"), ",").alias(
                "missing_columns"
            ),
            array_size("records").cast("bigint").alias("record_count"),
        )
    )


def flag_malformed_records(files: DataFrame) -> DataFrame:
    """Return each record with its position, header, fields and first failure ``reason``.

    The reason is null for valid records. Missing values and columns are not treated as errors.
    """
    field_count = size("fields")
    header_count = size("header")
    reason = (
        when(col("fields") == col("header"), "repeated_header")
        .when(field_count < header_count, "too_few_fields")
        .when(field_count > header_count, "too_many_fields")
        .when(~is_full_match("year", YEAR_PATTERN), "bad_year")
        .when(~is_full_match("area_acres", DECIMAL_PATTERN), "bad_area")
    )
    records = parse_text_records(files).withColumn(
        "fields", transform("fields", field_text)
    )
    return records.select(
        "file_path",
        "record_no",
        reason.alias("reason"),
        field_count.alias("field_count"),
        "header",
        "fields",
    )
