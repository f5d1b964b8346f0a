"""Test the tables that intake jobs write in addition to the results they return."""

import pyarrow.parquet as pq

from tests.building import write_tables
from tests.comparing import assert_matches_sql
from tilth.plans import sql_terms
from tilth.plans.intake import jobs


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward_dir, tmp_path):
    invalid_df = jobs.validate_tillage_rows(spark, awkward_dir, str(tmp_path))
    output_path = tmp_path / "checked_tillage_rows.parquet"
    clean_df = spark.read.parquet(str(output_path / "verdict=clean"))
    quarantine_df = spark.read.parquet(str(output_path / "verdict=quarantine"))
    assert clean_df.count() > 0 and quarantine_df.count() == invalid_df.count()
    combined_df = clean_df.union(quarantine_df).drop("reasons")
    assert_matches_sql(combined_df, "SELECT * FROM watershed_tillage_rows", awkward_dir)


def test_every_export_record_is_stored_once_with_its_fields(
    spark, awkward_dir, tmp_path
):
    invalid_df = jobs.quarantine_export_records(spark, awkward_dir, str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path / "export_records.parquet"))
    assert output_df.filter("verdict = 'quarantine'").count() == invalid_df.count()
    assert invalid_df.select("reason").distinct().count() == 5
    expected_sql = f"""
        SELECT file_path, record_no, array_to_string(fields, '|') AS fields
        FROM {sql_terms.EXPORT_RECORDS}
    """
    actual_df = output_df.selectExpr(
        "file_path", "record_no", "array_join(fields, '|') AS fields"
    )
    assert_matches_sql(actual_df, expected_sql, awkward_dir)


def test_wide_cover_table_has_sorted_columns_and_nulls_for_conflicts(spark, tmp_path):
    labels = ["No Cover Crop", "Cover Crop", "cover crop", "Unknown", "Rye, 1.5 ft"]
    rows = [{"winter_cover": label} for label in labels] + [{"year": 2016}] * 2
    data_dir = write_tables(tmp_path, {"watershed_cover_rows": rows})
    jobs.widen_cover_classes(spark, data_dir, data_dir)
    wide_table = pq.read_table(tmp_path / "cover_classes_wide.parquet").sort_by("year")
    assert list(wide_table.drop_columns(["huc8", "crop"]).to_pydict().items()) == [
        ("year", [2015, 2016]),
        ("acres_cover_crop", [None, 200]),
        ("acres_na", [100, None]),
        ("acres_no_cover", [100, None]),
        ("acres_rye,_1.5", [100, None]),
    ]
