"""Test report invariants that must hold for any input."""

import csv
import io
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.building import TILLAGE_HEADER, frame, write_files
from tests.comparing import assert_rows
from tilth.domain import CROPS, MULCH_TILL, NO_TILL, RESIDUE_CLASSES, YearSpan
from tilth.plans.corrections.rows import corrected_wide_report, count_corrections
from tilth.plans.reports import comparison, jobs, state, watershed, wide
from tilth.session import default_settings
from tilth.sources.deliveries import read_exports
from tilth.sources.exports import export_rows
from tilth.sources.schemas import (
    COST_SHARE,
    STATE_COVER,
    WATERSHED_COVER,
    WATERSHED_TILLAGE,
)

ROWS = st.lists(
    st.fixed_dictionaries(
        {
            "huc8": st.sampled_from(["07080205", "10230003", None]),
            "year": st.sampled_from([2016, 2017, None]),
            "crop": st.sampled_from([*CROPS, None]),
            "winter_cover": st.sampled_from(["Cover Crop", "No Cover Crop"]),
            "tillage_method": st.sampled_from(
                [*RESIDUE_CLASSES.values(), MULCH_TILL, "?", None]
            ),
            "area_acres": st.integers(-99, 10_000).map(float),
        }
    ),
    min_size=20,
    max_size=60,
)


@given(cover=ROWS, tillage=ROWS)
def test_wide_report_preserves_total_acres_and_watershed_years(spark, cover, tillage):
    report_rows = wide.watershed_wide_report_from_rows(
        frame(spark, WATERSHED_COVER, cover), frame(spark, WATERSHED_TILLAGE, tillage)
    ).collect()
    included_rows = [
        row for row in cover if row["winter_cover"] == "Cover Crop"
    ] + tillage
    assert sum(cell or 0 for row in report_rows for cell in row[3:]) == sum(
        row["area_acres"] for row in included_rows
    )
    assert {row[:2] for row in report_rows} == {
        (row["huc8"], row["year"]) for row in included_rows
    }


@given(rows=ROWS, file_count=st.integers(1, 6))
def test_report_is_independent_of_file_count_and_column_order(
    spark, tmp_path_factory, rows, file_count
):
    tillage_df = frame(spark, WATERSHED_TILLAGE, rows)
    records = tillage_df.collect()
    headers = TILLAGE_HEADER.split(",")
    files = {}
    for file_index in range(file_count):
        column_order = random.Random(file_index).sample(
            range(len(headers)), len(headers)
        )
        buffer = io.StringIO()
        lines = [headers, *records[file_index::file_count]]
        csv.writer(buffer).writerows([line[i] for i in column_order] for line in lines)
        files[f"{file_index}_Tillage_Full.csv"] = buffer.getvalue()
    parsed_df = export_rows(
        read_exports(spark, write_files(tmp_path_factory.mktemp("in"), files))
    )
    expected = watershed.tillage_report(watershed.tillage_cells(tillage_df)).collect()
    assert_rows(watershed.tillage_report(watershed.tillage_cells(parsed_df)), expected)


def test_wide_report_rejects_duplicate_tillage_rows(spark):
    cover_df = watershed.cover_crop_report(frame(spark, WATERSHED_COVER, []))
    cells_df = watershed.tillage_cells(frame(spark, WATERSHED_TILLAGE, [{}]))
    report_df = watershed.tillage_report(cells_df)
    with pytest.raises(
        PySparkException, match="more than one row for acres_conservation_tillage"
    ):
        wide.watershed_wide_report(cover_df, report_df.union(report_df)).collect()


def test_multi_file_report_is_sorted_when_read_in_file_name_order(
    spark, sample_dir, tmp_path
):
    def read_report(name):
        files = sorted((tmp_path / f"{name}.csv").glob("*.csv"))
        assert len(files) > 1
        return [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        jobs.watershed_tillage(spark, sample_dir, str(tmp_path))
        jobs.sorted_tillage_report(spark, sample_dir, str(tmp_path))
    numbered = read_report("sorted_tillage_report")
    full_report = read_report("watershed_tillage")
    assert [int(row["row_no"]) for row in numbered] == list(
        range(1, len(full_report) + 1)
    )
    for key in ("id_huc8", "year", "tillage_method", "crop"):
        assert [row[key] for row in full_report] == [row[key] for row in numbered]


def test_year_span_and_cropland_acres_are_configurable(spark):
    cover_df = frame(spark, WATERSHED_COVER, [{"year": 2017}, {"year": 2018}])
    cost_share_df = frame(spark, COST_SHARE, [{"applied_year": 2018}])
    result_df = comparison.compare_with_cost_share(
        cover_df, cost_share_df, YearSpan(2018, 2020)
    )
    assert_rows(result_df, [("07080205", 2018, 100, 10)])
    published_df = frame(spark, STATE_COVER, [{"cover_crop_percent": "2.5%"}])
    assert_rows(
        state.cover_crop_summary(published_df, 1000), [(2015, "Cover Crop", 2.5, 25)]
    )


def test_corrupted_second_export_is_corrected_and_supersedes_the_first(spark):
    # Every value of this row is corrupted on purpose.
    corrupted_row = {
        "huc8": "7.080205E6",
        "year": 15,
        "crop": "small\xa0grain",
        "tillage_method": NO_TILL.replace("%", " %"),
        "area_acres": -99.0,
        "lod_map_acres": "850K",
        "source_file": "b.csv",
    }
    tillage_df = frame(
        spark, WATERSHED_TILLAGE, [{"source_file": "a.csv"}, corrupted_row]
    )
    report_df = corrected_wide_report(frame(spark, WATERSHED_COVER, []), tillage_df)
    assert_rows(report_df, [("07080205", 2015, "Other", None, 8500, None, None, None)])


def test_every_correction_type_is_counted_and_acre_totals_reconcile(spark):
    # Each of these rows has one value corrupted on purpose. 1% of 1.00M is 10,000 acres.
    corrupted_rows = [
        {"huc8": "7080205", "area_acres": 1.0},
        {"year": 15, "area_acres": 2.0},
        {"crop": " corn", "area_acres": 4.0},
        {"tillage_method": NO_TILL.upper(), "area_acres": 8.0},
        {"area_acres": None},
        {"area_acres": -5.0, "pct_of_row_crop_acres": "2%"},
    ]
    stale_rows = [
        {"source_file": "0.csv", "area_acres": acres} for acres in (16.0, 32.0)
    ]
    null_year_rows = [
        {"year": None, "source_file": file} for file in ("0.csv", "z.csv")
    ]
    cover_df = frame(spark, WATERSHED_COVER, [])
    tillage_df = frame(
        spark, WATERSHED_TILLAGE, [*corrupted_rows, *stale_rows, *null_year_rows]
    )
    expected_counts = [
        ("huc8", 1, 1),
        ("year", 1, 2),
        ("crop", 1, 4),
        ("class_label", 1, 8),
        ("missing_area", 1, 10_000),
        ("negative_area", 1, 20_000),
        ("superseded_export", 2, 48),
    ]
    assert_rows(
        count_corrections(cover_df, tillage_df).drop("practice"), expected_counts
    )
    report_df = corrected_wide_report(cover_df, tillage_df).select(
        "year", "acres_conservation_tillage"
    )
    assert_rows(report_df, [(2015, 30_015), (None, 200)])
