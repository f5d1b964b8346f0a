"""Tests for ties and boundary cases in the audits and analyses, on small hand-checkable inputs."""

from datetime import datetime

from tests.building import frame
from tests.comparing import assert_rows
from tilth.domain import CONVENTIONAL, NO_TILL, REDUCED
from tilth.plans.analysis import cover, tillage
from tilth.plans.audits import coverage, versions
from tilth.sources.schemas import WATERSHED_COVER, WATERSHED_TILLAGE

HUC8_CODE = "07080205"


def test_duplicate_files_must_match_on_values_and_row_multiplicity(spark):
    row_a = {"huc8_name": "x", "crop": None}
    row_b = {"area_acres": 0.0}
    files = {
        "original": [row_a, row_a, row_b],
        "reordered": [row_a, {"area_acres": -0.0}, row_a],
        "with other repeats": [row_a, row_b, row_b],
        "with the null moved": [row_a, {"huc8_name": None, "crop": "x"}, row_b],
        "with an empty text": [row_a, {**row_a, "crop": ""}, row_b],
    }
    rows = [
        {**row, "source_file": name}
        for name, content in files.items()
        for row in content
    ]
    tables = frame(spark, WATERSHED_COVER, []), frame(spark, WATERSHED_TILLAGE, rows)
    assert_rows(
        versions.find_duplicate_files(*tables),
        [("tillage", "reordered", "original", 3)],
    )


def test_report_is_empty_when_latest_export_has_no_cover_crop(spark):
    rows = [
        {"source_file": "a.csv"},
        {"source_file": "b.csv", "winter_cover": "No Cover Crop"},
    ]
    assert_rows(
        versions.latest_cover_crop_report(frame(spark, WATERSHED_COVER, rows)), []
    )


def test_null_area_propagates_only_to_its_own_export_total(spark):
    exports = {"a": [1.0, 2.0], "b": [3.0, None], "c": [4.0, 4.0]}
    rows = [
        {"source_file": name, "area_acres": acres}
        for name, areas in exports.items()
        for acres in areas
    ]
    revisions_df = versions.find_revisions(frame(spark, WATERSHED_TILLAGE, rows))
    assert_rows(
        revisions_df.select("source_file", "old_acres", "new_acres"),
        [("b", 3, None), ("c", None, 8)],
    )


def test_each_export_is_compared_with_previous_export(spark):
    exports = {
        1: {"Corn": 100.0, "Bean": None, None: 1.0},
        2: {"Corn": 100.00000001, "Bean": None, None: 1.0},
        3: {"Corn": None, "Other": 7.0, None: 2.0},
    }
    rows = [
        {"source_file": f"{9 - day}", "exported_at": datetime(2020, 1, day)}
        | {"crop": crop, "area_acres": acres}
        for day, acres_by_crop in exports.items()
        for crop, acres in acres_by_crop.items()
    ]
    revisions_df = versions.find_revisions(frame(spark, WATERSHED_TILLAGE, rows))
    assert_rows(
        revisions_df.select(
            "previous_file", "crop", "change_kind", "old_acres", "new_acres"
        ),
        [
            ("7", "Corn", "changed", 100.00000001, None),
            ("7", "Bean", "removed", None, None),
            ("7", "Other", "added", None, 7),
            ("7", None, "changed", 1, 2),
        ],
    )


def test_missing_years_include_leading_and_trailing_gaps_and_absent_practices(spark):
    cover_df = frame(
        spark, WATERSHED_COVER, [{"year": year} for year in (2006, 2008, 2019, None)]
    )
    assert_rows(
        coverage.missing_years(cover_df, frame(spark, WATERSHED_TILLAGE, [])),
        [
            ("cover", HUC8_CODE, 2005, 2005, 1),
            ("cover", HUC8_CODE, 2007, 2007, 1),
            ("cover", HUC8_CODE, 2009, 2018, 10),
            ("tillage", HUC8_CODE, 2005, 2018, 14),
        ],
    )


def test_ranking_ignores_floating_point_error_and_breaks_ties_by_huc8(spark):
    shares_df = spark.createDataFrame(
        [
            ("07000002", 2015, 0.1 + 0.2, 100.0, 0.1 + 0.2),
            ("07000001", 2015, 0.3, 100.0, 0.3),
        ],
        ["huc8", "year", "practice_acres", "mapped_acres", "share_percent"],
    )
    assert_rows(
        cover.top_adopters(shares_df, places=1), [("07", 2015, 1, "07000001", 0.3, 0.3)]
    )


def test_transitions_break_ties_by_lower_residue_and_skip_year_gaps(spark):
    areas = [(2010, REDUCED, 0.3), (2010, NO_TILL, 0.1), (2010, NO_TILL, 0.2)]
    areas += [(2011, NO_TILL, 1.0), (2013, CONVENTIONAL, 1.0)]
    rows = [
        {"year": year, "tillage_method": label, "area_acres": n}
        for year, label, n in areas
    ]
    transitions_df = tillage.class_transitions(frame(spark, WATERSHED_TILLAGE, rows))
    assert_rows(transitions_df, [(2011, "reduced", "conservation", 1, 100)])


def test_longest_streak_prefers_latest_on_tie_and_requires_strict_majority(spark):
    rows = [{"year": year} for year in (2005, 2006, 2008, 2009, 2010)]
    rows.append({"year": 2010, "tillage_method": REDUCED})
    streaks_df = tillage.longest_streaks(frame(spark, WATERSHED_TILLAGE, rows))
    assert_rows(streaks_df, [(HUC8_CODE, 5, 4, 2, 2008, 2009)])


def test_grid_interpolates_linearly_and_extrapolates_with_nearest_value(spark):
    rows = [{"year": 2006, "tillage_method": REDUCED}, {"year": 2010}]
    grid_df = tillage.high_residue_grid(frame(spark, WATERSHED_TILLAGE, rows))
    interpolated = [(share, "interpolated") for share in (25, 50, 75)]
    expected = [(0, "extended"), (0, "observed"), *interpolated, (100, "observed")]
    expected += [(100, "extended")] * 8
    assert_rows(
        grid_df.orderBy("year").select("share_percent", "origin"),
        expected,
        ordered=True,
    )
