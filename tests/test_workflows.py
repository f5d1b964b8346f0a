"""End-to-end tests from delivered files to published reports. All test data is synthetic."""

import os
from pathlib import Path

import pytest

from tests.building import TILLAGE_HEADER, write_files, write_tables
from tests.comparing import assert_rows
from tilth import cli
from tilth.catalog import JOBS
from tilth.domain import CONSERVATION, CONVENTIONAL, MULCH_TILL, NO_TILL
from tilth.plans.reports import writer
from tilth.plans.upkeep import main_report
from tilth.sources.store import Store
from tilth.sources.tables import Inputs

COVER_HEADER = TILLAGE_HEADER.replace("Tillage Method", "Winter Cover")
PRACTICE_LOG_CSV = "practiceName,huc12Code,appliedYear,appliedAmountTotal\nCover Crop,070802050101,2015,9"
STORED_COVER = "id_huc8,year,crop,cover_crop_acres\n07080205,2015,Corn,30"
STORED_TILLAGE = (
    "id_huc8,year,tillage_method,crop,tillage_acres\n07080205,2015,NA,Bean,70"
)
STATE_FILES = {
    "district_cover_rows": (
        "Crd Name,Year,Winter Cover,Area Acres,LOD Map Acres,Pct of Crop Acres\n"
        "North,2015, Cover Crop ,0.25M,2M,10%"
    ),
    "district_tillage_rows": (
        "Year,Tillage Method,Crd Name,Area Acres,LOD Map Acres,Pct of Row Crop Acres\n"
        f"2015,{NO_TILL},North,1M,2M,25%"
    ),
    "state_cover_published": "a,b,c\n2015,Cover Crop,10%",
    "state_tillage_published": f"a,b,c\n2015,{NO_TILL},20%\n2015,{MULCH_TILL},5%",
}
OLD_REPORT = [
    "07080205,2015,Bean,5.0,NA,NA,NA,NA",
    "07080205,2015,Corn,10.0,100.0,NA,NA,NA",
    "07080205,2016,Corn,20.0,NA,NA,NA,NA",
]
NEW_REPORT = [
    "07080205,2015,Corn,NA,70.0,30.0,NA,NA",
    "07080205,2016,Corn,20.0,NA,NA,NA,NA",
]
CHANGES = [
    ("07080205", 2015, "Bean", "acres_cover_crop", "blanked", 5, None),
    ("07080205", 2015, "Corn", "acres_conservation_tillage", "revised", 100, 70),
    ("07080205", 2015, "Corn", "acres_conventional_tillage", "filled", None, 30),
    ("07080205", 2015, "Corn", "acres_cover_crop", "blanked", 10, None),
]


def read_csv_records(table_dir: Path) -> list[str]:
    parts = sorted(table_dir.glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()[1:]]


def write_input_files(folder: Path, contents: dict[str, str]) -> Inputs:
    names = {
        table: f"file [{index}] {{new}}.txt" for index, table in enumerate(contents)
    }
    write_files(folder, {names[table]: text for table, text in contents.items()})
    return Inputs(paths={table: str(folder / name) for table, name in names.items()})


def write_inbox_file(
    inbox: Path, name: str, day: int, *areas: tuple[str, float]
) -> None:
    header = COVER_HEADER if "CoverCrop" in name else TILLAGE_HEADER
    records = [f"07080205,,Corn,{label},2015,{acres},1M,1%" for label, acres in areas]
    write_files(inbox, {name: "\n".join([header, *records, ",,Corn,,2015,1,1M,1%"])})
    os.utime(inbox / name, (day * 86_400,) * 2)


@pytest.fixture
def apply_inbox(spark, tmp_path):
    """Return a callable that updates a few seed rows with a delivery for one watershed-year."""
    cover = [{"area_acres": 10.0}, {"crop": "Bean", "area_acres": 5.0}]
    cover.append({"year": 2016, "area_acres": 20.0})
    tables = {"watershed_cover_rows": cover, "watershed_tillage_rows": [{}]}
    inbox = tmp_path / "inbox"
    write_inbox_file(inbox, "a_CoverCrop_Full.csv", 2, ("No Cover Crop", 100))
    write_inbox_file(inbox, "a_Tillage_Full.csv", 2, (NO_TILL, 70), (CONVENTIONAL, 30))
    write_inbox_file(inbox, "b_Tillage_Full.csv", 1, (NO_TILL, 999))
    inputs = Inputs(
        write_tables(tmp_path / "data", tables), {"export_files": str(inbox)}
    )
    output_dirs = f"{tmp_path}/out", f"{tmp_path}/shared"
    return lambda: JOBS["publish_delivery_changes"](spark, inputs, *output_dirs)


def test_cli_builds_main_report_and_comparison_from_exports(spark, tmp_path):
    write_inbox_file(tmp_path / "inbox", "a_CoverCrop_Full.csv", 1, ("Cover Crop", 30))
    write_inbox_file(tmp_path / "inbox", "a_Tillage_Full.csv", 1, (NO_TILL, 70))
    write_files(tmp_path, {"log": PRACTICE_LOG_CSV})
    inbox = f"export_files={tmp_path}/inbox"
    log = f"cost_share_records={tmp_path}/log"
    cli.main(
        [
            "combined_reports_from_files",
            "--input",
            inbox,
            "--input",
            log,
            f"--out={tmp_path}",
        ]
    )
    assert read_csv_records(tmp_path / "watershed_practices_wide.csv") == [
        "07080205,2015,Corn,30.0,70.0,NA,NA,NA",
        "NA,2015,Corn,NA,NA,NA,1.0,NA",
    ]
    assert read_csv_records(tmp_path / "cost_share_comparison.csv") == [
        "07080205,2015,30.0,9.0"
    ]


def test_combines_stored_reports_without_exports_and_fails_on_duplicate_cells(
    spark, tmp_path
):
    def combine_reports(tillage_csv):
        contents = {
            "watershed_cover_crop": STORED_COVER,
            "watershed_tillage": tillage_csv,
        }
        inputs = write_input_files(
            tmp_path, contents | {"cost_share_records": PRACTICE_LOG_CSV}
        )
        return JOBS["combined_reports_from_files"](spark, inputs, f"{tmp_path}/out")

    assert_rows(
        combine_reports(STORED_TILLAGE),
        [
            ("07080205", 2015, "Bean", None, None, None, 70, None, 30, 9),
            ("07080205", 2015, "Corn", 30, None, None, None, None, 30, 9),
        ],
    )
    with pytest.raises(Exception, match="more than one row for acres_na"):
        combine_reports(f"{STORED_TILLAGE}\n07080205,2015,NA,Bean,1")
    assert len(read_csv_records(tmp_path / "out/watershed_practices_wide.csv")) == 2


def test_builds_all_state_reports_from_arbitrarily_named_files(spark, tmp_path):
    write_files(tmp_path, {"shared/other.csv": "kept"})
    output_dirs = f"{tmp_path}/out", f"{tmp_path}/shared"
    assert_rows(
        JOBS["state_reports_from_files"](
            spark, write_input_files(tmp_path, STATE_FILES), *output_dirs
        ),
        [
            (
                "state_cover_crop_rollup",
                2015,
                "Cover Crop",
                250_000,
                200_000,
                2e6,
                12.5,
                10,
            ),
            ("state_tillage_rollup", 2015, NO_TILL, 1e6, 500_000, 2e6, 50, 25),
            (
                "state_cover_crop_summary",
                2015,
                "Cover Crop",
                2_414_000,
                None,
                None,
                10,
                None,
            ),
            (
                "state_tillage_summary",
                2015,
                CONSERVATION,
                6_035_000,
                None,
                None,
                25,
                None,
            ),
        ],
    )
    for output_dir in output_dirs:
        wide_records = read_csv_records(Path(output_dir, "state_practices_wide.csv"))
        assert wide_records == ["2015,2414000.0,NA,NA,6035000.0"]
    for name in ("state_cover_crop_rollup.csv", "state_tillage_rollup.csv"):
        assert len(read_csv_records(tmp_path / "out" / name)) == 1
    assert (tmp_path / "shared/other.csv").read_text() == "kept"


@pytest.mark.parametrize(
    ("table", "text", "complaint"),
    [
        ("district_tillage_rows", "Year,Tillage Method\n2015,x", "lacks the columns"),
        ("state_cover_published", "a,b,c,d\n1,2,3,4", "expected the 3 columns"),
    ],
)
def test_invalid_state_file_schema_fails_before_any_write(
    spark, tmp_path, table, text, complaint
):
    inputs = write_input_files(tmp_path, STATE_FILES | {table: text})
    with pytest.raises(ValueError, match=complaint):
        JOBS["state_reports_from_files"](spark, inputs, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_glob_input_requires_matching_headers(spark, tmp_path):
    def run_rollup():
        inputs = Inputs(paths={"district_tillage_rows": f"{tmp_path}/*.csv"})
        return JOBS["state_tillage_rollup"](spark, inputs).select("tillage_acres")

    text = STATE_FILES["district_tillage_rows"]
    write_files(tmp_path, {"a.csv": text, "b.csv": text})
    assert_rows(run_rollup(), [(2e6,)])
    swapped = text.replace("Area Acres,LOD Map Acres", "LOD Map Acres,Area Acres")
    write_files(tmp_path, {"c.csv": swapped})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_rollup()


def test_redelivery_does_not_duplicate_change_log_entries(spark, tmp_path, apply_inbox):
    report_path = tmp_path / "shared/watershed_practices_wide.csv"
    write_files(tmp_path, {"shared/other.csv": "kept"})
    for day in (2, 2, 3):
        os.utime(tmp_path / "inbox/a_Tillage_Full.csv", (day * 86_400,) * 2)
        assert_rows(apply_inbox(), CHANGES)
        assert read_csv_records(report_path) == NEW_REPORT
        assert len(read_csv_records(tmp_path / "shared/delivery_changes.csv")) == len(
            CHANGES
        )

    write_inbox_file(tmp_path / "inbox", "c_CoverCrop_Full.csv", 4, ("Cover Crop", 8))
    assert_rows(
        apply_inbox(),
        [("07080205", 2015, "Corn", "acres_cover_crop", "filled", None, 8)],
    )
    assert read_csv_records(report_path) == [
        "07080205,2015,Corn,8.0,70.0,30.0,NA,NA",
        NEW_REPORT[1],
    ]
    assert (tmp_path / "shared/other.csv").read_text() == "kept"
    store = Store(spark, f"{tmp_path}/out/main_report")
    assert_rows(
        store.read(main_report.CHANGES).groupBy("delivery").count(), [(1, 4), (2, 1)]
    )
    rejected_df = store.read(main_report.REJECTED_RECORDS)
    assert_rows(
        rejected_df.selectExpr("left(file_path, 3)", "day(modified_at) - 1"),
        [("a_C", 2), ("a_T", 2), ("a_T", 3), ("b_T", 1), ("c_C", 4)],
    )


@pytest.mark.parametrize(
    ("failing", "left"),
    [("watershed_practices_wide", OLD_REPORT), ("delivery_changes", NEW_REPORT)],
)
def test_failed_publish_leaves_complete_report_and_recovers_on_retry(
    spark, tmp_path, monkeypatch, apply_inbox, failing, left
):
    original_publish = writer.publish

    def publish_with_fault(df, folder, name, file_format):
        is_updated = Store(spark, f"{tmp_path}/out/main_report").progress["delivery"]
        if is_updated and (name, file_format) == (failing, "csv"):
            df = df.filter("isnull(assert_true(year < 0, 'disk full'))")
        return original_publish(df, folder, name, file_format)

    report_path = tmp_path / "shared/watershed_practices_wide.csv"
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(writer, "publish", publish_with_fault)
        apply_inbox()
    assert read_csv_records(report_path) == left
    assert_rows(apply_inbox(), CHANGES)
    assert read_csv_records(report_path) == NEW_REPORT
    assert len(read_csv_records(tmp_path / "shared/delivery_changes.csv")) == len(
        CHANGES
    )


def test_first_run_publishes_without_full_scan_of_stored_cells(
    monkeypatch, apply_inbox
):
    scanned_files = []
    original_publish = writer.publish

    def spy_on_publish(df, *args):
        scanned_files.extend(df.inputFiles())
        return original_publish(df, *args)

    monkeypatch.setattr(writer, "publish", spy_on_publish)
    assert_rows(apply_inbox(), CHANGES)
    assert scanned_files
    assert not [file for file in scanned_files if "/cells/000000000001-" in file]


def test_only_rejected_records_write_rescans_record_files(monkeypatch, apply_inbox):
    tables_scanning_records = []
    original_write = Store.write

    def spy_on_write(store, table, df, **options):
        if any("/records/" in file for file in df.inputFiles()):
            tables_scanning_records.append(table)
        return original_write(store, table, df, **options)

    monkeypatch.setattr(Store, "write", spy_on_write)
    assert_rows(apply_inbox(), CHANGES)
    assert tables_scanning_records == [main_report.REJECTED_RECORDS]


def test_updated_report_preserves_null_totals_null_keys_and_duplicates(
    tmp_path, apply_inbox
):
    cover = [
        {"crop": "Bean", "area_acres": None},
        {"crop": "Other", "area_acres": None},
    ]
    cover += [{"huc8": None}, {"huc8": None}, {"year": 2016, "winter_cover": None}]
    tillage = [{"crop": "Bean", "area_acres": None}, {"crop": None}, {"year": None}]
    tables = {"watershed_cover_rows": cover, "watershed_tillage_rows": tillage}
    write_tables(tmp_path / "data", tables)
    for name in ("a_Tillage_Full.csv", "b_Tillage_Full.csv"):
        write_inbox_file(tmp_path / "inbox", name, 1)
    assert apply_inbox().isEmpty()
    assert read_csv_records(tmp_path / "shared/watershed_practices_wide.csv") == [
        "07080205,2015,Bean,NA,NA,NA,NA,NA",
        "07080205,2015,NA,NA,100.0,NA,NA,NA",
        "07080205,NA,Corn,NA,100.0,NA,NA,NA",
        "NA,2015,Corn,200.0,NA,NA,NA,NA",
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_each_published_report_version_matches_stored_cells(
    spark, request, monkeypatch, tables
):
    original_publish_edition = main_report.publish_edition

    def publish_and_verify(store, *args):
        report_df, changes_df = original_publish_edition(store, *args)
        assert_rows(report_df, main_report.read_current_report(store).collect())
        return report_df, changes_df

    monkeypatch.setattr(main_report, "publish_edition", publish_and_verify)
    JOBS["publish_delivery_changes"](spark, request.getfixturevalue(tables))


@pytest.mark.parametrize("copies", [1, 2])
def test_benchmark_compares_watershed_to_published_state_percentages(
    spark, tmp_path, copies
):
    published = [
        (NO_TILL, "10%"),
        (NO_TILL, "20%"),
        (MULCH_TILL, "5%"),
        (CONVENTIONAL, "n/a"),
    ]
    tables = {
        "watershed_cover_rows": [{}, {"winter_cover": None, "area_acres": 300.0}],
        "watershed_tillage_rows": [
            {},
            {"tillage_method": CONVENTIONAL},
            {"area_acres": -5.0},
        ],
        "state_cover_published": [{"cover_crop_percent": "30%"}],
        "state_tillage_published": [
            {"tillage_method": label, "tillage_percent": percent}
            for label, percent in published
        ],
    }
    data_dir = write_tables(
        tmp_path, {name: rows * copies for name, rows in tables.items()}
    )
    assert_rows(
        JOBS["watershed_state_benchmark"](spark, data_dir),
        [
            ("07080205", 2015, "cover_crop", 25, 30, -5),
            ("07080205", 2015, "conservation", 50, 20, 30),
            ("07080205", 2015, "conventional", 50, None, None),
            ("07080205", 2015, "reduced", 0, None, None),
        ],
    )
