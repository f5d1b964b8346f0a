"""Report tests on a synthetic set of CSV exports with hand-calculated expected results."""

import csv
from pathlib import Path

import pytest

from tests.building import TILLAGE_HEADER, write_files
from tests.comparing import assert_rows
from tilth.domain import CONSERVATION, CONVENTIONAL, MULCH_TILL, NO_TILL, REDUCED
from tilth.plans.reports import jobs

COVER_HEADER = TILLAGE_HEADER.replace("Tillage Method", "Winter Cover")
ALDER_COVER = f"""{COVER_HEADER}
07080205,Alder,Corn,Cover Crop,2017,20000,1.00M,2.5%
07080205,Alder,Small Grain,Cover Crop,2017,1000,1.00M,0.1%
07080205,Alder,Other,Cover Crop,2017,4000,1.00M,0.4%
07080205,Alder,Corn,No Cover Crop,2017,500000,1.00M,50.0%
07080205,Alder,Corn,Cover Crop,2018,30000,1.00M,3.0%
"""
BIRCH_COVER_YEAR_FIRST = f"""Year,{COVER_HEADER.replace("Year,", "")}
2017,10230003,Birch,Bean,Cover Crop,625,0.50M,0.1%
2016,10230003,Birch,Other,Cover Crop,NA,0.50M,0.2%
2016,10230003,Birch,Small Grain,Cover Crop,500,0.50M,0.1%
"""
STACKED_COVER = f"""{ALDER_COVER}\
10230003,Birch,Bean,Cover Crop,2017,625,0.50M,0.1%
10230003,Birch,Other,Cover Crop,2016,NA,0.50M,0.2%
10230003,Birch,Small Grain,Cover Crop,2016,500,0.50M,0.1%
"""
ALDER_TILLAGE = f"""{TILLAGE_HEADER}
07080205,Alder,Corn,{CONVENTIONAL},2017,100000,1.00M,10%
07080205,Alder,Corn,{REDUCED},2017,150000,1.00M,15%
07080205,Alder,Corn,{MULCH_TILL},2017,120000,1.00M,12%
07080205,Alder,Corn,{NO_TILL},2017,80000,1.00M,8.5%
07080205,Alder,Bean,{NO_TILL},2017,200000,1.00M,20%
07080205,Alder,Bean,Unclassified,2017,5000,1.00M,0.5%
07080205,Alder,Small Grain,{NO_TILL},2017,1000,1.00M,0.25%
07080205,Alder,Other,{NO_TILL},2017,2000,2.00M,0.25%
07080205,Alder,Other,{MULCH_TILL},2017,6000,3.00M,0.25%
"""
FILES = {
    "export_files/a_CoverCrop_Full.csv": ALDER_COVER,
    "export_files/b_CoverCrop_Full.csv": BIRCH_COVER_YEAR_FIRST,
    "export_files/a_Tillage_Full.csv": ALDER_TILLAGE,
    "watershed_cover_rows.csv": STACKED_COVER,
    "watershed_tillage_rows.csv": ALDER_TILLAGE,
    "district_cover_rows.csv": """\
Year,Winter Cover,Crd Name,Crop,Area Acres,LOD Map Acres,Pct of Crop Acres
2017,Cover Crop,North,Corn,0.04M,2.00M,2.1%
2017,Cover Crop,North,Bean,0.02M,2.00M,1.0%
2017,Cover Crop,South,Corn,0.15M,3.00M,5.0%
2017,No Cover Crop,West,Corn,1.00M,4.00M,25.0%
""",
    "district_tillage_rows.csv": f"""\
Year,Tillage Method,Crd Name,Area Acres,LOD Map Acres,Pct of Row Crop Acres
2017,{NO_TILL},North,0.30M,2.00M,15.5%
2017,{NO_TILL},North,0.20M,2.00M,10.0%
2017,{NO_TILL},South,0.90M,3.00M,30.0%
2017,{MULCH_TILL},South,0.60M,3.00M,20.0%
""",
    "state_cover_published.csv": """\
Period,Class,Share
2016,Cover Crop,2.5%
2017,Cover Crop,4.2%
2017,No Cover Crop,95.8%
""",
    "state_tillage_published.csv": f"""\
Period,Class,Share
2017,{CONVENTIONAL},20%
2017,{REDUCED},31%
2017,{MULCH_TILL},20%
2017,{NO_TILL},29%
2018,{NO_TILL},30%
""",
    "cost_share_records.csv": """\
practiceName,huc12Code,appliedYear,appliedAmountTotal
Cover Crop,070802050101,2017,300
Cover Crop - Winter Hardy,070802050102,2017,200
Terrace,070802050101,2017,999
Cover Crop,070802050101,2018,50
Cover Crop,071000040101,2017,70
""",
}

# A single null area makes its group's total null, and 0.125 rounds to 0.12 (half to even).
COVER_CROP = [
    ("07080205", 2017, "Corn", 20000, 1000000, 2),
    ("07080205", 2017, "Other", 5000, 1000000, 0.5),
    ("07080205", 2018, "Corn", 30000, 1000000, 3),
    ("10230003", 2016, "Other", None, 500000, None),
    ("10230003", 2017, "Bean", 625, 500000, 0.12),
]
SOURCE_CLASSES = [
    ("07080205", "Bean", NO_TILL, 2017, 200000, 20),
    ("07080205", "Bean", "Unclassified", 2017, 5000, 0.5),
    ("07080205", "Corn", CONVENTIONAL, 2017, 100000, 10),
    ("07080205", "Corn", NO_TILL, 2017, 80000, 8.5),
    ("07080205", "Corn", REDUCED, 2017, 150000, 15),
    ("07080205", "Corn", MULCH_TILL, 2017, 120000, 12),
    ("07080205", "Other", NO_TILL, 2017, 3000, 0.5),
    ("07080205", "Other", MULCH_TILL, 2017, 6000, 0.25),
]
# Cropland for "Other" is a mean of means; the row-level mean would be 2,000,000.
TILLAGE = [
    ("07080205", 2017, CONVENTIONAL, "Corn", 100000, 1000000, 10, 10),
    ("07080205", 2017, REDUCED, "Corn", 150000, 1000000, 15, 15),
    ("07080205", 2017, CONSERVATION, "Bean", 200000, 1000000, 20, 20),
    ("07080205", 2017, CONSERVATION, "Corn", 200000, 1000000, 20.5, 20),
    ("07080205", 2017, CONSERVATION, "Other", 9000, 2250000, 0.75, 0.4),
    ("07080205", 2017, None, "Bean", 5000, 1000000, 0.5, 0.5),
]
HIGH_RESIDUE = [
    ("07080205", NO_TILL, 2017, 280000, 1000000, 28.5, 28),
    ("07080205", MULCH_TILL, 2017, 120000, 1000000, 12, 12),
]
WATERSHED_WIDE = [
    ("07080205", 2017, "Bean", None, 200000, None, 5000, None),
    ("07080205", 2017, "Corn", 20000, 200000, 100000, None, 150000),
    ("07080205", 2017, "Other", 5000, 9000, None, None, None),
    ("07080205", 2018, "Corn", 30000, None, None, None, None),
    ("10230003", 2016, "Other", None, None, None, None, None),
    ("10230003", 2017, "Bean", 625, None, None, None, None),
]
STATE_WIDE = [
    (2016, 603500, None, None, None),
    (2017, 1013880, 4828000, 7483400, 11828600),
    (2018, None, None, None, 7242000),
]
EXPECTED = {
    jobs.cover_crop_from_files: COVER_CROP,
    jobs.watershed_cover_crop: COVER_CROP,
    jobs.watershed_tillage_original: SOURCE_CLASSES,
    jobs.tillage_from_files: TILLAGE,
    jobs.watershed_tillage: TILLAGE,
    jobs.high_residue_share: HIGH_RESIDUE,
    jobs.watershed_practices_wide: WATERSHED_WIDE,
    jobs.cost_share_comparison: [
        ("07080205", 2017, 25000, 500),
        ("10230003", 2016, None, None),
        ("10230003", 2017, 625, None),
    ],
    jobs.state_cover_crop_rollup: [
        ("IA", 2017, "Cover Crop", 210000, 212000, 5000000, 4.2, 4.24)
    ],
    jobs.state_tillage_rollup: [
        ("IA", 2017, NO_TILL, 1400000, 1410000, 5000000, 28, 28.2),
        ("IA", 2017, MULCH_TILL, 600000, 600000, 3000000, 20, 20),
    ],
    jobs.state_cover_crop_summary: [
        (2016, "Cover Crop", 2.5, 603500),
        (2017, "Cover Crop", 4.2, 1013880),
    ],
    jobs.state_tillage_summary: [
        (2017, CONVENTIONAL, 4828000, 20),
        (2017, REDUCED, 7483400, 31),
        (2017, CONSERVATION, 11828600, 49),
        (2018, CONSERVATION, 7242000, 30),
    ],
    jobs.state_practices_wide: STATE_WIDE,
    jobs.reconcile_state_percent: [
        (2016, "Cover Crop", None, 2.5, None, "missing"),
        (2017, CONVENTIONAL, None, 20, None, "missing"),
        (2017, "Cover Crop", 4.2, 4.2, 0, "match"),
        (2017, NO_TILL, 28, 29, -1, "mismatch"),
        (2017, REDUCED, None, 31, None, "missing"),
        (2017, MULCH_TILL, 20, 20, 0, "match"),
        (2018, NO_TILL, None, 30, None, "missing"),
    ],
}


def assert_written_in_order(folder: Path, expected: list[tuple]) -> None:
    """Read the CSV files in filename order, without Spark, and assert that the rows match."""
    records = []
    for file in sorted(folder.glob("*.csv")):
        records += list(csv.reader(file.read_text().splitlines()))[1:]
    for record, row in zip(records, expected, strict=True):
        for text, value in zip(record, row, strict=True):
            if isinstance(value, int | float):
                assert float(text) == pytest.approx(value, rel=1e-12)
            else:
                assert text == (value or "NA")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("worked example"), FILES)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_hand_calculated_values(spark, data_dir, job):
    assert_rows(job(spark, data_dir), EXPECTED[job])


def test_full_run_writes_reports_in_sort_order(spark, data_dir, tmp_path):
    out_dir = tmp_path / "out"
    shared_dir = tmp_path / "shared"
    jobs.run_all_reports(spark, data_dir, str(out_dir), str(shared_dir))
    assert_written_in_order(out_dir / "watershed_cover_crop.csv", COVER_CROP)
    assert_written_in_order(out_dir / "watershed_tillage.csv", TILLAGE)
    assert_written_in_order(out_dir / "watershed_practices_wide.csv", WATERSHED_WIDE)
    assert_written_in_order(
        shared_dir / "watershed_tillage_original.csv", SOURCE_CLASSES
    )
    assert_written_in_order(shared_dir / "state_practices_wide.csv", STATE_WIDE)


def test_tillage_from_files_writes_all_three_tables(spark, data_dir, tmp_path):
    shared_dir = Path(
        write_files(tmp_path / "shared", {"other_table.csv/part-0.csv": "a\n1\n"})
    )
    jobs.tillage_from_files(spark, data_dir, str(tmp_path), str(shared_dir))
    assert_written_in_order(tmp_path / "watershed_tillage.csv", TILLAGE)
    assert_written_in_order(tmp_path / "high_residue_share.csv", HIGH_RESIDUE)
    assert_written_in_order(
        shared_dir / "watershed_tillage_original.csv", SOURCE_CLASSES
    )
    assert_written_in_order(shared_dir / "other_table.csv", [(1,)])
