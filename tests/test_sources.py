"""Tests for CSV I/O, export ingestion and table publishing. All data is synthetic."""

import csv
import io
import os
import uuid
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from tests.building import TILLAGE_HEADER, frame, write_files, write_tables
from tests.comparing import assert_matches_sql, assert_rows
from tilth.plans.intake.files import flag_malformed_records
from tilth.plans.intake.jobs import export_file_inventory
from tilth.plans.upkeep.jobs import merge_new_exports
from tilth.plans.upkeep.sql import MERGE_NEW_EXPORTS
from tilth.plans.views.jobs import chosen_exports
from tilth.session import default_settings
from tilth.sources import sinks
from tilth.sources.archive import unpack_archive
from tilth.sources.csv_files import read_csv, write_csv
from tilth.sources.deliveries import (
    delivered_exports,
    read_export_modification_times,
    read_exports,
)
from tilth.sources.exports import export_rows
from tilth.sources.schemas import (
    COST_SHARE,
    DISTRICT_TILLAGE,
    EXPORT_FILES,
    STATE_COVER,
)
from tilth.sources.tables import Inputs, read_table
from tilth.sources.task_files import TaskFolder
from tilth.streaming.jobs import stream_export_ingest
from tilth.streaming.sql import STREAM_EXPORT_INGEST

CSV_TEXT = st.text('ab0 \t,"\\\n\r#é\ufeff\x00\x0b\u2028', max_size=6)


@example(
    texts=["NA", " NA", "", '"', '""', "\\", '\\"', "a\r", "\r\n", "\n", "007", None]
)
@given(texts=st.lists(CSV_TEXT, min_size=100, max_size=200))
def test_csv_round_trip_preserves_text(spark, tmp_path, texts):
    def normalize(text):
        text = text and text.strip(" \t")
        return None if text in ("", "NA") else text

    rows = [
        {"record_id": n, "practice_name": t, "huc12_code": t}
        for n, t in enumerate(texts)
    ]
    write_csv(frame(spark, COST_SHARE, rows), str(tmp_path))
    result_df = read_csv(spark, str(tmp_path), COST_SHARE).select(*rows[0])
    assert_rows(
        result_df,
        [(n, normalize(text), normalize(text)) for n, text in enumerate(texts)],
    )


@given(
    values=st.lists(
        st.tuples(st.floats(allow_nan=False, allow_infinity=False), st.datetimes()),
        min_size=50,
    )
)
def test_csv_round_trip_preserves_amounts_and_timestamps_exactly(
    spark, tmp_path, values
):
    rows = [
        {"applied_amount_total": amount, "recorded_at": ts} for amount, ts in values
    ]
    write_csv(frame(spark, COST_SHARE, rows), str(tmp_path))
    actual_rows = (
        read_csv(spark, str(tmp_path), COST_SHARE)
        .select(*rows[0])
        .toArrow()
        .to_pylist()
    )
    assert sorted(tuple(row.values()) for row in actual_rows) == sorted(values)


@pytest.mark.parametrize("multi_line", [True, False])
def test_read_csv_trims_and_casts_spreadsheet_export(spark, tmp_path, multi_line):
    text = (
        '\ufeff"Crd Name",Note, Year \r\n'
        '" North ",x, 2017\r\n\r\n   \r\n"",y,NA\r\nSouth,z,soon\r\nWest\r\nEast,,2018,surplus\r\n'
    )
    df = read_csv(
        spark, write_files(tmp_path, {"a.csv": text}), DISTRICT_TILLAGE, multi_line
    )
    assert df.dtypes == [("year", "int"), ("crd_name", "string")]
    expected = [
        (2017, "North"),
        (None, None),
        (None, "South"),
        (None, "West"),
        (2018, "East"),
    ]
    assert_rows(df, expected)


def test_ignores_extra_columns_with_arbitrary_headers(spark, tmp_path):
    text = '"",Crd Name,Pct. `of` total,Crd_Name\n1,North,5,second\n'
    data_dir = write_files(tmp_path, {"district_tillage_rows.csv": text})
    assert_rows(read_table(spark, data_dir, DISTRICT_TILLAGE), [("North",)])


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    files = {"a.csv": "Year,Crd Name\n1,x\n", "b.csv": "Crd Name,Year\n2,3\n"}
    data_dir = write_files(tmp_path, files)
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, data_dir, DISTRICT_TILLAGE).collect()


@pytest.mark.parametrize("header", ["Period,Class", "Period,Class,Share,Note"])
def test_state_summary_requires_three_columns(spark, tmp_path, header):
    data_dir = write_files(tmp_path, {"state_cover_published.csv": f"{header}\n"})
    with pytest.raises(ValueError, match="3 columns"):
        read_table(spark, data_dir, STATE_COVER)


def test_plain_csv_at_custom_path_is_split_into_multiple_partitions(spark, tmp_path):
    write_files(
        tmp_path, {"Iowa 2005.txt": "Year,Crd Name\n" + "2017,North\n" * 1_000_000}
    )
    paths = {DISTRICT_TILLAGE.name: f"{tmp_path}/Iowa 2005.txt"}
    df = read_table(
        spark, Inputs(paths=paths, plain_csv=paths.keys()), DISTRICT_TILLAGE
    )
    assert df.rdd.getNumPartitions() > 1
    assert_rows(df.groupBy(*df.columns).count(), [(2017, "North", 1_000_000)])


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="cost_share_records.parquet"):
        read_table(spark, str(tmp_path), COST_SHARE)


def test_parquet_columns_are_cast_to_declared_types(spark, tmp_path):
    df = spark.createDataFrame(
        [(102300030101.0, 2017)], "huc12_code double, applied_year bigint"
    )
    df.write.parquet(str(tmp_path / "cost_share_records.parquet"))
    result_df = read_table(spark, str(tmp_path), COST_SHARE)
    assert result_df.dtypes == [("huc12_code", "string"), ("applied_year", "int")]
    assert_rows(result_df, [("102300030101", 2017)])


@given(
    records=st.lists(st.lists(CSV_TEXT, min_size=2, max_size=4), min_size=50),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_parsed_export_fields_match_written_fields(spark, records, quoting, line_end):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
        [["a", "b"], *records]
    )
    files_df = frame(
        spark, EXPORT_FILES, [{"file_path": "a", "file_text": buffer.getvalue()}]
    )
    trimmed = [[field.strip(" \t") for field in record] for record in records]
    assert_rows(
        flag_malformed_records(files_df).select("record_no", "fields"),
        enumerate(trimmed, start=1),
    )


def test_long_quoted_field_is_not_truncated(spark):
    name = 'a "b",\n' * 100_000 + "end"
    escaped = name.replace('"', '""')
    files_df = frame(
        spark, EXPORT_FILES, [{"file_text": f'Huc8 Name,Year\n"{escaped}",2017'}]
    )
    assert_rows(export_rows(files_df).select("huc8_name", "year"), [(name, 2017)])


@pytest.mark.parametrize("mebibytes", [15, 19])
def test_large_file_with_unescaped_quote_preserves_record_count(
    spark, tmp_path, mebibytes
):
    record = f'"two\nlines {"x" * 80}",1\n'
    count = mebibytes * 2**20 // len(record)
    write_files(
        tmp_path,
        {"a_Tillage_Full.csv": 'Crop,Area Acres\n8" rows,1\n' + record * count},
    )
    df = export_rows(read_exports(spark, str(tmp_path)))
    assert_rows(df.selectExpr("count(*)", "sum(area_acres)"), [(count + 1, count + 1)])


def test_inventory_size_limit_applies_only_to_exports(spark, tmp_path):
    files = {"a_Tillage_Full.csv": "Huc8\n01\n", "backup.zip": "x" * 500}
    write_files(tmp_path / "export_files", files)
    with default_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        assert len(export_file_inventory(spark, str(tmp_path)).collect()) == 2
        write_files(tmp_path / "export_files", {"b_Tillage_Full.csv": "x" * 500})
        with pytest.raises(Py4JJavaError, match="b_Tillage_Full.csv"):
            export_file_inventory(spark, str(tmp_path)).collect()


def test_unescaped_quote_preserves_record_boundaries(spark):
    files_df = frame(
        spark, EXPORT_FILES, [{"file_text": 'Crop,Year\n8" rows,2016\n6" rows,2017'}]
    )
    assert_rows(
        export_rows(files_df).select("crop", "year"),
        [('8" rows', 2016), ('6" rows', 2017)],
    )


def test_header_matching_is_case_sensitive_and_uses_first_duplicate(spark):
    text = "year,Year,Year,Huc8,Area_Acres\n1,2017,2018,07080205,1e3\n1,20170,2018,NA,NaN\n"
    df = export_rows(frame(spark, EXPORT_FILES, [{"file_text": text}]))
    expected = [("07080205", 2017, 1000, None), (None, None, None, None)]
    assert_rows(df.select("huc8", "year", "area_acres", "crop"), expected)


EXPORT_FILE_CONTENTS = {
    "a Tillage_Full (1).csv.bak": "Huc8\n01\n",
    "b_CoverCrop_Full.csv": "Huc8\n02\n",
    "c_tillage_full.csv": "Huc8\n03\n",
    "d_Tillage_Full.csv": "",
    "year=2020/e_Tillage_Full.csv": "Huc8\n05\n",
}


@pytest.mark.parametrize(
    ("practice", "expected"),
    [("tillage", ["01"]), ("cover", ["02"]), (None, ["01", "02"])],
)
def test_read_exports_filters_by_name_and_skips_subdirectories(
    spark, tmp_path, practice, expected
):
    df = export_rows(
        read_exports(spark, write_files(tmp_path, EXPORT_FILE_CONTENTS), practice)
    )
    assert sorted(row.huc8 for row in df.collect()) == expected


def test_inventory_includes_empty_and_ignored_files(spark, tmp_path):
    write_files(tmp_path / "export_files", EXPORT_FILE_CONTENTS)
    inventory_df = export_file_inventory(spark, str(tmp_path))
    metadata = [
        ("tillage", 1),
        ("cover", 1),
        (None, None),
        ("tillage", 0),
        (None, None),
    ]
    expected = [
        (name, *fields)
        for name, fields in zip(EXPORT_FILE_CONTENTS, metadata, strict=True)
    ]
    assert_rows(inventory_df.select("file_path", "practice", "record_count"), expected)


def test_inventory_handles_special_characters_and_hidden_files(spark, tmp_path):
    files = {
        "é +%41_Tillage_Full": "Huc8\n01\n",
        "_notes.txt": "x",
        "a b/c+d%20.txt": "",
    }
    write_files(tmp_path / "a b/export_files", files)
    inventory_df = export_file_inventory(spark, str(tmp_path / "a b"))
    assert_rows(
        inventory_df.select("file_path", "record_count"), zip(files, (1, None, None))
    )


@pytest.mark.parametrize(
    "job", [export_file_inventory, chosen_exports, stream_export_ingest]
)
def test_export_hidden_from_spark_raises_error_with_file_name(spark, tmp_path, job):
    write_files(
        tmp_path / "export_files",
        {**EXPORT_FILE_CONTENTS, "_a_Tillage_Full.csv": "Huc8\n01\n"},
    )
    with pytest.raises(ValueError, match="rename .*_a_Tillage_Full.csv"):
        job(spark, str(tmp_path))


def test_chosen_exports_includes_file_sizes(spark, tmp_path):
    write_files(tmp_path / "export_files", EXPORT_FILE_CONTENTS)
    expected = [("a Tillage_Full (1).csv.bak", 8), ("b_CoverCrop_Full.csv", 8)]
    assert_rows(chosen_exports(spark, str(tmp_path)), expected)


def test_unpacks_only_matching_files_missing_from_inbox(spark, tmp_path):
    def unpack(*names):
        archive_rows = [{"file_path": name, "file_text": "Huc8"} for name in names]
        data_dir = write_tables(tmp_path / "data", {"export_files": archive_rows})
        with delivered_exports(spark, data_dir, "cover", inbox=f"{tmp_path}/inbox"):
            return {
                path.name: path.stat().st_ino for path in (tmp_path / "inbox").iterdir()
            }

    first_inodes = unpack("a CoverCrop_Full", "a Tillage_Full", "notes")
    second_inodes = unpack("a CoverCrop_Full", "b CoverCrop_Full")
    assert first_inodes.items() < second_inodes.items() and len(second_inodes) == 2


def test_modification_times_are_read_in_utc(spark, tmp_path):
    export_dir = write_files(
        tmp_path / "export_files", {"Tillage_Full": TILLAGE_HEADER}
    )
    os.utime(Path(export_dir, "Tillage_Full"), (86_400, 86_400))
    mtimes_df = read_export_modification_times(spark, str(tmp_path), "tillage").select(
        "modified_at"
    )
    assert_rows(mtimes_df, [(datetime(1970, 1, 2),)])


def test_unpack_archive_preserves_bytes_and_prevents_path_traversal(spark, tmp_path):
    files = [
        {"file_path": name, "file_text": "é\r\n"}
        for name in ("a/b.csv", "../escape.csv")
    ]
    unpack_archive(frame(spark, EXPORT_FILES, files), str(tmp_path / "delivery"))
    assert (tmp_path / "delivery/a/b.csv").read_bytes() == "é\r\n".encode()
    assert [entry.name for entry in tmp_path.iterdir()] == ["delivery"]


def test_cleanup_removes_unpacked_files_and_keeps_source_files(spark, tmp_path):
    def files_exist_after_exit(data_dir):
        with delivered_exports(spark, data_dir, "cover") as exports_df:
            paths = [
                Path(uri.removeprefix("file://")) for uri in exports_df.inputFiles()
            ]
        return [path.exists() for path in paths]

    archive_rows = [
        {"file_path": name, "file_text": text}
        for name, text in EXPORT_FILE_CONTENTS.items()
    ]
    assert files_exist_after_exit(
        write_tables(tmp_path / "archived", {"export_files": archive_rows})
    ) == [False]
    write_files(tmp_path / "delivered/export_files", EXPORT_FILE_CONTENTS)
    assert files_exist_after_exit(str(tmp_path / "delivered")) == [True]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (merge_new_exports, MERGE_NEW_EXPORTS),
        (stream_export_ingest, STREAM_EXPORT_INGEST),
    ],
    ids=["batch", "stream"],
)
def test_jobs_run_on_hadoop_only_file_system(
    spark, awkward_dir, tmp_path, monkeypatch, job, statement
):
    cluster_name = f"c{uuid.uuid4().hex}"
    mount_conf = {
        f"fs.viewfs.mounttable.{cluster_name}.link./shared": tmp_path.as_uri()
    }
    shared_uri = f"viewfs://{cluster_name}/shared"
    monkeypatch.setattr("tilth.workspace.shared_folder", lambda spark: shared_uri)
    with default_settings(spark, mount_conf):
        assert not TaskFolder.of(spark, shared_uri).is_supported()
        assert_matches_sql(job(spark, awkward_dir), statement, awkward_dir)


def test_publish_overwrites_only_target_table(spark, tmp_path):
    other_path = sinks.publish(spark.range(3), str(tmp_path), "other", "parquet")
    sinks.publish(spark.range(10, 20), str(tmp_path), "report", "parquet")
    report_path = sinks.publish(spark.range(1), str(tmp_path), "report", "parquet")
    assert_rows(spark.read.parquet(report_path), [(0,)])
    assert spark.read.parquet(other_path).count() == 3


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_failed_write_leaves_published_table_unchanged(spark, tmp_path, file_format):
    def read_published(path):
        return spark.read.load(path, file_format, "id bigint", header=True)

    path = sinks.publish(spark.range(2), str(tmp_path), "report", file_format)
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('made to fail')) AS id"
    )
    with pytest.raises(Exception, match="made to fail"):
        sinks.publish(failing_df, str(tmp_path), "report", file_format)
    assert_rows(read_published(path), [(0,), (1,)])

    sinks.publish(spark.range(1), str(tmp_path), "report", file_format)
    assert_rows(read_published(path), [(0,)])
    (backup_path,) = (tmp_path / ".replaced").iterdir()
    assert_rows(read_published(str(backup_path)), [(0,), (1,)])


@pytest.mark.parametrize("name", ["", "..", "a/../b", "/etc"])
def test_publish_rejects_path_traversal_in_table_name(spark, tmp_path, name):
    with pytest.raises(ValueError, match="table's name"):
        sinks.publish(spark.range(1), str(tmp_path), name)


def test_partitioned_write_overwrites_both_tables_when_one_is_empty(spark, tmp_path):
    def write(*verdicts):
        df = spark.createDataFrame(enumerate(verdicts), "id int, verdict string")
        return sinks.write_partitioned_tables(
            df, str(tmp_path), "verdict", ["good", "bad"]
        )

    assert_rows(write("good", "bad", "good")["bad"], [(1,)])
    tables = write("good")
    assert_rows(tables["good"], [(0,)])
    assert_rows(tables["bad"], [])
