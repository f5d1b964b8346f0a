"""Idempotency, crash recovery and incremental loads for jobs with a store or run directory."""

import os
from datetime import date, datetime
from itertools import count, permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tests.building import (
    append_parquet_file,
    generate_edge_case_tables,
    frame,
    write_files,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows
from tilth.plans.reports import sql as reports_sql
from tilth.plans.reports import writer
from tilth.plans.reports.jobs import run_all_reports
from tilth.plans.upkeep import jobs, sql, tillage_report
from tilth.plans.upkeep.cost_share import CURRENT_RECORDS, upsert_records
from tilth.plans.upkeep.tillage_rows import REJECTED_RECORDS
from tilth.sources.schemas import COST_SHARE, WATERSHED_TILLAGE
from tilth.sources.store import Store
from tilth.sources.tables import read_table


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_at_commit(patch: pytest.MonkeyPatch, commit_number: int) -> None:
    """Crash the job after it writes the data for its nth commit, but before it commits."""
    call_counter = count(1)
    original_commit = Store.commit

    def commit_or_crash(store, progress=None):
        if next(call_counter) == commit_number:
            raise SimulatedCrash
        original_commit(store, progress)

    patch.setattr(Store, "commit", commit_or_crash)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_resumed_full_run_writes_only_unfinished_reports(spark, awkward_dir, tmp_path):
    original_publish = writer.publish

    def publish_or_crash(df, folder, name, file_format):
        if name == "watershed_tillage":
            original_publish(df.limit(1), folder, name, file_format)
            raise SimulatedCrash
        return original_publish(df, folder, name, file_format)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(writer, "publish", publish_or_crash)
        run_all_reports(spark, awkward_dir, str(tmp_path))
    completed_files = list_data_files(tmp_path / "watershed_cover_crop.csv")

    summary_df = run_all_reports(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(summary_df, reports_sql.RUN_ALL_REPORTS, awkward_dir)
    assert completed_files and completed_files <= list_data_files(tmp_path)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_full_run_summary_rereads_only_skipped_reports(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    first_run_df, rerun_df = (
        run_all_reports(spark, data_dir, str(tmp_path)) for _ in range(2)
    )
    assert not first_run_df.inputFiles()
    assert_matches_sql(first_run_df, reports_sql.RUN_ALL_REPORTS, data_dir)
    assert rerun_df.inputFiles()
    assert_rows(rerun_df, first_run_df.collect())


def test_full_run_overwrites_reports_when_input_changes(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    run_all_reports(
        spark,
        write_tables(tmp_path / "data", generate_edge_case_tables(seed=2)),
        out_dir,
    )
    data_dir = write_tables(tmp_path / "data", generate_edge_case_tables(seed=3))
    summary_df = run_all_reports(spark, data_dir, out_dir)
    assert_matches_sql(summary_df, reports_sql.RUN_ALL_REPORTS, data_dir)


def test_full_run_writes_nothing_if_column_is_missing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", generate_edge_case_tables())
    last_input = Path(data_dir, "state_tillage_published.parquet")
    pq.write_table(
        pq.read_table(last_input).drop_columns("tillage_percent"), last_input
    )
    with pytest.raises(
        ValueError, match="state_tillage_published lacks .*tillage_percent"
    ):
        run_all_reports(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.merge_new_exports, sql.MERGE_NEW_EXPORTS),
        (jobs.cost_share_upsert, sql.COST_SHARE_UPSERT),
    ],
    ids=["merge", "upsert"],
)
def test_rerun_after_crash_is_idempotent(spark, awkward_dir, tmp_path, job, statement):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_commit(patch, 2)
        job(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_dir, str(tmp_path)), statement, awkward_dir
        )


def test_merge_replaces_watershed_years_unless_export_is_older(spark, tmp_path):
    base_rows = [{"huc8": "01", "year": 2016}] * 2 + [{"huc8": "01", "year": 2017}] * 3

    def merge_export(day, *records):
        export_file = {
            "file_path": f"{day}_Tillage_Full.csv",
            "modified_at": datetime(2020, 10, day),
            "file_text": "\n".join(["Huc8,Year,Area Acres", *records]),
        }
        tables = {"watershed_tillage_rows": base_rows, "export_files": [export_file]}
        return jobs.merge_new_exports(
            spark, write_tables(tmp_path / "data", tables), str(tmp_path)
        )

    merge_export(2, "01,2017,5", "03,NA,4")
    for _ in range(2):
        merged_df = merge_export(1, "01,2017,7", "02,2017,NA", "NA,2017,9")
    expected = [
        ("01", 2016, None, 2, 200),
        ("01", 2017, "2_Tillage_Full.csv", 1, 5),
        ("02", 2017, "1_Tillage_Full.csv", 1, 0),
    ]
    assert_rows(merged_df, expected)
    rejected_df = Store(spark, f"{tmp_path}/merged_tillage").read(REJECTED_RECORDS)
    assert_rows(rejected_df.select("huc8", "area_acres"), [(None, 9), ("03", 4)])


def test_merge_uses_most_recently_modified_file(spark, tmp_path):
    files = dict.fromkeys(
        ["a_Tillage_Full.csv", "z_Tillage_Full.csv"], "Huc8,Year\n01,2017"
    )
    os.utime(
        Path(write_files(tmp_path / "export_files", files), max(files)),
        (86_400, 86_400),
    )
    merged_df = jobs.merge_new_exports(
        spark, write_tables(tmp_path, {"watershed_tillage_rows": []})
    )
    assert_rows(merged_df, [("01", 2017, "a_Tillage_Full.csv", 1, 0)])


def test_upsert_is_independent_of_batch_order(spark, tmp_path):
    oldest = {"recorded_at": datetime(2015, 1, 1), "applied_amount_total": 99.0}
    tied = {"recorded_at": datetime(2016, 1, 1), "applied_amount_total": None}
    expected = {**tied, "applied_amount_total": -1.0, "practice_name": None}
    for index, batches in enumerate(permutations([oldest, tied, expected])):
        store = Store(spark, str(tmp_path / str(index)))
        for row in batches:
            upsert_records(store, frame(spark, COST_SHARE, [row]))
        assert_rows(
            store.read(CURRENT_RECORDS), frame(spark, COST_SHARE, [expected]).collect()
        )
    assert upsert_records(store, frame(spark, COST_SHARE, [oldest, expected])).isEmpty()


def test_upsert_ignores_stale_row_with_narrower_id_type(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for year in (2018, 2010):
        batch_df = frame(spark, COST_SHARE, [{"recorded_at": datetime(year, 1, 1)}])
        upsert_records(
            store, batch_df.withColumn("record_id", col("record_id").cast("int"))
        )
    assert_rows(store.read(CURRENT_RECORDS).select(F.year("recorded_at")), [(2018,)])


def test_upsert_loads_distinct_logs_of_equal_size(spark, tmp_path):
    for record_id, year in ((1, 2016), (2, 2018)):
        log_rows = [{"record_id": record_id, "recorded_at": datetime(year, 1, 1)}]
        data_dir = write_tables(tmp_path / str(year), {COST_SHARE.name: log_rows})
        stored_df = jobs.cost_share_upsert(spark, data_dir, str(tmp_path))
    assert_rows(stored_df.select("record_id"), [(1,), (2,)])


def test_monthly_load_resumes_without_previously_loaded_rows(
    spark, awkward_dir, tmp_path
):
    tillage_df = read_table(spark, awkward_dir, WATERSHED_TILLAGE).withColumn(
        "input_file", lit("a")
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_commit(patch, 2)
        tillage_report.load_new_months(
            Store(spark, str(tmp_path)), tillage_df, months_per_commit=1
        )

    store = Store(spark, str(tmp_path))
    assert tillage_report.loaded_months(store) == [date(2019, 3, 1)]
    remaining_df = tillage_df.filter("exported_at >= TIMESTAMP_NTZ '2019-04-01'")
    tillage_report.load_new_months(store, remaining_df, months_per_commit=1)
    version = store.version
    tillage_report.load_new_months(store, tillage_df)
    assert store.version == version == len(tillage_report.loaded_months(store))
    report_df = store.read(tillage_report.TILLAGE_REPORT)
    assert_matches_sql(report_df, sql.INCREMENTAL_TILLAGE_REFRESH, awkward_dir)


def test_load_scans_input_once_to_list_batches_and_once_to_aggregate(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_scanned.add(1)
        return row

    store = Store(spark, str(tmp_path))
    for month in (1, 2):
        df = frame(
            spark, WATERSHED_TILLAGE, [{"exported_at": datetime(2020, month, 1)}]
        )
        instrumented_df = spark.createDataFrame(
            df.coalesce(1).rdd.map(count_row), df.schema
        )
        tillage_report.load_new_months(
            store, instrumented_df.withColumn("input_file", lit("a"))
        )
        assert rows_scanned.value == 2 * month
    assert_rows(
        store.read(tillage_report.TILLAGE_REPORT).select("tillage_acres"), [(200,)]
    )


def test_load_builds_report_without_extra_scan_or_shuffle(
    spark, sample_dir, monkeypatch
):
    plans, original_write = [], Store.write

    def capture_plan_and_write(store, table, df, **options):
        if table is tillage_report.TILLAGE_REPORT:
            df.collect()
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(store, table, df, **options)

    monkeypatch.setattr(Store, "write", capture_plan_and_write)
    jobs.incremental_tillage_refresh(spark, sample_dir)
    assert plans
    for plan in plans:
        above_scan = plan.partition("Scan")[0]
        assert above_scan.endswith("InMemoryTable") and "Exchange" not in above_scan


def test_monthly_load_handles_null_keys_duplicates_and_missing_crops(spark, tmp_path):
    common_rows = [{"huc8": None}, {"year": None}, {"crop": None}, {}, {}]
    initial_rows = [
        *common_rows,
        {"crop": "Bean"},
        {"crop": "Other", "area_acres": None},
    ]
    new_rows = [
        {**row, "exported_at": datetime(2020, 2, 1)}
        for row in [*common_rows, {"crop": "Other"}]
    ]
    tillage_df = frame(spark, WATERSHED_TILLAGE, initial_rows + new_rows)
    store = Store(spark, str(tmp_path))
    tillage_report.load_new_months(
        store, tillage_df.withColumn("input_file", lit("a")), 1
    )
    report_df = store.read(tillage_report.TILLAGE_REPORT)
    assert_rows(
        report_df.select("id_huc8", "year", "crop", "tillage_acres", "row_crop_acres"),
        [
            (None, 2015, "Corn", 200, 1e6),
            ("07080205", None, "Corn", 200, 1e6),
            ("07080205", 2015, None, 200, 1e6),
            ("07080205", 2015, "Corn", 400, 1e6),
            ("07080205", 2015, "Bean", 100, 1e6),
            ("07080205", 2015, "Other", None, 1e6),
        ],
    )
    # A batch's digest covers all its rows, regardless of how they group by watershed-year.
    digest = F.sum(xxhash64(*tillage_df.columns).cast("decimal(20, 0)"))
    stored_df = store.read(tillage_report.LOADED_BATCHES).select(
        "exported_at", "digest"
    )
    assert_rows(stored_df, tillage_df.groupBy("exported_at").agg(digest).collect())


@pytest.fixture
def refresh(spark, tmp_path):
    def run_refresh(subdir, *rows):
        """Overwrite the input table if rows are given, then refresh and return the report's acres."""
        if rows:
            write_tables(tmp_path / subdir, {WATERSHED_TILLAGE.name: rows})
        report_df = jobs.incremental_tillage_refresh(
            spark, str(tmp_path / subdir), str(tmp_path)
        )
        return [row.tillage_acres for row in report_df.collect()]

    return run_refresh


def test_refresh_skips_loaded_month_between_new_months(refresh):
    rows = [{"exported_at": datetime(2020, month, 1)} for month in (1, 2, 3)]
    assert refresh("data", rows[1]) == [100]
    assert refresh("data", *rows) == [300]


def test_refresh_loads_rows_with_null_timestamp(refresh):
    assert refresh("data", {"exported_at": None}) == [100]
    assert refresh("data", {"exported_at": None}, {}) == [200]


def test_refresh_adds_late_export_for_loaded_month_once(refresh):
    on_time = {"source_file": "a.csv"}
    late = {"source_file": "b.csv", "area_acres": 5.0}
    assert refresh("first", on_time) == [100]
    assert refresh("second", late) == refresh("both", on_time, late) == [105]


def test_refresh_loads_multi_file_export_without_rereading_files(refresh, tmp_path):
    append_parquet_file(tmp_path / "data", WATERSHED_TILLAGE, [{}])
    assert refresh("data") == [100]
    (loaded_file,) = tmp_path.glob("data/*/*.parquet")
    original_stat = loaded_file.stat()
    # Corrupt the file, preserving its size and mtime, so that rereading it would fail.
    loaded_file.write_bytes(bytes(original_stat.st_size))
    os.utime(loaded_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_parquet_file(tmp_path / "data", WATERSHED_TILLAGE, [{"area_acres": 5.0}])
    assert refresh("data") == refresh("data") == [105]
    append_parquet_file(tmp_path / "data", WATERSHED_TILLAGE, [{"area_acres": 5.0}])
    assert refresh("data") == [110]


def test_refresh_rejects_loaded_export_modified_in_place(refresh):
    refresh("data", {})
    with pytest.raises(ValueError, match="loaded exports have changed"):
        refresh("data", {}, {"area_acres": 5.0})
