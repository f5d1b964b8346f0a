"""Streams over several batches, with late input, stops and batches that are sent twice."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    append_parquet_file,
    generate_edge_case_tables,
    write_files,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows
from tilth.sources.schemas import COST_SHARE, WATERSHED_COVER, WATERSHED_TILLAGE
from tilth.sources.store import Store
from tilth.sources.tables import stream_table
from tilth.streaming import cover_crop, jobs, sql

STREAMED_TABLES = {
    jobs.stream_cover_crop: [WATERSHED_COVER],
    jobs.stream_latest_tillage: [WATERSHED_TILLAGE],
    jobs.stream_cost_share_comparison: [COST_SHARE],
    jobs.stream_export_quality: [WATERSHED_TILLAGE],
    jobs.stream_export_pairs: [WATERSHED_COVER, WATERSHED_TILLAGE],
}


def run_until_crash(run, after_commit: bool) -> None:
    """Kill a stream just before or just after its batch is committed to the store."""
    commit = Store.commit

    def stop(store, progress):
        if after_commit:
            commit(store, progress)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", stop)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run()


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_shuffled_batches_and_stops_give_the_batch_result(spark, tmp_path, job):
    data = tmp_path / "data"
    tables = generate_edge_case_tables()
    if WATERSHED_COVER not in STREAMED_TABLES[job]:
        append_parquet_file(data, WATERSHED_COVER, tables[WATERSHED_COVER.name])
    for rows in tables.values():
        random.Random(0).shuffle(rows)

    def run():
        return job(spark, str(data), str(tmp_path / "out"))

    for batch, rows in enumerate(
        [slice(0, 15), slice(15, 150), slice(150, 300), slice(300, None)]
    ):
        for table in STREAMED_TABLES[job]:
            append_parquet_file(data, table, tables[table.name][rows])
        if batch in (1, 2):
            run_until_crash(run, after_commit=batch == 1)
        assert_matches_sql(run(), getattr(sql, job.__name__.upper()), str(data))


def test_a_correction_empties_the_group_that_it_leaves(spark, tmp_path):
    def log(**row):
        append_parquet_file(tmp_path, COST_SHARE, [row])
        return jobs.stream_cost_share_comparison(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    append_parquet_file(tmp_path, WATERSHED_COVER, [{"year": 2015}])
    assert_rows(log(applied_year=2015), [("07080205", 2015, 1, 10, 100)])
    moved = log(applied_year=2016, recorded_at=datetime(2017, 1, 1))
    assert_rows(moved, [("07080205", 2016, 1, 10, None)])
    assert_rows(log(practice_name="Terrace", recorded_at=datetime(2018, 1, 1)), [])


def test_pairs_include_both_ends_of_the_day_and_cut_gaps_toward_zero(spark, tmp_path):
    noon, day = datetime(2020, 3, 8, 12), 86_400
    append_parquet_file(tmp_path, WATERSHED_COVER, [{"exported_at": noon}] * 2)
    gaps = [-day - 0.001, -day, -1.5, 1.5, day, day + 0.001]
    append_parquet_file(
        tmp_path,
        WATERSHED_TILLAGE,
        [{"exported_at": noon + timedelta(0, s)} for s in gaps],
    )
    pairs = jobs.stream_export_pairs(spark, str(tmp_path))
    assert_rows(pairs.select("gap_seconds"), [(-day,), (-1,), (1,), (day,)])


def test_ingest_takes_new_column_orders_and_old_files_once(spark, tmp_path):
    def ingest():
        return jobs.stream_export_ingest(spark, str(tmp_path), str(tmp_path / "out"))

    delivery = tmp_path / "export_files"
    write_files(
        delivery, {"a_Tillage_Full.csv": "Huc8,Year,Area Acres\n01,2016,5\n01,2016,6\n"}
    )
    ingest()
    late = {
        "b_CoverCrop_Full.csv": "Area Acres,Year,Huc8\n7,2017,02\n",
        "old/c_Tillage_Full.csv": "Huc8\n03\n",
    }
    os.utime(
        Path(write_files(delivery, late), "b_CoverCrop_Full.csv"), (86_400, 86_400)
    )
    expected = [
        ("a_Tillage_Full.csv", "01", 2016, 2, 11),
        ("b_CoverCrop_Full.csv", "02", 2017, 1, 7),
    ]
    assert_rows(ingest(), expected)
    assert_rows(ingest(), expected)


def test_ingest_from_a_growing_archive_loads_no_file_twice(spark, tmp_path):
    files = generate_edge_case_tables()["export_files"]
    for arrived in (files[::2], files):
        data_dir = write_tables(tmp_path / "data", {"export_files": arrived})
        stored = jobs.stream_export_ingest(spark, data_dir, str(tmp_path / "out"))
        assert_matches_sql(stored, sql.STREAM_EXPORT_INGEST, data_dir)


def test_a_running_stream_follows_new_files(spark, tmp_path):
    folder = str(tmp_path / "out")
    append_parquet_file(tmp_path, WATERSHED_COVER, [{"crop": "Corn"}, {"crop": "Bean"}])
    cover = stream_table(spark, str(tmp_path), WATERSHED_COVER)
    query = cover_crop.start(cover, folder, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_parquet_file(
            tmp_path, WATERSHED_COVER, [{"crop": "Bean", "area_acres": None}]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    report = Store(spark, folder).read(cover_crop.REPORT)
    assert_rows(
        report.select("crop", "cover_crop_acres"), [("Corn", 100), ("Bean", None)]
    )
