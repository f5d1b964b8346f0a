"""Tests for streaming deduplication: state, byte comparison and recovery. All texts are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.building import DOCUMENT_TYPES, generate_edge_case_documents, write_rows
from tilth.llm import exact_dedup, jobs, sql


def write_document_batch(data_dir: Path, name: str, rows: list[tuple]) -> None:
    write_rows(data_dir / "documents.parquet" / f"{name}.parquet", DOCUMENT_TYPES, rows)


def test_state_keeps_first_locator_when_longer_duplicate_becomes_canonical(
    spark, tmp_path
):
    def run_job():
        return jobs.exact_duplicates(spark, str(tmp_path), str(tmp_path / "out"))

    write_document_batch(tmp_path, "b 100%", [(5, "other"), (7, "a b")])
    assert_rows(run_job().select("doc_id", "kept"), [(5, True), (7, True)])
    write_document_batch(tmp_path, "a", [(9, "a  b"), (8, " ab "), (1, "ab")])
    expected = [(5, 5, 1), (7, 8, 4), (9, 8, 4), (8, 8, 4), (1, 8, 4)]
    assert_rows(run_job().select("doc_id", "keep_id", "group_size"), expected)

    output_dir = f"{tmp_path}/out/exact_duplicates"
    duplicates_df = exact_dedup.decisions(spark, output_dir).filter("is_copy")
    assert_rows(duplicates_df.select("doc_id", "first_id"), [(9, 7), (8, 7), (1, 7)])
    state_df = spark.read.load(f"{output_dir}/_checkpoint", format="statestore").select(
        "value.*"
    )
    entries_df = state_df.toDF("first").select("first.doc_id", "first.locator.row")
    assert_rows(entries_df, [(5, 0), (7, 1)])


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    for name, rows in {
        "a": [(1, "x"), (2, "y")],
        "b": [(3, "y "), (4, "z"), (5, "x")],
    }.items():
        write_document_batch(tmp_path, name, rows)
        query = exact_dedup.start(
            spark,
            str(tmp_path),
            f"{tmp_path}/out",
            digest=lambda text: F.hex(length(text)),
        )
        query.awaitTermination()
    result_df = exact_dedup.select_canonical_documents(
        exact_dedup.decisions(spark, f"{tmp_path}/out")
    )
    expected = [(1, 1, 2), (5, 1, 2), (2, 3, 2), (3, 3, 2), (4, 4, 1)]
    assert_rows(result_df.select("doc_id", "keep_id", "group_size"), expected)


def test_batch_replay_after_failure_is_idempotent(spark, tmp_path, monkeypatch):
    original_write_table = exact_dedup.write_table

    def write_then_fail(df, path):
        written_df = original_write_table(df, path)
        if path.endswith("batch=1"):
            raise RuntimeError("stopped for the test")
        return written_df

    def run_job():
        return jobs.exact_duplicates(spark, str(tmp_path), str(tmp_path / "out"))

    write_document_batch(tmp_path, "a", generate_edge_case_documents()[::2])
    run_job()
    write_document_batch(tmp_path, "b", generate_edge_case_documents()[1::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(exact_dedup, "write_table", write_then_fail)
        run_job()
    assert_matches_sql(run_job(), sql.EXACT_DUPLICATES, str(tmp_path))


def test_reads_only_files_with_hash_matches_and_detects_modified_files(spark, tmp_path):
    def run_job():
        return jobs.exact_duplicates(spark, str(tmp_path), str(tmp_path / "out"))

    write_document_batch(tmp_path, "a", [(1, "first")])
    write_document_batch(tmp_path, "b", [(2, "second")])
    run_job()
    # Corrupt this file so that any attempt to read it fails.
    (tmp_path / "documents.parquet/a.parquet").write_text("not Parquet")
    write_document_batch(tmp_path, "c", [(3, "second")])
    assert run_job().filter("kept").count() == 2
    write_document_batch(tmp_path, "b", [])
    write_document_batch(tmp_path, "d", [(4, "second")])
    with pytest.raises(StreamingQueryException, match="has changed or gone"):
        run_job()


def test_groups_are_correct_when_file_count_exceeds_bitmap_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_FILE_WORDS", 1)
    for doc_id in range(70):
        write_document_batch(tmp_path, str(doc_id), [(doc_id, f"text {doc_id % 50}")])
    result_df = jobs.exact_duplicates(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(
        result_df.select("doc_id", "keep_id"),
        [(doc_id, doc_id % 50) for doc_id in range(70)],
    )
