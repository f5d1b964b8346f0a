"""Tests for the table store: upserts by key, atomic commits and crash recovery."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tests.building import write_files
from tests.comparing import assert_rows
from tilth.session import default_settings
from tilth.sources.store import TOMBSTONE_COLUMN, KeyedTable, Store

NOTES = KeyedTable(
    "notes", {"key": "int", "note": "string"}, keys=("key",), sorted_by="key"
)
LOG = KeyedTable("log", NOTES.columns)


@pytest.fixture
def notes(spark):
    def build_notes_df(*rows):
        """Build a notes DataFrame in which a null note is a tombstone for its key."""
        flagged_rows = [(key, note, note is None) for key, note in rows]
        return spark.createDataFrame(
            flagged_rows, f"{NOTES.ddl}, {TOMBSTONE_COLUMN} boolean"
        ).coalesce(1)

    return build_notes_df


def test_new_store_is_empty(spark, tmp_path):
    store = Store(spark, str(tmp_path / "new"))
    assert store.progress is None
    assert store.read(NOTES).dtypes == list(NOTES.columns.items())
    assert store.read(NOTES).isEmpty()


def test_write_replaces_all_rows_with_matching_key(spark, tmp_path, notes):
    store = Store(spark, str(tmp_path))
    store.write(NOTES, notes((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    snapshot_df = store.read(NOTES)
    store.write(NOTES, notes((1, "f"), (3, None), (None, "g"), (None, "g")))
    assert_rows(store.read(NOTES), [(1, "f"), (2, "c"), (None, "g"), (None, "g")])
    assert_rows(
        store.read(NOTES, matching=notes((1, ""), (3, "")).select("key")), [(1, "f")]
    )
    assert_rows(
        store.summarise(NOTES, [], [count("*").alias("n")]), [(1, 1), (2, 1), (None, 2)]
    )
    assert snapshot_df.count() == 5


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows output by its Parquet scans."""
    with default_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        non_adaptive_df = df.select("*")
        non_adaptive_df.collect()
    leaves = non_adaptive_df._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_count = leaves.size()
    scans = filter(
        lambda leaf: "parquet" in leaf.nodeName(), map(leaves.apply, range(leaf_count))
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("size", [100_000, 1_000_000])
def test_lookup_scans_few_pages_regardless_of_table_size(spark, tmp_path, notes, size):
    store = Store(spark, str(tmp_path))
    store.write(
        NOTES,
        spark.range(size).selectExpr(f"id * 7919 % {size} AS key", "'old' AS note"),
    )
    store.write(NOTES, notes((5, "new"), (None, "no key"), (6, "other")))
    keys_df = spark.createDataFrame([5, 40_000, size - 1, size, None], "bigint").toDF(
        "key"
    )
    result_df = store.read(NOTES, matching=keys_df)
    assert_rows(
        result_df, [(5, "new"), (40_000, "old"), (size - 1, "old"), (None, "no key")]
    )
    assert count_scanned_rows(result_df) < 5000


def test_read_skips_superseded_row_filter_for_latest_part(spark, tmp_path, notes):
    store = Store(spark, str(tmp_path))
    store.write(NOTES, notes((-1, "kept"), (-2, "old"), (1, "old"), (None, "old")))
    store.write(NOTES, notes((-2, None), (2, "old"), (None, "kept"), (None, "kept")))
    store.write(NOTES, spark.range(1000).selectExpr("id AS key", "'new' AS note"))
    assert_rows(store.read(NOTES).groupBy("note").count(), [("kept", 3), ("new", 1000)])
    # Filtering out superseded rows takes two full-row scans per part; the latest part needs one.
    plan = store.read(NOTES)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<key:int,note:string") == 2 + 2 + 1


def test_lookup_returns_all_matches_for_many_sparse_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write(NOTES, spark.range(50_000).selectExpr("id AS key", "'' AS note"))
    result_df = store.read(NOTES, matching=spark.range(-70, 60_000, 7).toDF("key"))
    assert_rows(result_df.select("key"), zip(range(0, 50_000, 7)))


def test_large_lookup_uses_single_range_predicate(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    keys_df = spark.range(20_000).selectExpr("nullif(id, 10) AS key")
    store.write(NOTES, keys_df.withColumn("note", lit("")))
    result_df = store.read(NOTES, matching=keys_df.filter("key % 5 = 0 OR key IS NULL"))
    assert result_df._jdf.queryExecution().optimizedPlan().toString().count(" >= ") == 1
    assert_rows(result_df.agg(count("*"), count("key")), [(4000, 3999)])


def test_multi_table_commit_is_atomic(spark, tmp_path, notes):
    uncommitted_store = Store(spark, str(tmp_path))
    uncommitted_store.write(NOTES, notes((1, "lost")))

    resumed_store = Store(spark, str(tmp_path))
    assert resumed_store.read(NOTES).isEmpty()
    resumed_store.write(NOTES, notes((2, "kept")))
    resumed_store.write(LOG, notes((2, "kept")))
    resumed_store.commit({"batch": 1})

    reader = Store(spark, str(tmp_path))
    assert reader.progress == {"batch": 1}
    assert_rows(reader.read(NOTES), [(2, "kept")])
    assert_rows(reader.read(LOG), [(2, "kept")])
    assert len(reader.unused_parts(NOTES)) == 1


def test_rejects_legacy_store_format(spark, tmp_path):
    write_files(tmp_path, {"_commits/000000000001.json": '{"version": 1, "parts": {}}'})
    with pytest.raises(ValueError, match="start a new store"):
        Store(spark, str(tmp_path))


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit("first")
    with pytest.raises(FileExistsError):
        second_writer.commit("second")
    assert Store(spark, str(tmp_path)).progress == "first"


@pytest.mark.parametrize("first_size", [1, 20_000])
def test_compaction_limits_part_count_and_preserves_rows(
    spark, tmp_path, notes, first_size
):
    rng = random.Random(0)
    store = Store(spark, str(tmp_path))
    expected = {key: f"first {key}" for key in range(first_size)}
    store.write(NOTES, notes(*expected.items()))
    for batch_id in range(15):
        updates = {
            key: rng.choice([None, f"{batch_id}"]) for key in rng.sample(range(30), 4)
        }
        store.write(NOTES, notes(*updates.items()))
        expected |= updates
    assert (
        len({file.rpartition("/")[0] for file in store.read(NOTES).inputFiles()}) <= 5
    )
    assert_rows(
        store.read(NOTES), [(key, note) for key, note in expected.items() if note]
    )
