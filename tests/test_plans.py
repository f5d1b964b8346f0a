"""Test the physical plan properties that keep jobs fast on large and skewed input."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha1, spark_partition_id

from tests.building import append_parquet_file
from tests.comparing import assert_rows
from tilth.catalog import JOBS
from tilth.operators.joins import null_safe_join, split_by_bloom_filter
from tilth.plans.reports import state, watershed, wide, writer
from tilth.session import default_settings
from tilth.sources import schemas
from tilth.sources.exports import export_rows
from tilth.sources.tables import read_table, read_tables

# Maximum (table scans, shuffles) for each job that only builds a lazy plan.
PLAN_BUDGETS = {
    "high_residue_share": (1, 2),
    "cost_share_comparison": (2, 4),
    "basin_rollup": (1, 2),
    "district_practices_wide": (2, 2),
    "reconcile_state_percent": (4, 6),
    "export_file_inventory": (1, 0),
    "repair_watershed_codes": (3, 3),
    "fill_missing_areas": (1, 1),
    "cropland_denominator_audit": (2, 3),
    "reported_percent_audit": (2, 1),
    "cover_tillage_area_balance": (2, 1),
    "label_audit": (2, 3),
    "watershed_directory": (2, 3),
    "panel_gaps": (2, 1),
    "cost_share_unmatched": (2, 4),
    "cover_crop_yearly_change": (1, 2),
    "cover_share_outliers": (1, 2),
    "approx_share_quantiles": (1, 2),
    "practice_adoption_by_crop": (2, 2),
    "watershed_state_benchmark": (4, 4),
    "dominant_tillage_transitions": (1, 4),
    "conservation_streaks": (1, 2),
    "high_residue_model_grid": (1, 2),
    "approx_funded_subwatersheds": (1, 2),
    "cover_crop_trends": (1, 2),
}
SKEW_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_executed_plan(df: DataFrame) -> str:
    with default_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plan_is_jvm_only_and_within_scan_and_shuffle_budget(spark, sample_dir, name):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    max_scans, max_shuffles = PLAN_BUDGETS[name]
    assert plan.count("FileScan") <= max_scans
    assert plan.count("Exchange hash") <= max_shuffles


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    cover_df = read_table(spark, sample_dir, schemas.WATERSHED_COVER)
    plan = get_executed_plan(watershed.cover_crop_report(cover_df))
    assert "EqualTo(winter_cover,Cover Crop)" in plan
    assert not re.search("huc8_name|pct_of_row_crop_acres|source_file", plan)


def test_rows_are_aggregated_in_small_tasks_without_changing_session_config(
    spark, tmp_path
):
    # Spark's file open cost is 4 MB, so these files count as 80 MB on a single core.
    for _ in range(20):
        append_parquet_file(tmp_path, schemas.WATERSHED_TILLAGE, [{}])
    with default_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        original_config = spark.conf.getAll
        df = read_table(spark, str(tmp_path), schemas.WATERSHED_TILLAGE)
        partition_counts = df.groupBy(spark_partition_id()).count().collect()
        assert max(row["count"] for row in partition_counts) <= 4
        assert_rows(
            watershed.tillage_cells(df).select("acres", "cropland_acres"), [(2000, 1e6)]
        )
        assert df.sparkSession is spark
        assert spark.conf.getAll == original_config


def test_comparison_year_filter_is_pushed_down_to_both_scans(spark, sample_dir):
    plan = get_executed_plan(JOBS["cost_share_comparison"](spark, sample_dir))
    assert "GreaterThanOrEqual(year,2012)" in plan
    assert "GreaterThanOrEqual(applied_year,2012)" in plan


def test_wide_report_uses_three_shuffles_and_prunes_numeric_string_columns(
    spark, sample_dir
):
    tables = read_tables(
        spark, sample_dir, schemas.WATERSHED_COVER, schemas.WATERSHED_TILLAGE
    )
    plan = get_executed_plan(wide.watershed_wide_report_from_rows(*tables))
    assert plan.count("Exchange") == 3
    assert not re.search("lod_map_acres|pct_of_row_crop_acres|Join", plan)


@pytest.mark.parametrize(
    "job", ["run_all_reports", "tillage_from_files", "watershed_tillage"]
)
def test_tillage_report_outputs_need_no_extra_shuffle(
    spark, sample_dir, monkeypatch, job
):
    plans, original_publish = [], writer.publish

    def capture_plan(df, output_dir, name, file_format):
        if name in (writer.TILLAGE.name, writer.SOURCE_CLASSES.name):
            df.collect()
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_publish(df, output_dir, name, file_format)

    monkeypatch.setattr(writer, "publish", capture_plan)
    JOBS[job](spark, sample_dir)
    assert plans
    for plan in plans:
        assert "Exchange" not in plan.partition("Scan")[0]


def test_state_report_is_sorted_without_sampling_or_shuffling(
    spark, awkward_dir, monkeypatch
):
    outputs, original_publish = {}, writer.publish

    def capture_output(df, output_dir, name, file_format):
        outputs[file_format] = df
        return original_publish(df, output_dir, name, file_format)

    monkeypatch.setattr(writer, "publish", capture_output)
    result_df = JOBS["state_tillage_rollup"](spark, awkward_dir)
    assert "Exchange" not in get_executed_plan(outputs["csv"])
    assert_rows(
        outputs["csv"],
        writer.TILLAGE_ROLLUP.in_order(result_df).collect(),
        ordered=True,
    )


def test_exports_are_read_by_compiled_code_without_a_shuffle(spark, sample_dir, capsys):
    df = export_rows(read_table(spark, sample_dir, schemas.EXPORT_FILES))
    assert not re.search("Exchange|Python", get_executed_plan(df))
    df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile larger methods, which makes reading three times as slow.
    assert max(map(int, method_sizes)) <= 8000


def test_building_report_plans_triggers_no_spark_jobs(spark, sample_dir):
    cover, tillage, _, districts, *published = read_tables(
        spark, sample_dir, *schemas.INPUT_TABLES[:6]
    )
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "composing")
    try:
        cells = watershed.tillage_cells(tillage)
        wide.watershed_wide_report(
            watershed.cover_crop_report(cover), watershed.tillage_report(cells)
        )
        state.tillage_rollup(districts)
        wide.state_wide_report(
            state.cover_crop_summary(published[0]), state.tillage_summary(published[1])
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup("composing") == []


def test_export_revisions_aggregates_once_and_joins_without_sorting(spark, sample_dir):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(JOBS["export_revisions"](spark, sample_dir))
    assert plan.count("HashAggregate") == 2
    assert not re.search(r"Sort \[huc8", plan)


def test_top_watersheds_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(JOBS["top_adopting_watersheds"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize("name", ["duplicate_exports", "top_adopting_watersheds"])
def test_self_join_reuses_exchange(spark, sample_dir, name):
    result_df = JOBS[name](spark, sample_dir)
    result_df.collect()
    assert "ReusedExchange" in get_executed_plan(result_df)


def test_skew_join_applies_between_two_aggregations_on_the_join_key(spark):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    with default_settings(spark, SKEW_JOIN_CONFIG):
        max_id_df = df.groupBy("key").agg(F.max("id").alias("newest"))
        joined_df = null_safe_join(
            df.withColumn("payload", sha1(F.hex("id"))), max_id_df, ["key"], "inner"
        )
        result_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("newest"))
        result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


def test_bloom_filter_split_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.where("key % 100 = 0 OR key IS NULL")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
    assert keys_df.exceptAll(candidates_df).isEmpty()
    assert candidates_df.count() < 210
    assert candidates_df.count() + unmatched_df.count() == 20_000
