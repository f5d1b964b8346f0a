"""Test the operators that join, reshape and sort DataFrames."""

import random

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_rows
from tilth.operators import headers, ordering, reshape
from tilth.operators.joins import natural_join
from tilth.session import default_settings


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small DataFrames keep multiple partitions."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_headers_are_normalized_to_snake_case(spark):
    raw_df = spark.createDataFrame(
        [(1, 2, 3)], ['\ufeff"Huc8"', " LOD Map Acres ", "huc12Code"]
    )
    assert headers.normalize_headers(raw_df).columns == [
        "huc8",
        "lod_map_acres",
        "huc12_code",
    ]


def test_rename_by_position_requires_matching_column_count(spark):
    df = spark.createDataFrame([(1, 2)], ["a", "b"])
    assert headers.rename_by_position(df, ["x", "y"]).columns == ["x", "y"]
    with pytest.raises(ValueError, match="3 columns"):
        headers.rename_by_position(df, ["x", "y", "z"])


def test_select_column_range_supports_both_directions(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["a", "b", "c", "d"])
    assert headers.select_column_range(df, "b", "d").columns == ["b", "c", "d"]
    assert headers.select_column_range(df, "c", "a").columns == ["c", "b", "a"]
    with pytest.raises(ValueError, match="'z'"):
        headers.select_column_range(df, "a", "z")


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(None, "l0", "r0")]),
        ("left", [(None, "l0", "r0"), (1, "l1", None)]),
        ("full", [(None, "l0", "r0"), (1, "l1", None), (0, None, "r2")]),
        ("semi", [(None, "l0")]),
        ("anti", [(1, "l1")]),
    ],
)
def test_natural_join_is_null_safe(spark, how, expected):
    left_df = spark.createDataFrame([(None, "l0"), (1, "l1")], "key int, left string")
    right_df = spark.createDataFrame([(None, "r0"), (0, "r2")], "key int, right string")
    assert_rows(natural_join(left_df, right_df, how), expected)


def test_natural_join_requires_a_common_column(spark):
    with pytest.raises(ValueError, match="at least one key"):
        natural_join(spark.range(2), spark.range(2).toDF("other"), "inner")


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    first_df = spark.createDataFrame([("07", 1)], "code string, year int")
    second_df = spark.createDataFrame([(2.5, "07")], "acres double, code string")
    expected = [("07", 1, None), ("07", None, 2.5), ("07", 1, None)]
    assert_rows(reshape.union_by_name([first_df, second_df, first_df]), expected)


def test_union_by_name_rejects_mixed_string_and_numeric_types(spark):
    with pytest.raises(TypeError, match="'id'"):
        reshape.union_by_name(
            [spark.createDataFrame([("07",)], "id string"), spark.range(1)]
        )


def test_pivot_leaves_missing_cells_null(spark):
    long_df = spark.createDataFrame(
        [(1, "a", 1.0), (1, "b", 2.0), (None, "b", 3.0), (2, "unlisted", 4.0)],
        "key int, name string, value double",
    )
    wide_df = reshape.spread(
        long_df, ["key"], "name", "value", {"first": "a", "second": "b"}
    )
    assert_rows(wide_df, [(1, 1, 2), (None, None, 3), (2, None, None)])


def test_pivot_rejects_duplicate_entries_even_if_one_is_null(spark):
    df = spark.createDataFrame(
        [(7, "a", 1.0), (7, "a", None)], "key int, name string, v double"
    )
    with pytest.raises(PySparkException, match='more than one row for a at {"key":7}'):
        reshape.spread(df, ["key"], "name", "v", {"a": "a"}).collect()


def test_too_many_pivot_values_raise_instead_of_truncating(spark):
    with default_settings(spark, {"spark.sql.pivotMaxValues": "3"}):
        assert reshape.collect_pivot_values(spark.range(3), "id") == [0, 1, 2]
        with pytest.raises(ValueError, match="over 3 values"):
            reshape.collect_pivot_values(spark.range(4), "id")


def test_sort_rows_uses_custom_category_order_with_nulls_last(spark):
    expected = [(1, "low"), (1, "high"), (1, None), (2, "low"), (None, "low")]
    df = spark.createDataFrame(expected[::-1], "year int, level string")
    sorted_df = ordering.sort_rows(df, ["year", "level"], {"level": ["low", "high"]})
    assert_rows(sorted_df, expected, ordered=True)


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    values = random.Random(0).sample(range(10_000), 500)
    df = spark.createDataFrame([(value,) for value in values], "value int")
    numbered_df = ordering.with_row_number(ordering.sort_rows(df, ["value"]))
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_rows(numbered_df, enumerate(sorted(values), start=1), ordered=True)


def test_with_previous_row_handles_keys_spanning_partitions(spark, many_partitions):
    row_counts = {"hot": 400, "pair": 2, "alone": 1, None: 3}
    rows = [(key, step) for key, count in row_counts.items() for step in range(count)]
    lagged_df = ordering.with_previous_row(
        spark.createDataFrame(rows, "key string, step int"), ["key"], ["step"]
    )
    expected = [(key, step, step - 1) for key, step in rows if step]
    assert_rows(
        lagged_df.selectExpr("key", "step", "previous.step AS before"), expected
    )


def test_max_row_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, 5, "old"), (1, 6, None), (2, None, "z"), (2, -1, "a")],
        "key int, time int, note string",
    )
    assert_rows(
        ordering.max_row_per_key(df, ["key"], ["time"]), [(1, 6, None), (2, -1, "a")]
    )
