"""Test column expressions on edge cases and against plain Python on generated values."""

import re
from fractions import Fraction
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from tilth.domain import (
    CONSERVATION,
    CONVENTIONAL,
    MAPPED_YEARS,
    MULCH_TILL,
    NO_TILL,
    REDUCED,
    YearSpan,
)
from tilth.functions import aggregates, codes, labels, numbers, years
from tilth.functions.columns import look_up


def evaluate(spark, expression, values, data_type="string") -> dict:
    """Evaluate the expression on a ``value`` column and map each input to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression).collect())


def assert_maps(spark, column_fn, expected: dict, data_type="string") -> None:
    assert evaluate(spark, column_fn("value"), expected, data_type) == expected


@pytest.mark.parametrize("suffix", [None, "M", "%"])
def test_extract_first_number_ignores_formatting(spark, suffix):
    expected = {
        "1.25M": 1.25,
        "12.5%": 12.5,
        "$1,234.50": 1234.5,
        "-3.2%": -3.2,
        ".5M": 0.5,
        "850K": 850,
        "1,240M": 1240,
        "<0.1%": 0.1,
        "15-30%": 15,
        "1e3": 1000,
        "12e-1M": 1.2,
        "7.": 7,
        "12d%": 12,
        "0x1p3M": 0,
        "12M3M": 12,
        "NaN%": None,
        "InfinityM": None,
        "٣%": None,
        "n/a": None,
        "": None,
        None: None,
    }
    assert_maps(
        spark, lambda column: numbers.extract_first_number(column, suffix), expected
    )


@given(
    st.lists(st.text("0123456789.,-+eEdxp M", max_size=7), min_size=200, max_size=400)
)
def test_extract_first_number_fast_path_matches_regex(spark, prefixes):
    def parse_with_regex(text):
        match = re.search(numbers.NUMBER_PATTERN, text)
        return match and float(match[0].replace(",", ""))

    expected = {f"{prefix}M": parse_with_regex(prefix) for prefix in prefixes}
    assert_maps(
        spark, lambda column: numbers.extract_first_number(column, "M"), expected
    )


def test_ties_round_to_even(spark):
    expected = {
        0.125: 0.12,
        0.375: 0.38,
        -0.125: -0.12,
        2.5: 2.5,
        0.126: 0.13,
        None: None,
    }
    assert_maps(spark, numbers.round_half_even, expected, "double")


def test_percent_of_zero_or_null_total_is_null(spark):
    expected = {4.0: 25.0, 0.0: None, None: None}
    assert_maps(
        spark, lambda total: numbers.percent_of(lit(1.0), total), expected, "double"
    )


def test_strict_aggregates_propagate_nulls_and_known_sum_ignores_them(spark):
    df = spark.createDataFrame(
        [("whole", 1.0), ("whole", 3.0), ("part", 1.0), ("part", None), ("none", None)],
        "key string, value double",
    )
    agg_fns = (aggregates.strict_sum, aggregates.strict_mean, aggregates.known_sum)
    result_df = df.groupBy("key").agg(array(*[agg_fn("value") for agg_fn in agg_fns]))
    assert dict(result_df.collect()) == {
        "whole": [4, 2, 4],
        "part": [None, None, 1],
        "none": [None, None, 0],
    }


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [(None, 9), ("b", 2), ("a", 2), ("A", 1)], "value string, n int"
    )
    assert df.agg(aggregates.most_frequent("value", "n")).first()[0] == "a"


def test_residue_class_requires_exact_label_match(spark):
    expected = {
        CONVENTIONAL: CONVENTIONAL,
        REDUCED: REDUCED,
        MULCH_TILL: CONSERVATION,
        NO_TILL: CONSERVATION,
        CONSERVATION: CONSERVATION,
        "No Till (>50 % Residue)": None,
        CONVENTIONAL.lower(): None,
        None: None,
    }
    assert_maps(spark, labels.residue_class, expected)


def test_acres_column_name_uses_first_two_words(spark):
    expected = {
        "No Cover Crop": "acres_no_cover",
        "Cover  Crop": "acres_cover_",
        "ÉTÉ Rye": "acres_ÉtÉ_rye",
        "Cover\xa0Crop": "acres_na",
        "": "acres_na",
        None: "acres_na",
    }
    assert_maps(spark, labels.acres_column_name, expected)


def test_numeric_ids_are_formatted_as_plain_digits(spark):
    expected = {10230003.0: "10230003", 102300030101.0: "102300030101", None: None}
    assert_maps(spark, codes.id_as_text, expected, "double")


def test_malformed_codes_are_repaired_only_when_lossless(spark):
    repairable = [
        "07010203",
        "7010203",
        "7010203.0",
        "7.010203E6",
        "70102030e-1",
        "007010203",
    ]
    unrepairable = [
        "701020",
        "0701020",
        "170102030",
        "7010203.5",
        "7010203." + "0" * 50 + "1",
        "1e99999999999",
        "0.0e7",
        " 7010203",
        "07010203\n",
        "-7010203",
        "",
        None,
    ]
    expected = dict.fromkeys(repairable, "07010203") | dict.fromkeys(unrepairable)
    assert_maps(
        spark, codes.repair_code, expected | {"1e7": "10000000", "00000001": "00000001"}
    )


@given(
    st.lists(
        st.from_regex(
            r"[0-9]{1,7}(\.[0-9]{1,3}0{0,2})?([eE][-+]?[0-7])?", fullmatch=True
        ),
        min_size=100,
        max_size=200,
    )
)
def test_repair_code_matches_exact_arithmetic(spark, raw_codes):
    def get_expected_code(text):
        value = Fraction(text)
        return (
            f"{value.numerator:08}"
            if value.is_integer() and 10**6 <= value < 10**8
            else None
        )

    assert_maps(
        spark, codes.repair_code, {text: get_expected_code(text) for text in raw_codes}
    )


def test_find_year_runs_handles_every_bitmask(spark):
    def get_expected_runs(mask):
        groups = groupby(
            MAPPED_YEARS.years, lambda year: mask >> year - MAPPED_YEARS.first & 1
        )
        runs = [list(run) for is_present, run in groups if is_present]
        return [(len(run), run[0], run[-1]) for run in runs]

    expected = {
        mask: get_expected_runs(mask) for mask in range(2 ** len(MAPPED_YEARS.years))
    }
    assert_maps(
        spark, lambda mask: years.find_year_runs(mask, MAPPED_YEARS), expected, "bigint"
    )


def test_collect_year_set_rejects_span_wider_than_bitmask(spark):
    with pytest.raises(ValueError, match="at most"):
        years.collect_year_set("year", YearSpan(1900, 2000))


def test_look_up_preserves_float_precision_and_returns_null_for_missing_keys(spark):
    mapping = {1: 0.1 + 0.2, 2: 1e-300}
    expected = mapping | {3: None, None: None}
    assert_maps(spark, lambda key: look_up(mapping, key, "double"), expected, "int")
