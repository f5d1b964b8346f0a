"""Rake district tillage acres to match the state's published class distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tilth import domain
from tilth.functions.aggregates import sum_where
from tilth.functions.labels import merge_conservation
from tilth.functions.numbers import parse_millions, parse_percent
from tilth.operators.raking import rake
from tilth.workspace import checkpoint_rows

_CLASSES = list(domain.RESIDUE_CLASSES)


def _complete_class_sums(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Sum positive values into one column per class, dropping groups with a null key or sum."""
    label = merge_conservation("tillage_method")
    class_sums = [
        sum_where("value", label == class_label).alias(name)
        for name, class_label in domain.RESIDUE_CLASSES.items()
    ]
    positive_value = when(col("value") > 0, col("value"))
    values_df = df.withColumn("value", value).withColumn("value", positive_value)
    return values_df.groupBy(*keys).agg(*class_sums).dropna()


def balance_to_published(
    district_tillage_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Return mapped and raked acres by year, district and tillage class.

    Raking preserves each district's total while matching each class to its published share of the
    yearly total. Only districts and years with all three classes are included.
    """
    # Safe to collect: there is only one row per published year.
    published_rows = _complete_class_sums(
        published_df, ["year"], parse_percent("tillage_percent")
    ).collect()
    weights = {year: percents for year, *percents in published_rows}
    districts_df = district_tillage_df.filter(col("year").isin(list(weights)))
    mapped_df = _complete_class_sums(
        districts_df, ["year", "crd_name"], parse_millions("area_acres")
    )
    class_structs = [
        struct(
            lit(name).alias("tillage_class"),
            col(name).alias("mapped_acres"),
            col(f"raked_{name}").alias("balanced_acres"),
        )
        for name in _CLASSES
    ]
    raked_df = rake(checkpoint_rows(mapped_df), "year", _CLASSES, weights)
    return raked_df.select("year", "crd_name", inline(array(*class_structs)))
