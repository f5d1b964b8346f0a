"""Watershed-year panel data shared by the analyses and models.

Only rows with a valid code, a mapped year and a positive area are used. After aggregation each
watershed has at most one row per mapped year, so its window partition is small for any input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tilth import domain
from tilth.functions.aggregates import known_sum
from tilth.functions.codes import get_parent_code, is_valid_code
from tilth.functions.labels import is_cover_crop, merge_conservation
from tilth.functions.numbers import percent_of

PROFILE_COLUMNS = tuple(f"{name}_percent" for name in domain.RESIDUE_CLASSES)


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep watershed rows with an eight-digit code, a mapped year and a positive area."""
    is_mapped_year = col("year").between(*domain.MAPPED_YEARS)
    return df.filter(is_mapped_year & (col("area_acres") > 0) & is_valid_code("huc8"))


def yearly_shares(df: DataFrame, practice_condition: Column) -> DataFrame:
    """Compute ``practice_acres``, ``mapped_acres`` and ``share_percent`` by watershed and year."""
    return (
        filter_valid_rows(df)
        .groupBy("huc8", "year")
        .agg(
            known_sum("area_acres", practice_condition).alias("practice_acres"),
            F.sum("area_acres").alias("mapped_acres"),
        )
        .withColumn("share_percent", percent_of("practice_acres", "mapped_acres"))
    )


def cover_shares(cover_df: DataFrame) -> DataFrame:
    """Compute the cover-crop share of mapped acres by watershed and year."""
    return yearly_shares(cover_df, is_cover_crop())


def with_region(shares_df: DataFrame) -> DataFrame:
    """Add a ``region_code`` column derived from ``huc8``."""
    return shares_df.withColumn(
        "region_code", get_parent_code("huc8", domain.REGION_DIGITS)
    )


def class_acres(tillage_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum acres by ``keys`` into one column per residue class, excluding unclassified rows."""
    label = merge_conservation("tillage_method")
    return (
        filter_valid_rows(tillage_df)
        .filter(label.isin(*domain.RESIDUE_CLASSES.values()))
        .groupBy(*keys)
        .agg(
            *[
                known_sum("area_acres", label == class_label).alias(name)
                for name, class_label in domain.RESIDUE_CLASSES.items()
            ]
        )
    )


def tillage_profiles(tillage_df: DataFrame) -> DataFrame:
    """Compute each class's percentage of a watershed's classified acres across all years."""
    total = col("conventional") + col("reduced") + col("conservation")
    percents = [
        percent_of(name, total).alias(f"{name}_percent")
        for name in domain.RESIDUE_CLASSES
    ]
    return class_acres(tillage_df, ["huc8"]).select("huc8", *percents)
