"""Compare each watershed's practice adoption with the published statewide figures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, when

from tilth import domain
from tilth.functions.aggregates import known_sum, strict_mean, strict_sum
from tilth.functions.labels import is_cover_crop, merge_conservation
from tilth.functions.numbers import parse_percent, percent_of
from tilth.plans.measures import union_practices
from tilth.plans.panels import filter_valid_rows

_COVER_CLASS = "cover_crop"


def _cover_class() -> Column:
    return when(is_cover_crop(), _COVER_CLASS)


def _tillage_class() -> Column:
    merged = merge_conservation("tillage_method")
    cases = [
        when(merged == label, name) for name, label in domain.RESIDUE_CLASSES.items()
    ]
    return coalesce(*cases)


def _class_percents(
    df: DataFrame, class_col: Column, class_names: Sequence[str]
) -> DataFrame:
    keys = ["huc8", "year"]
    percents = [
        percent_of(
            known_sum("area_acres", class_col == name), F.sum("area_acres")
        ).alias(name)
        for name in class_names
    ]
    wide_df = filter_valid_rows(df).groupBy(*keys).agg(*percents)
    return wide_df.unpivot(keys, class_names, "practice_class", "watershed_percent")


def watershed_percents(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Compute each class's percentage of its map's acres by watershed and year; 0 if it has none.

    The denominator includes acres with other labels or a null label.
    """
    residue = _class_percents(tillage, _tillage_class(), list(domain.RESIDUE_CLASSES))
    return _class_percents(cover, _cover_class(), [_COVER_CLASS]).unionByName(residue)


def state_percents(
    published_cover: DataFrame, published_tillage: DataFrame
) -> DataFrame:
    """Return the published percentage per class and mapped year; null if any row lacks a number.

    Duplicate rows for a label are averaged, then the labels in each class are summed.
    """
    published = union_practices(
        published_cover.withColumn("practice_class", _cover_class()),
        published_tillage.withColumn("practice_class", _tillage_class()),
    )
    is_in_scope = col("year").between(*domain.MAPPED_YEARS) & isnotnull(
        "practice_class"
    )
    percent = parse_percent(coalesce("cover_crop_percent", "tillage_percent"))
    return (
        published.filter(is_in_scope)
        .groupBy("year", "practice_class", "class_label")
        .agg(strict_mean(percent).alias("percent"))
        .groupBy("year", "practice_class")
        .agg(strict_sum("percent").alias("state_percent"))
    )


def compare_with_state(
    cover: DataFrame,
    tillage: DataFrame,
    published_cover: DataFrame,
    published_tillage: DataFrame,
) -> DataFrame:
    """Return both percentages and their difference (watershed minus state) in percentage points."""
    # Small enough to broadcast: at most four classes in each of the fourteen mapped years.
    state = broadcast(state_percents(published_cover, published_tillage))
    difference = col("watershed_percent") - col("state_percent")
    watersheds = watershed_percents(cover, tillage)
    return watersheds.join(state, ["year", "practice_class"], "left").select(
        *watersheds.columns, "state_percent", difference.alias("lead_points")
    )
