"""Tillage trends over time by watershed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tilth import domain
from tilth.functions.numbers import percent_of
from tilth.functions.years import find_year_runs, collect_year_set
from tilth.plans.panels import class_acres, yearly_shares

# Round acres before comparing so that floating-point summation order does not affect results.
_DECIMALS = 6


def class_transitions(tillage: DataFrame) -> DataFrame:
    """Count watersheds by year and dominant-class transition, including unchanged classes.

    The dominant class has the most acres, with ties going to the lower-residue class. Only
    consecutive calendar years count as a transition.
    """
    classes = list(domain.RESIDUE_CLASSES)
    dominant_class = coalesce(*[when(col(c) == greatest(*classes), c) for c in classes])
    prev_year_window = Window.partitionBy("huc8").orderBy("year").rangeBetween(-1, -1)
    from_class_total = F.sum("watersheds").over(
        Window.partitionBy("year", "from_class")
    )
    return (
        class_acres(tillage, ["huc8", "year"])
        .withColumns({c: F.round(c, _DECIMALS) for c in classes})
        .withColumn("to_class", dominant_class)
        .withColumn("from_class", F.max("to_class").over(prev_year_window))
        .filter(col("from_class").isNotNull())
        .groupBy("year", "from_class", "to_class")
        .agg(count("*").alias("watersheds"))
        .withColumn("percent_of_from", percent_of("watersheds", from_class_total))
    )


def longest_streaks(tillage: DataFrame) -> DataFrame:
    """Find each watershed's longest streak with most classified acres in conservation tillage.

    A missing year ends a streak. Ties go to the most recent streak.
    """
    other_acres = col("conventional") + col("reduced")
    is_majority = F.round("conservation", _DECIMALS) > F.round(other_acres, _DECIMALS)
    qualifying_years = collect_year_set(
        when(is_majority, col("year")), domain.MAPPED_YEARS
    )
    return (
        class_acres(tillage, ["huc8", "year"])
        .groupBy("huc8")
        .agg(
            count("*").cast("int").alias("years_observed"),
            qualifying_years.alias("qualified"),
        )
        .withColumn(
            "streak", array_max(find_year_runs("qualified", domain.MAPPED_YEARS))
        )
        .select(
            "huc8",
            "years_observed",
            bit_count("qualified").alias("years_qualified"),
            coalesce("streak.length", lit(0)).alias("streak_years"),
            "streak.first_year",
            "streak.last_year",
        )
    )


def high_residue_grid(tillage: DataFrame) -> DataFrame:
    """Compute the high-residue tillage share of corn and beans per watershed and mapped year.

    Missing years are filled linearly between the nearest observations ('interpolated'), or
    back-filled from the first observation or forward-filled from the last ('extended').
    """
    shares = yearly_shares(
        tillage.filter(col("crop").isin(*domain.MODEL_CROPS)),
        col("tillage_method").contains(domain.HIGH_RESIDUE_MARKER),
    )
    year = col("year")
    before = col("before")
    after = col("after")
    slope = try_divide(
        after.share_percent - before.share_percent, after.year - before.year
    )
    interpolated = before.share_percent + slope * (year - before.year)
    origin = (
        when(before.year == year, "observed")
        .when(before.isNull() | after.isNull(), "extended")
        .otherwise("interpolated")
    )
    return (
        shares.groupBy("huc8")
        .agg(collect_list(struct("year", "share_percent")).alias("series"))
        .withColumn("year", explode(sequence(*map(lit, domain.MAPPED_YEARS))))
        .withColumns(
            {
                "before": array_max(
                    F.filter("series", lambda point: point.year <= year)
                ),
                "after": array_min(
                    F.filter("series", lambda point: point.year >= year)
                ),
            }
        )
        .select(
            "huc8",
            "year",
            coalesce(interpolated, before.share_percent, after.share_percent).alias(
                "share_percent"
            ),
            origin.alias("origin"),
        )
    )
