"""Completeness checks for missing export years and unmatched cost-share records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, inline, when

from tilth import domain
from tilth.functions.aggregates import known_sum
from tilth.functions.labels import is_cover_crop
from tilth.functions.years import (
    has_year,
    get_missing_years,
    find_year_runs,
    collect_year_set,
)
from tilth.operators.joins import natural_join
from tilth.plans.funding import cover_crop_funding
from tilth.plans.measures import union_practices


def missing_years(
    cover: DataFrame, tillage: DataFrame, span: domain.YearSpan = domain.MAPPED_YEARS
) -> DataFrame:
    """Find ranges of missing years per practice for every watershed present in either table."""
    practices = [domain.COVER, domain.TILLAGE]

    def collect_years(practice: str) -> Column:
        return collect_year_set(
            when(col("practice") == practice, col("year")), span
        ).alias(practice)

    return (
        union_practices(cover, tillage)
        .filter(col("huc8").isNotNull())
        .groupBy("huc8")
        .agg(*map(collect_years, practices))
        .unpivot("huc8", practices, "practice", "years")
        .select(
            "practice",
            "huc8",
            inline(find_year_runs(get_missing_years("years", span), span)),
        )
        .select("practice", "huc8", "first_year", "last_year", "length")
        .withColumnRenamed("length", "missing_years")
    )


def unmatched_cost_share(
    cover: DataFrame,
    cost_share: DataFrame,
    span: domain.YearSpan = domain.COMPARED_YEARS,
) -> DataFrame:
    """Aggregate unmatched cover-crop funding by watershed and year, with the exclusion reason."""
    funding_totals = (
        cover_crop_funding(cost_share)
        .groupBy("id_huc8", "year")
        .agg(count("*").alias("row_count"), known_sum("amount").alias("known_amount"))
    )
    observed_years = (
        cover.filter(is_cover_crop())
        .groupBy(col("huc8").alias("id_huc8"))
        .agg(collect_year_set("year", span).alias("observed_years"))
    )
    year = col("year")
    reason = (
        when(year.isNull() | ~year.between(*span), "outside_years")
        .when(col("observed_years").isNull(), "unknown_watershed")
        .when(~has_year("observed_years", year, span), "year_not_observed")
    )
    return (
        natural_join(funding_totals, observed_years, "left")
        .select("id_huc8", "year", reason.alias("reason"), "row_count", "known_amount")
        .filter(col("reason").isNotNull())
    )
