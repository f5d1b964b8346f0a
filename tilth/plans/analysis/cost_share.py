"""Cost-share funding totals and cover-crop adoption before and after funding."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from tilth import domain
from tilth.functions.aggregates import known_sum, sum_where
from tilth.functions.codes import is_valid_code
from tilth.plans.funding import with_report_keys, cover_crop_funding, current_records

# 2**14 registers give a standard error of 0.8%, in at most 8 KB per sketch.
_SKETCH_BITS = 14


def totals_by_practice(cost_share: DataFrame) -> DataFrame:
    """Aggregate current records by watershed, practice and year, with a cumulative amount.

    Records without a twelve-digit HUC12 code or a year are excluded.
    """
    is_valid = (
        is_valid_code("huc12_code", domain.SUBWATERSHED_DIGITS)
        & col("year").isNotNull()
    )
    cumulative_window = Window.partitionBy("id_huc8", "practice_name").orderBy("year")
    return (
        with_report_keys(current_records(cost_share))
        .filter(is_valid)
        .groupBy("id_huc8", "practice_name", "year")
        .agg(
            count("*").alias("records"),
            count_distinct("huc12_code").alias("subwatersheds"),
            known_sum("amount").alias("amount"),
        )
        .withColumn("amount_to_date", F.sum("amount").over(cumulative_window))
    )


def estimate_distinct_subwatersheds(cost_share: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct subwatershed counts for each practice.

    Yearly HyperLogLog sketches are merged so that the cumulative count includes each code once.
    """
    cumulative_window = Window.partitionBy("practice_name").orderBy("year")
    # Hash the code first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("huc12_code"), _SKETCH_BITS)
    return (
        cost_share.dropna(subset=["practice_name", "huc12_code", "applied_year"])
        .groupBy("practice_name", col("applied_year").alias("year"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
        .withColumn("merged", hll_union_agg("sketch").over(cumulative_window))
        .select(
            "practice_name",
            "year",
            "row_count",
            hll_sketch_estimate("sketch").alias("subwatersheds"),
            hll_sketch_estimate("merged").alias("subwatersheds_to_date"),
        )
    )


def shares_around_first_funding(shares: DataFrame, cost_share: DataFrame) -> DataFrame:
    """Compute mean cover-crop shares by years since a watershed's first cover-crop funding.

    ``mean_lead`` is the difference from never-funded watersheds in the same calendar year, which
    controls for the overall upward trend.
    """
    first_funded_years = (
        cover_crop_funding(cost_share)
        .groupBy(col("id_huc8").alias("huc8"))
        .agg(F.min("year").alias("start"))
    )
    cohorts = (
        shares.join(first_funded_years, "huc8", "left")
        .groupBy("year", "start")
        .agg(count("*").alias("size"), avg("share_percent").alias("share"))
    )
    size, share, lead, start_year = map(col, ("size", "share", "lead", "start"))
    unfunded_share = F.max(when(start_year.isNull(), share)).over(
        Window.partitionBy("year")
    )
    return (
        cohorts.withColumn("lead", share - unfunded_share)
        .filter(start_year.isNotNull())
        .groupBy((col("year") - start_year).alias("years_since"))
        .agg(
            F.sum(size).alias("watersheds"),
            (F.sum(share * size) / F.sum(size)).alias("mean_share"),
            (F.sum(lead * size) / sum_where(size, lead.isNotNull())).alias("mean_lead"),
        )
    )
