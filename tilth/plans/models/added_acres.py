"""Estimate the cover-crop acres added by cost-share funding, relative to no funding.

Uses difference-in-differences by imputation (Borusyak, Jaravel and Spiess 2024). The cover-crop
share is modelled with watershed and year fixed effects, plus a conservation-tillage covariate as a
proxy for general adoption of conservation practices. The model is fitted only on watershed-years
with no funding to date. From a watershed's first funded year onwards, it predicts the
counterfactual share, and the observed excess is attributed to the cost share.

This assumes parallel trends between funded and unfunded watersheds. If funding went to watersheds
where adoption was already rising faster, the estimate is biased upwards.

A watershed's share also drifts from its fixed effect, increasingly so over time. Drift variance is
estimated from unfunded years for every pair of years, so that it is not mistaken for an effect.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from tilth import domain
from tilth.functions.aggregates import known_sum, all_non_null
from tilth.functions.columns import nested_literal, look_up
from tilth.functions.labels import is_conservation
from tilth.operators.fixed_effects import fit_panel
from tilth.plans.editions import distinct_exports, flag_latest_export
from tilth.plans.funding import cover_crop_funding, current_records
from tilth.plans.panels import cover_shares, filter_valid_rows, yearly_shares
from tilth.sources.schemas import EXPORT_METADATA_COLUMNS
from tilth.workspace import checkpoint_rows


def _latest_export_shares(cover: DataFrame) -> DataFrame:
    """Compute yearly cover shares from only the latest exports, to avoid double-counting acres."""
    export_totals = (
        filter_valid_rows(cover)
        .groupBy("huc8", "year", "winter_cover", *EXPORT_METADATA_COLUMNS)
        .agg(F.sum("area_acres").alias("area_acres"))
    )
    return cover_shares(
        flag_latest_export(export_totals, distinct_exports(cover)).filter("is_newest")
    )


def _build_panel(
    cover: DataFrame, tillage: DataFrame, cost_share_log: DataFrame
) -> DataFrame:
    """Join yearly cover shares with conservation-tillage shares and each watershed's funding."""
    conservation = yearly_shares(tillage, is_conservation()).select(
        "huc8", "year", col("share_percent").alias("conservation")
    )
    funding = (
        cover_crop_funding(current_records(cost_share_log))
        .filter(col("year") <= domain.MAPPED_YEARS.last)
        .groupBy(col("id_huc8").alias("huc8"))
        .agg(F.min("year").alias("first_funded_year"), F.sum("amount").alias("amount"))
    )
    mean_conservation = avg("conservation").over(Window.partitionBy("huc8"))
    return (
        _latest_export_shares(cover)
        .join(conservation, ["huc8", "year"], "left")
        .join(funding, "huc8", "left")
        .withColumns(
            {
                "conservation": coalesce("conservation", mean_conservation, lit(0.0)),
                "funded": coalesce(col("year") >= col("first_funded_year"), lit(False)),
            }
        )
    )


def _estimate_variogram(unfunded: DataFrame) -> np.ndarray:
    """Estimate residual semivariance (half the mean squared difference) per pair of mapped years.

    Pairs observed in few watersheds are shrunk towards the estimate for all pairs at the same lag.
    """
    year_index = (col("year") - domain.MAPPED_YEARS.first).alias("place")
    residuals = collect_list(struct(year_index, "unexplained")).alias("years")
    series = unfunded.groupBy("huc8").agg(residuals)
    pairs = series.withColumn("one", explode("years")).withColumn(
        "other", explode("years")
    )
    diff = col("one.unexplained") - col("other.unexplained")
    moments = pairs.groupBy("one.place", "other.place").agg(
        F.sum(diff**2 / 2), F.count("*")
    )
    year_indices = np.arange(len(domain.MAPPED_YEARS.years))
    sums, counts = np.zeros((2, len(year_indices), len(year_indices)))
    for i, j, total, count in moments.collect():
        sums[i, j], counts[i, j] = total, count
    lags = np.abs(year_indices - year_indices[:, None])
    lag_sums, lag_counts = (
        np.bincount(lags.ravel(), matrix.ravel()) for matrix in (sums, counts)
    )
    lag_semivariance = np.maximum.accumulate(lag_sums / np.maximum(lag_counts, 1))
    return (sums + lag_semivariance[lags]) / (counts + 1)


def _drift_variance(weights: Column, variogram: np.ndarray) -> Column:
    """Compute the drift variance of a weighted sum of yearly shares. Weights must sum to 0."""
    matrix = nested_literal(variogram.tolist(), "array<array<double>>")

    def subtract_pair_terms(total: Column, left: Column) -> Column:
        terms = transform(
            weights, lambda right: right.weight * matrix[left.place][right.place]
        )
        return total - left.weight * aggregate(
            terms, lit(0.0), lambda acc, term: acc + term
        )

    return greatest(aggregate(weights, lit(0.0), subtract_pair_terms), lit(0.0))


def _unpooled_estimates(panel: DataFrame) -> DataFrame:
    """Compute each watershed's funded-year acres and unpooled effect in percentage ``points``.

    ``noise`` is the variance of ``points`` under the null hypothesis of no effect.
    """
    is_funded = col("funded")
    mapped_acres = col("mapped_acres")
    residual = col("unexplained")
    window = Window.partitionBy("huc8")
    funded_weight = mapped_acres / F.sum(when(is_funded, mapped_acres)).over(window)
    weight = when(is_funded, funded_weight).otherwise(
        -1 / count_if(~is_funded).over(window)
    )
    year_index = (col("year") - domain.MAPPED_YEARS.first).alias("place")
    is_connected = all_non_null("first_linked") & (
        F.min("first_linked") == F.max("first_linked")
    )
    is_estimable = is_connected & bool_or(is_funded) & bool_or(~is_funded)
    watersheds = (
        panel.withColumn("weight", weight)
        .groupBy("huc8", "first_funded_year")
        .agg(
            count_if(is_funded).cast("int").alias("funded_years"),
            coalesce(F.max("amount"), lit(0.0)).alias("cost_share_amount"),
            known_sum("practice_acres", is_funded).alias("observed_acres"),
            known_sum(mapped_acres, is_funded).alias("mapped_acres"),
            when(is_estimable, F.sum(col("weight") * residual)).alias("points"),
            collect_list(struct(year_index, "weight")).alias("weights"),
        )
    )
    noise_variance = _drift_variance(
        col("weights"), _estimate_variogram(panel.filter(~is_funded))
    )
    return watersheds.withColumn(
        "noise", when(col("points").isNotNull(), noise_variance)
    )


def _pooled_estimates(watersheds: DataFrame) -> DataFrame:
    """Add each watershed's pooled ``effect`` and its standard ``error``, in percentage points.

    Both are null if no watershed has ``points``. A single watershed has few observations, so its
    estimate is shrunk towards the overall mean, more strongly when its noise is large relative to
    the between-watershed variance (empirical Bayes). The variance of the mean itself accounts for
    noise in both funded and never-funded watersheds.
    """
    between_variance = greatest(var_pop("points") - avg("noise"), lit(0.0))
    never_funded_count = greatest(count_if(col("funded_years") == 0), lit(1))
    mean_variance = try_divide(between_variance + avg("noise"), F.count("points"))
    mean_variance += avg("noise") / never_funded_count
    stats = watersheds.agg(avg("points"), between_variance, mean_variance).first()
    prior_mean, prior_variance, prior_mean_variance = (
        lit(value).cast("double") for value in stats
    )

    weight = coalesce(
        try_divide(prior_variance, prior_variance + col("noise")), lit(0.0)
    )
    return watersheds.withColumns(
        {
            "effect": prior_mean
            + weight * (coalesce("points", prior_mean) - prior_mean),
            "error": sqrt(
                (1 - weight) * prior_variance + (1 - weight) ** 2 * prior_mean_variance
            ),
        }
    )


def estimate_added_acres(
    cover: DataFrame, tillage: DataFrame, cost_share_log: DataFrame
) -> DataFrame:
    """Estimate added acres per mapped watershed, summed from its first funded year onwards.

    ``observed_acres`` is split into ``baseline_acres`` and ``added_acres``. ``basis`` gives the
    source of the estimate: the watershed's 'own_history'; 'other_watersheds', if it has no
    comparable unfunded year; 'no_funded_years'; or 'unknown', with null estimates, if no
    comparison is available.

    ``own_added_acres`` and ``own_standard_error`` are unpooled and use only the watershed's own
    history. They are noisier, but are the values to use to test for an effect in one watershed.
    """
    panel = checkpoint_rows(_build_panel(cover, tillage, cost_share_log))
    unfunded = panel.filter(~col("funded"))
    model = fit_panel(
        unfunded, "huc8", "share_percent", domain.MAPPED_YEARS, ["conservation"]
    )
    model_columns = {
        "unexplained": col("share_percent") - model.explained(),
        "first_linked": look_up(model.first_linked, "year", "int"),
    }
    watersheds = _pooled_estimates(
        checkpoint_rows(_unpooled_estimates(panel.withColumns(model_columns)))
    )

    mapped_acres = col("mapped_acres")
    observed_acres = col("observed_acres")
    basis = (
        when(col("funded_years") == 0, "no_funded_years")
        .when(col("points").isNotNull(), "own_history")
        .when(col("effect").isNotNull(), "other_watersheds")
        .otherwise("unknown")
    )
    counterfactual = observed_acres - mapped_acres * coalesce("effect", lit(0.0)) / 100
    baseline = when(
        basis != "unknown", least(greatest(counterfactual, lit(0.0)), mapped_acres)
    )
    return watersheds.select(
        "huc8",
        "first_funded_year",
        "funded_years",
        "cost_share_amount",
        observed_acres,
        baseline.alias("baseline_acres"),
        (observed_acres - baseline).alias("added_acres"),
        (mapped_acres * col("error") / 100).alias("standard_error"),
        basis.alias("basis"),
        (mapped_acres * col("points") / 100).alias("own_added_acres"),
        (mapped_acres * sqrt("noise") / 100).alias("own_standard_error"),
    )
