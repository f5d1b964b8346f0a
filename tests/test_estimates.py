"""Test fitted and approximate results against brute force, ground truth and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests.building import frame
from tests.comparing import assert_matches_sql, assert_rows, connect
from tilth.domain import CONVENTIONAL, MAPPED_YEARS, NO_TILL, RESIDUE_CLASSES
from tilth.operators.clustering import k_means
from tilth.operators.huber import fit_huber
from tilth.operators.raking import rake
from tilth.plans import sql_terms
from tilth.plans.analysis.cost_share import estimate_distinct_subwatersheds
from tilth.plans.analysis.cover import share_quantiles
from tilth.plans.analysis.jobs import (
    approx_funded_subwatersheds,
    approx_share_quantiles,
)
from tilth.plans.models import cost_share_fits, cover_series, jobs, sql
from tilth.plans.models.added_acres import estimate_added_acres
from tilth.plans.models.profiles import find_peers
from tilth.plans.panels import PROFILE_COLUMNS, cover_shares
from tilth.sources.schemas import COST_SHARE, WATERSHED_COVER, WATERSHED_TILLAGE
from tilth.sources.tables import read_table

SHARES_SCHEMA = "huc8 string, year int, share_percent double"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query(data_dir: str, statement: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(statement).df()


def assert_quantiles_are_close(result_df, shares: pd.DataFrame) -> None:
    groups = dict(list(shares.groupby([shares.huc8.str[:2], "year"]).share_percent))
    groups |= {
        (None, year): group for year, group in shares.groupby("year").share_percent
    }
    actual = {(row.region_code, row.year): row for row in result_df.collect()}
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        values = np.sort(groups[key])
        assert row.watersheds == len(values)
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = np.flatnonzero(np.isclose(values, value, rtol=1e-12, atol=0)) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1
            )


def test_share_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    shares = query(data_dir, f"FROM {sql_terms.COVER_SHARES}")
    assert_quantiles_are_close(approx_share_quantiles(spark, data_dir), shares)


def test_share_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    codes = [f"07{i:06}" for i in range(60_000)]
    values = np.random.default_rng(0).lognormal(size=len(codes))
    shares = pd.DataFrame({"huc8": codes, "year": 2015, "share_percent": values})
    assert_quantiles_are_close(share_quantiles(spark.createDataFrame(shares)), shares)


def test_subwatershed_estimates_are_within_five_percent(spark, data_dir):
    records = query(
        data_dir,
        "SELECT practice_name, applied_year, huc12_code FROM cost_share_records",
    )
    by_practice = dict(list(records.dropna().groupby("practice_name")))
    rows = approx_funded_subwatersheds(spark, data_dir).collect()
    assert len(rows) == sum(
        group.applied_year.nunique() for group in by_practice.values()
    )
    for row in rows:
        cumulative = by_practice[row.practice_name].query(f"applied_year <= {row.year}")
        current_year = cumulative[cumulative.applied_year == row.year]
        assert row.row_count == len(current_year)
        exact_counts = (
            current_year.huc12_code.nunique(),
            cumulative.huc12_code.nunique(),
        )
        assert row[3:] == pytest.approx(exact_counts, rel=0.05, abs=1)


def test_subwatershed_estimates_stay_accurate_for_large_overlapping_years(spark):
    cost_share_df = spark.range(400_000).selectExpr(
        "'Terrace' AS practice_name",
        "CAST(id % 300000 AS STRING) AS huc12_code",
        "IF(id < 200000, 2015, 2016) AS applied_year",
    )
    latest_row = (
        estimate_distinct_subwatersheds(cost_share_df).where("year = 2016").first()
    )
    assert latest_row[3:] == pytest.approx((200_000, 300_000), rel=0.05)


def assert_is_raked(cells: np.ndarray, raked: np.ndarray, weights: np.ndarray) -> None:
    """Check row totals, column totals and rank-one scaling, which determine a unique solution."""
    np.testing.assert_allclose(raked.sum(axis=1), cells.sum(axis=1), rtol=1e-9)
    np.testing.assert_allclose(
        raked.sum(axis=0), cells.sum() * weights / sum(weights), rtol=1e-9
    )
    factors = raked / cells
    np.testing.assert_allclose(
        factors, np.outer(factors[:, 0], factors[0]) / factors[0, 0]
    )


def test_balancing_preserves_district_totals_and_matches_published_shares(
    spark, data_dir
):
    def pivot_by_class(table, keys, value_expr):
        columns = f"*, {sql_terms.RESIDUE_CLASS} AS label, {value_expr} AS value"
        pdf = query(data_dir, f"SELECT {columns} FROM {table} WHERE value > 0")
        sums = pdf.pivot_table("value", keys, "label", aggfunc="sum")
        return sums[list(RESIDUE_CLASSES.values())].dropna()

    published = pivot_by_class(
        "state_tillage_published", "year", sql_terms.number("tillage_percent")
    )
    mapped = pivot_by_class(
        "district_tillage_rows", ["year", "crd_name"], sql_terms.DISTRICT_ACRES
    )
    result = jobs.balance_district_tillage(spark, data_dir).toPandas()
    assert set(result.year) == set(published.index) & set(
        mapped.index.get_level_values("year")
    )
    for year, group in result.groupby("year"):
        wide = group.pivot(index="crd_name", columns="tillage_class")
        cells = wide.mapped_acres[list(RESIDUE_CLASSES)].to_numpy()
        np.testing.assert_allclose(cells, mapped.loc[year])
        balanced = wide.balanced_acres[list(RESIDUE_CLASSES)].to_numpy()
        assert_is_raked(cells, balanced, published.loc[year].to_numpy())


@pytest.mark.parametrize("weights", [(1, 1, 1), (1e-4, 1, 99), (90, 9, 1)])
def test_raking_converges_when_one_cell_dominates_each_row(spark, weights):
    cells = np.array([[1e9, 1, 1], [1, 1e6, 1], [2, 1, 1e7]])
    df = spark.createDataFrame(
        [(0, *row) for row in cells.tolist()], ["year", "a", "b", "c"]
    )
    raked_df = rake(df.coalesce(1).cache(), "year", ["a", "b", "c"], {0: weights})
    assert_is_raked(cells, np.array(raked_df.collect())[:, 4:], np.array(weights))


def test_year_effects_match_dummy_variable_regression(spark, data_dir):
    shares = query(data_dir, f"FROM {sql_terms.COVER_SHARES}")
    year_dummies = pd.get_dummies(shares.year)
    huc8_dummies = pd.get_dummies(shares.huc8)
    coefs = np.linalg.lstsq(
        np.hstack([year_dummies, huc8_dummies]) * 1.0, shares.share_percent
    )[0]
    year_effects, watershed_effects = np.split(coefs, [year_dummies.shape[1]])
    expected = shares.groupby("year").share_percent.agg(["count", "mean"])
    expected["adjusted"] = year_effects + watershed_effects.mean()
    assert_rows(jobs.watershed_year_effects(spark, data_dir), expected.itertuples())


def test_year_effects_require_a_connected_panel(spark):
    def get_adjusted_means(rows):
        means_df = cover_series.adjusted_yearly_means(
            spark.createDataFrame(rows, SHARES_SCHEMA)
        )
        return [row.adjusted_mean for row in means_df.orderBy("year").collect()]

    disconnected_rows = [("a", 2005, 1.0), ("a", 2006, 2.0), ("b", 2007, 7.0)]
    assert get_adjusted_means(disconnected_rows) == [None, None, None]
    assert get_adjusted_means([*disconnected_rows, ("b", 2006, 4.0)]) == pytest.approx(
        [2, 3, 6]
    )
    assert get_adjusted_means([("a", 2005, 1.0), ("b", 2005, 2.0)]) == pytest.approx(
        [1.5]
    )


def huber_gradient(x: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Return the mean Huber loss gradient. The loss is convex, so zero indicates a minimum."""
    return np.vstack([np.ones_like(x), x]) @ np.clip(residuals, -0.5, 0.5) / len(x)


def test_robust_fit_minimizes_huber_loss(spark, data_dir):
    result_df = jobs.robust_cost_share_fit(spark, data_dir)
    pairs_sql = f"SELECT * EXCLUDE (lag_years) FROM ({sql.FUNDED_AND_OBSERVED}) WHERE lag_years = 0"
    assert_matches_sql(result_df.drop("expected_acres"), pairs_sql, data_dir)
    observed, funded, expected = np.log(result_df.toPandas().iloc[:, 2:].to_numpy().T)
    np.testing.assert_allclose(
        expected, np.polyval(np.polyfit(funded, expected, 1), funded)
    )
    np.testing.assert_allclose(
        huber_gradient(funded, observed - expected), 0, atol=1e-9
    )


def test_huber_fits_converge_when_nearly_all_points_are_outliers(spark):
    rng = np.random.default_rng(0)
    model_ids = np.repeat(range(60), rng.integers(1, 12, 60))
    x = rng.random(len(model_ids))
    y = rng.normal(5, 10, len(model_ids))
    df = (
        spark.createDataFrame(pd.DataFrame({"m": model_ids, "x": x, "y": y}))
        .coalesce(1)
        .cache()
    )
    fits = fit_huber(df, ["x"], "y", 0.5, col("m"), range(61))
    assert fits.keys() == set(range(60))
    for model_id, (intercept, slope) in fits.items():
        mask = model_ids == model_id
        gradient = huber_gradient(x[mask], y[mask] - intercept - slope * x[mask])
        np.testing.assert_allclose(gradient, 0, atol=1e-9)


def test_fits_are_null_when_funded_amount_is_constant(spark):
    cover_df = frame(
        spark, WATERSHED_COVER, [{"year": 2015}, {"year": 2016, "area_acres": 5.0}]
    )
    cost_share_df = frame(
        spark, COST_SHARE, [{"applied_year": 2015}, {"applied_year": 2016}]
    )
    fit_df = cost_share_fits.robust_expected_acres(cover_df, cost_share_df).select(
        "expected_acres"
    )
    assert_rows(fit_df, [(None,), (None,)])
    expected = [
        (lag, pair_count, None, None, None)
        for lag, pair_count in enumerate([2, 1, 0, 0])
    ]
    assert_rows(cost_share_fits.lagged_regressions(cover_df, cost_share_df), expected)


def test_constant_series_has_zero_slope_and_null_r_squared(spark):
    df = spark.createDataFrame(
        [("a", year, 100 / 3) for year in (2005, 2009, 2010)], SHARES_SCHEMA
    )
    assert_rows(cover_series.linear_trends(df), [("a", 3, 0, 100 / 3, None)])


def test_every_year_with_history_has_a_forecast(spark, data_dir):
    forecasts_df = jobs.forecast_cover_share(spark, data_dir)
    history_sql = f"""
        SELECT huc8, year, share_percent AS actual_percent,
            lag(share_percent) OVER (PARTITION BY huc8 ORDER BY year) AS last_percent
        FROM {sql_terms.COVER_SHARES} QUALIFY year >= 2014 AND last_percent IS NOT NULL
    """
    assert_matches_sql(forecasts_df.drop("forecast_percent"), history_sql, data_dir)
    assert forecasts_df.toPandas().forecast_percent.between(0, 100).all()


def test_forecasts_outperform_last_value_baseline(spark, sample_dir):
    held_out = jobs.forecast_cover_share(spark, sample_dir).toPandas()
    errors = held_out[["forecast_percent", "last_percent"]].sub(
        held_out.actual_percent, axis=0
    )
    assert (
        errors.forecast_percent.abs().mean() <= 0.95 * errors.last_percent.abs().mean()
    )


def test_forecasts_have_no_leakage_from_target_or_later_years(spark, sample_dir):
    def get_forecasts(df):
        result_df = cover_series.forecast_shares(df).where("year <= 2016")
        return result_df.select("huc8", "year", "forecast_percent")

    df = cover_shares(read_table(spark, sample_dir, WATERSHED_COVER))
    altered = expr("IF(year >= 2016, 100 - share_percent, share_percent)")
    assert_rows(
        get_forecasts(df.withColumn("share_percent", altered)),
        get_forecasts(df).collect(),
    )


def test_forecast_falls_back_to_last_value_without_training_data(spark):
    df = spark.createDataFrame([("a", 2010, 3.0), ("a", 2015, 5.0)], SHARES_SCHEMA)
    assert_rows(cover_series.forecast_shares(df), [("a", 2015, 5, 3, 3)])


def estimate_simulated_effect(
    spark,
    watersheds: int,
    noise: float,
    spread: float,
    points: float = 2,
    drift: float = 0,
) -> pd.DataFrame:
    """Simulate a cost-share effect and return the estimated and true added acres per watershed.

    The effect, in percentage points, has mean ``points`` and standard deviation ``spread``.
    Each watershed also has its own linear trend, with a standard deviation of ``drift``
    percentage points per year.
    """
    rng = np.random.default_rng(0)
    cover = []
    tillage = []
    cost_share = []
    true_acres = []
    for i in range(watersheds):
        huc8 = f"07{i:06}"
        start_year = [None, 2009, 2014, 2005][i % 4]
        effect = rng.normal(points, spread)
        trend = rng.normal(0, drift) if drift else 0
        for year in MAPPED_YEARS.years:
            key = {"huc8": huc8, "year": year}
            no_till = rng.uniform(20, 60)
            share = rng.normal(
                20 + i % 9 + (year - 2005) ** 2 / 20 + no_till / 10, noise
            )
            share += trend * (year - 2005) + (
                effect if start_year and year >= start_year else 0
            )
            for file in ("first.csv", "its_copy.csv"):
                base_row = {**key, "source_file": file}
                cover.append({**base_row, "area_acres": share * 10})
                cover.append(
                    {**base_row, "area_acres": 1000 - share * 10, "winter_cover": None}
                )
            tillage.append({**key, "tillage_method": NO_TILL, "area_acres": no_till})
            tillage.append(
                {**key, "tillage_method": CONVENTIONAL, "area_acres": 100 - no_till}
            )
        cost_share.append(
            {"record_id": i, "huc12_code": f"{huc8}0101", "applied_year": start_year}
        )
        true_acres.append(effect * 10 * (2019 - start_year) if start_year else 0)
    estimates_df = estimate_added_acres(
        frame(spark, WATERSHED_COVER, cover),
        frame(spark, WATERSHED_TILLAGE, tillage),
        frame(spark, COST_SHARE, cost_share),
    )
    return estimates_df.orderBy("huc8").toPandas().assign(true_acres=true_acres)


def test_added_acres_recover_simulated_effect(spark):
    pdf = estimate_simulated_effect(spark, watersheds=40, noise=0, spread=0)
    np.testing.assert_allclose(pdf.added_acres, pdf.true_acres, rtol=1e-9)
    expected_basis = [
        "no_funded_years",
        "own_history",
        "own_history",
        "other_watersheds",
    ]
    assert pdf.basis.tolist() == expected_basis * 10


def test_added_acres_confidence_intervals_have_about_95_percent_coverage(spark):
    pdf = estimate_simulated_effect(spark, watersheds=600, noise=2, spread=1).query(
        "funded_years > 0"
    )
    covered = (pdf.added_acres - pdf.true_acres).abs() <= 2 * pdf.standard_error
    assert 0.9 <= covered.mean() <= 0.99
    assert pdf.added_acres.sum() == pytest.approx(pdf.true_acres.sum(), rel=0.15)


def test_watershed_trends_do_not_inflate_false_positive_rate(spark):
    pdf = estimate_simulated_effect(
        spark, watersheds=1200, noise=0.5, spread=0, points=0, drift=0.3
    )
    pdf = pdf.query("basis == 'own_history'")
    assert (
        0.025 <= (pdf.own_added_acres.abs() > 2 * pdf.own_standard_error).mean() <= 0.08
    )
    assert (pdf.added_acres.abs() > 2 * pdf.standard_error).mean() <= 0.05
    assert pdf.added_acres.abs().sum() < 0.2 * pdf.own_added_acres.abs().sum()


def test_simulated_effect_is_recovered_despite_watershed_trends(spark):
    pdf = estimate_simulated_effect(
        spark, watersheds=1200, noise=0.5, spread=2, drift=0.3
    )
    pdf = pdf.query("funded_years > 0")
    assert (
        0.9
        <= ((pdf.added_acres - pdf.true_acres).abs() <= 2 * pdf.standard_error).mean()
    )
    assert pdf.added_acres.sum() == pytest.approx(pdf.true_acres.sum(), rel=0.15)


def test_observed_acres_equal_baseline_plus_added_acres(spark, sample_dir):
    pdf = jobs.cost_share_adoption_effect(spark, sample_dir).toPandas()
    assert pdf.huc8.is_unique and (pdf.baseline_acres >= 0).all()
    assert (pdf.standard_error > 0).equals(pdf.funded_years > 0)
    np.testing.assert_allclose(pdf.baseline_acres + pdf.added_acres, pdf.observed_acres)


def test_added_acres_are_unknown_when_no_unfunded_watershed_connects_the_years(spark):
    rows = [{"year": 2014}, {"year": 2015}, {"huc8": "10230003", "year": 2015}]
    cover_df = frame(spark, WATERSHED_COVER, rows)
    tillage_df = frame(spark, WATERSHED_TILLAGE, [])
    estimates_df = estimate_added_acres(
        cover_df, tillage_df, frame(spark, COST_SHARE, [{}])
    )
    expected = [("07080205", None, "unknown"), ("10230003", 0, "no_funded_years")]
    assert_rows(estimates_df.select("huc8", "added_acres", "basis"), expected)


def brute_force_peers(profiles: pd.DataFrame) -> list[tuple]:
    profiles = profiles.sort_values("huc8")
    codes = profiles.huc8.tolist()
    points = profiles[list(PROFILE_COLUMNS)].to_numpy()
    peers = []
    for i, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        neighbors = [j for j in np.argsort(distances, kind="stable")[:6] if j != i]
        for rank, j in enumerate(neighbors[:5], start=1):
            peers.append((codes[i], rank, codes[j], distances[j]))
    return peers


def test_peers_match_brute_force_nearest_neighbors(spark, data_dir):
    expected = brute_force_peers(query(data_dir, sql.TILLAGE_PROFILES))
    assert_rows(jobs.similar_watersheds(spark, data_dir), expected)


@pytest.mark.parametrize("size", [1, 2, 6, 4000])
def test_peers_are_exact_with_duplicates_dense_clusters_and_outliers(spark, size):
    rng = np.random.default_rng(0)
    point_groups = [
        np.eye(3) * 100,
        np.tile([50.0, 25.0, 25.0], (1300, 1)),
        [20, 30, 50] + rng.normal(0, 1e-9, (1300, 3)),
        rng.dirichlet([8, 3, 1], 1397) * 100,
    ]
    profiles = pd.DataFrame(np.vstack(point_groups)[:size], columns=PROFILE_COLUMNS)
    profiles["huc8"] = [f"{i:08}" for i in rng.permutation(size)]
    assert_rows(
        find_peers(spark.createDataFrame(profiles)), brute_force_peers(profiles)
    )


def test_clusters_are_compact_and_converged(spark, sample_dir):
    result_df = jobs.cluster_tillage_profiles(spark, sample_dir)
    assert_matches_sql(result_df.drop("cluster_no"), sql.TILLAGE_PROFILES, sample_dir)
    pdf = result_df.toPandas()
    points = pdf[list(PROFILE_COLUMNS)]
    centroids = points.groupby(pdf.cluster_no).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3]
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.99
    inertia = squared_distances[pdf.index, pdf.cluster_no].sum()
    assert inertia < 0.1 * ((points - points.mean()) ** 2).to_numpy().sum()


@pytest.mark.parametrize(
    "values",
    [
        [7.0],
        [0.1, 0.3, 90.0],
        [1.0, 1.001, 1.002, 1.004],
        [0.1, 0.1 + 1e-16, 0.2, 0.3, 50.0],
    ],
)
def test_no_cluster_is_empty_given_enough_distinct_points(spark, values):
    points_df = spark.createDataFrame(
        [(value,) for value in values * 3], "x double"
    ).cache()
    clustered = (
        k_means(points_df, ["x"], clusters=4, cell_size=2.0).distinct().collect()
    )
    assert len(clustered) == len(values)
    assert {row.cluster_no for row in clustered} == set(range(min(len(values), 4)))


def test_k_means_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("tilth.operators.clustering._MOST_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        k_means(
            spark.range(50).selectExpr("double(id) AS x"),
            ["x"],
            clusters=4,
            cell_size=2.0,
        )
