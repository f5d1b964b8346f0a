"""Linear regression with Huber loss: quadratic for small residuals and linear for large ones.

Spark ML's Huber regression estimates the threshold's scale itself and fits one model per call.
This module uses a fixed threshold and fits several models in the same passes over the data.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, posexplode

from tilth.functions.columns import look_up

# Stop when a step would change predictions by less than this, or rounding error stalls progress.
_TOLERANCE = 1e-10
_MOST_PASSES = 200
# Losses within this relative tolerance are indistinguishable in floating point.
_LOSS_TOLERANCE = 1e-12


def linear_prediction(coefficients: Column, feature_cols: Sequence[str]) -> Column:
    """Return the linear prediction for each row. The first coefficient is the intercept."""
    terms = [
        coefficients[index] * col(name)
        for index, name in enumerate(feature_cols, start=1)
    ]
    return sum(terms, coefficients[0])


class _HuberSolver:
    """Iterative solver for one model's coefficients, evaluating three trial points per iteration.

    Iteratively reweighted least squares (IRLS) always improves the fit but is slow. The Newton
    step, which ignores the outliers' curvature, is exact near the optimum but can overshoot. The
    third trial blends the two.
    """

    def __init__(self, size: int):
        self.trials = [np.zeros(size)]
        self._blend = 0.1
        self._loss = self._slope = np.inf

    def advance(self, results: list[Row]) -> bool:
        """Propose new trials from the best one. On convergence, keep only it and return True."""
        best = self._choose(results)
        coefficients = self.trials[best.trial]
        neg_gradient = np.array(best.pull)
        inliers, outliers = (
            np.reshape(sums, (len(neg_gradient), -1)) for sums in (best.near, best.far)
        )
        hessians = (inliers + outliers, inliers + self._blend * outliers, inliers)
        steps = [np.linalg.lstsq(hessian, neg_gradient)[0] for hessian in hessians]

        gradient_norm = np.linalg.norm(neg_gradient)
        stalled = (
            best.loss >= self._loss * (1 - _LOSS_TOLERANCE)
            and gradient_norm >= self._slope
        )
        self._loss, self._slope = min(self._loss, best.loss), min(
            self._slope, gradient_norm
        )
        mean_squared_change = steps[0] @ neg_gradient / hessians[0][0, 0]
        converged = stalled or mean_squared_change <= _TOLERANCE**2
        self.trials = (
            [coefficients] if converged else [coefficients + step for step in steps]
        )
        return bool(converged)

    def _choose(self, results: list[Row]) -> Row:
        """Select the best trial by loss, then gradient norm; shift the blend to the better step."""
        if len(results) > 1:
            reweighted, blended, _ = sorted(results, key=lambda result: result.trial)
            self._blend = min(
                self._blend * (0.2 if blended.loss <= reweighted.loss else 4), 0.5
            )
        min_loss = min(result.loss for result in results)
        tied = [
            result
            for result in results
            if result.loss <= min_loss * (1 + _LOSS_TOLERANCE)
        ]
        return min(tied, key=lambda result: np.linalg.norm(result.pull))


def _loss_and_derivatives(
    feature_cols: Sequence[str], threshold: float
) -> list[Column]:
    """Build ``residual`` aggregates: loss, negative gradient, and inlier and outlier curvature."""
    terms = ["1D", *feature_cols]
    clipped = f"greatest(least(residual, {threshold}D), -{threshold}D)"
    is_inlier = f"abs(residual) <= {threshold}D"

    def build_weighted_sums(weight: str, factors: Iterable[str]) -> Column:
        return expr(
            f"array({', '.join(f'sum({weight} * {factor})' for factor in factors)})"
        )

    products = [" * ".join(sorted([left, right])) for left in terms for right in terms]
    return [
        expr(f"sum({clipped} * (residual - {clipped} / 2))").alias("loss"),
        build_weighted_sums(clipped, terms).alias("pull"),
        build_weighted_sums(f"if({is_inlier}, 1D, 0D)", products).alias("near"),
        build_weighted_sums(
            f"if({is_inlier}, 0D, {threshold}D / abs(residual))", products
        ).alias("far"),
    ]


def fit_huber(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    threshold: float,
    model_id: Column,
    model_ids: Iterable[int],
) -> dict[int, list[float]]:
    """Fit each model in ``model_ids`` that has rows and return its coefficients, intercept first.

    ``model_id`` assigns each row to a model. Each iteration is one aggregation that returns a few
    dozen sums per model, so materialise the input first. Models are fitted independently.
    """
    residual = col(target_col) - linear_prediction(col("coefficients"), feature_cols)
    aggregates = _loss_and_derivatives(feature_cols, threshold)
    df = df.select(model_id.alias("model"), *feature_cols, target_col)
    solvers = {key: _HuberSolver(len(feature_cols) + 1) for key in model_ids}
    fitted = {}
    for _ in range(_MOST_PASSES):
        trials = {
            key: np.array(solver.trials).tolist() for key, solver in solvers.items()
        }
        exploded_trials = posexplode(look_up(trials, "model", "array<array<double>>"))
        trials_df = df.select("*", exploded_trials.alias("trial", "coefficients"))
        trials_df = trials_df.withColumn("residual", residual)
        results = trials_df.groupBy("model", "trial").agg(*aggregates).collect()
        solvers = {result.model: solvers[result.model] for result in results}
        for key in list(solvers):
            if solvers[key].advance(
                [result for result in results if result.model == key]
            ):
                fitted[key] = solvers.pop(key).trials[0].tolist()
        if not solvers:
            return fitted
    raise ArithmeticError(f"the Huber fit did not settle in {_MOST_PASSES} passes")
