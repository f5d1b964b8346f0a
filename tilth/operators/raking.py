"""Raking: scale a table to match target column shares while preserving row totals."""

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from tilth.functions.columns import look_up

_TOLERANCE = 1e-11
_MOST_PASSES = 200


def _newton_step(
    sums: list[float], target: np.ndarray, cross_terms: list[float]
) -> np.ndarray:
    """Compute the update to the log factors that moves the column sums towards their targets.

    Large steps are damped to the logarithm of their length, which guarantees that each step is an
    improvement (Bach 2010, "Self-concordant analysis for logistic regression").
    """
    cross_matrix = np.zeros((len(target), len(target)))
    cross_matrix[np.triu_indices_from(cross_matrix, 1)] = cross_terms
    cross_matrix += cross_matrix.T
    hessian = np.diag(cross_matrix.sum(axis=1)) - cross_matrix
    # Only factor ratios matter. Hold the largest column fixed, as it can absorb rounding error.
    is_free = np.arange(len(target)) != target.argmax()
    step = np.zeros(len(target))
    step[is_free] = np.linalg.solve(
        hessian[np.ix_(is_free, is_free)], (target - sums)[is_free]
    )
    length = np.ptp(step)
    return step * np.log1p(length) / length if length else step


def rake(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    weights: Mapping[int, Sequence[float]],
) -> DataFrame:
    """Rake within each group, adding ``raked_NAME`` for each of the positive-valued ``columns``.

    A raked value is the original times a row factor and a column factor. Row totals are preserved,
    and each group's column totals are proportional to its ``weights``.

    The column factors determine the row factors, so only the former are solved for. Each iteration
    is one aggregation, and Newton's method needs about five. Materialise the input first.
    """
    row_total = expr(" + ".join(columns))
    scaled = {
        name: col(name) * col("_factors")[index] for index, name in enumerate(columns)
    }
    row_factor = row_total / sum(scaled.values())
    raked = {f"raked_{name}": cell * row_factor for name, cell in scaled.items()}
    column_totals = array(*map(F.sum, raked))
    pairs = combinations(map(col, raked), 2)
    cross_totals = array(*[F.sum(left * right / row_total) for left, right in pairs])

    log_factors = {key: np.zeros(len(columns)) for key in weights}
    for iteration in range(_MOST_PASSES):
        factors = {key: np.exp(values).tolist() for key, values in log_factors.items()}
        result = df.withColumn("_factors", look_up(factors, group_col, "array<double>"))
        result = result.withColumns(raked).drop("_factors")
        converged = True
        for key, sums, cross_terms in (
            result.groupBy(group_col).agg(column_totals, cross_totals).collect()
        ):
            target = sum(sums) * np.array(weights[key]) / sum(weights[key])
            if not np.allclose(sums, target, rtol=_TOLERANCE, atol=0):
                converged = False
                # Start with proportional fitting, which works better far from the solution.
                step = (
                    _newton_step(sums, target, cross_terms)
                    if iteration
                    else np.log(target / sums)
                )
                log_factors[key] += step
        if converged:
            return result
    raise ArithmeticError(f"raking did not settle in {_MOST_PASSES} passes")
