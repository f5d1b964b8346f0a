"""Least-squares regression with unit and year fixed effects on an unbalanced panel."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import avg, col, count, expr

from tilth.domain import YearSpan
from tilth.functions.columns import look_up
from tilth.functions.years import collect_year_set


@dataclass(frozen=True)
class PanelFit:
    """A fitted panel model. A unit's fixed effect is the mean of outcome minus ``explained()``.

    Two year effects are comparable only if shared units connect them, directly or through other
    years. ``first_linked`` maps each year to the earliest year in its connected component.
    """

    year_effects: dict[int, float]
    slopes: dict[str, float]
    mean_level: float
    first_linked: dict[int, int]

    @property
    def all_linked(self) -> bool:
        """Whether all years are connected, and therefore comparable."""
        return len(set(self.first_linked.values())) == 1

    def explained(self) -> Column:
        """Return the year effect plus the covariate terms, or null if the year was not fitted."""
        terms = [col(name) * slope for name, slope in self.slopes.items()]
        return sum(terms, look_up(self.year_effects, "year", "double"))


def _aggregate_yearly_moments(
    panel: DataFrame, unit_col: str, variables: Sequence[str], span: YearSpan
) -> list[Row]:
    """Collect the sums needed for the normal equations, one row per year, sorted by year."""
    unit_window = Window.partitionBy(unit_col)
    demeaned = panel.withColumns(
        {
            "_years": collect_year_set("year", span).over(unit_window),
            "_weight": 1 / count("*").over(unit_window),
            **{
                f"_{name}": col(name) - avg(name).over(unit_window)
                for name in variables
            },
        }
    )
    sum_terms = {
        "overlaps": [
            f"getbit(_years, {index}) * _weight" for index in range(len(span.years))
        ],
        "means": [f"{name} * _weight" for name in variables],
        "deviations": [f"_{name}" for name in variables],
        "products": [
            f"_{left} * _{right}" for left in variables for right in variables
        ],
    }
    aggregates = [
        expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias(name)
        for name, terms in sum_terms.items()
    ]
    return sorted(demeaned.groupBy("year").agg(*aggregates).collect())


def fit_panel(
    panel: DataFrame,
    unit_col: str,
    outcome_col: str,
    span: YearSpan,
    covariates: Sequence[str] = (),
) -> PanelFit:
    """Fit the model in a single pass. Expects at most one row per unit and ``year`` of the span.

    Demeaning within each unit eliminates the unit fixed effects. The remaining system has one
    unknown per year and covariate, regardless of the number of units, and is solved exactly.
    """
    variables = [*covariates, outcome_col]
    moments = _aggregate_yearly_moments(panel, unit_col, variables, span)
    if not moments:
        return PanelFit({}, dict.fromkeys(covariates, 0.0), 0.0, {})
    years = [row.year for row in moments]
    overlaps = np.array([row.overlaps for row in moments])[
        :, np.subtract(years, span.first)
    ]
    deviations = np.array([row.deviations for row in moments])
    products = np.sum([row.products for row in moments], axis=0).reshape(
        len(variables), -1
    )
    year_products = np.diag(overlaps.sum(axis=1)) - overlaps
    gram_matrix = np.block([[year_products, deviations], [deviations.T, products]])
    solution = np.linalg.lstsq(
        gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=1e-13
    )[0]

    # Per-unit means summed over all units: year indicators first, then variables.
    unit_means = np.append(
        np.diag(overlaps), np.sum([row.means for row in moments], axis=0)
    )
    mean_unit_effect = (unit_means[-1] - unit_means[:-1] @ solution) / np.trace(
        overlaps
    )
    reachable = np.linalg.matrix_power(overlaps > 0, len(years))
    return PanelFit(
        year_effects=dict(zip(years, solution[: len(years)].tolist(), strict=True)),
        slopes=dict(zip(covariates, solution[len(years) :].tolist(), strict=True)),
        mean_level=float(mean_unit_effect),
        first_linked={
            year: years[reachable[index].argmax()] for index, year in enumerate(years)
        },
    )
