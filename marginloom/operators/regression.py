"""Per-group ordinary least squares (OLS) regression."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from marginloom.functions.expressions import named_columns
from marginloom.functions.money import round_decimal

_FIT_SCHEMA = (
    "struct<coefficients: array<double>, std_errors: array<double>, rmse: double>"
)


def fit_least_squares(
    df: DataFrame, by: str, target: str, features: Mapping[str, str]
) -> DataFrame:
    """Fit ``target`` on ``features`` per group. Inputs must be non-null; pass ``"1"`` for an intercept.

    Returns ``observations``, ``rmse``, ``is_unique``, and ``<name>`` (the coefficient) and
    ``<name>_std_error`` for each feature. A feature that is linearly dependent on earlier ones is
    excluded from the fit and gets nulls, and ``is_unique`` is then false.

    Spark rounds the terms to four decimal places and computes their Gram matrix in one pass. Only this
    small matrix per group reaches Python, where exact arithmetic detects collinearity with no tolerance.
    """
    terms = [round_decimal(term, 4) for term in (*features.values(), target)]
    indices = range(len(terms))
    cross_products = (
        f"sum({terms[min(i, j)]} * {terms[max(i, j)]})"
        for i in indices
        for j in indices
    )
    sums = df.groupBy(by).agg(
        *named_columns(
            observations="count(*)", products=f"array({', '.join(cross_products)})"
        )
    )
    solve_udf = udf(
        _make_solver(len(features)), _FIT_SCHEMA, useArrow=False
    ).asNondeterministic()
    return sums.select(
        by, "observations", solve_udf("products", "observations").alias("fit")
    ).select(
        by,
        "observations",
        *named_columns(
            rmse="fit.rmse",
            is_unique="forall(fit.coefficients, value -> value IS NOT NULL)",
        ),
        *named_columns(
            **{name: f"fit.coefficients[{i}]" for i, name in enumerate(features)}
        ),
        *named_columns(
            **{
                f"{name}_std_error": f"fit.std_errors[{i}]"
                for i, name in enumerate(features)
            }
        ),
    )


def t_critical_95(dof: str) -> str:
    """Return SQL for the two-sided 95% t critical value at ``dof`` degrees of freedom, to within 1%."""
    series = f"1.96D + (2.372D + (2.823D + (2.556D + 1.59D / {dof}) / {dof}) / {dof})"
    return f"IF({dof} < 2, 12.706D, {series} / {dof})"


def _make_solver(num_features: int) -> Callable:
    """Build a normal equations solver. It is a closure so that it is pickled by value for executors."""

    def solve(cross_products, num_observations):
        values = map(Fraction, cross_products)
        matrix = [
            [next(values) for _ in range(num_features + 1)]
            for _ in range(num_features + 1)
        ]
        fitted_indices = []
        # The sweep operator (Goodnight, 1979) computes the inverse, coefficients and RSS in place.
        for k in range(num_features):
            if pivot := matrix[k][k]:
                fitted_indices.append(k)
                matrix[k] = [value / pivot for value in matrix[k]]
                for i in set(range(num_features + 1)) - {k}:
                    factor = matrix[i][k]
                    matrix[i] = [a - factor * b for a, b in zip(matrix[i], matrix[k])]
                    matrix[i][k] = -factor / pivot
                matrix[k][k] = 1 / pivot
        rss = matrix[num_features][num_features]
        dof = num_observations - len(fitted_indices)
        coefficients = [None] * num_features
        std_errors = [None] * num_features
        for k in fitted_indices:
            coefficients[k] = float(matrix[k][num_features])
            std_errors[k] = float(matrix[k][k] * rss / dof) ** 0.5 if dof else None
        return coefficients, std_errors, float(rss / num_observations) ** 0.5

    return solve
