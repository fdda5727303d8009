"""Channel-adjusted return rates, to distinguish product problems from high-return audiences.

A unit's return probability is modelled as its SKU effect times its channel effect. A prior shrinks
each effect towards the average, which stabilizes small samples and makes the fit identifiable:

    SKU effect     = (returned + prior * overall rate) / (prior + sum of units * channel effect)
    channel effect = (returned + prior) / (prior + sum of units * SKU effect)
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame

from marginloom.functions.expressions import literal, named_columns
from marginloom.operators.joins import lookup, union_by_name
from marginloom.sources.scratch import materialize

# Well above the floating-point error from summing billions of doubles in nondeterministic order.
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 200
# Number of recent iterations used for extrapolation.
_ANDERSON_HISTORY_SIZE = 8


def fit_adjusted_return_rates(fact: DataFrame, prior: int = 20) -> DataFrame:
    """Return the fitted ``effect`` and unit counts for each SKU and each channel.

    Order lines are scanned once and aggregated by SKU and channel. Each iteration solves the SKU
    effects given the channel effects, then the reverse. Both stay in DataFrames throughout.
    """
    has_valid_units = "quantity > 0 AND units_returned BETWEEN 0 AND quantity"
    unit_counts = materialize(
        fact.filter(f"acquisition_channel_key IS NOT NULL AND {has_valid_units}")
        .groupBy("sku", *named_columns(channel="acquisition_channel_key"))
        .agg(
            *named_columns(units="sum(quantity)", units_returned="sum(units_returned)")
        )
    )
    (overall_rate,) = unit_counts.selectExpr(
        "coalesce(sum(units_returned) / sum(units), 0)"
    ).first()

    def solve_effects(
        dimension: str, other_effects: DataFrame, prior_returns: float
    ) -> DataFrame:
        """Solve the effects for ``dimension``, given the other dimension's key and ``effect``."""
        denominator = f"(sum(units * effect) + {prior})"
        return (
            lookup(
                unit_counts,
                other_effects.select(other_effects.columns[0], "effect"),
                other_effects.columns[0],
                "inner",
            )
            .groupBy(dimension)
            .agg(
                *named_columns(
                    units="sum(units)", units_returned="sum(units_returned)"
                ),
                *named_columns(
                    effect=f"(sum(units_returned) + {literal(prior_returns)}) / {denominator}"
                ),
            )
        )

    def solve_sku_effects(log_effects: DataFrame) -> DataFrame:
        return solve_effects(
            "sku",
            log_effects.selectExpr("channel", "exp(guess) AS effect"),
            prior * overall_rate,
        )

    def step(log_effects: DataFrame) -> DataFrame:
        channel_effects = solve_effects(
            "channel", solve_sku_effects(log_effects), prior
        )
        return channel_effects.selectExpr("channel", "ln(effect) AS image")

    sku_effects = materialize(
        solve_sku_effects(
            solve_fixed_point(step, unit_counts.select("channel").distinct())
        )
    )
    effects_by_dimension = {
        "sku": sku_effects,
        "channel": solve_effects("channel", sku_effects, prior),
    }
    return union_by_name(
        df.selectExpr(
            f"'{dimension}' AS kind", f"{dimension} AS member", *df.columns[1:]
        )
        for dimension, df in effects_by_dimension.items()
    )


def solve_fixed_point(
    step: Callable[[DataFrame], DataFrame], keys: DataFrame
) -> DataFrame:
    """Find the fixed point of a contraction using Anderson acceleration (Walker and Ni, 2011).

    An iterate holds one ``guess`` per row of ``keys``, which ``step`` maps to an ``image``. Plain
    fixed-point iteration converges slowly when the prior is weak relative to the data.
    Extrapolating from recent iterates takes about ten iterations instead of hundreds. If the
    residual grows sharply, the solver restarts with an unaccelerated step from the best iterate.

    Only the maximum residual and the residual inner products, a few dozen values, are collected to
    the driver.
    """
    empty_history = named_columns(
        images="CAST(array() AS array<double>)", misses="CAST(array() AS array<double>)"
    )
    iterate = best_iterate = materialize(
        keys.select("*", *named_columns(guess="0D"), *empty_history)
    )
    best_residual = np.inf
    for _ in range(_MAX_ITERATIONS):
        history = materialize(
            iterate.join(step(iterate), keys.columns).selectExpr(
                *keys.columns,
                f"slice(array_prepend(images, image), 1, {_ANDERSON_HISTORY_SIZE}) AS images",
                f"slice(array_prepend(misses, image - guess), 1, {_ANDERSON_HISTORY_SIZE}) AS misses",
            )
        )
        unaccelerated = history.select(
            *keys.columns, *named_columns(guess="images[0]"), *empty_history
        )
        residual, weights = _solve_anderson_weights(history)
        if residual <= _TOLERANCE:
            return unaccelerated.select(*keys.columns, "guess")
        if not residual < 10 * best_residual:
            iterate = best_iterate
            continue
        if residual < best_residual:
            best_iterate = unaccelerated
            best_residual = residual
        correction_terms = (
            f"{literal(w)} * (images[{i}] - images[{i + 1}])"
            for i, w in enumerate(weights)
        )
        correction = " + ".join(["0D", *correction_terms])
        (damping,) = history.selectExpr(f"greatest(1, max(abs({correction})))").first()
        iterate = history.selectExpr(
            "*", f"images[0] - ({correction}) / {literal(damping)} AS guess"
        )
    raise ArithmeticError(f"no fixed point within {_MAX_ITERATIONS} passes")


def _solve_anderson_weights(history: DataFrame) -> tuple[float, list[float]]:
    """Return the latest residual's max norm and its least-squares weights on residual deltas."""
    terms = "transform(misses, (miss, i) -> IF(i = 0, miss, misses[i - 1] - miss))"
    products = "flatten(transform(terms, a -> transform(terms, b -> a * b)))"
    gram_entries = sorted(
        history.selectExpr(f"{terms} AS terms")
        .selectExpr(
            "abs(terms[0]) AS miss", f"posexplode({products}) AS (cell, product)"
        )
        .groupBy("cell")
        .agg(*named_columns(product="sum(product)", miss="max(miss)"))
        .collect()
    )
    if not gram_entries:
        return 0.0, []
    gram = np.array([row.product for row in gram_entries]).reshape(
        isqrt(len(gram_entries)), -1
    )
    scale = 1 / np.sqrt(np.maximum(np.diag(gram)[1:], np.finfo(float).tiny))
    weights = np.linalg.lstsq(
        scale[:, None] * gram[1:, 1:] * scale, gram[1:, 0] * scale
    )[0]
    return gram_entries[0].miss, (weights * scale).tolist()
