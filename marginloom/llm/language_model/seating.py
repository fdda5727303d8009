"""Conditional distributions for Gibbs sampling of Chinese restaurant processes.

Predictions depend on a seating arrangement only through each dish's table count, so only those
counts are sampled. A restaurant with C customers and T tables, of which c and t have the dish w,
has probability

    (a + d) (a + 2 d) ... (a + (T - 1) d) / ((a + 1) ... (a + C - 1)) * product of S(c, t) G(w)^t

for strength a, discount d, parent distribution G and generalized Stirling numbers S. Given one
auxiliary gamma variable per restaurant, its dishes are independent and can be resampled in parallel.

S(c, t) is (c - 1)! / (t - 1)! times the coefficient of z^(c - 1) in s^(d - 1) f^(t - 1), where
s = 1 - z and f = (1 - s^d) / d. The two factors correspond to the first customer's table and the
remaining tables. For large c, the coefficient is computed with a saddle-point approximation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np

# Hyperparameter grid for discount and strength, with a uniform prior.
DISCOUNTS = np.linspace(0.02, 0.98, 25)
STRENGTHS = 2.0 ** np.arange(-2, 21)
# Largest customer count in the Stirling lookup table; larger counts use a saddle-point approximation.
_STIRLING_TABLE_SIZE = 128
_EPSILON = 1e-12


@dataclass(frozen=True)
class PitmanYorParams:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float = 0.8
    strength: float = 1.0

    @classmethod
    def draw(
        cls, log_likelihoods: np.ndarray, rng: np.random.Generator
    ) -> PitmanYorParams:
        """Sample the hyperparameters, given the log-likelihood of every grid point."""
        grid_idx = (log_likelihoods + rng.gumbel(size=len(log_likelihoods))).argmax()
        discount_idx, strength_idx = divmod(grid_idx, len(STRENGTHS))
        return cls(float(DISCOUNTS[discount_idx]), float(STRENGTHS[strength_idx]))

    def first_tables(self, customers: np.ndarray) -> np.ndarray:
        """Return initial table counts based on their expected power-law growth."""
        return np.floor(customers**self.discount).astype(np.int64)

    def draw_openness(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary gamma variable (new-table weight) given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count t with probability proportional to S(customers, t) weight^t."""
        tables = np.ones(len(customers), np.int64)
        capped_counts = np.minimum(customers, _STIRLING_TABLE_SIZE + 1).astype(np.uint8)
        order = np.argsort(capped_counts, kind="stable")
        *size_buckets, frequent_idx = np.split(
            order,
            np.searchsorted(capped_counts[order], range(1, _STIRLING_TABLE_SIZE + 2)),
        )
        log_stirling = _log_stirling_table(self.discount)
        for size, dish_idx in enumerate(size_buckets):
            if size > 1 and len(dish_idx):
                counts = np.arange(1, size + 1)[:, None]
                log_probs = log_stirling[size, counts] + counts * np.log(
                    weights[dish_idx]
                )
                cum_weights = np.exp(log_probs - log_probs.max(axis=0)).cumsum(axis=0)
                tables[dish_idx] += (
                    cum_weights < cum_weights[-1] * rng.random(len(dish_idx))
                ).sum(axis=0)
        tables[frequent_idx] += self._draw_further_tables(
            customers[frequent_idx], weights[frequent_idx], rng
        )
        return tables

    def _draw_further_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample tables beyond the first for frequent dishes from a moment-matched beta-binomial."""
        mean, variance = self._moments(customers, weights)
        trials = np.minimum(
            np.ceil(mean**2 / np.maximum(mean - variance, _EPSILON)), customers - 1
        )
        prob = np.clip(mean / trials, _EPSILON, 1 - _EPSILON)
        overdispersion = variance / (trials * prob * (1 - prob)) - 1
        concentration = np.maximum(
            (trials - 1) / np.maximum(overdispersion, _EPSILON) - 1, 1
        )
        prob = rng.beta(concentration * prob, concentration * (1 - prob))
        return rng.binomial(trials.astype(np.int64), prob)

    def _moments(
        self, customers: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and variance as log-weight derivatives of the log partition function.

        The leading term is differentiated analytically and the density factor by finite differences.
        """
        d, step = self.discount, 0.05
        perturbed_weights = weights * np.exp([[-step], [0], [step]])
        s = _bisect_decreasing(
            lambda s: (1 - s) * ((1 - d) / s + perturbed_weights * s ** (d - 1)),
            customers - 1,
        )
        first_mean = (1 - d) * (1 - s) / s
        rest_mean = perturbed_weights * (1 - s) * s ** (d - 1)
        kappa2 = first_mean / s + rest_mean * (1 + first_mean)
        kappa3 = first_mean * (2 - s) / s**2 + rest_mean * (
            (1 + first_mean) ** 2 + first_mean / s
        )
        lower, middle, upper = _log_density_at_mean(kappa2, kappa3)
        leading_term = weights * -np.expm1(d * np.log(s[1])) / d
        mean = leading_term + (upper - lower) / (2 * step)
        variance = (
            leading_term
            - rest_mean[1] ** 2 / kappa2[1]
            + (upper - 2 * middle + lower) / step**2
        )
        return np.maximum(mean, _EPSILON), variance


def dish_log_likelihood(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the sum of log S(c, t) over dishes at each grid point, up to a constant."""
    is_tabulated = customers <= _STIRLING_TABLE_SIZE
    dim = _STIRLING_TABLE_SIZE + 1
    histogram = np.bincount(
        customers[is_tabulated] * dim + tables[is_tabulated], minlength=dim * dim
    )
    nonzero_idx = np.flatnonzero(histogram)
    exact = [
        _log_stirling_table(d).ravel()[nonzero_idx] @ histogram[nonzero_idx]
        for d in DISCOUNTS.tolist()
    ]
    needs_approx = ~is_tabulated & (tables < customers)
    total = exact + _log_stirling_saddle(
        customers[needs_approx], tables[needs_approx]
    ).sum(axis=1)
    return np.repeat(total, len(STRENGTHS))


def restaurant_log_likelihood(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the log-likelihood term for the totals of non-empty restaurants at each grid point."""
    d = DISCOUNTS[:, None, None]
    s = STRENGTHS[None, :, None]
    sizes, size_freqs = np.unique(customers, return_counts=True)
    counts, count_freqs = np.unique(tables, return_counts=True)
    log_numerator = (
        (counts - 1) * np.log(d) + _log_gamma(s / d + counts) - _log_gamma(s / d + 1)
    )
    log_denominator = _log_gamma(s + sizes) - _log_gamma(s + 1)
    return (log_numerator @ count_freqs - log_denominator @ size_freqs).ravel()


@cache
def _log_stirling_table(discount: float) -> np.ndarray:
    """Tabulate log S(c, t) using S(c + 1, t) = S(c, t - 1) + (c - discount * t) S(c, t)."""
    table = np.full((_STIRLING_TABLE_SIZE + 1, _STIRLING_TABLE_SIZE + 1), -np.inf)
    table[1, 1] = 0
    for c in range(1, _STIRLING_TABLE_SIZE):
        t = np.arange(1, c + 1)
        table[c + 1, t] = table[c, t] + np.log(c - discount * t)
        table[c + 1, t + 1] = np.logaddexp(table[c + 1, t + 1], table[c, t])
    return table


def _log_stirling_saddle(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Approximate log S(c, t) per discount, omitting the constant term log((c - 1)! / (t - 1)!)."""
    d, extra_tables = DISCOUNTS[:, None], tables - 1

    def mean_table_size(s: np.ndarray) -> np.ndarray:
        return d * (1 - s) / (s * np.expm1(-d * np.log(s)))

    s = _bisect_decreasing(
        lambda s: (1 - d) * (1 - s) / s + extra_tables * mean_table_size(s),
        customers - 1,
    )
    size = mean_table_size(s)
    first_mean = (1 - d) * (1 - s) / s
    moment2 = size * (1 + first_mean)
    moment3 = size * ((1 + first_mean) ** 2 + first_mean / s)
    kappa2 = first_mean / s + extra_tables * np.maximum(moment2 - size**2, 0)
    kappa3 = first_mean * (2 - s) / s**2 + extra_tables * np.maximum(
        moment3 - 3 * moment2 * size + 2 * size**3, 0
    )
    return (
        (d - 1) * np.log(s)
        + extra_tables * np.log(-np.expm1(d * np.log(s)) / d)
        - (customers - 1) * np.log1p(-s)
        + _log_density_at_mean(kappa2, kappa3)
    )


def _log_density_at_mean(kappa2: np.ndarray, kappa3: np.ndarray) -> np.ndarray:
    """Return a gamma distribution's log density at its mean, given its second and third cumulants."""
    shape = np.minimum(4 * kappa2 * (kappa2 / kappa3) ** 2, 1e4)
    return (
        (shape - 0.5) * np.log(shape) - shape - _log_gamma(shape) - np.log(kappa2) / 2
    )


def _bisect_decreasing(
    func: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Solve ``func(x) = target`` on (0, 1) for a decreasing function by bisecting the log-odds."""
    log_odds = np.zeros(len(target))
    for step in 16 / 2.0 ** np.arange(36):
        log_odds = log_odds + np.where(
            func(1 / (1 + np.exp(-log_odds))) > target, step, -step
        )
    return 1 / (1 + np.exp(-log_odds))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma for positive x with Stirling's series, evaluated at x + 4 for accuracy."""
    y = x + 4
    series = (
        (y - 0.5) * np.log(y)
        - y
        + np.log(2 * np.pi) / 2
        + (1 - 1 / (30 * y * y)) / (12 * y)
    )
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))
