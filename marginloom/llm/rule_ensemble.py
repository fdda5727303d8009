"""A sparse rule ensemble (Friedman and Popescu, 2008), fitted on an in-memory sample.

Every path from the root of a boosted tree is a candidate rule. Lasso selects a sparse subset.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

Features = Mapping[str, np.ndarray]

_SHRINKAGE = 0.1
_MIN_LEAF_ROWS = 2
_NEWTON_STEPS = 30
_SWEEPS_PER_STEP = 50
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features: Features | Column) -> np.ndarray | Column:
    """Check whether all of a rule's conditions hold, given feature arrays or a Spark struct."""
    predicates = (
        (
            features[c.feature] > c.threshold
            if c.above
            else features[c.feature] <= c.threshold
        )
        for c in rule
    )
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of label 1 as the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @property
    def features(self) -> list[str]:
        return sorted(
            {condition.feature for rule in self.weights for condition in rule}
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a Spark expression over a struct of features."""
        terms = (
            when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: Features,
    labels: np.ndarray,
    num_trees: int = 60,
    max_depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. If either class is absent, use only the smoothed base rate."""
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    paths = _generate_boosted_rules(
        features, labels, prior, num_trees, max_depth, np.random.default_rng(seed)
    )
    # Deduplicate rules that match the same rows, keeping the shortest.
    by_mask = {
        evaluate_rule(rule, features).tobytes(): rule
        for rule in sorted(paths, key=len)[::-1]
    }
    rules = sorted(by_mask.values(), key=len)
    intercept, *weights = fit_lasso(
        [evaluate_rule(rule, features) for rule in rules], labels, penalty
    )
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def _generate_boosted_rules(
    features: Features,
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield gradient-boosted tree paths, sampling 50% of rows per tree and features per split."""
    log_odds = np.full(len(labels), prior)
    names = sorted(features)
    for _ in range(num_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessian = probs * (1 - probs)
        sample_mask = rng.random(len(labels)) < 0.5
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            rows = node_mask & sample_mask
            candidates = (
                rng.permutation(names)[: len(names) // 2 + 1]
                if len(path) < max_depth
                else []
            )
            split = _find_best_split(
                {str(n): features[n][rows] for n in candidates}, residuals[rows]
            )
            for condition in split:
                yield (*path, condition)
                nodes.append(
                    (
                        (*path, condition),
                        node_mask & evaluate_rule((condition,), features),
                    )
                )
            if not split:
                log_odds[node_mask] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessian[rows].sum() + 1)
                )


def _find_best_split(features: Features, residuals: np.ndarray) -> Sequence[Condition]:
    """Return both conditions of the split that most reduces variance, or ``()`` if none does."""
    n = len(residuals)
    if n < 2 * _MIN_LEAF_ROWS:
        return ()
    n_left = np.arange(1, n)
    is_valid = np.minimum(n_left, n - n_left) >= _MIN_LEAF_ROWS
    best_gain, best_split = _TOLERANCE, ()
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
        gains = (
            left_sums**2
            * n
            / (n_left * (n - n_left))
            * is_valid
            * (np.diff(sorted_values) > 0)
        )
        index = gains.argmax()
        if gains[index] > best_gain:
            best_gain = gains[index]
            threshold = float(sorted_values[index : index + 2].mean())
            best_split = Condition(name, False, threshold), Condition(
                name, True, threshold
            )
    return best_split


def fit_lasso(
    columns: Sequence[np.ndarray], labels: np.ndarray, penalty: float
) -> list[float]:
    """Fit an L1-regularized logistic regression and return the intercept followed by the weights.

    The objective is the mean log-loss plus ``penalty`` times the L1 norm of the weights. Each Newton
    step is solved by coordinate descent, followed by a backtracking line search.
    """
    design = np.column_stack([np.ones(len(labels)), *columns])
    penalties = np.r_[0, np.full(len(columns), penalty)]

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds) + penalties @ abs(
            weights
        )

    weights = np.zeros(len(penalties))
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        scaled = (
            design * np.sqrt((probs * (1 - probs) + _TOLERANCE) / len(labels))[:, None]
        )
        gradient = design.T @ (probs - labels) / len(labels)
        new_weights = _coordinate_descent(
            weights, gradient, scaled.T @ scaled, penalties
        )
        previous_loss = compute_loss(weights)
        while compute_loss(new_weights) > previous_loss + _TOLERANCE:
            new_weights = (new_weights + weights) / 2
        weights = new_weights
        if previous_loss - compute_loss(weights) < _TOLERANCE:
            break
    return weights.tolist()


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_SWEEPS_PER_STEP):
        for j in np.flatnonzero((weights != 0) | (abs(gradient) > penalties)):
            rho = weights[j] * hessian[j, j] - gradient[j]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
            gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
