"""Return probability prediction for order lines, using features available at checkout."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from marginloom.functions.expressions import literal, named_columns
from marginloom.models.classifier import Classifier
from marginloom.operators.joins import lookup
from marginloom.sources.scratch import materialize

# Smoothing prior: at this many expected returns, SKU and category history have equal weight.
_PRIOR_RETURNS = 20

_FEATURES = {
    "category": "category",
    "channel": "acquisition_channel_key",
    "storefront": "sales_channel",
    "log_quantity": "round(ln(greatest(quantity, 1)), 1)",
    "discount": "double(round(least(greatest(discount_rate, 0), 1), 1))",
    "sku_lift": "round(ln(sku_lift), 1)",
}


def score_return_risk(
    fact: DataFrame, train_until: date, score_until: date
) -> DataFrame:
    """Train on lines sold through ``train_until`` and score later lines through ``score_until``.

    Returns ``order_line_key``, the ``has_return`` label, ``return_probability`` and ``baseline``
    (the category's line return rate in training). Scans the order line fact several times.
    """
    train_df = fact.filter(f"order_date <= {literal(train_until)}")
    scoring_df = fact.filter(
        f"order_date > {literal(train_until)} AND order_date <= {literal(score_until)}"
    )
    category_rates = materialize(
        train_df.groupBy("category").agg(
            *named_columns(category_rate="avg(int(has_return))")
        )
    )
    sku_stats = materialize(
        train_df.groupBy("sku", "category")
        .agg(*named_columns(lines="count(*)", returned="count_if(has_return)"))
        .transform(lookup, category_rates, "category", "inner")
        .groupBy("sku")
        .agg(
            *named_columns(
                observed="sum(returned)", expected="sum(lines * category_rate)"
            )
        )
    )

    def with_sku_lift(
        lines: DataFrame, excluded_observed: str, excluded_expected: str
    ) -> DataFrame:
        lift = f"""(coalesce(observed, 0) - {excluded_observed} + {_PRIOR_RETURNS})
            / (coalesce(expected, 0) - {excluded_expected} + {_PRIOR_RETURNS})"""
        enriched_lines = lookup(
            lookup(lines, category_rates, "category"), sku_stats, "sku"
        )
        return enriched_lines.select("*", *named_columns(sku_lift=lift))

    # Leave-one-out encoding: exclude each training line from its SKU stats to avoid target leakage.
    encoded_train_df = with_sku_lift(
        train_df,
        "int(has_return AND category IS NOT NULL)",
        "coalesce(category_rate, 0)",
    )
    classifier = Classifier.fit(encoded_train_df, "has_return", _FEATURES)
    return classifier.score(
        with_sku_lift(scoring_df, "0", "0"), "return_probability"
    ).selectExpr(
        "order_line_key",
        "has_return",
        "return_probability",
        f"coalesce(category_rate, {literal(classifier.base_rate)}) AS baseline",
    )
