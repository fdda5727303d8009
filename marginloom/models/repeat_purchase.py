"""Repeat purchase prediction for new customers, used to evaluate cohorts before they mature."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from marginloom.functions.expressions import literal
from marginloom.functions.money import ratio
from marginloom.models.classifier import Classifier
from marginloom.sources.scratch import materialize

_DISCOUNT = ratio("order_gross_revenue - order_net_revenue", "order_gross_revenue")

# All features come from the first order's header and are available at checkout.
_FEATURES = {
    "channel": "acquisition_channel",
    "storefront": "sales_channel",
    "discount": f"round(least(greatest({_DISCOUNT}, 0), 1), 1)",
    "log_value": "round(ln(greatest(order_net_revenue, 1) / 100))",
}


def score_repeat_purchase(
    outcomes: DataFrame, orders: DataFrame, train_until: date
) -> DataFrame:
    """Train on customers acquired through ``train_until`` and score those acquired later.

    ``outcomes`` holds first orders labeled with ``repeated``. Returns ``customer_key``,
    ``repeated`` (if known), ``repeat_probability`` and ``baseline`` (the training repeat rate).
    """
    order_features = orders.selectExpr(
        "order_id AS first_order_id",
        "sales_channel",
        "order_gross_revenue",
        "order_net_revenue",
    )
    customers = materialize(outcomes.join(order_features, "first_order_id"))
    is_training = f"first_order_date <= {literal(train_until)}"
    train_df = customers.filter(f"{is_training} AND repeated IS NOT NULL")
    classifier = Classifier.fit(train_df, "repeated", _FEATURES)
    return classifier.score(
        customers.filter(f"NOT {is_training}"), "repeat_probability"
    ).selectExpr(
        "customer_key",
        "repeated",
        "repeat_probability",
        f"{literal(classifier.base_rate)} AS baseline",
    )
