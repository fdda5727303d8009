"""Model queries, computed from an input folder or stored marts.

Scores, error metrics and sketches are stored under ``target``, or in the shared scratch folder.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginloom.analyses.customers import flag_repeat_customers
from marginloom.analyses.orders import aggregate_orders
from marginloom.models import (
    holdouts,
    incrementality,
    reserve,
    return_effects,
    sketches,
)
from marginloom.models.classifier import compute_brier_scores
from marginloom.models.freight import fit_freight_tariff
from marginloom.models.repeat_purchase import score_repeat_purchase
from marginloom.models.return_risk import score_return_risk
from marginloom.plans.store import MartStore, open_warehouse
from marginloom.sources.inputs import InputFolder

log = logging.getLogger(__name__)

_SKETCH_GRAINS = {
    "month_channel_category": ("month_start", "channel", "category"),
    "month_channel": ("month_start", "channel"),
    "channel": ("channel",),
    "category": ("category",),
    "total": (),
}

_SALE_COLUMNS = ("order_line_key", "order_date", "category")


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct order and customer counts at five grains from stored HLL sketches."""
    fact = open_warehouse(spark, data_dir).fct_order_lines
    table = MartStore.at(spark, target).table("distinct_sketches")
    stored_sketches = table.replace(sketches.build_hll_sketches(fact))
    return sketches.roll_up_sketches(stored_sketches, _SKETCH_GRAINS)


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of cm2 per order by year, channel and zone."""
    fact = open_warehouse(spark, data_dir).fct_order_lines
    return sketches.compute_margin_quantiles(aggregate_orders(fact))


def open_returns_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate future refunds on sales still within the return window."""
    marts = open_warehouse(spark, data_dir).materialized(
        fct_order_lines=(*_SALE_COLUMNS, "discounted_revenue", "refund_amount")
    )
    return reserve.estimate_returns_reserve(
        marts.fct_order_lines, marts.stage_returns, marts.policy.periods
    )


def adjusted_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's return rate, adjusted for channel mix."""
    fact = open_warehouse(spark, data_dir).fct_order_lines
    return return_effects.fit_adjusted_return_rates(fact)


def return_risk_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on prior years and predict return probability for the fiscal year's settled lines."""
    features = (
        "sku",
        "acquisition_channel_key",
        "sales_channel",
        "quantity",
        "discount_rate",
    )
    marts = open_warehouse(spark, data_dir).materialized(
        fct_order_lines=(*_SALE_COLUMNS, *features, "has_return")
    )
    periods = marts.policy.periods
    last_year_end = date(periods.fiscal_year - 1, 12, 31)
    scored = score_return_risk(
        marts.fct_order_lines, last_year_end, periods.settled_until
    )
    return _publish_scores(
        scored, "return_risk", "has_return", "return_probability", target
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict repeat purchases for recent customers, holding out the last fully observed year."""
    marts = open_warehouse(spark, data_dir).with_headers()
    periods = marts.policy.periods
    outcomes = flag_repeat_customers(marts.conform_orders, marts.first_orders, periods)
    train_until = date(periods.observed_until.year - 1, 12, 31)
    scored = score_repeat_purchase(outcomes, marts.conform_orders, train_until)
    return _publish_scores(
        scored, "repeat_purchase", "repeated", "repeat_probability", target
    )


def freight_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the carrier's zone and weight rates from each year's freight bills."""
    return fit_freight_tariff(open_warehouse(spark, data_dir).conform_orders)


def spend_incrementality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental revenue from each channel's ad spend, with budget advice."""
    marts = open_warehouse(spark, data_dir)
    promo_windows = marts.inputs["promo_windows"]
    channel_days = incrementality.aggregate_channel_days(
        marts.fct_order_lines, marts.fct_ad_spend, promo_windows
    )
    return incrementality.estimate_spend_incrementality(
        channel_days, marts.policy.channels
    )


def holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tested channel's incremental ROAS for each holdout test."""
    inputs = InputFolder(spark, data_dir)
    return holdouts.holdout_lift(
        inputs["holdout_tests"], inputs["holdout_markets"], inputs["holdout_days"]
    )


def _publish_scores(
    scored: DataFrame,
    model_name: str,
    label_col: str,
    probability_col: str,
    target: str | None,
) -> DataFrame:
    store = MartStore.at(scored.sparkSession, target)
    scores = store.table(f"{model_name}_scores").replace(scored)
    metrics = store.table(f"{model_name}_accuracy").replace(
        compute_brier_scores(scores, label_col, probability_col)
    )
    log.info("%s on held-out rows: %s", model_name, metrics.first().asDict())
    return scores.drop("baseline")
