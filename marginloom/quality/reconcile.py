"""Reconcile warehouse metrics against control totals.

Catches double-counted or dropped revenue, which key and accepted-value tests do not detect.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame

from marginloom.analyses.products import get_lowest_cm2_skus
from marginloom.functions.expressions import literal, map_lookup, named_columns
from marginloom.functions.money import or_zero, ratio, total, totals
from marginloom.operators.joins import merge_aggregates
from marginloom.plans.parallel import map_in_parallel
from marginloom.plans.store import MartStore
from marginloom.plans.warehouse import Warehouse
from marginloom.policy import Policy
from marginloom.quality import controls
from marginloom.quality.audits import quality_disclosure
from marginloom.quality.outcome import Outcome
from marginloom.sources.scratch import checkpoint

log = logging.getLogger(__name__)

_REVENUE = ("gross_revenue", "discounted_revenue", "net_revenue", "refund_amount")
YEARLY_AMOUNTS = (*_REVENUE, "cogs", "cm1", "cm2")

_EXACT_METRICS = (
    "order_lines",
    "orders",
    "customers",
    *_REVENUE,
    "affiliate_ad_spend",
    "total_ad_spend",
)
_COSTED_METRICS = ("cogs", "cm1", "cm2", "worst_cm1", "worst_cm2", "affiliate_cm2")


def reconcile_marts(
    marts: Warehouse, store: MartStore, reference: Warehouse | None = None
) -> Outcome:
    """Compare 15 mart metrics with the reference data and write the ``reconciliation`` table.

    ``reference`` holds trusted tables with the same schemas as the exports. Returns quarantined by
    the warehouse are excluded from it, since that variance is reported separately and should not
    require a wider tolerance. If ``reference`` is omitted, the marts' own inputs are used unfiltered.

    Also writes informational tables that do not affect the outcome: ``worst_sku_agreement``,
    ``quality_disclosure`` and, if ``reference`` is given, ``quarantine_impact``, which holds the
    reference cm2 with and without the quarantined returns.
    """
    if reference:
        _report_hidden_returns(reference, marts.quarantine_returns, store)
        valid_returns = reference.stage_returns.join(
            marts.quarantine_returns, "return_id", "left_anti"
        )
        reference = reference.using(stage_returns=valid_returns)
    reference = reference or marts
    policy = marts.policy
    control_lines = controls.control_line_margins(
        controls.booked(reference.stage_order_lines), reference.stage_returns
    )
    fact_lines = marts.fct_order_lines.select(
        "*", *named_columns(order_year="year(order_date)")
    )
    queries = {
        "control_skus": _aggregate_by_sku(control_lines, policy),
        "mart_skus": _aggregate_by_sku(fact_lines, policy),
        "control_totals": _compute_control_totals(reference, policy),
        "mart_totals": _compute_mart_totals(marts),
        "disclosure": quality_disclosure(
            fact_lines, marts.dim_product, marts.cleaning_summary
        ),
    }
    aggregates = map_in_parallel(
        marts.spark, lambda name: checkpoint(queries[name]), queries
    )
    tolerances = {
        **dict.fromkeys(_EXACT_METRICS, policy.tolerances.exact_metric),
        **dict.fromkeys(_COSTED_METRICS, policy.tolerances.costed_metric),
    }
    results = {
        "reconciliation": compare_metrics(
            _compute_metrics(
                aggregates["control_skus"], aggregates["control_totals"], policy
            ),
            _compute_metrics(
                aggregates["mart_skus"], aggregates["mart_totals"], policy
            ),
            tolerances,
        ),
        "worst_sku_agreement": compare_keys(
            _get_worst_skus(aggregates["control_skus"], policy),
            _get_worst_skus(aggregates["mart_skus"], policy),
            "sku",
        ),
        "quality_disclosure": aggregates["disclosure"],
    }
    saved_tables = store.replace_all(results)
    worst_skus_match = (
        saved_tables["worst_sku_agreement"].filter("in_expected != in_actual").isEmpty()
    )
    log.info("both sides pick the same worst SKUs: %s", worst_skus_match)
    log.info("cleaning: %s", saved_tables["quality_disclosure"].first().asDict())
    return Outcome.of_checks("reconcile_marts", saved_tables["reconciliation"])


def _report_hidden_returns(
    reference: Warehouse, quarantined_returns: DataFrame, store: MartStore
) -> None:
    orders = controls.booked(reference.stage_orders)
    lines = reference.stage_order_lines
    impact = controls.quarantine_impact(
        orders, lines, reference.stage_returns, quarantined_returns
    )
    saved_impact = store.table("quarantine_impact").replace(impact)
    impact_totals = saved_impact.agg(
        *totals("cm2_with_all_returns", "cm2_without_quarantined")
    )
    log.info("the books and the quarantine: %s", impact_totals.first().asDict())


def compare_metrics(
    expected: DataFrame, actual: DataFrame, tolerances: Mapping[str, Decimal]
) -> DataFrame:
    """Compare two single-row DataFrames and return one row per metric. Null metrics fail.

    ``tolerances`` maps each metric to its allowed relative variance. When the expected value is 0,
    the variance is the unscaled difference.
    """

    def unpivot_metrics(metrics: DataFrame, value_column: str) -> DataFrame:
        return metrics.unpivot([], list(tolerances), "metric", value_column)

    denominator = "IF(expected = 0, 1, abs(expected))"
    tolerance_expr = map_lookup("metric", tolerances)
    comparison = merge_aggregates(
        unpivot_metrics(expected, "expected"),
        unpivot_metrics(actual, "actual"),
        on=["metric"],
    )
    return comparison.select(
        "*",
        *named_columns(
            variance=ratio("actual - expected", denominator),
            allowed=f"double({tolerance_expr})",
            status=f"IF(abs(actual - expected) <= {tolerance_expr} * {denominator}, 'PASS', 'FAIL')",
        ),
    )


def compare_keys(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Return every key in either DataFrame, with ``in_expected`` and ``in_actual`` flags."""
    return merge_aggregates(
        expected.selectExpr(key, "TRUE AS in_expected", "FALSE AS in_actual"),
        actual.selectExpr(key, "FALSE AS in_expected", "TRUE AS in_actual"),
        on=[key],
    )


def _aggregate_by_sku(lines: DataFrame, policy: Policy) -> DataFrame:
    year_filter = f"FILTER (WHERE order_year = {policy.periods.fiscal_year})"
    return lines.groupBy("sku").agg(
        *named_columns(
            lines="count(*)",
            quantity="sum(quantity)",
            cm1=total("cm1"),
            cm2=total("cm2"),
        ),
        *named_columns(
            **{
                f"yearly_{amount}": f"sum({amount}) {year_filter}"
                for amount in YEARLY_AMOUNTS
            }
        ),
    )


def _get_worst_skus(sku_totals: DataFrame, policy: Policy) -> DataFrame:
    return get_lowest_cm2_skus(
        sku_totals,
        policy.thresholds.all_time_min_units,
        policy.thresholds.worst_sku_count,
    )


def _compute_metrics(
    sku_totals: DataFrame, other_totals: DataFrame, policy: Policy
) -> DataFrame:
    yearly_exprs = {amount: f"sum(yearly_{amount})" for amount in YEARLY_AMOUNTS}
    metrics = merge_aggregates(
        sku_totals.agg(*named_columns(order_lines="sum(lines)", **yearly_exprs)),
        _get_worst_skus(sku_totals, policy).agg(
            *named_columns(worst_cm1="sum(cm1)", worst_cm2="sum(cm2)")
        ),
        other_totals,
    )
    return metrics.select(
        *named_columns(**{name: or_zero(name) for name in metrics.columns})
    )


def _compute_control_totals(reference: Warehouse, policy: Policy) -> DataFrame:
    affiliate_channel = literal(policy.channels.affiliate)
    orders = controls.control_order_margins(
        controls.booked(reference.stage_orders),
        reference.stage_order_lines,
        reference.stage_returns,
    )
    return merge_aggregates(
        orders.selectExpr(
            "count(*) AS orders",
            "count(DISTINCT customer_key) AS customers",
            f"sum(cm2) FILTER (WHERE channel = {affiliate_channel}) AS affiliate_cm2",
        ),
        reference.stage_ad_spend.selectExpr(
            f"sum(spend) FILTER (WHERE channel_key = {affiliate_channel}) AS affiliate_ad_spend",
            "sum(spend) AS total_ad_spend",
        ),
    )


def _compute_mart_totals(marts: Warehouse) -> DataFrame:
    is_affiliate = (
        f"acquisition_channel_key = {literal(marts.policy.channels.affiliate)}"
    )
    return merge_aggregates(
        marts.fct_order_lines.selectExpr("count(DISTINCT order_id) AS orders"),
        marts.dim_customer.selectExpr("count(*) AS customers"),
        marts.fct_channel_economics_monthly.selectExpr(
            f"sum(cm2) FILTER (WHERE {is_affiliate}) AS affiliate_cm2",
            f"sum(ad_spend) FILTER (WHERE {is_affiliate}) AS affiliate_ad_spend",
            "sum(ad_spend) AS total_ad_spend",
        ),
    )
