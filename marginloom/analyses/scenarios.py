"""What-if scenarios that estimate the value of each margin recovery lever.

Scenarios start from the report's rounded metrics so that readers can reproduce them by hand. Each
returns at most one row of exact values, which ``recovery_scenarios`` rounds once at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.analyses.orders import top_discount_band
from marginloom.functions.expressions import named_columns, value_where
from marginloom.functions.money import decimal_divide, ratio
from marginloom.operators.joins import merge_aggregates
from marginloom.policy import Thresholds


def simulate_return_reduction(
    sku_comparison: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Estimate the savings from reducing the worst SKUs' return rate to the target."""
    avoidable_returns = f"units * (return_rate - {thresholds.target_return_rate})"
    return sku_comparison.filter("segment = 'worst'").select(
        *named_columns(
            avoidable_returns=avoidable_returns,
            return_fix_value=f"{avoidable_returns} * cost_per_return",
        )
    )


def simulate_delisting(sku_comparison: DataFrame) -> DataFrame:
    """Estimate the impact of delisting the worst SKUs.

    This is an alternative to reducing their returns, so it is excluded from the recovery total.
    """
    return sku_comparison.filter("segment = 'worst'").select(
        *named_columns(delist_loss_ended="-cm2", delist_revenue_lost="net_revenue")
    )


def discount_cap(
    segment: DataFrame, margin_matrix: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Estimate the gain from capping deep discounts, net of the margin on lost conversions."""
    margin_at_risk = margin_matrix.filter(
        f"discount_band = '{top_discount_band(thresholds)}'"
    ).agg(*named_columns(deep_cm2="coalesce(sum(orders * cm2_per_order), 0)"))
    loss_rate = thresholds.conversion_loss
    return merge_aggregates(segment, margin_at_risk).select(
        *named_columns(
            discount_cap_value=f"{1 - loss_rate} * recoverable_gross - {loss_rate} * deep_cm2"
        )
    )


def simulate_channel_parity(scorecard: DataFrame, channel: str, peer: str) -> DataFrame:
    """Estimate the change in cm3 if ``channel`` matched the cm3 margin of ``peer``."""
    peer_margin = value_where("cm3_margin", channel=peer)
    revenue, cm3 = (
        value_where(metric, channel=channel) for metric in ("net_revenue", "cm3")
    )
    return scorecard.agg(
        *named_columns(channel_parity_value=f"{peer_margin} * {revenue} - {cm3}")
    )


def recovery_scenarios(
    scenarios: list[DataFrame], headline: DataFrame, years: int = 1
) -> DataFrame:
    """Combine the scenarios into one row, in whole dollars per year, with the total's share of cm3.

    ``years`` is the length of the period that the scenarios cover.
    """
    metrics = (
        "avoidable_returns",
        "return_fix_value",
        "delist_loss_ended",
        "delist_revenue_lost",
        "discount_cap_value",
        "channel_parity_value",
        "total_recovery",
    )
    total_recovery = "return_fix_value + discount_cap_value + channel_parity_value"
    return (
        merge_aggregates(*scenarios, headline.select("cm3"))
        .select("*", *named_columns(total_recovery=total_recovery))
        .select(
            "cm3",
            *named_columns(
                **{metric: decimal_divide(metric, str(years), 0) for metric in metrics}
            ),
        )
        .select(*metrics, *named_columns(share_of_cm3=ratio("total_recovery", "cm3")))
    )
