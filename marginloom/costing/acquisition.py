"""Daily spend for acquisition channels priced by contract rather than by auction."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from marginloom.functions.expressions import literal, map_lookup, named_columns
from marginloom.functions.money import if_positive, money, decimal_divide, total_or_zero
from marginloom.operators.joins import union_by_name
from marginloom.policy import Channels

_DAYS_PER_MONTH = Decimal("30.4")


def aggregate_daily_acquisition(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate source-reported new customers and checkout revenue by day and channel."""
    channel = "acquisition_channel AS channel"
    new_customers = customers.selectExpr(
        "reported_first_order_date AS activity_date", channel, "1 AS new"
    )
    order_revenue = orders.selectExpr(
        "order_date AS activity_date", channel, "order_net_revenue"
    )
    return (
        union_by_name([new_customers, order_revenue])
        .filter("activity_date IS NOT NULL AND channel IS NOT NULL")
        .groupBy("activity_date", "channel")
        .agg(
            *named_columns(
                new_customers="count(new)",
                checkout_revenue=total_or_zero("order_net_revenue"),
            )
        )
    )


def with_contract_spend(daily_acquisition: DataFrame, channels: Channels) -> DataFrame:
    """Add ``contract_spend``: affiliate commission or prorated monthly fee; null if none is due."""
    rate = channels.affiliate_commission + channels.affiliate_network_fee
    commission = money(f"checkout_revenue * {rate}")
    daily_fee = decimal_divide(
        map_lookup("channel", channels.monthly_fees, 0), str(_DAYS_PER_MONTH), 2
    )
    spend = f"IF(channel = {literal(channels.affiliate)}, {commission}, {daily_fee})"
    return daily_acquisition.selectExpr("*", f"{if_positive(spend)} AS contract_spend")
