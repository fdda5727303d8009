"""Contribution by geography. Limited to cm2 because ad spend cannot be attributed to a state."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.dates import in_year
from marginloom.functions.expressions import named_columns
from marginloom.functions.money import money, decimal_divide, ratio, totals


def zone_gradient(fact: DataFrame, geography: DataFrame, year: int) -> DataFrame:
    """Compute contribution per order by the ship-to state's zone, ignoring the order's own zone."""
    # Each order ships to one state, so distinct order counts are additive across states.
    state_totals = (
        fact.filter(in_year("order_date", year))
        .groupBy("geography_key")
        .agg(
            *named_columns(
                orders="count(DISTINCT order_id)", shipped_lines="count(shipping_cost)"
            ),
            *totals("cm2", "net_revenue", "shipping_cost"),
        )
    )
    return (
        state_totals.join(geography, "geography_key")
        .groupBy("shipping_zone")
        .agg(
            *named_columns(
                orders="sum(orders)",
                cm2_per_order=decimal_divide("sum(cm2)", "sum(orders)", 2),
                cm2_margin=decimal_divide("sum(cm2)", "sum(net_revenue)", 4),
                avg_ship_cost_line=decimal_divide(
                    "sum(shipping_cost)", "sum(shipped_lines)", 2
                ),
            )
        )
    )


def compute_state_contribution(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute contribution by year and state, flagging sales over the sales tax nexus threshold."""
    over_threshold = (
        "(has_state_sales_tax AND discounted_revenue > nexus_threshold_usd) IS TRUE"
    )
    return (
        fact.groupBy(
            *named_columns(order_year="year(order_date)", state_code="geography_key")
        )
        .agg(
            *named_columns(orders="count(DISTINCT order_id)"),
            *totals("discounted_revenue", "cm2"),
        )
        .join(geography, "state_code", "left")
        .select(
            "order_year",
            "state_code",
            "state_name",
            "orders",
            "discounted_revenue",
            "cm2",
            *named_columns(cm2_per_order=ratio("cm2", "orders")),
            "nexus_threshold_usd",
            *named_columns(over_threshold=over_threshold),
        )
    )


def find_nexus_crossings(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Find the first date each year that cumulative sales exceed a taxing state's nexus threshold.

    ``revenue_after_crossing`` is the state's revenue for the rest of that year, which was
    likely subject to sales tax.
    """
    state_year_partition = "PARTITION BY geography_key, year(order_date)"
    return (
        fact.groupBy("geography_key", "order_date")
        .agg(*totals("discounted_revenue"))
        .selectExpr(
            "*",
            f"sum(discounted_revenue) OVER ({state_year_partition} ORDER BY order_date) AS so_far",
            f"sum(discounted_revenue) OVER ({state_year_partition}) AS whole_year",
        )
        .join(geography, "geography_key")
        .filter("has_state_sales_tax AND so_far > nexus_threshold_usd")
        .groupBy(
            *named_columns(order_year="year(order_date)"),
            "state_code",
            "state_name",
            "nexus_threshold_usd",
        )
        .agg(
            *named_columns(
                crossed_on="min(order_date)",
                discounted_revenue=money("max(whole_year)"),
                revenue_after_crossing=money("min_by(whole_year - so_far, order_date)"),
            )
        )
    )
