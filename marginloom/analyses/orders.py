"""Contribution per order, and the impact of discount depth and shipping distance."""

from __future__ import annotations

from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame

from marginloom.functions.dates import in_year
from marginloom.functions.expressions import named_columns
from marginloom.functions.money import (
    decimal_divide,
    ratio,
    round_decimal,
    total_or_zero,
    totals,
)
from marginloom.operators.grains import sum_at_grains
from marginloom.policy import Thresholds
from marginloom.warehouse.dimensions import FIRST_FAR_ZONE, SHIPPING_ZONES, zone_band

_AMOUNTS = ("gross_revenue", "discount", "discounted_revenue", "net_revenue", "cm2")


def aggregate_orders(fact: DataFrame) -> DataFrame:
    """Aggregate the order line fact table to order grain and add the discount depth."""
    return (
        fact.groupBy(
            "order_id",
            "order_date",
            *named_columns(channel="acquisition_channel_key"),
            "shipping_zone",
        )
        .agg(*named_columns(line_count="count(*)"), *totals(*_AMOUNTS))
        .select("*", *named_columns(discount_depth=ratio("discount", "gross_revenue")))
    )


def compute_order_margins(fact: DataFrame, headers: DataFrame) -> DataFrame:
    """Return ``aggregate_orders`` with the header's customer, as an order's lines may disagree."""
    return with_customers(aggregate_orders(fact), headers)


def with_customers(orders: DataFrame, headers: DataFrame) -> DataFrame:
    """Join the order header's ``customer_key`` onto a DataFrame at order grain."""
    return orders.join(
        headers.select("order_id", "customer_key"), "order_id"
    ).selectExpr("order_id", "customer_key", "* EXCEPT (order_id, customer_key)")


def top_discount_band(thresholds: Thresholds) -> str:
    """Return the label of the highest discount band, such as ``31%+``."""
    return f"{thresholds.deep_discount:.0%}+"


def aggregate_discount_bands(
    orders: DataFrame, year: int, thresholds: Thresholds
) -> DataFrame:
    """Aggregate the year's orders by shipping zone and discount band.

    Lower bounds are inclusive; null depths go in the highest band. Already aggregated input is
    returned unchanged, so ``zone_discount_matrix`` and ``deep_discount_segment`` accept it too.
    """
    if "costed_orders" in orders.columns:
        return orders
    band_bounds = (Decimal(0), *thresholds.discount_bands, thresholds.deep_discount)
    when_clauses = " ".join(
        f"WHEN discount_depth < {high} THEN '{100 * low:.0f}-{100 * high - 1:.0f}%'"
        for low, high in pairwise(band_bounds)
    )
    discount_columns = named_columns(
        is_deep=f"discount_depth >= {thresholds.deep_discount}",
        discount_band=f"CASE {when_clauses} ELSE '{top_discount_band(thresholds)}' END",
    )
    excess_discount = f"sum(discount - {thresholds.discount_cap} * gross_revenue)"
    aggregates = named_columns(
        orders="count(*)", costed_orders="count(cm2)", beyond_cap=excess_discount
    )
    return (
        orders.filter(in_year("order_date", year))
        .groupBy("shipping_zone", *discount_columns)
        .agg(*aggregates, *totals("cm2"))
    )


def zone_discount_matrix(
    orders: DataFrame, year: int, thresholds: Thresholds
) -> DataFrame:
    """Compute the year's order count and mean cm2 by zone band and discount band."""
    return (
        aggregate_discount_bands(orders, year, thresholds)
        .groupBy(
            *named_columns(zone_band=zone_band("Z2-Z3", "Z4-Z5", "Z6-Z8")),
            "discount_band",
        )
        .agg(*named_columns(orders="sum(orders)", cm2_per_order=_mean_cm2("TRUE")))
    )


def deep_discount_segment(
    orders: DataFrame, year: int, thresholds: Thresholds
) -> DataFrame:
    """Summarize the year's deep-discount, far-zone orders and the revenue a cap would recover.

    Returns one row. Both means exclude orders left unclassified by a null discount depth or zone.
    """
    is_deep_and_far = f"(is_deep AND shipping_zone >= {FIRST_FAR_ZONE})"
    return aggregate_discount_bands(orders, year, thresholds).agg(
        *named_columns(
            deep_far_orders=f"coalesce(sum(orders) FILTER (WHERE {is_deep_and_far}), 0)",
            deep_far_cm2=_mean_cm2(is_deep_and_far),
            other_cm2=_mean_cm2(f"NOT {is_deep_and_far}"),
            deep_orders="coalesce(sum(orders) FILTER (WHERE is_deep), 0)",
            recoverable_gross=round_decimal(
                "sum(beyond_cap) FILTER (WHERE is_deep)", 0
            ),
        )
    )


def deep_far_quadrants(orders: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compare discount/distance quadrants, and deep discounts by zone, with the blended average."""
    classified_orders = orders.select(
        "*",
        *named_columns(
            is_deep=f"(gross_revenue > 0 AND discount_depth >= {thresholds.deep_discount}) IS TRUE",
            is_far=f"(shipping_zone BETWEEN {FIRST_FAR_ZONE} AND {SHIPPING_ZONES[-1]}) IS TRUE",
        ),
    )
    segment_totals = sum_at_grains(
        classified_orders,
        {
            "quadrant": ("is_deep", "is_far"),
            "deep_zone": ("is_deep", "is_far", "shipping_zone"),
        },
        orders="count(*)",
        discounted_revenue=total_or_zero("discounted_revenue"),
        cm2=total_or_zero("cm2"),
    ).filter("grain = 'quadrant' OR is_deep AND shipping_zone IS NOT NULL")
    total_orders = "sum(IF(grain = 'quadrant', orders, 0)) OVER ()"
    total_cm2 = "sum(IF(grain = 'quadrant', cm2, 0)) OVER ()"
    return segment_totals.select(
        "*",
        *named_columns(
            aov=ratio("discounted_revenue", "orders"),
            cm2_per_order=ratio("cm2", "orders"),
            cm2_share=ratio("cm2", "discounted_revenue"),
            order_share=ratio("orders", total_orders),
            ratio_to_blended=f"try_divide({ratio('cm2', 'orders')}, {ratio(total_cm2, total_orders)})",
        ),
    )


def _mean_cm2(condition: str) -> str:
    filter_clause = f"FILTER (WHERE {condition})"
    return decimal_divide(
        f"sum(cm2) {filter_clause}", f"sum(costed_orders) {filter_clause}", 2
    )
