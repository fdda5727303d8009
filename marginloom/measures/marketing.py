"""Margin after advertising (cm3) and marketing efficiency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.expressions import is_in, named_columns
from marginloom.functions.money import money, or_zero, ratio, total
from marginloom.measures.slicing import (
    ORDER_ATTRIBUTES,
    SPEND_ATTRIBUTES,
    Filters,
    slice_lines,
    slice_spend,
)
from marginloom.operators.grains import (
    Grains,
    count_distinct_at_grains,
    get_grain_dimensions,
    sum_at_grains,
)
from marginloom.operators.joins import merge_aggregates
from marginloom.plans.warehouse import Warehouse

SPEND_SUMS = {
    "ad_spend": total("spend"),
    "platform_revenue": total("platform_reported_revenue"),
}

POST_SPEND_MEASURES = {
    "cm3": money("cm2 - ad_spend"),
    "cm3_margin": ratio("cm2 - ad_spend", "net_revenue"),
    "mer": ratio("net_revenue", "ad_spend"),
    "platform_roas": ratio("platform_revenue", "ad_spend"),
    "cm3_roas": ratio("cm2 - ad_spend", "ad_spend"),
    "ncac": ratio("ad_spend", "new_customers"),
    "overstatement": ratio("platform_revenue - net_revenue", "net_revenue"),
}


def compute_marketing_measures(
    marts: Warehouse, grains: Grains, filters: Filters | None = None
) -> DataFrame:
    """Compute cm3 and the spend ratios at each grain. Scans the line fact table twice.

    Spend is reported only by time and channel and is never allocated. If a grain or filter uses
    any other dimension, every measure that depends on spend is null.
    """
    filters = filters or {}
    group_cols = ["grain", *get_grain_dimensions(grains)]
    spend_grains = {
        label: columns
        for label, columns in grains.items()
        if {*columns, *filters} <= set(SPEND_ATTRIBUTES)
    }
    lines = slice_lines(marts, grains, filters)
    sales = sum_at_grains(
        lines, grains, net_revenue=total("net_revenue"), cm2=total("cm2")
    )
    aggregates = [
        sales.select(
            "*", *named_columns(ad_spend=money("NULL"), platform_revenue=money("NULL"))
        ),
        # Each customer has one first order, so order attributes are constant per customer here.
        count_distinct_at_grains(
            lines.filter("is_first_order"),
            grains,
            "customer_key",
            "new_customers",
            ORDER_ATTRIBUTES,
        ),
    ]
    if spend_grains:
        aggregates.append(
            sum_at_grains(
                slice_spend(marts, spend_grains, filters), spend_grains, **SPEND_SUMS
            )
        )
    has_spend = is_in("grain", spend_grains)
    return (
        merge_aggregates(*aggregates, on=group_cols)
        .select(
            *group_cols,
            *named_columns(
                net_revenue=or_zero("net_revenue"),
                cm2=or_zero("cm2"),
                new_customers="coalesce(new_customers, 0)",
                ad_spend=f"IF({has_spend}, {or_zero('ad_spend')}, NULL)",
                platform_revenue=f"IF({has_spend}, {or_zero('platform_revenue')}, NULL)",
            ),
        )
        .select("*", *named_columns(**POST_SPEND_MEASURES))
    )
