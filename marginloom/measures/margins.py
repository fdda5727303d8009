"""Revenue, cost, volume, margin and return measures over the order line fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.expressions import named_columns
from marginloom.functions.money import money, ratio, total
from marginloom.measures.slicing import ORDER_ATTRIBUTES, Filters, slice_lines
from marginloom.operators.grains import (
    Grains,
    count_distinct_at_grains,
    get_grain_dimensions,
    sum_at_grains,
)
from marginloom.operators.joins import merge_aggregates, lookup
from marginloom.plans.warehouse import Warehouse
from marginloom.warehouse.lines import FULFILLMENT
from marginloom.warehouse.returns import IS_SIZE_REASON, MARGIN_IMPACT
from marginloom.warehouse.rollups import LINE_SUMS

# Profitable after product costs, but unprofitable after fulfillment and return costs.
MARGIN_INVERTED = "((cm1 > 0 AND cm2 < 0) IS TRUE)"

# Cell colors for negative, low or unknown, normal and healthy margins.
CM2_COLOR = """CASE WHEN cm2_margin < 0 THEN '#C0392B'
                    WHEN cm2_margin < 0.10 OR cm2_margin IS NULL THEN '#E67E22'
                    WHEN cm2_margin < 0.25 THEN '#7F8C8D'
                    ELSE '#1E8449' END"""

MARGIN_SUMS = LINE_SUMS | {"return_margin_impact": total(MARGIN_IMPACT)}

MARGIN_RATIOS = {
    "cm1_margin": ratio("cm1", "net_revenue"),
    "cm2_margin": ratio("cm2", "net_revenue"),
    "discount_rate": ratio("discount", "gross_revenue"),
    "dollar_return_rate": ratio("refunds", "gross_revenue"),
    "aov": ratio("discounted_revenue", "orders"),
    "cm2_per_order": ratio("cm2", "orders"),
    "cm2_per_unit": ratio("cm2", "units"),
    "unit_return_rate": ratio("units_returned", "units"),
    "cost_per_return": ratio("return_margin_impact", "units_returned"),
}


def compute_margin_measures(
    marts: Warehouse, grains: Grains, filters: Filters | None = None
) -> DataFrame:
    """Compute all order line measures at each grain. Scans the line fact table three times."""
    lines = slice_lines(marts, grains, filters or {})
    group_cols = ["grain", *get_grain_dimensions(grains)]
    aggregated = merge_aggregates(
        sum_at_grains(lines, grains, **MARGIN_SUMS),
        count_distinct_at_grains(
            lines, grains, "order_id", "orders", fixed=ORDER_ATTRIBUTES
        ),
        count_distinct_at_grains(lines, grains, "customer_key", "customers"),
        on=group_cols,
    )
    return aggregated.select(
        *group_cols,
        "orders",
        *named_columns(customers="coalesce(customers, 0)"),
        "units",
        "units_returned",
        "gross_revenue",
        "discount",
        "refunds",
        "discounted_revenue",
        "net_revenue",
        "cogs",
        "cogs_recovered",
        "shipping_revenue",
        "shipping_cost",
        "payment_fee",
        "pick_pack_cost",
        "return_shipping_cost",
        "restock_labor_cost",
        *named_columns(fulfillment_cost=money(FULFILLMENT)),
        "return_margin_impact",
        "cm1",
        "cm2",
        *named_columns(**MARGIN_RATIOS),
    )


def compute_return_reason_measures(
    marts: Warehouse, grains: Grains, filters: Filters | None = None
) -> DataFrame:
    """Compute the count and margin impact of size-related returns, attributed to the original sale."""
    lines = slice_lines(marts, grains, filters or {})
    returns = lookup(
        marts.fct_returns.select(
            "order_line_key", "return_reason", "return_margin_impact"
        ),
        lines.select("order_line_key", *get_grain_dimensions(grains)),
        "order_line_key",
        "inner",
    )
    return sum_at_grains(
        returns,
        grains,
        return_records="count(*)",
        size_records=f"count_if({IS_SIZE_REASON})",
        margin_impact=total("return_margin_impact"),
        size_margin_impact=total(f"IF({IS_SIZE_REASON}, return_margin_impact, 0)"),
    ).select(
        "*", *named_columns(size_reason_share=ratio("size_records", "return_records"))
    )


def compute_cleaning_measures(
    marts: Warehouse, grains: Grains, filters: Filters | None = None
) -> DataFrame:
    """Measure how much of each group relies on imputed costs or corrected prices."""
    return sum_at_grains(
        slice_lines(marts, grains, filters or {}),
        grains,
        line_count="count(*)",
        imputed_cost_lines="count_if(unit_cost_is_imputed)",
        corrected_price_lines="count_if(price_was_corrected)",
        cogs=total("cogs"),
        imputed_cogs=total("IF(unit_cost_is_imputed, cogs, 0)"),
    ).select("*", *named_columns(imputed_cogs_share=ratio("imputed_cogs", "cogs")))


def build_category_sku_matrix(fact: DataFrame) -> DataFrame:
    """Build the drill-down from total to category to SKU, flagging inverted margins."""
    sku_totals = fact.groupBy("category", "sku").agg(*named_columns(**MARGIN_SUMS))
    rollup = sum_at_grains(
        sku_totals,
        {"sku": ("category", "sku"), "category": ("category",), "total": ()},
        units="sum(units)",
        units_returned="sum(units_returned)",
        **{
            name: total(name)
            for name in ("net_revenue", "cm1", "cm2", "return_margin_impact")
        },
        inverted_skus=f"count_if({MARGIN_INVERTED})",
    )
    ratio_cols = ("unit_return_rate", "cm1_margin", "cm2_margin", "cost_per_return")
    return rollup.select(
        "*", *named_columns(**{name: MARGIN_RATIOS[name] for name in ratio_cols})
    ).select(
        "grain",
        "category",
        "sku",
        "units",
        "cm1",
        "cm2",
        *ratio_cols,
        *named_columns(cm2_color=CM2_COLOR, margin_inverted=MARGIN_INVERTED),
        "inverted_skus",
    )
