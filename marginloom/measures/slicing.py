"""Attributes for grouping and filtering measures.

A filter maps an attribute to its allowed values, such as ``{"category": ["Tops", None]}``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marginloom.functions.expressions import is_in, named_columns
from marginloom.operators.grains import Grains, get_grain_dimensions
from marginloom.operators.joins import sorted_lookup
from marginloom.plans.warehouse import Warehouse
from marginloom.sources.inputs import SchemaError
from marginloom.warehouse.dimensions import day_attributes

Filters = Mapping[str, Collection[object]]

_CHANNEL_ATTRIBUTES = ("channel_type", "is_paid_acquisition", "is_variable_cost")
_STATE_ATTRIBUTES = (
    "state_name",
    "census_region",
    "census_division",
    "shipping_zone_band",
    "has_state_sales_tax",
)
_CUSTOMER_ATTRIBUTES = (
    "first_order_date",
    "cohort_month",
    "home_geography_key",
    "lifetime_orders",
    "is_repeat_customer",
    "has_complete_12m_window",
)

# Dimension table -> (primary key, foreign key on the fact, available attributes).
_DIMENSIONS = {
    "dim_channel": ("channel_key", "channel", _CHANNEL_ATTRIBUTES),
    "dim_geography": ("geography_key", "state_code", _STATE_ATTRIBUTES),
    "dim_product": (
        "product_key",
        "product_key",
        ("product_name", "list_price", "is_current"),
    ),
    "dim_customer": ("customer_key", "customer_key", _CUSTOMER_ATTRIBUTES),
}
_COLUMN_ALIASES = {"channel": "acquisition_channel_key", "state_code": "geography_key"}
_LINE_ATTRIBUTES = (
    "sku",
    "product_key",
    "category",
    "customer_key",
    "sales_channel",
    "shipping_zone",
    "discount_code",
    "has_return",
    "is_first_order",
    "unit_cost_is_imputed",
    "price_was_corrected",
)


def _calendar_attributes(date_col: str) -> dict[str, str]:
    """Derive attributes directly from the date to cover dates outside the trading calendar too."""
    return day_attributes(date_col) | {"year_start": f"trunc({date_col}, 'YEAR')"}


# Ad platforms report spend only by day and channel.
SPEND_ATTRIBUTES = (*_calendar_attributes("day"), "channel", *_CHANNEL_ATTRIBUTES)

# Order header attributes, shared by all lines of an order.
ORDER_ATTRIBUTES = (
    *SPEND_ATTRIBUTES,
    "state_code",
    *_STATE_ATTRIBUTES,
    "sales_channel",
    "shipping_zone",
)

ATTRIBUTES = sorted(
    {*ORDER_ATTRIBUTES, *_LINE_ATTRIBUTES}.union(
        *(columns for *_, columns in _DIMENSIONS.values())
    )
)


def slice_lines(marts: Warehouse, grains: Grains, filters: Filters) -> DataFrame:
    """Return filtered order lines with all attributes required by ``grains``."""
    fact = (
        marts.lines_of(*filters["cal_year"])
        if "cal_year" in filters
        else marts.fct_order_lines
    )
    return _slice(
        fact.select("*", *named_columns(**_COLUMN_ALIASES)),
        "order_date",
        marts,
        grains,
        filters,
    )


def slice_refunds(marts: Warehouse, grains: Grains, filters: Filters) -> DataFrame:
    """Return filtered refunds, dated by payment, with other attributes from their order lines."""
    lines = marts.returned_lines.select(
        "order_line_key", *_LINE_ATTRIBUTES, *named_columns(**_COLUMN_ALIASES)
    )
    refunds = marts.fct_returns.select("order_line_key", "return_date", "refund_amount")
    enriched_refunds = sorted_lookup(refunds, lines, "order_line_key", "inner")
    return _slice(enriched_refunds, "return_date", marts, grains, filters)


def slice_spend(marts: Warehouse, grains: Grains, filters: Filters) -> DataFrame:
    """Return filtered ad spend. Grains and filters must use only ``SPEND_ATTRIBUTES``."""
    spend = marts.fct_ad_spend.select("*", *named_columns(channel="channel_key"))
    return _slice(spend, "spend_date", marts, grains, filters)


def _slice(
    df: DataFrame, date_col: str, marts: Warehouse, grains: Grains, filters: Filters
) -> DataFrame:
    required = {*get_grain_dimensions(grains), *filters}
    if unknown := sorted(required.difference(ATTRIBUTES)):
        raise SchemaError(f"unknown attributes: {', '.join(unknown)}")
    df = df.withColumns(
        {
            n: expr(sql)
            for n, sql in _calendar_attributes(date_col).items()
            if n in required
        }
    )
    for dimension, (primary_key, foreign_key, available) in _DIMENSIONS.items():
        if selected := [attribute for attribute in available if attribute in required]:
            dimension_df = marts[dimension].selectExpr(
                f"{primary_key} AS {foreign_key}", *selected
            )
            df = sorted_lookup(df, dimension_df, foreign_key)
    for attribute, values in filters.items():
        df = df.filter(is_in(attribute, values))
    return df
