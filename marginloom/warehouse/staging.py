"""Typed staging views of the raw exports. Staging does not add, drop or validate rows.

Each layout is an allowlist of columns, so unlisted columns cannot leak into the warehouse.
Denormalized order line values that may be stale have the suffix ``_source``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marginloom.functions.dates import OPEN_END_DATE
from marginloom.functions.parsing import empty_as_null, parse_as, tidy_code, tidy_email


@dataclass(frozen=True)
class Field:
    """A staged column's name and type, with an optional source column and cleanup function."""

    name: str
    data_type: str = "string"
    source: str | None = None
    tidy: Callable[[str], str] | None = None

    @property
    def raw_name(self) -> str:
        return self.source or self.name.removesuffix("_source")

    @property
    def expression(self) -> str:
        parsed_expr = parse_as(self.raw_name, self.data_type)
        return self.tidy(parsed_expr) if self.tidy else parsed_expr


def _trim(text: str) -> str:
    return f"trim({text})"


LAYOUTS = {
    "raw_orders": (
        Field("order_id"),
        Field("customer_key"),
        Field("order_seq", "int"),
        Field("order_date", "date"),
        Field("is_first_order_reported", "boolean", source="is_first_order"),
        Field("state_text", source="state_code", tidy=tidy_code),
        Field("acquisition_channel"),
        Field("sales_channel"),
        Field("shipping_zone", "int"),
        Field("order_gross_revenue", "decimal(12,2)"),
        Field("order_net_revenue", "decimal(12,2)"),
        Field("order_units", "int"),
        Field("order_billable_weight_lbs", "decimal(8,2)", source="order_weight"),
        Field("shipping_revenue", "decimal(10,2)"),
        Field("shipping_cost", "decimal(10,2)"),
        Field("sales_tax", "decimal(10,2)"),
        Field("payment_fee", "decimal(10,2)"),
        Field("pick_pack_cost", "decimal(10,2)"),
    ),
    "raw_order_lines": (
        Field("order_line_key"),
        Field("order_id"),
        Field("line_number", "int"),
        Field("customer_key"),
        Field("order_date", "date"),
        Field("sku"),
        Field("product_key"),
        Field("product_name_source"),
        Field("category_source"),
        Field("quantity", "int"),
        Field("unit_price_gross_source", "decimal(12,2)"),
        Field("unit_cost_source", "decimal(10,2)"),
        Field("line_gross_revenue_source", "decimal(12,2)"),
        Field("line_discount_source", "decimal(12,2)"),
        Field("line_net_revenue_source", "decimal(12,2)"),
        Field("line_cogs_source", "decimal(12,2)"),
        Field("discount_code", tidy=empty_as_null),
        Field("billable_weight_lbs", "decimal(8,2)"),
        Field("shipping_revenue_alloc", "decimal(10,2)"),
        Field("shipping_cost_alloc", "decimal(10,2)"),
        Field("payment_fee_alloc", "decimal(10,2)"),
        Field("pick_pack_alloc", "decimal(10,2)"),
    ),
    "raw_returns": (
        Field("return_id"),
        Field("order_line_key", tidy=empty_as_null),
        Field("order_id", tidy=empty_as_null),
        Field("sku"),
        Field("original_order_date", "date"),
        Field("return_date", "date"),
        Field("quantity_returned", "int"),
        Field("refund_amount", "decimal(12,2)"),
        Field("return_reason"),
        Field("return_shipping_cost", "decimal(10,2)"),
        Field("restock_labor_cost", "decimal(10,2)"),
        Field("restocked", "boolean"),
        Field("disposition"),
        Field("cogs_recovered", "decimal(12,2)"),
    ),
    "raw_products": (
        Field("product_key"),
        Field("sku"),
        Field("product_name", tidy=_trim),
        Field("category"),
        Field("list_price", "decimal(10,2)"),
        Field("unit_cost", "decimal(10,2)"),
        Field(
            "unit_cost_missing",
            "decimal(10,2)",
            "unit_cost",
            lambda cost: f"{cost} IS NULL",
        ),
        Field("weight_lbs", "decimal(6,2)"),
        Field("valid_from", "date"),
        Field(
            "valid_to",
            "date",
            tidy=lambda end_date: f"coalesce({end_date}, {OPEN_END_DATE})",
        ),
        Field("is_current", "boolean"),
    ),
    "raw_customers": (
        Field("customer_key"),
        Field("email", tidy=tidy_email),
        Field(
            "email_hash", source="email", tidy=lambda email: f"md5({tidy_email(email)})"
        ),
        Field("first_name", tidy=_trim),
        Field("last_name", tidy=_trim),
        Field("state_code_raw", source="state_code", tidy=tidy_code),
        Field("acquisition_channel"),
        Field("reported_first_order_date", "date", source="first_order_date"),
    ),
    "raw_ad_spend": (
        Field("spend_date", "date"),
        Field("channel_key", source="channel"),
        Field("campaign_id"),
        Field("campaign_objective"),
        Field("spend", "decimal(12,2)"),
        Field("impressions", "bigint"),
        Field("click_count", "int"),
        Field("platform_reported_conversions", "int"),
        Field("platform_reported_revenue", "decimal(14,2)"),
    ),
    "raw_geography": (
        Field("state_code"),
        Field("state_name"),
        Field("census_region"),
        Field("census_division"),
        Field("shipping_zone", "int"),
        Field("population_millions", "decimal(6,2)"),
        Field("has_state_sales_tax", "boolean"),
        Field("nexus_threshold_usd", "decimal(12,2)"),
    ),
}


def stage(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Apply the staging schema for ``table_name`` to a batch or streaming DataFrame."""
    return raw_df.selectExpr(
        *(f"{field.expression} AS {field.name}" for field in LAYOUTS[table_name])
    )
