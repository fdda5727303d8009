"""Match return records to cleaned order lines and quarantine the unmatched ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.dates import date_key
from marginloom.functions.expressions import named_columns
from marginloom.functions.money import money, totals
from marginloom.operators.joins import sorted_lookup

RETURN_AMOUNTS = (
    "refund_amount",
    "cogs_recovered",
    "return_shipping_cost",
    "restock_labor_cost",
)

# Dimension columns that a return record inherits from its order line.
LINE_DIMENSIONS = (
    "product_key",
    "category",
    "geography_key",
    "acquisition_channel_key",
)

# Reduction in cm2 from returns. Valid for single records and for aggregates with the same column names.
MARGIN_IMPACT = (
    "(refund_amount - cogs_recovered + return_shipping_cost + restock_labor_cost)"
)

IS_SIZE_REASON = "(return_reason IN ('size_too_small', 'size_too_large'))"

ORPHAN_REASON = (
    "IF(order_line_key IS NULL, 'missing_foreign_key', 'foreign_key_not_found')"
)


def aggregate_returns_by_line(returns: DataFrame) -> DataFrame:
    """Aggregate return records to one row per non-null ``order_line_key``."""
    return (
        returns.filter("order_line_key IS NOT NULL")
        .groupBy("order_line_key")
        .agg(
            *named_columns(
                return_records="count(*)", units_returned="sum(quantity_returned)"
            ),
            *totals(*RETURN_AMOUNTS),
            *named_columns(
                first_return_date="min(return_date)",
                last_return_date="max(return_date)",
                original_order_date="min(original_order_date)",
                any_restocked="bool_or(restocked)",
            ),
        )
    )


def match_returns(returns: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Aggregate returns by order line, keeping only keys present in ``order_lines``."""
    return aggregate_returns_by_line(returns).join(
        order_lines, "order_line_key", "left_semi"
    )


def orphaned_returns(returns: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Select the return records with no match in ``order_lines``, keeping all columns."""
    orphans = sorted_lookup(
        returns, order_lines.select("order_line_key"), "order_line_key", "left_anti"
    )
    return orphans.select(*returns.columns)


def quarantine_returns(orphans: DataFrame) -> DataFrame:
    """Build the quarantine table of orphaned returns, with an ``orphan_reason`` for follow-up."""
    return orphans.selectExpr(
        "return_id",
        "order_line_key",
        "order_id",
        "sku",
        "return_date",
        "original_order_date",
        "quantity_returned",
        "refund_amount",
        "return_shipping_cost",
        "return_reason",
        f"{ORPHAN_REASON} AS orphan_reason",
    )


def fct_returns(returns: DataFrame, line_fact: DataFrame) -> DataFrame:
    """Build the cash-basis fact of matched returns by return date, with order line dimensions."""
    line_dimensions = line_fact.select("order_line_key", *LINE_DIMENSIONS)
    return sorted_lookup(
        returns, line_dimensions, "order_line_key", "inner"
    ).selectExpr(
        "return_id",
        "order_line_key",
        "order_id",
        "sku",
        f"{date_key('return_date')} AS return_date_key",
        f"{date_key('original_order_date')} AS original_order_date_key",
        "return_date",
        "original_order_date",
        "datediff(return_date, original_order_date) AS days_to_return",
        *LINE_DIMENSIONS,
        "quantity_returned",
        *(f"{money(amount)} AS {amount}" for amount in RETURN_AMOUNTS),
        "return_reason",
        "restocked",
        "disposition",
        f"{money(MARGIN_IMPACT)} AS return_margin_impact",
    )
