"""Business invariants that must hold regardless of cleaning. Checks return the violating rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from marginloom.functions.expressions import named_columns
from marginloom.functions.money import money, ratio, total, total_or_zero
from marginloom.operators.joins import merge_aggregates, union_by_name
from marginloom.operators.versions import find_overlapping_pairs, find_coverage_gaps
from marginloom.warehouse.lines import ALLOCATED_CHARGES

RETURNS_EXCEED_QUANTITY = "units_returned > quantity"

WATERFALL_COLUMNS = (
    "gross_revenue",
    "discount",
    "discounted_revenue",
    "refund_amount",
    "net_revenue",
)
_WATERFALL_GAPS = {
    "gross_to_discounted": "gross_revenue - discount - discounted_revenue",
    "discounted_to_net": "discounted_revenue - refund_amount - net_revenue",
}


def find_header_total_mismatches(
    fact: DataFrame, orders: DataFrame, line_tolerance: Decimal
) -> DataFrame:
    """Return orders whose line and header totals differ by more than the rounding tolerance.

    The left join from the headers also catches orders whose lines were all dropped.
    """
    line_totals = fact.groupBy("order_id").agg(
        *named_columns(lines="count(*)", revenue=total("discounted_revenue"))
    )
    return (
        orders.join(line_totals, "order_id", "left")
        .select(
            "order_id",
            *named_columns(
                header_net_revenue=money("order_net_revenue"),
                lines_net_revenue="IF(lines IS NULL, 0, revenue)",
                line_count="coalesce(lines, 0)",
            ),
        )
        .select(
            "*",
            *named_columns(
                variance=money("abs(header_net_revenue - lines_net_revenue)")
            ),
        )
        .filter(f"variance > {line_tolerance} * line_count")
    )


def find_allocation_mismatches(
    fact: DataFrame, orders: DataFrame, line_tolerance: Decimal
) -> DataFrame:
    """Return order charges that differ from their allocated total beyond the rounding tolerance."""
    charges = ALLOCATED_CHARGES.values()
    allocated_totals = fact.groupBy("order_id").agg(
        *named_columns(
            line_count="count(*)",
            **{f"spread_{name}": total_or_zero(name) for name in charges},
        )
    )
    stack_args = ", ".join(
        f"'{name}', {money(name)}, spread_{name}" for name in charges
    )
    return (
        orders.join(allocated_totals, "order_id")
        .selectExpr(
            "order_id",
            "line_count",
            f"stack({len(charges)}, {stack_args}) AS (charge, charged, allocated)",
        )
        .select("*", *named_columns(unallocated=money("charged - allocated")))
        .filter(f"abs(unallocated) > {line_tolerance} * line_count")
    )


def find_implausible_returns(
    fact: DataFrame, returns: DataFrame, window_days: int
) -> DataFrame:
    """Find lines with more units returned than sold, and returns dated outside the return window."""
    outside_window = returns.filter(
        f"days_to_return NOT BETWEEN 0 AND {window_days}"
    ).selectExpr(
        "IF(days_to_return < 0, 'before_sale', 'after_window') AS violation",
        "order_line_key",
        "return_id",
        "int(NULL) AS quantity",
        "bigint(quantity_returned) AS units_returned",
        "days_to_return",
    )
    excess_returns = fact.filter(RETURNS_EXCEED_QUANTITY).selectExpr(
        "'more_than_sold' AS violation", "order_line_key", "quantity", "units_returned"
    )
    return union_by_name([outside_window, excess_returns])


def find_version_overlaps(products: DataFrame) -> DataFrame:
    """Return pairs of a SKU's cost versions with overlapping validity periods."""
    return find_overlapping_pairs(products, "sku", "product_key").selectExpr(
        "sku",
        "a.id AS key_a",
        "b.id AS key_b",
        "a.valid_from AS from_a",
        "a.valid_to AS to_a",
        "b.valid_from AS from_b",
        "b.valid_to AS to_b",
    )


def find_version_gaps(products: DataFrame) -> DataFrame:
    """Return the uncovered date ranges between each SKU's first and last cost version."""
    return find_coverage_gaps(products, "sku")


def find_waterfall_mismatches(fact: DataFrame, tolerance: Decimal) -> DataFrame:
    """Return each gross-to-net revenue step that does not reconcile, with its line key and ``gap``."""
    stack_args = ", ".join(f"'{step}', {gap}" for step, gap in _WATERFALL_GAPS.items())
    gaps = fact.selectExpr("order_line_key", f"stack(2, {stack_args}) AS (step, gap)")
    return gaps.filter(f"abs(gap) > {tolerance}")


def has_waterfall_mismatch(tolerance: Decimal) -> str:
    """Build a SQL predicate matching the lines that ``find_waterfall_mismatches`` would report."""
    return " OR ".join(f"abs({gap}) > {tolerance}" for gap in _WATERFALL_GAPS.values())


def orphan_share(quarantine: DataFrame, fact: DataFrame) -> DataFrame:
    """Return a single row with the quarantined share of total refunds as ``observed_share``."""
    return merge_aggregates(
        quarantine.agg(*named_columns(orphaned=total_or_zero("refund_amount"))),
        fact.agg(*named_columns(matched=total_or_zero("refund_amount"))),
    ).select(
        "*", *named_columns(observed_share=ratio("orphaned", "orphaned + matched"))
    )
