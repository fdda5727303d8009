"""Break down reconciliation variances by order line and cause."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.expressions import named_columns
from marginloom.functions.money import money, or_zero, totals
from marginloom.operators.joins import merge_aggregates

_AMOUNTS = ("net_revenue", "cogs", "cm2")


def trace_variance(
    fact_lines: DataFrame, control_lines: DataFrame, dropped_lines: DataFrame
) -> DataFrame:
    """Return lines missing from one side or differing in year or amounts, with the first matching cause.

    Each ``*_gap`` column is the fact amount minus the control amount, treating nulls as 0, so it
    sums to the difference between the fact and control totals.
    """

    def select_with_prefix(
        prefix: str, lines: DataFrame, year_expr: str, *extra_columns: str
    ) -> DataFrame:
        prefixed_exprs = {f"{prefix}_{amount}": amount for amount in _AMOUNTS}
        prefixed_exprs |= {f"{prefix}_year": year_expr, f"in_{prefix}": "TRUE"}
        return lines.select(
            "order_line_key", *named_columns(**prefixed_exprs), *extra_columns
        )

    def differs(column: str) -> str:
        return f"NOT fact_{column} <=> control_{column}"

    cause_expr = f"""CASE WHEN in_fact IS NULL THEN drop_reason
        WHEN in_control IS NULL THEN 'only_in_warehouse'
        WHEN fact_cm2 IS NULL OR control_cm2 IS NULL THEN 'unknown_amount'
        WHEN {differs("net_revenue")} THEN 'revenue'
        WHEN {differs("cogs")} THEN IF(unit_cost_is_imputed, 'imputed_cost', 'source_cost')
        ELSE 'other_year' END"""
    variance_exprs = {
        f"{amount}_gap": money(
            f"{or_zero(f'fact_{amount}')} - {or_zero(f'control_{amount}')}"
        )
        for amount in _AMOUNTS
    }
    comparison = merge_aggregates(
        select_with_prefix(
            "fact", fact_lines, "year(order_date)", "unit_cost_is_imputed"
        ),
        select_with_prefix("control", control_lines, "order_year"),
        dropped_lines.select("order_line_key", "drop_reason"),
        on=["order_line_key"],
    )
    has_mismatch = " OR ".join(
        ["NOT in_fact <=> in_control", *map(differs, ("year", *_AMOUNTS))]
    )
    return comparison.filter(has_mismatch).select(
        "order_line_key",
        *named_columns(cause=cause_expr),
        "control_year",
        "fact_year",
        *named_columns(**variance_exprs),
    )


def summarize_variance_by_cause(line_variances: DataFrame) -> DataFrame:
    """Return the line count and total variances for each cause."""
    variance_totals = totals(*(f"{amount}_gap" for amount in _AMOUNTS))
    return line_variances.groupBy("cause").agg(
        *named_columns(line_count="count(*)"), *variance_totals
    )
