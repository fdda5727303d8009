"""Metrics on rows removed by cleaning, recorded by builds and merges because the marts omit them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.expressions import named_columns
from marginloom.functions.money import money, totals_or_zero
from marginloom.operators.joins import merge_aggregates, union_by_name
from marginloom.warehouse.returns import MARGIN_IMPACT, RETURN_AMOUNTS


def cleaning_summary(
    staged_orders: DataFrame, conformed_orders: DataFrame, orphan_returns: DataFrame
) -> DataFrame:
    """Return a one-row summary of deduplicated orders and quarantined returns excluded from cm2."""
    duplicate_counts = merge_aggregates(
        staged_orders.agg(*named_columns(submitted="count(*)")),
        conformed_orders.agg(
            *named_columns(kept="count(*)", duplicate_groups="count_if(was_duplicated)")
        ),
    ).selectExpr("duplicate_groups", "submitted - kept AS duplicate_rows_removed")
    return summarize_retries_and_orphans(duplicate_counts, orphan_returns)


def summarize_retries_and_orphans(
    duplicate_counts: DataFrame, orphan_returns: DataFrame
) -> DataFrame:
    """Build the cleaning summary from additive duplicate counts and all orphaned returns."""
    count_columns = ("duplicate_groups", "duplicate_rows_removed")
    return (
        union_by_name(
            [
                duplicate_counts.select(*count_columns),
                orphan_returns.select("return_id", *RETURN_AMOUNTS),
            ]
        )
        .agg(
            *named_columns(**{column: f"sum({column})" for column in count_columns}),
            *named_columns(orphan_returns="count(return_id)"),
            *totals_or_zero(*RETURN_AMOUNTS),
        )
        .selectExpr(
            *count_columns,
            "orphan_returns",
            "refund_amount AS orphan_refunds",
            f"{money(MARGIN_IMPACT)} AS cm2_overstatement",
        )
    )
