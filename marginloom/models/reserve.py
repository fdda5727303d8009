"""Returns reserve for expected refunds on recent sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.expressions import literal, named_columns
from marginloom.functions.money import or_zero, ratio, total, total_or_zero
from marginloom.operators.joins import merge_aggregates, lookup
from marginloom.policy import Periods


def estimate_returns_reserve(
    fact: DataFrame, returns: DataFrame, periods: Periods
) -> DataFrame:
    """Estimate future refunds by category and order date for sales still in the return window.

    ``late_rate`` is the share of settled revenue refunded after a given age, and is applied to
    open sales of that age. Scans the order line fact three times.
    """
    as_of = literal(periods.as_of)
    settled_until = literal(periods.settled_until)
    settled_sales = fact.filter(f"order_date <= {settled_until}")
    open_sales = (
        fact.filter(f"order_date > {settled_until} AND order_date <= {as_of}")
        .groupBy(
            "category",
            "order_date",
            *named_columns(age_days=f"datediff({as_of}, order_date)"),
        )
        .agg(
            *named_columns(
                discounted_revenue=total_or_zero("discounted_revenue"),
                refunds_so_far=total_or_zero("refund_amount"),
            )
        )
    )
    refunds_by_age = (
        lookup(
            returns.select("order_line_key", "return_date", "refund_amount"),
            settled_sales.select("order_line_key", "category", "order_date"),
            "order_line_key",
            "inner",
        )
        .groupBy(
            "category", *named_columns(age_days="datediff(return_date, order_date)")
        )
        .agg(*named_columns(refunded=total("refund_amount")))
        .filter(f"age_days BETWEEN 1 AND {periods.return_window_days}")
    )
    exposure = settled_sales.groupBy("category").agg(
        *named_columns(exposed=total("discounted_revenue"))
    )
    refunds_after_age = """sum(refunded) OVER (PARTITION BY category ORDER BY age_days DESC NULLS LAST
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    late_rate = ratio(
        or_zero(refunds_after_age), "sum(exposed) OVER (PARTITION BY category)"
    )
    return (
        merge_aggregates(
            open_sales, refunds_by_age, exposure, on=("category", "age_days")
        )
        .select("*", *named_columns(late_rate=late_rate))
        .filter("order_date IS NOT NULL")
        .select(*open_sales.columns, "late_rate")
        .select("*", *named_columns(expected_refunds="late_rate * discounted_revenue"))
    )
