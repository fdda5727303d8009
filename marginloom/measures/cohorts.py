"""Retention and lifetime value (cm2 per acquired customer) for groups of cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from marginloom.functions.expressions import named_columns, partition_by
from marginloom.functions.money import money, or_zero, ratio, total, totals

# Supported grouping keys and their SQL expressions.
_COHORT_GROUP_KEYS = {
    "cohort_month": "cohort_month",
    "cohort_year": "year(cohort_month)",
    "channel": "acquisition_channel_key",
}


def aggregate_cohorts(cohorts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the cohort fact table by group and cohort age.

    The table has no row for an age without orders, so ``cohort_customers`` counts each cohort in
    the group once, whether or not it was active at that age. Dividing by only the active cohorts
    would inflate the measures at later ages.
    """
    partition_clause = partition_by(*by)
    is_first_cohort_row = """months_since_first
        = min(months_since_first) OVER (PARTITION BY cohort_month, acquisition_channel_key)"""
    return (
        cohorts.selectExpr(
            "*", f"IF({is_first_cohort_row}, cohort_customers, 0) AS entering"
        )
        .groupBy(*_group_columns(by), "months_since_first")
        .agg(
            *named_columns(
                entering="sum(entering)",
                active_customers="sum(active_customers)",
                active_if_complete="sum(active_customers) FILTER (WHERE is_complete_window)",
                is_complete_window="bool_and(is_complete_window)",
                orders="sum(orders)",
                cm2=total("cm2"),
            )
        )
        .selectExpr(
            "* EXCEPT (entering)",
            f"sum(entering) OVER ({partition_clause}) AS cohort_customers",
            f"{money(f'sum(cm2) OVER ({partition_clause} ORDER BY months_since_first)')} AS cumulative_cm2",
        )
    )


def aggregate_acquisition(monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum ``ad_spend`` and ``new_customers`` over each cohort group's acquisition months."""
    return (
        monthly.withColumnRenamed("month_start", "cohort_month")
        .groupBy(*_group_columns(by))
        .agg(*totals("ad_spend"), *named_columns(new_customers="sum(new_customers)"))
    )


def compute_cohort_measures(
    cohorts: DataFrame,
    monthly: DataFrame,
    by: Sequence[str] = ("cohort_year", "channel"),
) -> DataFrame:
    """Compute retention, cumulative LTV and LTV-to-CAC by group and cohort age."""
    cohort_totals = aggregate_cohorts(cohorts, by)
    cac = aggregate_acquisition(monthly, by).select(
        *by, *named_columns(cac=ratio("ad_spend", "new_customers"))
    )
    with_cac = (
        cohort_totals.join(cac, list(by), "left")
        if by
        else cohort_totals.withColumn("cac", cac.scalar())
    )
    cumulative_ltv = ratio(or_zero("cumulative_cm2"), "cohort_customers")
    return with_cac.select(
        *by,
        "months_since_first",
        "cohort_customers",
        "active_customers",
        *named_columns(
            cohort_cm2=or_zero("cm2"),
            retention_rate=ratio("active_customers", "cohort_customers"),
            ltv_per_customer=ratio(or_zero("cm2"), "cohort_customers"),
            cumulative_ltv=cumulative_ltv,
            cumulative_ltv_complete=f"IF(is_complete_window, {cumulative_ltv}, NULL)",
            ltv_to_cac=f"try_divide({cumulative_ltv}, cac)",
        ),
    )


def _group_columns(by: Sequence[str]) -> list[Column]:
    return named_columns(**{name: _COHORT_GROUP_KEYS[name] for name in by})
