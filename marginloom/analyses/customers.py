"""Customer lifetime value (LTV) compared with customer acquisition cost (CAC).

Only customers with a complete observation window are included, so that every channel is
measured over the same length of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc_nulls_last

from marginloom.functions.expressions import literal, named_columns
from marginloom.functions.money import (
    money,
    decimal_divide,
    ratio,
    total_or_zero,
    totals,
)
from marginloom.measures.cohorts import aggregate_acquisition, aggregate_cohorts
from marginloom.operators.joins import merge_aggregates, lookup
from marginloom.operators.ranking import add_row_number_single_partition
from marginloom.policy import Periods


def ltv_curves(cohorts: DataFrame, periods: Periods) -> DataFrame:
    """Compute cumulative cm2 per acquired customer, by channel and cohort age in months."""
    return _aggregate_ltv_window(cohorts, periods).select(
        "channel",
        "months_since_first",
        *named_columns(
            customers="cohort_customers",
            cum_ltv=decimal_divide("cumulative_cm2", "cohort_customers", 2),
        ),
    )


def ltv_cac(
    cohorts: DataFrame, channel_monthly: DataFrame, periods: Periods
) -> DataFrame:
    """Compare calendar-month LTV with CAC per channel, ranked by descending LTV."""
    channel_totals = (
        _aggregate_ltv_window(cohorts, periods)
        .groupBy("channel", *named_columns(customers="cohort_customers"))
        .agg(*named_columns(orders="sum(orders)"), *totals("cm2"))
    )
    observed_months = channel_monthly.filter(
        f"month_start <= {literal(periods.observed_until)}"
    )
    metrics = channel_totals.join(
        aggregate_acquisition(observed_months, ["channel"]), "channel", "left"
    ).select(
        "channel",
        "customers",
        *named_columns(
            ltv_12m=decimal_divide("cm2", "customers", 2),
            orders_per_customer=decimal_divide("orders", "customers", 2),
            ncac=decimal_divide("ad_spend", "new_customers", 2),
            ltv_to_cac=decimal_divide(
                "cm2 * nullif(new_customers, 0)", "ad_spend * customers", 2
            ),
        ),
    )
    return add_row_number_single_partition(
        metrics, [desc_nulls_last("ltv_12m"), asc("channel")]
    )


def compute_ltv_cac_by_days(
    orders: DataFrame, first_orders: DataFrame, spend: DataFrame, periods: Periods
) -> DataFrame:
    """Compare LTV within each customer's repeat window with CAC, by channel.

    Value is attributed to each order's channel, and cost to the customer's acquisition channel.
    """
    cutoff = literal(periods.observed_until)
    observed_customers = first_orders.filter(f"first_order_date <= {cutoff}")
    channel_totals = (
        lookup(
            orders.filter("channel IS NOT NULL"),
            observed_customers,
            "customer_key",
            "inner",
        )
        .filter(
            f"datediff(order_date, first_order_date) <= {periods.repeat_window_days}"
        )
        .groupBy("channel")
        .agg(
            *named_columns(
                customers="count(DISTINCT customer_key)",
                orders="count(*)",
                cm2=total_or_zero("cm2"),
            )
        )
    )
    acquisition_counts = observed_customers.groupBy(
        *named_columns(channel="acquisition_channel")
    ).agg(*named_columns(won="count(*)"))
    channel_spend = (
        spend.filter(f"spend_date <= {cutoff}")
        .groupBy(*named_columns(channel="channel_key"))
        .agg(*totals("spend"))
    )
    ltv = ratio("cm2", "customers")
    cac = f"coalesce({ratio('spend', 'won')}, 0)"
    return (
        merge_aggregates(
            channel_totals, acquisition_counts, channel_spend, on=["channel"]
        )
        .filter("orders > 0")
        .select(
            "channel",
            "customers",
            "orders",
            *named_columns(orders_per_customer=ratio("orders", "customers")),
            *named_columns(ltv=ltv, cac=cac, ltv_to_cac=f"try_divide({ltv}, {cac})"),
        )
    )


def first_order_economics(fact: DataFrame) -> DataFrame:
    """Compute the mean checkout value and cm2 of first orders, by channel."""
    return (
        fact.filter("is_first_order")
        .groupBy("customer_key", *named_columns(channel="acquisition_channel_key"))
        .agg(*totals("discounted_revenue", "cm2"))
        .groupBy("channel")
        .agg(
            *named_columns(
                customers="count(*)",
                first_order_value=decimal_divide(
                    "sum(discounted_revenue)", "count(discounted_revenue)", 2
                ),
                first_order_cm2=decimal_divide("sum(cm2)", "count(cm2)", 2),
            )
        )
    )


def decompose_ltv_gap(ltv: DataFrame, first_order_metrics: DataFrame) -> DataFrame:
    """Split the LTV gap of each channel pair into first-order and repeat-purchase components.

    Both inputs have one row per channel, so the number of pairs does not grow with data volume.
    """
    following_channels = """collect_list(struct(channel, ltv_12m, first_order_cm2))
        OVER (ORDER BY channel ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"""
    repeat_gap = money("ltv_gap - first_order_gap")
    return (
        ltv.select("channel", "ltv_12m")
        .join(first_order_metrics, "channel")
        .selectExpr("*", f"{following_channels} AS rivals")
        .selectExpr("*", "explode(rivals) AS rival")
        .select(
            *named_columns(
                channel_a="channel",
                channel_b="rival.channel",
                ltv_gap=money("ltv_12m - rival.ltv_12m"),
                first_order_gap=money("first_order_cm2 - rival.first_order_cm2"),
            )
        )
        .select(
            "*",
            *named_columns(
                repeat_gap=repeat_gap, repeat_share=ratio(repeat_gap, "ltv_gap")
            ),
        )
    )


def build_retention_matrix(cohorts: DataFrame, periods: Periods) -> DataFrame:
    """Pivot retention to a row per cohort month and column per age. Incomplete months are null."""
    retention = ratio("active_if_complete", "cohort_customers")
    pivot_exprs = {
        f"m{age}": f"max(retention) FILTER (WHERE months_since_first = {age})"
        for age in range(periods.max_cohort_age + 1)
    }
    return (
        aggregate_cohorts(cohorts, ["cohort_month"])
        .select("*", *named_columns(retention=retention))
        .groupBy("cohort_month", "cohort_customers")
        .agg(*named_columns(**pivot_exprs))
    )


def flag_repeat_customers(
    orders: DataFrame, first_orders: DataFrame, periods: Periods
) -> DataFrame:
    """Flag dated first orders as ``repeated`` if another order followed within the repeat window.

    The flag is null while a customer's repeat window is still open. Orders are pre-aggregated to
    one row per customer and day, which limits window partition skew from high-volume customers.
    """
    customer_window = "OVER (PARTITION BY customer_key ORDER BY order_date)"
    second_orders = (
        orders.filter("customer_key IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_key", "order_date")
        .agg(*named_columns(orders="count(*)"))
        .selectExpr(
            "customer_key",
            f"row_number() {customer_window} AS day_no",
            f"IF(orders > 1, order_date, lead(order_date) {customer_window}) AS second_order_date",
        )
        .filter("day_no = 1")
    )
    in_repeat_window = (
        f"datediff(second_order_date, first_order_date) <= {periods.repeat_window_days}"
    )
    is_fully_observed = f"first_order_date <= {literal(periods.observed_until)}"
    return first_orders.join(second_orders, "customer_key").selectExpr(
        *first_orders.columns,
        f"IF({is_fully_observed}, ({in_repeat_window}) IS TRUE, NULL) AS repeated",
    )


def repeat_rate(repeat_flags: DataFrame) -> DataFrame:
    """Compute the repeat rate of fully observed customers, by cohort and acquisition channel."""
    return (
        repeat_flags.filter("repeated IS NOT NULL")
        .groupBy("cohort_month", *named_columns(channel="acquisition_channel"))
        .agg(
            *named_columns(customers="count(*)", repeat_customers="count_if(repeated)")
        )
        .select("*", *named_columns(repeat_rate=ratio("repeat_customers", "customers")))
    )


def _aggregate_ltv_window(cohorts: DataFrame, periods: Periods) -> DataFrame:
    observed_cohorts = cohorts.filter(
        f"cohort_month <= {literal(periods.observed_until)}"
    )
    return aggregate_cohorts(observed_cohorts, ["channel"]).filter(
        f"months_since_first <= {periods.ltv_months}"
    )
