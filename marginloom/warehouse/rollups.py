"""The ad spend fact table and rollups of the order line fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.dates import date_key, month_start, months_apart
from marginloom.functions.expressions import literal, named_columns
from marginloom.functions.keys import surrogate_key
from marginloom.functions.money import (
    if_positive,
    money,
    decimal_divide,
    total,
    totals,
    totals_or_zero,
)
from marginloom.operators.joins import union_by_name
from marginloom.policy import Periods

# Additive measures of the order line fact, keyed by their aggregated column name.
LINE_AMOUNTS = {
    "gross_revenue": "gross_revenue",
    "discount": "discount",
    "discounted_revenue": "discounted_revenue",
    "refunds": "refund_amount",
    "net_revenue": "net_revenue",
    "cogs": "cogs",
    "cogs_recovered": "cogs_recovered",
    "shipping_revenue": "shipping_revenue",
    "shipping_cost": "shipping_cost",
    "payment_fee": "payment_fee",
    "pick_pack_cost": "pick_pack_cost",
    "return_shipping_cost": "return_shipping_cost",
    "restock_labor_cost": "restock_labor_cost",
    "cm1": "cm1",
    "cm2": "cm2",
}

LINE_SUMS = {
    "units": "sum(quantity)",
    "units_returned": "sum(units_returned)",
    **{name: total(column) for name, column in LINE_AMOUNTS.items()},
}

LINE_COUNTS = {
    "fact_rows": "count(*)",
    "imputed_cost_lines": "count_if(unit_cost_is_imputed)",
    "corrected_price_lines": "count_if(price_was_corrected)",
}

COHORT_KEY = ("cohort_month", "acquisition_channel_key")


def fct_ad_spend(spend: DataFrame) -> DataFrame:
    """Build the daily campaign spend fact with CPM, CPC and platform-reported ROAS."""
    return spend.selectExpr(
        f"{surrogate_key('spend_date', 'channel_key', 'campaign_id')} AS ad_spend_key",
        f"{date_key('spend_date')} AS date_key",
        "*",
        f"{decimal_divide('1000 * spend', if_positive('impressions'), 2)} AS cpm",
        f"{decimal_divide('spend', if_positive('click_count'), 2)} AS cpc",
        f"{decimal_divide('platform_reported_revenue', if_positive('spend'), 3)} AS platform_roas",
    )


def fct_contribution_daily(line_fact: DataFrame) -> DataFrame:
    """Aggregate order lines by day, acquisition channel, state, category and sales channel.

    Margins stop at cm2 because ad platforms do not report spend by state or category. An order
    that spans categories is counted in each of them.

    The grain is too fine for partial aggregation to help much, and the distinct count would
    shuffle every sum twice, so the lines are first repartitioned by the grouping keys.
    """
    group_keys = (
        "order_date",
        "acquisition_channel_key",
        "geography_key",
        "category",
        "sales_channel",
    )
    return (
        line_fact.repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(*named_columns(orders="count(DISTINCT order_id)", **LINE_SUMS))
        .selectExpr(f"{date_key('order_date')} AS order_date_key", "*")
    )


def monthly_sales(line_fact: DataFrame) -> DataFrame:
    """Aggregate order lines by month and channel, truncating ``order_date`` to the month start.

    Amount columns keep their names, so queries that only sum them by month, year or channel can
    read this rollup instead of the order lines.
    """
    month_columns = named_columns(order_date=month_start("order_date"))
    amounts = totals("discounted_revenue", "refund_amount", "net_revenue", "cm1", "cm2")
    return line_fact.groupBy(*month_columns, "acquisition_channel_key").agg(
        *named_columns(**LINE_COUNTS), *amounts
    )


def fct_channel_economics_monthly(
    line_fact: DataFrame,
    spend: DataFrame,
    customers: DataFrame,
    channels: DataFrame,
    sales_rollup: DataFrame | None = None,
) -> DataFrame:
    """Compute margin after ad spend (cm3) for each month and channel with sales or spend.

    The three sources are aggregated separately before being combined, which prevents fan-out.
    Pass a precomputed ``monthly_sales`` as ``sales_rollup`` to skip one of the two fact scans.
    """
    group_keys = ("month_start", "acquisition_channel_key")
    lines_with_month = line_fact.select(
        "*", *named_columns(month_start=month_start("order_date"))
    )
    # Sum amounts separately from the distinct counts so they reduce to monthly rows before the shuffle.
    sales_totals = (
        (line_fact if sales_rollup is None else sales_rollup)
        .groupBy(
            *named_columns(month_start=month_start("order_date")),
            "acquisition_channel_key",
        )
        .agg(*totals("net_revenue", "cm1", "cm2"))
    )
    # Two distinct counts make Spark duplicate each row (Expand), so pre-aggregate lines to orders.
    # The optimizer would remove this aggregation if ``lines`` were not referenced below.
    orders = lines_with_month.groupBy(*group_keys, "order_id", "customer_key").agg(
        *named_columns(lines="count(*)")
    )
    distinct_counts = orders.groupBy(*group_keys).agg(
        *named_columns(
            orders="count(DISTINCT IF(lines > 0, order_id, NULL))",
            active_customers="count(DISTINCT customer_key)",
        )
    )
    spend_totals = spend.groupBy(
        *named_columns(
            month_start=month_start("spend_date"), acquisition_channel_key="channel_key"
        )
    ).agg(*named_columns(ad_spend=total("spend")), *totals("platform_reported_revenue"))
    new_customers = customers.groupBy(
        *named_columns(month_start="cohort_month"), "acquisition_channel_key"
    ).agg(*named_columns(new_customers="count(*)"))
    count_columns = ("orders", "active_customers", "new_customers")
    monthly_totals = (
        union_by_name([sales_totals, distinct_counts, spend_totals, new_customers])
        .groupBy(*group_keys)
        .agg(
            *named_columns(traded="bool_or(new_customers IS NULL)"),
            *named_columns(
                **{column: f"coalesce(sum({column}), 0)" for column in count_columns}
            ),
            *totals_or_zero(
                "net_revenue", "cm1", "cm2", "ad_spend", "platform_reported_revenue"
            ),
        )
        .filter("traded")
    )
    channel_lookup = channels.withColumnRenamed(
        "channel_key", "acquisition_channel_key"
    )
    return monthly_totals.join(
        channel_lookup, "acquisition_channel_key", "left"
    ).selectExpr(
        "month_start",
        "acquisition_channel_key",
        "channel_type",
        "is_paid_acquisition",
        *count_columns,
        "net_revenue",
        "cm1",
        "cm2",
        "ad_spend",
        f"{money('cm2 - ad_spend')} AS cm3",
        "platform_reported_revenue",
        f"{decimal_divide('net_revenue', if_positive('ad_spend'), 3)} AS mer",
        f"{decimal_divide('platform_reported_revenue', if_positive('ad_spend'), 3)} AS platform_roas",
        f"{decimal_divide('ad_spend', 'new_customers', 2)} AS ncac",
        f"{decimal_divide('cm2 - ad_spend', if_positive('net_revenue'), 4)} AS cm3_margin_pct",
    )


def fct_customer_cohorts(
    line_fact: DataFrame, customers: DataFrame, periods: Periods
) -> DataFrame:
    """Aggregate cohort activity by first-order month, acquisition channel and age in months.

    Lines are aggregated to one row per customer and month before the cohort join. This limits
    skew, since even the most active customer contributes at most one row per month.
    """
    cohort_members = customers.select("customer_key", *COHORT_KEY).dropna()
    cohort_sizes = cohort_members.groupBy(*COHORT_KEY).agg(
        *named_columns(cohort_customers="count(*)")
    )
    activity = (
        line_fact.groupBy(
            "customer_key", *named_columns(month_start=month_start("order_date"))
        )
        .agg(
            *named_columns(orders="count(DISTINCT order_id)"),
            *totals("net_revenue", "cm2"),
        )
        .join(cohort_members, "customer_key")
        .selectExpr(
            "*", f"{months_apart('cohort_month', 'month_start')} AS months_since_first"
        )
        .filter(f"months_since_first BETWEEN 0 AND {periods.max_cohort_age}")
        .groupBy(*COHORT_KEY, "months_since_first")
        .agg(
            *named_columns(active_customers="count(*)", orders="sum(orders)"),
            *totals("net_revenue", "cm2"),
        )
    )
    return activity.join(cohort_sizes, list(COHORT_KEY)).selectExpr(
        *COHORT_KEY,
        "months_since_first",
        "cohort_customers",
        "active_customers",
        "orders",
        "net_revenue",
        "cm2",
        f"{decimal_divide('active_customers', 'cohort_customers', 4)} AS retention_rate",
        f"{decimal_divide('cm2', 'cohort_customers', 2)} AS cm2_per_cohort_customer",
        f"""add_months(cohort_month, months_since_first) <= {literal(periods.as_of)}
            AS is_complete_window""",
    )
