"""Company-level analyses: annual margin waterfall, trends and drivers of margin change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.dates import in_year, month_start, year_month
from marginloom.functions.expressions import named_columns
from marginloom.functions.money import (
    money,
    decimal_divide,
    ratio,
    round_decimal,
    total,
    totals,
)
from marginloom.operators.joins import merge_aggregates
from marginloom.warehouse.lines import FULFILLMENT
from marginloom.warehouse.rollups import LINE_SUMS

TREND_AMOUNTS = (
    "gross_revenue",
    "discount",
    "discounted_revenue",
    "refund_amount",
    "net_revenue",
    "cm1",
    "cm2",
)

# Each margin bridge step is the cost between two margin levels, as a share of net revenue.
_BRIDGE_STEPS = {
    "product": "1 - {year}.cm1_margin",
    "delivery": "{year}.cm1_margin - {year}.cm2_margin",
    "advertising": "{year}.cm2_margin - {year}.cm3_margin",
    "total": "1 - {year}.cm3_margin",
}


def headline_waterfall(fact: DataFrame, spend: DataFrame, year: int) -> DataFrame:
    """Compute the year's waterfall from gross revenue to cm3 as a single row."""
    # A first order belongs to exactly one customer. With two distinct counts, Spark aggregates the
    # sums separately, which avoids shuffling amounts at order grain.
    sales_totals = fact.filter(in_year("order_date", year)).agg(
        *named_columns(
            orders="count(DISTINCT order_id)",
            new_customers="count(DISTINCT IF(is_first_order, order_id, NULL))",
            **LINE_SUMS,
        )
    )
    spend_total = spend.filter(in_year("spend_date", year)).agg(
        *named_columns(ad_spend=total("spend"))
    )
    return merge_aggregates(sales_totals, spend_total).select(
        "gross_revenue",
        *named_columns(discounts="discount"),
        "discounted_revenue",
        "refunds",
        "net_revenue",
        *named_columns(
            cogs_net=money("cogs - cogs_recovered"), fulfillment=money(FULFILLMENT)
        ),
        "cm1",
        "cm2",
        "ad_spend",
        *named_columns(cm3=money("cm2 - ad_spend")),
        "orders",
        "units",
        "new_customers",
        *named_columns(
            unit_return_rate=ratio("units_returned", "units"),
            aov=ratio("discounted_revenue", "orders"),
            cm1_margin=ratio("cm1", "net_revenue"),
            cm2_margin=ratio("cm2", "net_revenue"),
            cm3_margin=ratio("cm2 - ad_spend", "net_revenue"),
            mer=ratio("net_revenue", "ad_spend"),
            ncac=ratio("ad_spend", "new_customers"),
        ),
    )


def yearly_trend(fact: DataFrame, spend: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, margins and supporting ratios for each year with both sales and spend.

    Scans the order line fact table twice.
    """
    by_year = named_columns(cal_year="year(order_date)")
    yearly_sales = fact.groupBy(*by_year).agg(
        *named_columns(orders="count(DISTINCT order_id)"), *totals(*TREND_AMOUNTS)
    )
    yearly_spend = spend.groupBy(*named_columns(cal_year="year(spend_date)")).agg(
        *named_columns(ad_spend=total("spend"), spend_rows="count(*)")
    )
    unit_cost_ratios = (
        fact.groupBy(*by_year, "product_key")
        .agg(*named_columns(lines="count(*)"))
        .join(
            products.filter("unit_cost IS NOT NULL AND list_price != 0"), "product_key"
        )
        .selectExpr("*", f"{money('lines * unit_cost')} / list_price AS cost_shares")
        .groupBy("cal_year")
        .agg(
            *named_columns(
                unit_cost_ratio=decimal_divide("sum(cost_shares)", "sum(lines)", 4)
            )
        )
    )
    return (
        merge_aggregates(yearly_sales, yearly_spend, unit_cost_ratios, on=["cal_year"])
        .filter("orders > 0 AND spend_rows > 0")
        .select(
            "cal_year",
            "gross_revenue",
            "net_revenue",
            "orders",
            *named_columns(
                cm3=money("cm2 - ad_spend"),
                cm1_margin=decimal_divide("cm1", "net_revenue", 4),
                cm2_margin=decimal_divide("cm2", "net_revenue", 4),
                cm3_margin=decimal_divide("cm2 - ad_spend", "net_revenue", 4),
                aov=decimal_divide("discounted_revenue", "orders", 3),
                mer=decimal_divide("net_revenue", "ad_spend", 3),
                discount_rate=decimal_divide("discount", "gross_revenue", 4),
                return_rate=decimal_divide("refund_amount", "gross_revenue", 4),
            ),
            "unit_cost_ratio",
        )
    )


def margin_bridge(trend: DataFrame) -> DataFrame:
    """Decompose the change in cm3 margin between the trend's first and last year by driver.

    Uses the trend's rounded margins, so the result can be reproduced from the report.
    """
    step_structs = ", ".join(
        f"""struct('{driver}' AS driver,
                   {round_decimal(share.format(year="earliest"), 4)} AS share_first,
                   {round_decimal(share.format(year="latest"), 4)} AS share_last)"""
        for driver, share in _BRIDGE_STEPS.items()
    )
    cm3_at_prior_margin = round_decimal("earliest.cm3_margin * latest.net_revenue", 0)
    inflation = decimal_divide(
        "latest.unit_cost_ratio - earliest.unit_cost_ratio",
        "earliest.unit_cost_ratio",
        4,
    )
    year_struct = "struct(cal_year, net_revenue, cm1_margin, cm2_margin, cm3_margin, unit_cost_ratio)"
    return (
        trend.agg(
            *named_columns(earliest=f"min({year_struct})", latest=f"max({year_struct})")
        )
        .filter("earliest IS NOT NULL")
        .selectExpr("*", f"inline(array({step_structs}))")
        .select(
            "driver",
            *named_columns(from_year="earliest.cal_year", to_year="latest.cal_year"),
            "share_first",
            "share_last",
            *named_columns(
                effect_pts=round_decimal("share_first - share_last", 4),
                effect_usd=round_decimal(
                    "(share_first - share_last) * latest.net_revenue", 0
                ),
                cm3_at_prior_margin=f"IF(driver = 'total', {cm3_at_prior_margin}, NULL)",
                unit_cost_inflation=f"IF(driver = 'total', {inflation}, NULL)",
            ),
        )
    )


def monthly_margin(fact: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute net revenue and margin before and after ad spend for each month with sales."""
    monthly_sales = fact.groupBy(
        *named_columns(month_start=month_start("order_date"))
    ).agg(*totals("net_revenue", "cm2"))
    monthly_spend = spend.groupBy(
        *named_columns(month_start=month_start("spend_date"))
    ).agg(*totals("spend"))
    return monthly_sales.join(monthly_spend, "month_start", "left").select(
        *named_columns(year_month=year_month("month_start")),
        "net_revenue",
        *named_columns(
            cm2_margin=decimal_divide("cm2", "net_revenue", 4),
            cm3_margin=decimal_divide("cm2 - coalesce(spend, 0)", "net_revenue", 4),
        ),
    )


def compute_promo_period_margin(
    monthly_margins: DataFrame, promo_windows: DataFrame
) -> DataFrame:
    """Compare the unweighted mean cm3 margin of months with and without a promotion start."""
    promo_months = promo_windows.selectExpr(
        f"{year_month('starts_on')} AS year_month", "TRUE AS promoted"
    )
    return (
        monthly_margins.join(promo_months.distinct(), "year_month", "left")
        .groupBy(*named_columns(is_promo_month="promoted IS NOT NULL"))
        .agg(
            *named_columns(
                month_count="count(*)",
                net_revenue=total("net_revenue"),
                mean_cm3_margin=ratio("sum(cm3_margin)", "count(cm3_margin)"),
            )
        )
    )
