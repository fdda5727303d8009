"""The five dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.functions.dates import (
    date_key,
    explode_date_range,
    month_start,
    year_month,
)
from marginloom.functions.expressions import is_in, literal, named_columns
from marginloom.functions.money import money, decimal_divide
from marginloom.operators.joins import lookup
from marginloom.operators.median import median_ratio
from marginloom.policy import Channels, Periods

# Carrier zone numbers increase with distance from the warehouse.
SHIPPING_ZONES = range(2, 9)
FIRST_MID_ZONE = 4
FIRST_FAR_ZONE = 6


def zone_band(near_label: str, mid_label: str, far_label: str) -> str:
    """Return a SQL expression that labels ``shipping_zone``. Unknown zones default to far."""
    return f"""CASE WHEN shipping_zone < {FIRST_MID_ZONE} THEN {literal(near_label)}
                    WHEN shipping_zone < {FIRST_FAR_ZONE} THEN {literal(mid_label)}
                    ELSE {literal(far_label)} END"""


def day_attributes(date_expr: str) -> dict[str, str]:
    """Map calendar attributes to SQL expressions. ``is_bfcm`` flags Black Friday to Cyber Monday."""
    thanksgiving = f"next_day(make_date(year({date_expr}), 11, 21), 'THU')"
    return {
        "date_key": date_key(date_expr),
        "date_day": date_expr,
        "cal_year": f"year({date_expr})",
        "cal_quarter": f"quarter({date_expr})",
        "cal_month": f"month({date_expr})",
        "month_name": f"monthname({date_expr})",
        "month_start": month_start(date_expr),
        "year_month": year_month(date_expr),
        "day_of_month": f"day({date_expr})",
        "iso_day_of_week": f"weekday({date_expr}) + 1",
        "day_name": f"dayname({date_expr})",
        "is_weekend": f"weekday({date_expr}) >= 5",
        "is_holiday_season": f"quarter({date_expr}) = 4",
        "is_bfcm": f"datediff({date_expr}, {thanksgiving}) BETWEEN 1 AND 4",
    }


def dim_date(spark: SparkSession, periods: Periods) -> DataFrame:
    """Build the date dimension, with one row per day of the trading calendar."""
    dates = spark.sql(
        f"SELECT {explode_date_range(periods.first_day, periods.as_of)} AS date_day"
    )
    return dates.select(*named_columns(**day_attributes("date_day")))


def impute_unit_costs(products: DataFrame) -> DataFrame:
    """Impute and flag missing costs, using list price and the category's median cost-to-price ratio.

    A cost that cannot be imputed stays null, so that data quality tests report the affected lines.
    Only versions without a cost are joined to the medians, so the others are never shuffled.
    """
    median_ratios = median_ratio(
        products, by="category", dividend="unit_cost", divisor="list_price"
    )
    imputed_cost = decimal_divide("list_price * median_dividend", "median_divisor", 2)
    imputed_products = lookup(
        products.filter("unit_cost IS NULL"), median_ratios, "category"
    ).selectExpr(
        *(column for column in products.columns if column != "unit_cost"),
        f"{imputed_cost} AS unit_cost",
    )
    all_products = products.filter("unit_cost IS NOT NULL").unionByName(
        imputed_products
    )
    return all_products.selectExpr("*", "unit_cost_missing AS unit_cost_is_imputed")


def dim_product(products: DataFrame) -> DataFrame:
    """Return one row per SKU cost version. Overlaps and gaps are left to the data quality checks."""
    return impute_unit_costs(products).selectExpr(
        "product_key",
        "sku",
        "product_name",
        "category",
        f"{money('list_price')} AS list_price",
        "unit_cost",
        "unit_cost_is_imputed",
        "weight_lbs",
        "valid_from",
        "valid_to",
        "is_current",
        f"{decimal_divide('list_price - unit_cost', 'list_price', 4)} AS list_gross_margin_pct",
    )


def dim_customer(
    first_purchases: DataFrame, customers: DataFrame, periods: Periods
) -> DataFrame:
    """Build the customer dimension from first orders. Customers are identified only by a hash."""
    # Grouping proves the key unique, so Spark eliminates this join when email_hash is not selected.
    email_hashes = customers.groupBy("customer_key").agg(
        *named_columns(email_hash="min(email_hash)")
    )
    return first_purchases.join(email_hashes, "customer_key", "left").selectExpr(
        "customer_key",
        "email_hash",
        "first_order_date",
        "cohort_month",
        "acquisition_channel AS acquisition_channel_key",
        "first_order_state_code AS home_geography_key",
        "lifetime_orders",
        "lifetime_orders > 1 AS is_repeat_customer",
        f"first_order_date <= {literal(periods.observed_until)} AS has_complete_12m_window",
    )


def acquisitions(customers: DataFrame) -> DataFrame:
    """Select the acquisition attributes of ``dim_customer``, named as in ``first_orders``."""
    return customers.selectExpr(
        "customer_key",
        "first_order_date",
        "cohort_month",
        "acquisition_channel_key AS acquisition_channel",
    )


def dim_geography(geography: DataFrame) -> DataFrame:
    """Build the geography dimension: states with their zone band and sales tax attributes."""
    return geography.selectExpr(
        "state_code AS geography_key",
        "state_code",
        "state_name",
        "census_region",
        "census_division",
        "shipping_zone",
        f"{zone_band('Near (Z2-Z3)', 'Mid (Z4-Z5)', 'Far (Z6-Z8)')} AS shipping_zone_band",
        "population_millions",
        "has_state_sales_tax",
        "nexus_threshold_usd",
    )


def dim_channel(orders: DataFrame, channels: Channels) -> DataFrame:
    """Return the distinct acquisition channels in ``orders``, classified by cost type."""
    is_prospecting = is_in("acquisition_channel", channels.prospecting)
    is_retargeting = is_in("acquisition_channel", channels.retargeting)
    is_affiliate = is_in("acquisition_channel", [channels.affiliate])
    return (
        orders.select("acquisition_channel")
        .filter("acquisition_channel IS NOT NULL")
        .distinct()
        .selectExpr(
            "acquisition_channel AS channel_key",
            "acquisition_channel AS channel_name",
            f"""CASE WHEN {is_prospecting} THEN 'Paid Prospecting'
                     WHEN {is_retargeting} THEN 'Paid Retargeting'
                     WHEN {is_affiliate} THEN 'Affiliate'
                     ELSE 'Owned' END AS channel_type""",
            f"{is_prospecting} OR {is_affiliate} AS is_paid_acquisition",
            f"{is_prospecting} OR {is_retargeting} OR {is_affiliate} AS is_variable_cost",
        )
    )
