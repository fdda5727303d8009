"""Analysis queries for the default fiscal year, run against a directory of inputs or marts.

Queries that read an expensive DataFrame more than once first materialize the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.analyses import (
    channels,
    customers,
    geography,
    orders,
    overview,
    products,
)
from marginloom.plans.report import FINDING_COLUMNS, Report
from marginloom.plans.store import open_warehouse
from marginloom.plans.warehouse import CHANNEL_COLUMNS, Warehouse
from marginloom.warehouse.returns import LINE_DIMENSIONS, RETURN_AMOUNTS


def headline_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fiscal year's waterfall from gross revenue to cm3 as a single row."""
    return Report(
        open_warehouse(spark, data_dir).with_cleaned_inputs()
    ).headline_waterfall


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, the three contribution margins and supporting ratios by year."""
    return Report(_open_trend_warehouse(spark, data_dir)).yearly_trend


def margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change in cm3 margin across years into product, delivery and advertising."""
    return Report(_open_trend_warehouse(spark, data_dir)).margin_bridge


def monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net revenue and margin before and after ad spend."""
    return Report(open_warehouse(spark, data_dir)).monthly_margin


def promo_period_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cm3 margin in promotion months with all other months."""
    warehouse = open_warehouse(spark, data_dir)
    return overview.compute_promo_period_margin(
        Report(warehouse).monthly_margin, warehouse.inputs["promo_windows"]
    )


def sku_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the year's high-volume SKUs by ascending cm2."""
    return Report(open_warehouse(spark, data_dir)).sku_profitability


def worst_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two high-volume SKUs with the lowest all-time cm2."""
    return Report(open_warehouse(spark, data_dir)).worst_skus


def worst_skus_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the year's two worst SKUs with the rest on returns, margin and sizing issues."""
    sales_columns = (
        "order_date",
        "sku",
        "quantity",
        "units_returned",
        "net_revenue",
        "cm1",
        "cm2",
    )
    warehouse = open_warehouse(spark, data_dir).materialized(
        fct_order_lines=(
            "order_line_key",
            *LINE_DIMENSIONS,
            *sales_columns,
            *RETURN_AMOUNTS,
        )
    )
    return Report(warehouse).worst_skus_vs_rest


def top_returned_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most returned SKUs, with their share of size-related returns."""
    warehouse = open_warehouse(spark, data_dir)
    return products.get_top_returned_skus(
        warehouse.fct_returns, warehouse.policy.thresholds.top_returned_count
    )


def category_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year's return rate and margins per product category."""
    return Report(open_warehouse(spark, data_dir)).category_margins


def zone_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contribution per order by shipping zone."""
    return Report(open_warehouse(spark, data_dir)).zone_gradient


def state_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contribution by state and year, flagging sales over the sales tax nexus threshold."""
    warehouse = open_warehouse(spark, data_dir)
    return geography.compute_state_contribution(
        warehouse.fct_order_lines, warehouse.dim_geography
    )


def nexus_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nexus threshold crossing date and subsequent revenue, by state and year."""
    warehouse = open_warehouse(spark, data_dir)
    return geography.find_nexus_crossings(
        warehouse.fct_order_lines, warehouse.dim_geography
    )


def order_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's revenue, contribution and discount depth."""
    warehouse = open_warehouse(spark, data_dir).with_cleaned_inputs()
    return orders.compute_order_margins(
        warehouse.fct_order_lines, warehouse.conform_orders
    )


def zone_discount_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contribution per order by shipping distance and discount depth."""
    return Report(open_warehouse(spark, data_dir)).zone_discount_matrix


def deep_discount_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the year's deep-discount, far-zone orders and the revenue a cap would recover."""
    return Report(open_warehouse(spark, data_dir)).deep_discount_segment


def deep_far_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discount/distance quadrants with the blended order average across all years."""
    return Report(open_warehouse(spark, data_dir)).deep_far_quadrants


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's platform-reported, true and contribution ROAS for the year."""
    warehouse = open_warehouse(spark, data_dir).with_line_fact(*CHANNEL_COLUMNS)
    return Report(warehouse).channel_scorecard


def channel_rank_inversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paid channels by platform ROAS and by cm3 share of checkout revenue."""
    return Report(open_warehouse(spark, data_dir)).channel_rank_inversion


def campaign_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's unit costs and its platform ROAS relative to its channel's."""
    return channels.compute_campaign_efficiency(
        open_warehouse(spark, data_dir).fct_ad_spend
    )


def ltv_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cm2 per customer over 12 calendar months with acquisition cost, by channel."""
    warehouse = open_warehouse(spark, data_dir).with_line_fact(*CHANNEL_COLUMNS)
    return Report(warehouse).ltv_cac


def ltv_cac_365(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cm2 within 365 days of each first order with acquisition cost, by channel."""
    return Report(open_warehouse(spark, data_dir).with_cleaned_inputs()).ltv_cac_365


def first_order_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean checkout value and cm2 of first orders, by channel."""
    return Report(
        open_warehouse(spark, data_dir).with_cleaned_inputs()
    ).first_order_economics


def ltv_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative cm2 per acquired customer over the first year, by channel."""
    return Report(open_warehouse(spark, data_dir).with_cleaned_inputs()).ltv_curves


def ltv_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the LTV gap between channels into first-order and repeat-purchase components."""
    warehouse = open_warehouse(spark, data_dir)
    report = Report(warehouse.with_line_fact(*CHANNEL_COLUMNS, "is_first_order"))
    return customers.decompose_ltv_gap(report.ltv_cac, report.first_order_economics)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention matrix by cohort month and cohort age."""
    warehouse = open_warehouse(spark, data_dir).with_cleaned_inputs()
    return customers.build_retention_matrix(
        warehouse.fct_customer_cohorts, warehouse.policy.periods
    )


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers who order again within a year, by cohort and channel."""
    warehouse = open_warehouse(spark, data_dir).with_headers()
    return customers.repeat_rate(
        customers.flag_repeat_customers(
            warehouse.conform_orders, warehouse.acquisitions, warehouse.policy.periods
        )
    )


def recovery_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual gains from fixing the worst SKUs, discount caps and affiliate changes."""
    report = Report(open_warehouse(spark, data_dir).with_line_fact(*FINDING_COLUMNS))
    return report.compute("recovery_scenarios").recovery_scenarios


def _open_trend_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return open_warehouse(spark, data_dir).with_line_fact(
        "order_id", "order_date", "product_key", *overview.TREND_AMOUNTS
    )
