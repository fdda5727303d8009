"""Entry points that build each staging view, cleaning step and mart from an input directory.

Mart queries overwrite their table under ``target`` and return the persisted result.
If no target is given, the table is written to the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.functions.expressions import literal
from marginloom.plans.store import MartStore
from marginloom.plans.warehouse import Warehouse
from marginloom.warehouse import returns


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order headers, including checkout retries."""
    return Warehouse.from_folder(spark, data_dir).stage_orders


def stage_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order lines, with untrusted denormalized columns suffixed ``_source``."""
    return Warehouse.from_folder(spark, data_dir).stage_order_lines


def stage_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed return records with both the original order date and the return date."""
    return Warehouse.from_folder(spark, data_dir).stage_returns


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized customer accounts with a hash of each email address."""
    return Warehouse.from_folder(spark, data_dir).stage_customers


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed product cost versions as reported by the source, before cost imputation."""
    return Warehouse.from_folder(spark, data_dir).stage_products


def stage_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed spend reports from the ad platforms."""
    return Warehouse.from_folder(spark, data_dir).stage_ad_spend


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate checkout retries to one header per purchase and resolve state codes."""
    return Warehouse.from_folder(spark, data_dir).conform_orders


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first order, cohort and original acquisition channel."""
    return Warehouse.from_folder(spark, data_dir).first_orders


def flag_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders through the as-of date, flagging each customer's first order."""
    warehouse = Warehouse.from_folder(spark, data_dir).with_headers()
    as_of_filter = f"order_date <= {literal(warehouse.policy.periods.as_of)}"
    return warehouse.flagged_orders.filter(as_of_filter).select(
        "order_id", "customer_key", "order_date", "is_first_order"
    )


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned order lines with corrected prices and the cost effective on the order date."""
    return Warehouse.from_folder(spark, data_dir).enrich_order_lines


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate return records per cleaned order line."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return returns.match_returns(warehouse.stage_returns, warehouse.enrich_order_lines)


def quarantine_returns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish returns that match no cleaned order line, each with a quarantine reason."""
    return _publish(
        Warehouse.from_folder(spark, data_dir), "quarantine_returns", target
    )


def dim_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the cost versions of each SKU, with missing costs imputed and flagged."""
    return _publish(Warehouse.from_folder(spark, data_dir), "dim_product", target)


def dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish customers with their cohort, original acquisition channel, state and email hash."""
    return _publish(Warehouse.from_folder(spark, data_dir), "dim_customer", target)


def dim_geography(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish states with their shipping-zone band and tax attributes."""
    return _publish(Warehouse.from_folder(spark, data_dir), "dim_geography", target)


def dim_channel(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish acquisition channels, classified as paid, affiliate or owned."""
    return _publish(Warehouse.from_folder(spark, data_dir), "dim_channel", target)


def fct_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each order line's margin waterfall from gross revenue to cm2."""
    warehouse = Warehouse.from_folder(spark, data_dir).with_cleaned_inputs()
    return _publish(warehouse, "fct_order_lines", target)


def fct_returns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish matched returns by return date (cash basis), with their margin impact."""
    return _publish(Warehouse.from_folder(spark, data_dir), "fct_returns", target)


def fct_ad_spend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish daily campaign spend with CPM, CPC and platform-reported ROAS."""
    return _publish(Warehouse.from_folder(spark, data_dir), "fct_ad_spend", target)


def fct_contribution_daily(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish order line totals by day, acquisition channel, state, category and sales channel."""
    return _publish(
        Warehouse.from_folder(spark, data_dir), "fct_contribution_daily", target
    )


def fct_channel_economics_monthly(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish monthly profitability after ad spend for each acquisition channel."""
    warehouse = Warehouse.from_folder(spark, data_dir).with_cleaned_inputs()
    return _publish(warehouse, "fct_channel_economics_monthly", target)


def fct_customer_cohorts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish retention and contribution margin by cohort and months since first order."""
    warehouse = Warehouse.from_folder(spark, data_dir).with_cleaned_inputs()
    return _publish(warehouse, "fct_customer_cohorts", target)


def _publish(warehouse: Warehouse, name: str, target: str | None) -> DataFrame:
    return MartStore.at(warehouse.spark, target).publish(warehouse, [name])[name]
