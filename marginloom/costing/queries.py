"""Queries that apply the costing rules to a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.costing import acquisition, baskets, notices
from marginloom.plans.warehouse import Warehouse
from marginloom.sources.inputs import InputFolder
from marginloom.sources.scratch import materialize


def build_cost_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods per SKU from supplier cost changes."""
    return notices.derive_cost_versions(InputFolder(spark, data_dir)["cost_notices"])


def price_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket lines with their promotion flags, applied discount and price."""
    return _build_priced_lines(Warehouse.from_folder(spark, data_dir))


def basket_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipping revenue and cost, sales tax, payment fee and handling cost per basket."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return _build_basket_charges(warehouse, _build_priced_lines(warehouse))


def allocate_basket_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each basket's charges to its lines."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    priced_lines = materialize(_build_priced_lines(warehouse))
    return baskets.allocate_charges(
        priced_lines, _build_basket_charges(warehouse, priced_lines)
    )


def value_return_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refund, recovered COGS and processing costs of each return request."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    priced_lines = materialize(_build_priced_lines(warehouse))
    return baskets.value_returns(
        warehouse.inputs["return_requests"],
        priced_lines,
        _build_basket_charges(warehouse, priced_lines),
        warehouse.policy.tariff,
    )


def daily_acquisition_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new customers, checkout revenue and contract spend by day and channel."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    daily_acquisition = acquisition.aggregate_daily_acquisition(
        warehouse.stage_customers, warehouse.conform_orders
    )
    return acquisition.with_contract_spend(daily_acquisition, warehouse.policy.channels)


def _build_priced_lines(warehouse: Warehouse) -> DataFrame:
    return baskets.price_lines(
        warehouse.inputs["basket_lines"],
        warehouse.cost_index,
        warehouse.inputs["promo_windows"],
        warehouse.policy.offers,
        warehouse.policy.tariff,
    )


def _build_basket_charges(warehouse: Warehouse, priced_lines: DataFrame) -> DataFrame:
    tax_rates = warehouse.inputs["state_tax_rates"]
    return baskets.compute_basket_charges(
        priced_lines, warehouse.dim_geography, tax_rates, warehouse.policy.tariff
    )
