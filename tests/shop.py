"""Input row builders. Each returns a valid row, and tests override only the fields they need."""

from __future__ import annotations

import csv
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marginloom.plans.warehouse import Warehouse
from marginloom.policy import Policy
from marginloom.sources.inputs import EXPORTS, INPUTS

Tables = Mapping[str, list[dict]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(3,2)": pa.decimal128(3, 2),
    "decimal(6,5)": pa.decimal128(6, 5),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def make_order(order_id: str = "A1", **overrides: object) -> dict:
    return {
        "order_id": order_id,
        "customer_key": "C1",
        "order_date": "2024-02-29",
        "state_code": "NA",
        "acquisition_channel": "Search Ads",
        "sales_channel": "Web Store",
        "shipping_zone": "3",
        "order_gross_revenue": "200",
        "order_net_revenue": "150",
        "shipping_revenue": "0",
        "shipping_cost": "12",
        "sales_tax": "9",
        "payment_fee": "4.65",
        "pick_pack_cost": "5.1",
    } | overrides


def make_line(key: str = "A1-1", **overrides: object) -> dict:
    return {
        "order_line_key": key,
        "order_id": key.rpartition("-")[0],
        "order_date": "2024-02-29",
        "customer_key": "C1",
        "sku": "COAT",
        "quantity": "2",
        "unit_price_gross": "100",
        "line_gross_revenue": "200",
        "line_discount": "50",
        "line_net_revenue": "150",
        "line_cogs": "80",
        "shipping_revenue_alloc": "0",
        "shipping_cost_alloc": "12",
        "payment_fee_alloc": "4.65",
        "pick_pack_alloc": "5.1",
    } | overrides


def make_return(
    return_id: str = "R1", key: str | None = "A1-1", **overrides: object
) -> dict:
    return {
        "return_id": return_id,
        "order_line_key": key,
        "order_id": key and key.rpartition("-")[0],
        "sku": "COAT",
        "original_order_date": "2024-02-29",
        "return_date": "2024-03-10",
        "quantity_returned": "1",
        "refund_amount": "75",
        "return_reason": "size_too_small",
        "return_shipping_cost": "9.65",
        "restock_labor_cost": "3",
        "restocked": "True",
        "disposition": "restock",
        "cogs_recovered": "40",
    } | overrides


def make_product_version(key: str = "COAT-V1", **overrides: object) -> dict:
    return {
        "product_key": key,
        "sku": key.rpartition("-")[0],
        "product_name": "Field Coat",
        "category": "Outerwear",
        "list_price": "100",
        "unit_cost": "40",
        "weight_lbs": "2",
        "valid_from": "2023-01-01",
    } | overrides


def make_customer(key: str = "C1", **overrides: object) -> dict:
    # The name and email address are synthetic.
    return {
        "customer_key": key,
        "first_name": "Quilla",
        "last_name": "Varnothy",
        "email": "quilla@shop.example",
        "state_code": "NA",
    } | overrides


def make_ad_spend(**overrides: object) -> dict:
    return {
        "spend_date": "2024-02-10",
        "channel": "Search Ads",
        "campaign_id": "brand",
        "spend": "10",
        "impressions": "4000",
        "click_count": "30",
        "platform_reported_conversions": "2",
        "platform_reported_revenue": "180",
    } | overrides


def make_state(code: str = "NA", **overrides: object) -> dict:
    return {
        "state_code": code,
        "state_name": "North Arvel",
        "census_region": "Midwest",
        "census_division": "Upland",
        "shipping_zone": "3",
        "population_millions": "4.2",
        "has_state_sales_tax": "True",
        "nexus_threshold_usd": "100000",
    } | overrides


def make_valid_tables() -> dict[str, list[dict]]:
    """Build minimal tables that pass every warehouse test: one order with one returned unit."""
    return {
        "raw_orders": [make_order()],
        "raw_order_lines": [make_line()],
        "raw_returns": [make_return()],
        "raw_products": [make_product_version()],
        "raw_customers": [make_customer()],
        "raw_ad_spend": [make_ad_spend()],
        "raw_geography": [make_state()],
    }


def as_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to Arrow using the input table's schema. Export values are cast to strings."""
    if table_name in EXPORTS:
        rows = [
            {k: None if v is None else str(v) for k, v in row.items()} for row in rows
        ]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUTS[table_name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(as_arrow(table_name, rows))


def make_warehouse(
    spark: SparkSession, policy: Policy | None = None, **overrides: list
) -> Warehouse:
    """Build an in-memory warehouse from the default valid tables and any table overrides."""
    tables = make_valid_tables() | overrides
    return Warehouse(
        spark,
        {name: make_dataframe(spark, name, tables[name]) for name in tables},
        policy,
    )


def write_folder(folder: Path, tables: Tables) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUTS:
        pq.write_table(as_arrow(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def write_exports(folder: Path, tables: Tables) -> str:
    """Write the exports as CSV files with title-case headers and quoted non-null values."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in EXPORTS.items():
        with (folder / f"{name}.csv").open("w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL)
            writer.writerow(column.replace("_", " ").title() for column in columns)
            writer.writerows(
                [row.get(column) for column in columns] for row in tables[name]
            )
    return str(folder)
