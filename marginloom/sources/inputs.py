"""The retailer's input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marginloom.sources.files import Files
from marginloom.sources.tables import editions


class SchemaError(ValueError):
    """Raised when the input is missing tables or columns that a job requires."""


def _string_schema(columns: str) -> dict[str, str]:
    return dict.fromkeys(columns.split(), "string")


# Raw source exports. Columns are loaded as strings to preserve malformed values for auditing.
EXPORTS = {
    "raw_orders": _string_schema(
        """order_id customer_key order_seq order_date is_first_order state_code
        acquisition_channel shipping_zone sales_channel order_net_revenue order_gross_revenue
        order_weight order_units shipping_revenue shipping_cost sales_tax payment_fee
        pick_pack_cost"""
    ),
    "raw_order_lines": _string_schema(
        """order_line_key order_id line_number order_date customer_key sku product_key
        product_name category quantity unit_price_gross unit_cost line_gross_revenue
        line_discount line_net_revenue line_cogs discount_code billable_weight_lbs
        shipping_revenue_alloc shipping_cost_alloc payment_fee_alloc pick_pack_alloc"""
    ),
    "raw_returns": _string_schema(
        """return_id order_line_key order_id sku original_order_date return_date
        quantity_returned refund_amount return_reason return_shipping_cost restock_labor_cost
        restocked disposition cogs_recovered"""
    ),
    "raw_products": _string_schema(
        """product_key sku product_name category list_price unit_cost weight_lbs valid_from
        valid_to is_current"""
    ),
    "raw_customers": _string_schema(
        "customer_key first_order_date acquisition_channel first_name last_name email state_code"
    ),
    "raw_ad_spend": _string_schema(
        """spend_date channel campaign_id campaign_objective spend impressions click_count
        platform_reported_conversions platform_reported_revenue"""
    ),
    "raw_geography": _string_schema(
        """state_code state_name census_region census_division shipping_zone
        population_millions has_state_sales_tax nexus_threshold_usd"""
    ),
}

# Feeds from other systems, which arrive already typed.
FEEDS = {
    "cost_notices": {
        "notice_id": "bigint",
        "sku": "string",
        "effective_date": "date",
        "unit_cost": "decimal(10,2)",
        "received_at": "timestamp",
        "note": "string",
    },
    "basket_lines": {
        "basket_line_id": "bigint",
        "basket_id": "bigint",
        "order_date": "date",
        "state_code": "string",
        "sku": "string",
        "quantity": "int",
        "on_clearance": "boolean",
        "affiliate_code": "string",
        "coupon_rate": "decimal(3,2)",
    },
    "return_requests": {
        "request_id": "bigint",
        "basket_line_id": "bigint",
        "units": "int",
        "disposition": "string",
        "received_at": "timestamp",
    },
    "promo_windows": {
        "window_id": "bigint",
        "kind": "string",
        "starts_on": "date",
        "ends_on": "date",
    },
    "state_tax_rates": {"state_code": "string", "tax_rate": "decimal(6,5)"},
    "holdout_tests": {
        "test_id": "bigint",
        "channel": "string",
        "starts_on": "date",
        "ends_on": "date",
    },
    "holdout_markets": {"market_id": "bigint", "test_id": "bigint", "arm": "string"},
    "holdout_days": {
        "report_id": "bigint",
        "market_id": "bigint",
        "activity_date": "date",
        "spend": "decimal(12,2)",
        "net_revenue": "decimal(12,2)",
    },
}

INPUTS = EXPORTS | FEEDS


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of an input table as a DDL string.

    The schema acts as an allow-list. Undeclared columns are never read, including the planning
    scores, which would leak the results the analyses are meant to derive.
    """
    return ", ".join(
        f"{column} {data_type}" for column, data_type in INPUTS[table].items()
    )


@dataclass(frozen=True)
class InputFolder:
    """A folder with one ``<table>.parquet`` file or directory per input table."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> InputFolder:
        """Open the latest completed load if ``path`` is a raw layer, otherwise ``path`` itself."""
        return cls(
            spark, next((version.path for version in editions(spark, path)), path)
        )

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(get_schema_ddl(table)).parquet(
            self._location(table)
        )

    def has(self, table: str) -> bool:
        return Files(self.spark).exists(self._location(table))

    def missing_columns(self, table: str) -> list[str]:
        """Return the declared columns missing from the table, or all of them if it does not exist."""
        try:
            actual_columns = self.spark.read.parquet(self._location(table)).columns
        except AnalysisException:
            actual_columns = []
        return [column for column in INPUTS[table] if column not in actual_columns]

    def _location(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"
