"""Entry points that run tests, audits and reconciliation on a directory of input tables.

Failed checks are logged and returned as rows; the CLI converts them to an exit code. Failing rows
and supporting reports are written under ``target``, or to the shared scratch directory by default.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marginloom.operators.joins import merge_aggregates
from marginloom.plans.report import FINDING_COLUMNS, Report
from marginloom.plans.store import MartStore, open_warehouse
from marginloom.plans.warehouse import ALL_COLUMNS, CHANNEL_COLUMNS, Warehouse
from marginloom.quality import audits, invariants, reconcile, suites, variance
from marginloom.sources.inputs import InputFolder
from marginloom.warehouse.returns import LINE_DIMENSIONS

log = logging.getLogger(__name__)

_AUDITED_EXPORTS = ("raw_orders", "raw_order_lines", "raw_returns", "raw_ad_spend")

# The line fact columns each job needs. The rest are pruned to avoid shuffling and writing them.
_RECONCILIATION_COLUMNS = (
    *CHANNEL_COLUMNS,
    "order_line_key",
    "sku",
    "quantity",
    "gross_revenue",
    "refund_amount",
    "cogs",
    "has_return",
    "unit_cost_is_imputed",
    "price_was_corrected",
)
_RETURN_MATCH_COLUMNS = ("order_line_key", "has_return", *LINE_DIMENSIONS)
_MART_TEST_COLUMNS = sorted(
    {*_RETURN_MATCH_COLUMNS, *CHANNEL_COLUMNS, "order_date_key"}
)
_WATERFALL_COLUMNS = (
    "gross_revenue",
    "discount",
    "discounted_revenue",
    "refund_amount",
    "net_revenue",
)
_INVARIANT_COLUMNS = (
    *_RETURN_MATCH_COLUMNS,
    *_WATERFALL_COLUMNS,
    "order_id",
    "quantity",
    "units_returned",
)


def staging_test_results(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the key, null and domain tests on the staging tables."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return _run_suite(warehouse, "staging", target)


def mart_test_results(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the key, null, domain and foreign-key tests on the star schema."""
    warehouse = Warehouse.from_folder(spark, data_dir).with_line_fact(
        *_MART_TEST_COLUMNS
    )
    return _run_suite(warehouse, "marts", target)


def invariant_results(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check the six business invariants and report the observed share of quarantined refunds."""
    warehouse = Warehouse.from_folder(spark, data_dir).with_line_fact(
        *_INVARIANT_COLUMNS
    )
    results = _run_suite(warehouse, "invariants", target)
    share = invariants.orphan_share(
        warehouse.quarantine_returns, warehouse.fct_order_lines
    )
    observed = share.selectExpr("'orphan_share' AS test_name", "observed_share")
    return merge_aggregates(results, observed, on=["test_name"]).select(
        "test_name", "failures", "observed_share", "status"
    )


def check_header_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines do not sum to the header total."""
    warehouse = Warehouse.from_folder(spark, data_dir).with_headers()
    return invariants.find_header_total_mismatches(
        warehouse.fct_order_lines,
        warehouse.conform_orders,
        warehouse.policy.tolerances.per_line,
    )


def check_returns_plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns that exceed the units sold, precede the sale or fall after the return window."""
    warehouse = Warehouse.from_folder(spark, data_dir).materialized(
        fct_order_lines=(
            "order_line_key",
            "quantity",
            "units_returned",
            *LINE_DIMENSIONS,
        )
    )
    window_days = warehouse.policy.periods.return_window_days
    return invariants.find_implausible_returns(
        warehouse.fct_order_lines, warehouse.fct_returns, window_days
    )


def check_version_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of a SKU's cost versions with overlapping validity periods."""
    return invariants.find_version_overlaps(
        Warehouse.from_folder(spark, data_dir).dim_product
    )


def check_version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between a SKU's cost versions in which its sales would be dropped."""
    return invariants.find_version_gaps(
        Warehouse.from_folder(spark, data_dir).dim_product
    )


def check_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order charges that do not match the sum of their line allocations."""
    warehouse = Warehouse.from_folder(spark, data_dir).materialized(
        conform_orders=ALL_COLUMNS
    )
    return invariants.find_allocation_mismatches(
        warehouse.fct_order_lines,
        warehouse.conform_orders,
        warehouse.policy.tolerances.per_line,
    )


def audit_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw order lines excluded from the fact table, each with its drop reason."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return audits.find_dropped_lines(
        warehouse.stage_order_lines,
        warehouse.stage_orders,
        warehouse.dim_product,
        warehouse.cost_index,
    )


def audit_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates, numbers and booleans in the raw transaction tables that failed to parse."""
    inputs = InputFolder(spark, data_dir)
    return audits.find_unparseable_values(
        {name: inputs[name] for name in _AUDITED_EXPORTS}
    )


def cogs_variance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source-system and latest costs with the cost at the time of each sale."""
    warehouse = Warehouse.from_folder(spark, data_dir).with_cleaned_inputs()
    return audits.compute_cogs_variance(
        warehouse.enrich_order_lines, warehouse.dim_product
    )


def retry_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revenue and repeat customers would be overstated without deduplication."""
    return audits.compute_retry_impact(
        Warehouse.from_folder(spark, data_dir).stage_orders
    )


def quality_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data cleaning and the contribution overstatement from quarantined returns."""
    warehouse = open_warehouse(spark, data_dir).with_line_fact(
        "order_line_key", "cm2", "unit_cost_is_imputed", "price_was_corrected"
    )
    return Report(warehouse).quality_disclosure


def reconcile_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile fifteen warehouse metrics against their control totals."""
    warehouse = Warehouse.from_folder(spark, data_dir).with_line_fact(
        *_RECONCILIATION_COLUMNS
    )
    return reconcile.reconcile_marts(warehouse, MartStore.at(spark, target)).report


def _run_suite(warehouse: Warehouse, suite: str, target: str | None) -> DataFrame:
    store = MartStore.at(warehouse.spark, target)
    return suites.run_checks(warehouse, suites.SUITES[suite], store).report.drop(
        "suite"
    )
