"""Merge late-arriving returns into the stored marts without rebuilding the order line fact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.dates import month_start
from marginloom.functions.expressions import named_columns
from marginloom.functions.money import total
from marginloom.jobs.upkeep import refresh_rollups, settle_returns
from marginloom.operators.joins import merge_aggregates, among
from marginloom.plans.store import MartStore
from marginloom.policy import Policy
from marginloom.session import get_policy
from marginloom.sources.scratch import materialize
from marginloom.warehouse.lines import apply_returns
from marginloom.warehouse.returns import aggregate_returns_by_line

# Tables the store must contain. Rollups and the cleaning summary are also refreshed if present.
MERGED_TABLES = (
    "fct_order_lines",
    "fct_returns",
    "orphaned_returns",
    "quarantine_returns",
)


def merge_late_returns(
    store: MartStore, late_returns: DataFrame, policy: Policy | None = None
) -> DataFrame:
    """Merge staged return records and return a restatement report by month of sale.

    The report is also appended to the ``restatements`` table with this revision's number. All
    tables are updated atomically, so retrying an interrupted merge produces the same report, and
    rerunning a completed merge finds no new records.
    """
    with store.revising() as marts:
        order_lines = marts.read("fct_order_lines")
        existing_returns = marts.read("fct_returns")
        sales_before = marts.sales()
        new_returns = materialize(
            late_returns.join(existing_returns, "return_id", "left_anti")
        )
        keys = new_returns.select("order_line_key")
        returns = among(
            existing_returns.select(*late_returns.columns), keys
        ).unionByName(new_returns)
        updated_lines = apply_returns(
            among(order_lines, keys), aggregate_returns_by_line(returns)
        )
        restated = marts.upsert("fct_order_lines", updated_lines)
        settle_returns(marts, new_returns, restated)
        refresh_rollups(marts, (policy or get_policy(store.spark)).periods, restated)
        report = compute_restatement(sales_before, marts.sales(), restated)
        report_with_revision = report.selectExpr(f"{marts.number} AS revision", "*")
        return marts.append("restatements", report_with_revision).drop("revision")


def compute_restatement(
    before: DataFrame, after: DataFrame, restated: DataFrame
) -> DataFrame:
    """Compare refunds and cm2 before and after, per month and channel with ``restated`` lines."""

    def aggregate_monthly(lines: DataFrame, **measures: str) -> DataFrame:
        keys = named_columns(
            month_start=month_start("order_date"), channel="acquisition_channel_key"
        )
        return lines.groupBy(*keys).agg(*named_columns(**measures))

    monthly_totals = merge_aggregates(
        aggregate_monthly(restated, restated_lines="count(*)"),
        aggregate_monthly(
            before, refunds_before=total("refund_amount"), cm2_before=total("cm2")
        ),
        aggregate_monthly(
            after, refunds_after=total("refund_amount"), cm2_after=total("cm2")
        ),
        on=("month_start", "channel"),
    )
    return monthly_totals.filter("restated_lines > 0").select(
        "month_start",
        "channel",
        "restated_lines",
        "refunds_before",
        "refunds_after",
        "cm2_before",
        "cm2_after",
    )
