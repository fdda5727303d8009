"""Streaming margins: daily contribution from order lines, and monthly cm3 from spend reports."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marginloom.functions.dates import month_start
from marginloom.functions.expressions import literal, named_columns
from marginloom.functions.money import money, or_zero, total_or_zero, totals
from marginloom.operators.joins import among, not_among, union_by_name
from marginloom.plans.parallel import map_in_parallel
from marginloom.plans.warehouse import HEADER_COLUMNS, Warehouse
from marginloom.sources.scratch import (
    MaterializationScope,
    materialize,
    materialized_briefly,
)
from marginloom.sources.tables import Table
from marginloom.streaming.live import LiveTable
from marginloom.warehouse.lines import enrich_order_lines, fct_order_lines
from marginloom.warehouse.returns import aggregate_returns_by_line

_DAILY_KEY = ("order_date", "channel")
_AMOUNTS = ("discounted_revenue", "net_revenue", "cm1", "cm2")


class _StaticTables:
    """The headers, costs and returns used to enrich order lines, materialized in join key order.

    Each batch reads only its own key range, using Parquet min/max statistics for data skipping.
    """

    def __init__(self, warehouse: Warehouse):
        self.sources = self.sources_of(warehouse)
        self.files = MaterializationScope()
        costs = warehouse.cost_index
        line_returns = aggregate_returns_by_line(warehouse.stage_returns)
        orders = warehouse.for_writing("conform_orders")
        # The daily totals do not depend on is_first_order, so a constant is enough.
        headers = orders.selectExpr(*HEADER_COLUMNS, "FALSE AS is_first_order")
        lookup_tables = {
            "headers": headers.sortWithinPartitions("order_id"),
            "spans": costs.spans,
            "returned": line_returns.sortWithinPartitions("order_line_key"),
        }
        self._stored = map_in_parallel(
            warehouse.spark,
            lambda name: self.files.materialize(lookup_tables[name]),
            lookup_tables,
        )
        self._costs = replace(costs, spans=self._stored["spans"])
        self._repair = warehouse.policy.price_repair

    @staticmethod
    def sources_of(warehouse: Warehouse) -> set[str]:
        source_dfs = (
            warehouse.stage_orders,
            warehouse.stage_products,
            warehouse.stage_returns,
        )
        return {file for df in source_dfs for file in df.inputFiles()}

    def value(self, lines: DataFrame) -> DataFrame:
        """Build fact rows for the ``lines`` that have a matching header and cost."""
        join_keys = {"headers": "order_id", "returned": "order_line_key"}
        key_ranges = lines.selectExpr(
            *(f"array(min({k}), max({k}))" for k in join_keys.values())
        ).first()
        headers, line_returns = (
            self._stored[name].filter(
                f"{key} >= {literal(min_key)} AND {key} <= {literal(max_key)}"
            )
            for (name, key), (min_key, max_key) in zip(join_keys.items(), key_ranges)
        )
        enriched = enrich_order_lines(lines, headers, self._costs, self._repair)
        return fct_order_lines(
            enriched, line_returns.join(lines, "order_line_key", "left_semi")
        )


class LiveDailyContribution(LiveTable):
    """Contribution margin per day and channel, updated incrementally as order lines arrive.

    ``at_rest`` supplies the static headers, costs and returns; a callable is invoked for each batch.
    A line's margin is computed once, with the returns known at that time. Lines missing a header or
    cost are buffered in ``waiting`` and retried in the first batch after startup or a change to the
    static tables.

    Each row records the last batch id that updated it, so a replayed batch is not double-counted.
    """

    def __init__(
        self, lines: DataFrame, at_rest: Warehouse | Callable[[], Warehouse], path: str
    ):
        super().__init__(lines, path, _DAILY_KEY)
        self.waiting = Table(lines.sparkSession, f"{path}/waiting", ["order_line_key"])
        self._open = at_rest if callable(at_rest) else lambda: at_rest
        self._at_rest = _StaticTables(self._open())
        self._retry_due = True

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.table.spark
        table_exists = self.table.exists()
        if (
            table_exists
            and not self.table.read().filter(f"last_batch >= {batch_id}").isEmpty()
        ):
            return
        self._refresh()
        should_retry, self._retry_due = self._retry_due and self.waiting.exists(), True
        with ExitStack() as stack:
            lines = stack.enter_context(materialized_briefly(spark, batch_df))
            pending = lines.limit(0)
            if should_retry:
                # An interrupted attempt at this batch may have already marked some lines as counted.
                pending_filter = f"counted_in IS NULL OR counted_in = {batch_id}"
                pending = self.waiting.read().filter(pending_filter).drop("counted_in")
                lines = not_among(
                    lines, pending.select("order_line_key").dropna()
                ).unionByName(pending)
            margins = stack.enter_context(
                materialized_briefly(spark, self._value(lines, batch_id))
            )
            unmatched_keys = lines.select("order_line_key").join(
                margins, "order_line_key", "left_anti"
            )
            unmatched = among(
                lines, stack.enter_context(materialized_briefly(spark, unmatched_keys))
            )
            new_pending = unmatched.join(pending, "order_line_key", "left_anti")
            counted = margins.selectExpr("order_line_key", "last_batch AS counted_in")
            self.waiting.upsert(
                union_by_name([new_pending, pending.join(counted, "order_line_key")])
            )
            self._add(
                (
                    union_by_name([margins, self.table.read()])
                    if table_exists
                    else margins
                ),
                batch_id,
            )
        self._retry_due = False

    def read(self) -> DataFrame:
        return self.table.read().drop("last_batch")

    def _refresh(self) -> None:
        warehouse = self._open()
        previous_tables = self._at_rest
        if _StaticTables.sources_of(warehouse) != previous_tables.sources:
            self._at_rest, self._retry_due = _StaticTables(warehouse), True
            previous_tables.files.release()

    def _value(self, lines: DataFrame, batch_id: int) -> DataFrame:
        return self._at_rest.value(lines).selectExpr(
            "order_line_key",
            "order_date",
            "acquisition_channel_key AS channel",
            "1L AS line_count",
            "bigint(quantity) AS units",
            *_AMOUNTS,
            f"{batch_id}L AS last_batch",
        )

    def _add(self, partial_totals: DataFrame, batch_id: int) -> None:
        daily_totals = partial_totals.groupBy(*_DAILY_KEY).agg(
            *named_columns(line_count="sum(line_count)", units="sum(units)"),
            *totals(*_AMOUNTS),
            *named_columns(last_batch="max(last_batch)"),
        )
        self.table.upsert(daily_totals.filter(f"last_batch = {batch_id}"))


def live_channel_margin(
    spend: DataFrame, line_facts: DataFrame, path: str
) -> LiveTable:
    """Track cm3 for each month and channel with reported spend, using a snapshot of ``line_facts``."""
    monthly_cm2 = materialize(
        line_facts.groupBy(
            *named_columns(
                sold_month=month_start("order_date"),
                sold_channel="acquisition_channel_key",
            )
        ).agg(*totals("cm2"))
    )
    monthly_margins = (
        spend.groupBy(
            *named_columns(month_start=month_start("spend_date"), channel="channel_key")
        )
        .agg(*named_columns(spend_rows="count(*)", ad_spend=total_or_zero("spend")))
        .join(
            monthly_cm2,
            expr("month_start <=> sold_month AND channel <=> sold_channel"),
            "left",
        )
        .select(
            "month_start",
            "channel",
            "spend_rows",
            "ad_spend",
            *named_columns(
                cm2=or_zero("cm2"), cm3=money(f"{or_zero('cm2')} - ad_spend")
            ),
        )
    )
    return LiveTable(monthly_margins, path, ("month_start", "channel"))
