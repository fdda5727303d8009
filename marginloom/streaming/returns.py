"""Match streaming returns to streaming order lines, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marginloom.functions.expressions import named_columns
from marginloom.operators.joins import lookup, union_by_name
from marginloom.sources.scratch import materialized_briefly
from marginloom.sources.tables import Table
from marginloom.streaming.live import LiveTable
from marginloom.warehouse.returns import ORPHAN_REASON


class LiveReturnMatches(LiveTable):
    """Store matched returns in ``table``, and returns with no order line yet in ``quarantine``.

    A stream-stream join would send all returns for a hot key to one task. Instead, a streaming
    aggregation keeps each line in state, and each return produces two events: a probe that makes the
    state emit its line, and a record with its own id. Probes are pre-aggregated before the shuffle.

    Each batch thus contains its new returns and every line that new or quarantined returns can now
    match. The quarantine is read only for those lines' key range, and only changes are written.
    """

    def __init__(self, lines: DataFrame, returns: DataFrame, path: str):
        events = [
            lines.selectExpr("order_line_key", "struct(sku, order_date) AS line"),
            returns.selectExpr(
                "order_line_key",
                "explode(array(NULL, struct(return_id, return_date, refund_amount))) AS record",
            ),
        ]
        updates = (
            union_by_name(events)
            .groupBy("order_line_key", "record")
            .agg(*named_columns(line="max(line)"))
        )
        super().__init__(updates, path, ["return_id"])
        self.quarantine = Table(lines.sparkSession, f"{path}/quarantine", ["return_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Use the caller's session, since a stateful stream's session disables adaptive execution.
        spark = self.table.spark
        with (
            materialized_briefly(spark, batch_df) as updates,
            materialized_briefly(spark, self._try_matching(updates)) as match_results,
        ):
            # Write matches before deleting from the quarantine, so a failure in between loses nothing.
            self.table.upsert(
                match_results.filter("line IS NOT NULL").selectExpr(
                    "return_id",
                    "order_line_key",
                    "'matched' AS match_status",
                    "line.*",
                    "datediff(return_date, line.order_date) AS days_to_return",
                    "refund_amount",
                )
            )
            unmatched = match_results.filter("line IS NULL").drop("line", "was_waiting")
            self.quarantine.upsert(
                unmatched.select("*", *named_columns(match_status=ORPHAN_REASON)),
                removing=match_results.filter("was_waiting"),
            )

    def read(self) -> DataFrame:
        """Read all returns received so far, with their ``match_status``."""
        quarantined = self.quarantine.read().drop("return_date")
        matched = self.table.read()
        return union_by_name(
            [matched, quarantined.join(matched, "return_id", "left_anti")]
        )

    def waiting_for(self, lines: DataFrame) -> DataFrame:
        """Inner join the quarantined returns to ``lines`` on ``order_line_key``.

        If keys increase over time, Parquet min/max statistics skip old orphans for recent lines.
        """
        min_key, max_key = lines.selectExpr(
            "min(order_line_key)", "max(order_line_key)"
        ).first()
        in_range = self.quarantine.read().filter(
            col("order_line_key").between(min_key, max_key)
        )
        return lookup(in_range, lines, "order_line_key", "inner")

    def _try_matching(self, updates: DataFrame) -> DataFrame:
        """Left join new returns to their ``line``, and add quarantined returns that now match."""
        lines = updates.filter("line IS NOT NULL").select("order_line_key", "line")
        new_returns = updates.filter("record IS NOT NULL").select(
            "order_line_key", "record.*"
        )
        match_results = lookup(new_returns, lines, "order_line_key").selectExpr(
            "*", "FALSE AS was_waiting"
        )
        if not self.quarantine.exists():
            return match_results
        late_matches = self.waiting_for(lines).selectExpr("*", "TRUE AS was_waiting")
        return match_results.unionByName(late_matches.select(match_results.columns))
