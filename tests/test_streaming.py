"""Streaming tables must match the batch build regardless of arrival order, batching and restarts."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marginloom.plans.warehouse import Warehouse
from marginloom.sources.tables import create_local_dataframe
from marginloom.streaming.live import LiveTable, read_export_stream
from marginloom.streaming.margins import LiveDailyContribution, live_channel_margin
from marginloom.streaming.orders import live_first_orders, live_purchases
from marginloom.streaming.returns import LiveReturnMatches
from tests.shop import (
    as_arrow,
    make_line,
    make_order,
    make_return,
    make_valid_tables,
    write_folder,
)
from tests.support import (
    DuckDBOracle,
    assert_row_values,
    assert_same_rows,
    collect_by_key,
    collect_one,
)


class LandingDirectory:
    """A streaming source directory where a test writes the Parquet files for one export."""

    def __init__(self, spark, root: Path, export: str):
        self.export, self.folder = export, root / export
        self.folder.mkdir()
        self.rows = read_export_stream(
            spark, str(self.folder), export, files_per_batch=1
        )

    def deliver(self, rows: pa.Table | list[dict]) -> None:
        table = rows if isinstance(rows, pa.Table) else as_arrow(self.export, rows)
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


def fail_before_commit(live_table: LiveTable) -> None:
    """Write the next micro-batch but fail before its commit, so that a restart replays it."""
    original_store = live_table.store

    def store_then_fail(batch_df, batch_id: int) -> None:
        original_store(batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(live_table, "store", store_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            live_table.catch_up()


def ingest_with_replay(
    live_table: LiveTable, data_dir: str, *sources: LandingDirectory
) -> None:
    """Ingest each source table in two halves, forcing a replay of the second half."""
    for half in (0, 1):
        for source in sources:
            table = pq.read_table(f"{data_dir}/{source.export}.parquet")
            source.deliver(table[half::2])
        if half:
            fail_before_commit(live_table)
        live_table.catch_up()


@pytest.fixture(scope="module")
def batch(odd_dir) -> DuckDBOracle:
    return DuckDBOracle(odd_dir)


def test_purchases_match_batch_build(spark, tmp_path, odd_dir, batch):
    source = LandingDirectory(spark, tmp_path, "raw_orders")
    live_table = live_purchases(source.rows, str(tmp_path / "live"))
    ingest_with_replay(live_table, odd_dir, source)
    assert_same_rows(
        live_table.read().selectExpr("order_id", "submissions > 1 AS was_duplicated"),
        batch.ask("SELECT order_id, was_duplicated FROM conform_orders"),
    )
    assert (
        live_table.read().selectExpr("sum(submissions)").first()[0]
        == batch["stage_orders"].num_rows
    )


def test_late_order_updates_cohort_and_late_retry_is_deduplicated(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "raw_orders")
    live_table = live_first_orders(source.rows, str(tmp_path / "live"))
    source.deliver(
        [
            make_order("A0", order_date=None),
            make_order("A1"),
            make_order("X", customer_key=None),
        ]
    )
    live_table.catch_up()
    assert_row_values(
        collect_one(live_table.read()), first_order_id="A1", lifetime_orders=2
    )
    source.deliver(
        [make_order("B2", order_date="2023-05-09", acquisition_channel="Affiliate")]
    )
    fail_before_commit(live_table)
    source.deliver(
        [make_order("B1", order_date="05/09/2023", acquisition_channel="Video Ads")]
    )
    live_table.catch_up()
    assert_row_values(
        collect_one(live_table.read()),
        first_order_id="B1",
        cohort_month=date(2023, 5, 1),
        acquisition_channel="Video Ads",
        lifetime_orders=3,
    )


def test_daily_contribution_is_idempotent_on_replay(spark, tmp_path, odd_dir, batch):
    source = LandingDirectory(spark, tmp_path, "raw_order_lines")
    static_warehouse = Warehouse.from_folder(spark, odd_dir)
    live_table = LiveDailyContribution(
        source.rows, static_warehouse, str(tmp_path / "live")
    )
    ingest_with_replay(live_table, odd_dir, source)
    expected = batch.ask(
        """SELECT order_date, acquisition_channel_key AS channel, count(*) AS line_count,
                  sum(quantity) AS units, sum(COLUMNS('^(discounted_revenue|net_revenue|cm.)$'))
           FROM fct_order_lines GROUP BY 1, 2"""
    )
    assert_same_rows(live_table.read(), expected)


def test_line_is_counted_after_its_header_arrives(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "raw_order_lines")
    snapshot_dirs = [write_folder(tmp_path / "monday", make_valid_tables())]
    live_table = LiveDailyContribution(
        source.rows,
        lambda: Warehouse.from_folder(spark, snapshot_dirs[-1]),
        str(tmp_path / "live"),
    )
    source.deliver([make_line("A1-1"), make_line("B1-1"), make_line("NEVER-1")])
    live_table.catch_up()
    assert_row_values(collect_one(live_table.read()), line_count=1)
    headers = {"raw_orders": [make_order(), make_order("B1", customer_key="C2")]}
    snapshot_dirs.append(
        write_folder(tmp_path / "tuesday", make_valid_tables() | headers)
    )
    source.deliver([make_line("B1-2")])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live_table, "_add", None)
        live_table.catch_up()
    source.deliver([make_line("B1-3")])
    live_table.catch_up()
    assert_row_values(
        collect_one(live_table.read()), line_count=4, discounted_revenue="600"
    )
    assert_row_values(
        collect_one(live_table.waiting.read().filter("counted_in IS NULL")),
        order_line_key="NEVER-1",
    )


def test_small_batch_does_not_rewrite_large_quarantine_table(spark, tmp_path):
    lines, returns = (
        LandingDirectory(spark, tmp_path, name)
        for name in ("raw_order_lines", "raw_returns")
    )
    live_table = LiveReturnMatches(lines.rows, returns.rows, str(tmp_path / "live"))
    returns.deliver([make_return(f"R{n}", f"A{n}-1") for n in range(2000)])
    live_table.catch_up()
    lines.deliver([make_line("A7-1")])
    live_table.catch_up()
    assert [
        pq.read_table(folder).num_rows for folder in live_table.quarantine.folders()
    ] == [1, 2000]
    assert (
        live_table.quarantine.read().count(),
        collect_one(live_table.table.read())["return_id"],
    ) == (1999, "R7")


def test_channel_margin_from_ad_spend_stream_matches_batch_build(
    spark, tmp_path, odd_dir, batch
):
    source = LandingDirectory(spark, tmp_path, "raw_ad_spend")
    order_lines_df = Warehouse.from_folder(spark, odd_dir).fct_order_lines
    live_table = live_channel_margin(
        source.rows, order_lines_df, str(tmp_path / "live")
    )
    ingest_with_replay(live_table, odd_dir, source)
    actual = collect_by_key(live_table.read(), "month_start", "channel")
    expected = collect_by_key(
        batch["fct_channel_economics_monthly"], "month_start", "acquisition_channel_key"
    )
    assert (
        sum(row["spend_rows"] for row in actual.values())
        == batch["fct_ad_spend"].num_rows
    )
    for key, row in actual.items():
        assert_row_values(
            row, ad_spend=expected[key]["ad_spend"], cm3=expected[key]["cm3"]
        )


def test_return_is_quarantined_until_its_line_arrives(spark, tmp_path):
    lines, returns = (
        LandingDirectory(spark, tmp_path, name)
        for name in ("raw_order_lines", "raw_returns")
    )
    live_table = LiveReturnMatches(lines.rows, returns.rows, str(tmp_path / "live"))
    lines.deliver([make_line("OLD-1", sku="HAT")])
    returns.deliver(
        [
            make_return("early", "A1-1"),
            make_return("keyless", ""),
            make_return("lost", "?"),
        ]
    )
    live_table.catch_up()
    assert collect_by_key(live_table.quarantine.read(), "return_id").keys() == {
        "early",
        "keyless",
        "lost",
    }
    lines.deliver([make_line("A1-1", sku=None, order_date=None)])
    returns.deliver([make_return("late", "OLD-1"), make_return("lost too", "?")])
    fail_before_commit(live_table)
    live_table.catch_up()
    matches = collect_by_key(live_table.read(), "return_id")
    assert collect_by_key(live_table.quarantine.read(), "return_id").keys() == {
        "keyless",
        "lost",
        "lost too",
    }
    assert_row_values(
        matches["early"], match_status="matched", sku=None, days_to_return=None
    )
    assert_row_values(
        matches["late"], match_status="matched", sku="HAT", days_to_return=10
    )
    assert_row_values(
        matches["keyless"], match_status="missing_foreign_key", refund_amount="75"
    )
    assert_row_values(matches["lost"], match_status="foreign_key_not_found")


def test_batch_key_filter_is_pushed_down_to_quarantine_scan(spark, tmp_path, capsys):
    lines, returns = (
        LandingDirectory(spark, tmp_path, name)
        for name in ("raw_order_lines", "raw_returns")
    )
    live_table = LiveReturnMatches(lines.rows, returns.rows, str(tmp_path / "live"))
    orphans = [("R1", "A-1"), ("R2", "B-1"), ("R3", "C-1"), ("R4", None)]
    live_table.quarantine.replace(
        create_local_dataframe(
            spark, orphans, "return_id string, order_line_key string"
        )
    )
    new_lines_df = create_local_dataframe(
        spark, [("B-1",), ("D-1",)], "order_line_key string"
    )
    matched_returns_df = live_table.waiting_for(new_lines_df)
    matched_returns_df.explain("formatted")
    assert "GreaterThanOrEqual(order_line_key,B-1)" in capsys.readouterr().out
    assert_row_values(collect_one(matched_returns_df), return_id="R2")
    assert live_table.waiting_for(new_lines_df.limit(0)).collect() == []
