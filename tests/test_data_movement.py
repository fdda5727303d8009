"""Tests for the shuffle, broadcast and write behavior of large jobs. All rows are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from marginloom.catalog import QUERIES
from marginloom.jobs.late_returns import MERGED_TABLES, merge_late_returns
from marginloom.measures.slicing import slice_refunds
from marginloom.operators.grains import (
    count_distinct_at_grains,
    build_cube_grains,
    build_grains,
)
from marginloom.operators.joins import among, not_among
from marginloom.plans.report import Report
from marginloom.plans.store import MartStore
from marginloom.plans.warehouse import Warehouse
from marginloom.session import overriding
from marginloom.sources.tables import Table
from marginloom.streaming.margins import LiveDailyContribution
from tests.shop import (
    make_line,
    make_order,
    make_return,
    make_valid_tables,
    make_warehouse,
    write_folder,
)
from tests.support import assert_row_values, assert_same_rows, collect_one

_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def collect_plan_node_stats(
    df: DataFrame, node_name: str = "Exchange"
) -> list[tuple[list[str], int]]:
    """Execute ``df`` and return the columns and row count of each plan node named ``node_name``."""
    with overriding(df.sparkSession, _STATIC_PLAN_CONF):
        replanned_df = df.select("*")
        replanned_df.collect()
    metric = "shuffleRecordsWritten" if node_name == "Exchange" else "numOutputRows"
    stats = []
    stack = [replanned_df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == node_name:
            stats.append(
                (list(node.schema().names()), node.metrics().apply(metric).value())
            )
    return stats


@pytest.fixture(scope="module")
def changed_table(spark, tmp_path_factory) -> Table:
    """Return a table of 60,000 rows, a third of which were updated by an upsert."""
    table = Table(spark, str(tmp_path_factory.mktemp("changed")), ["id"])
    table.replace(spark.range(60000).selectExpr("id", "'old' AS note"))
    table.upsert(
        spark.range(0, 60000, 3).selectExpr("id", "sha2(string(id), 256) AS note")
    )
    return table


def test_large_change_set_keys_are_not_broadcast(spark, changed_table):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = changed_table.read()._jdf.queryExecution().executedPlan().toString()
    (anti_join,) = (node for node in plan.splitlines() if "LeftAnti" in node)
    assert "SortMergeJoin" in anti_join


@pytest.mark.parametrize("wanted", [[], [(1, None), (1, None), (None, None), (7, 7)]])
def test_semi_and_anti_joins_handle_nulls_duplicates_and_hash_collisions(spark, wanted):
    input_rows = [(1, None), (None, 1), (None, None), (2, 2), (2, 2), (1, None)]
    df, keys_df = (
        spark.createDataFrame(rows, "a int, b int") for rows in (input_rows, wanted)
    )
    for join_fn, keep_matches in ((among, True), (not_among, False)):
        expected = [row for row in input_rows if (row in wanted) == keep_matches]
        assert sorted(map(tuple, join_fn(df, keys_df).collect()), key=str) == sorted(
            expected, key=str
        )


def test_fact_write_shuffles_line_amounts_once(spark):
    fact = make_warehouse(spark).for_writing("fct_order_lines")
    assert (
        sum(
            "billable_weight_lbs" in columns
            for columns, _ in collect_plan_node_stats(fact)
        )
        == 1
    )


@pytest.mark.parametrize("key", ["A1-1", "A1-2", None])
def test_fact_write_includes_each_line_once_regardless_of_key(spark, key):
    warehouse = make_warehouse(
        spark,
        raw_order_lines=[make_line(), make_line(order_line_key=key, quantity="3")],
    )
    assert sorted(
        row.quantity for row in warehouse.for_writing("fct_order_lines").collect()
    ) == [2, 3]


def test_only_retried_headers_are_shuffled_by_purchase_key(spark):
    unique_orders = [make_order(f"B{n}", customer_key=f"D{n}") for n in range(30)]
    retried_orders = [
        make_order(order_id, customer_key=None) for order_id in ("A1", "A1", "A1-R2")
    ]
    warehouse = make_warehouse(spark, raw_orders=unique_orders + retried_orders)
    headers = warehouse.for_writing("conform_orders")
    shuffles = [
        (columns, count)
        for columns, count in collect_plan_node_stats(headers)
        if "submissions" not in columns
    ]
    assert (
        0 < sum(count for columns, count in shuffles if "customer_key" in columns) <= 3
    )
    assert_same_rows(headers, warehouse.conform_orders)


def test_tables_are_stored_with_zstd(changed_table):
    files = [
        pq.read_metadata(path) for path in Path(changed_table.path).rglob("*.parquet")
    ]
    assert {file.row_group(0).column(0).compression for file in files} == {"ZSTD"}


def test_read_after_upsert_avoids_shuffling_unchanged_rows(changed_table):
    df = changed_table.read()
    assert max(count for _, count in collect_plan_node_stats(df)) < 21000
    assert (df.count(), df.filter("note = 'old'").count()) == (60000, 40000)


@pytest.fixture(scope="module")
def shop(spark) -> Warehouse:
    """Return a warehouse with one 20-line order, a return on line 1 and a precomputed line fact."""
    lines = [make_line(f"A1-{line_number}") for line_number in range(1, 21)]
    return make_warehouse(spark, raw_order_lines=lines).with_line_fact()


def test_daily_fact_uses_one_shuffle(shop):
    assert len(collect_plan_node_stats(shop.fct_contribution_daily)) == 1
    assert_row_values(collect_one(shop.fct_contribution_daily), orders=1, units=40)


def test_cash_refunds_shuffle_only_returned_lines(shop):
    refunds = slice_refunds(
        shop.materialized(fct_returns=["*"]), build_grains(["category"]), {}
    )
    assert {count for _, count in collect_plan_node_stats(refunds)} == {1}


@pytest.mark.parametrize("relation", ["fct_returns", "orphaned_returns"])
def test_returns_are_joined_to_returned_lines_only(shop, relation):
    assert {count for _, count in collect_plan_node_stats(shop[relation])} == {1}


def test_monthly_fact_does_not_shuffle_per_order_amounts(shop):
    monthly = shop.materialized(dim_customer=["*"]).fct_channel_economics_monthly
    assert not [
        columns
        for columns, _ in collect_plan_node_stats(monthly)
        if {"customer_key", "sum"} <= {*columns}
    ]
    assert_row_values(
        collect_one(monthly), orders=1, active_customers=1, net_revenue="2925"
    )


def test_entities_in_same_cells_are_exploded_to_grains_once(spark):
    df = spark.range(4000).selectExpr("id DIV 2 AS buyer", "id % 2 AS a", "id % 3 AS b")
    counts = count_distinct_at_grains(
        df, build_cube_grains("a", "b"), "buyer", "buyers"
    )
    assert max(count for _, count in collect_plan_node_stats(counts, "Generate")) < 100
    assert collect_one(counts.filter("grain = 'total'"))["buyers"] == 2000


def test_distinct_counts_are_exact_for_entities_in_many_cells(spark):
    df = spark.range(3000).selectExpr(
        "IF(id < 2000, id % 2, id DIV 3) AS buyer",
        "nullif(id % 31, 0) AS a",
        "id % 7 AS b",
    )
    counts = count_distinct_at_grains(
        df, build_cube_grains("a", "b"), "buyer", "buyers"
    )
    expected = spark.sql(
        """SELECT elt(int(grouping_id()) + 1, 'a,b', 'a', 'b', 'total') AS grain, a, b,
                  count(DISTINCT buyer) AS buyers FROM {rows} GROUP BY CUBE(a, b)""",
        rows=df,
    )
    assert_same_rows(counts, expected)


def test_order_report_sections_share_one_line_scan(shop):
    report = Report(shop).compute("deep_far_quadrants", "ltv_cac_365")
    assert not [
        columns
        for columns, _ in collect_plan_node_stats(report.zone_discount_matrix)
        if "order_id" in columns
    ]


class FactReadIntercepted(Exception):
    """Raised to abort a query and capture the line fact columns it requested."""


@pytest.fixture
def fact_columns(spark, empty_dir, monkeypatch):
    """Return a function that gets the line fact columns computed by a named query."""

    def intercept_fact_read(warehouse: Warehouse, *columns: str) -> None:
        raise FactReadIntercepted(
            *warehouse.fct_order_lines.selectExpr(*columns or ["*"]).columns
        )

    def get_fact_columns(query_name: str) -> set[str]:
        with pytest.raises(FactReadIntercepted) as exc_info:
            QUERIES[query_name](spark, empty_dir)
        return set(exc_info.value.args)

    monkeypatch.setattr(Warehouse, "with_line_fact", intercept_fact_read)
    return get_fact_columns


def test_reconciliation_prunes_unused_columns(fact_columns):
    assert fact_columns("reconcile_marts").isdisjoint({"is_first_order", "product_key"})


@pytest.fixture
def shuffled_by_upserts(monkeypatch) -> list[tuple[list[str], int]]:
    """Record shuffle stats for the input of every upsert keyed on ``order_line_key``."""
    shuffles, original_upsert = [], Table.upsert

    def record_upsert(
        table: Table, df: DataFrame, removing: DataFrame | None = None
    ) -> DataFrame:
        if list(table.key) == ["order_line_key"]:
            shuffles.extend(collect_plan_node_stats(df))
        return original_upsert(table, df, removing)

    monkeypatch.setattr(Table, "upsert", record_upsert)
    return shuffles


def test_late_return_shuffles_only_affected_line(
    spark, shop, tmp_path, shuffled_by_upserts
):
    store = MartStore(spark, str(tmp_path))
    store.publish(shop, MERGED_TABLES)
    late_returns = make_warehouse(
        spark, raw_returns=[make_return("R2", "A1-2")]
    ).stage_returns
    assert_row_values(
        collect_one(merge_late_returns(store, late_returns)),
        restated_lines=1,
        refunds_after="150",
    )
    assert {count for columns, count in shuffled_by_upserts if "cogs" in columns} == {1}


def test_mart_tests_prune_unused_columns(fact_columns):
    assert fact_columns("mart_test_results").isdisjoint(
        {"is_first_order", "shipping_cost"}
    )


def test_micro_batch_shuffles_full_rows_only_for_pending_lines(
    spark, tmp_path, shuffled_by_upserts
):
    warehouse = make_warehouse(
        spark,
        raw_order_lines=[make_line("A1-1"), make_line("A1-2"), make_line("LATE-1")],
    )
    stream = LiveDailyContribution(
        warehouse.stage_order_lines, warehouse, str(tmp_path)
    )
    stream.store(warehouse.stage_order_lines, 0)
    assert {count for columns, count in shuffled_by_upserts if "sku" in columns} == {1}
    assert collect_one(stream.waiting.read())["order_line_key"] == "LATE-1"


def test_invariants_prune_cost_columns(fact_columns):
    assert fact_columns("invariant_results").isdisjoint(
        {"cm2", "shipping_cost", "is_first_order"}
    )


def test_recovery_scenarios_prune_unused_columns(fact_columns):
    assert fact_columns("recovery_scenarios").isdisjoint(
        {"discount_code", "billable_weight_lbs"}
    )


def test_snapshot_export_does_not_materialize_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Warehouse, "materialized", lambda *_, **kwargs: pytest.fail(str(kwargs))
    )
    input_dir = write_folder(tmp_path / "inputs", make_valid_tables())
    export_summary = QUERIES["export_snapshot"](
        spark, input_dir, str(tmp_path / "snapshot")
    )
    assert [row.row_count for row in export_summary.collect()] == [1] * 14


def test_line_shuffles_exclude_acquired_customer_column(spark):
    shuffled_columns = [
        set(columns)
        for columns, _ in collect_plan_node_stats(make_warehouse(spark).fct_order_lines)
    ]
    assert not [
        columns
        for columns in shuffled_columns
        if {"order_line_key", "acquired_customer"} <= columns
    ]
