"""Tests for the number of times jobs scan their large tables. All test data is synthetic."""

from __future__ import annotations

import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from marginloom.catalog import run_query
from marginloom.jobs.late_returns import MERGED_TABLES, merge_late_returns
from marginloom.plans.report import Report
from marginloom.plans.store import STORED_TABLES, MartStore
from marginloom.plans.warehouse import Warehouse
from marginloom.policy import Policy, Thresholds
from marginloom.sources.tables import Table
from tests.shop import (
    make_line,
    make_order,
    make_return,
    make_valid_tables,
    make_product_version,
    make_warehouse,
    write_folder,
)
from tests.support import assert_row_values, assert_same_rows, collect_one


def count_table_scans(df: DataFrame, table: str) -> int:
    """Count the Parquet scans in the physical plan of ``df`` whose path contains ``table``."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        table in node.relation().location().rootPaths().toString()
        for node in nodes
        if node.nodeName().startswith("Scan parquet")
    )


@pytest.fixture(scope="module")
def untidy_dir(tmp_path_factory) -> str:
    """Write raw tables with null keys, duplicate IDs, a missing cost and orphaned returns."""
    tables = make_valid_tables() | {
        "raw_orders": [
            make_order(),
            make_order("A2", order_date="2024-05-05"),
            make_order("B1", customer_key=None, acquisition_channel=None),
            make_order("K1", customer_key="C3", order_date="2025-03-03"),
            make_order("K1", customer_key="C4", order_date="2025-04-04"),
            make_order("U1", customer_key="C5", order_date=None),
        ],
        "raw_order_lines": [
            make_line(),
            make_line(),
            make_line(order_line_key=None),
            make_line("A2-1", sku="CAPE"),
            make_line("B1-1", customer_key=None, quantity="-1"),
            make_line("K1-1", customer_key="C3"),
        ],
        "raw_returns": [
            make_return(),
            make_return("R2"),
            make_return("R2"),
            make_return("R3", key=None),
            make_return("R4", "K1-1"),
            make_return("R5", "GONE-1"),
        ],
        "raw_products": [
            make_product_version(),
            make_product_version("CAPE-V1", category=None, unit_cost=None),
        ],
    }
    return write_folder(tmp_path_factory.mktemp("untidy"), tables)


@pytest.fixture(scope="module")
def merged(spark, untidy_dir, tmp_path_factory) -> MartStore:
    """Publish the dirty dataset with only its first return, then merge the rest as late arrivals."""
    warehouse = Warehouse.from_folder(spark, untidy_dir)
    store = MartStore(spark, str(tmp_path_factory.mktemp("merged")))
    store.publish(
        warehouse.using(
            stage_returns=warehouse.stage_returns.filter("return_id = 'R1'")
        )
    )
    merge_late_returns(store, warehouse.stage_returns.filter("return_id != 'R1'"))
    return store


@pytest.fixture(scope="module")
def unsummed(spark, merged, tmp_path_factory) -> MartStore:
    """Copy the merged store and disable its summaries so queries read order lines and headers."""
    store_dir = shutil.copytree(
        merged.path, tmp_path_factory.mktemp("unsummed") / "marts"
    )
    store = MartStore(spark, str(store_dir))
    with store.revising() as marts:
        marts.summaries = set()
    return store


@pytest.mark.parametrize(
    "query, table, passes",
    [
        ("quality_disclosure", "fct_order_lines", 0),
        ("cash_basis_refunds", "fct_order_lines", 0),
        ("channel_rank_inversion", "fct_order_lines", 0),
        ("channel_scorecard", "fct_order_lines", 0),
        ("monthly_margin", "fct_order_lines", 0),
        ("ltv_cac_365", "conform_orders", 1),
        ("repeat_rate", "conform_orders", 1),
    ],
)
def test_queries_reuse_stored_summaries(spark, merged, unsummed, query, table, passes):
    result_df = run_query(spark, query, merged.path)
    assert count_table_scans(result_df, table) == passes
    assert_same_rows(result_df, run_query(spark, query, unsummed.path))


def test_overriding_source_table_invalidates_summaries(merged):
    marts = merged.open()
    empty_marts = marts.using(
        fct_order_lines=marts.fct_order_lines.limit(0),
        conform_orders=marts.conform_orders.limit(0),
    )
    assert empty_marts.acquisitions.isEmpty()
    for warehouse in (empty_marts, empty_marts.materialized(monthly_sales=["*"])):
        assert_row_values(
            collect_one(Report(warehouse).quality_disclosure),
            fact_rows=0,
            imputed_cost_lines=0,
        )


@pytest.mark.parametrize(
    "stored", [STORED_TABLES, set(STORED_TABLES) - {"monthly_sales"}]
)
def test_missing_or_stale_summaries_are_not_read(spark, merged, tmp_path, stored):
    store = MartStore(spark, str(shutil.copytree(merged.path, tmp_path / "marts")))
    with store.revising() as marts:
        marts.editions = {name: marts.editions[name] for name in stored}
    store.publish(make_warehouse(spark), ["conform_orders", "fct_order_lines"])
    assert_row_values(
        collect_one(run_query(spark, "quality_disclosure", store.path)), fact_rows=1
    )
    assert_row_values(collect_one(store.open().acquisitions), customer_key="C1")


def test_merge_updates_monthly_sales_without_monthly_fact(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    store.publish(make_warehouse(spark), [*MERGED_TABLES, "monthly_sales"])
    late_returns_df = make_warehouse(
        spark, raw_returns=[make_return("R2")]
    ).stage_returns
    assert_row_values(
        collect_one(merge_late_returns(store, late_returns_df)),
        refunds_before="75",
        refunds_after="150",
    )
    assert_row_values(
        collect_one(store.table("monthly_sales").read()), refund_amount="150"
    )


def test_orphan_detection_reuses_matched_returns(spark, untidy_dir):
    warehouse = Warehouse.from_folder(spark, untidy_dir)
    orphans_df = warehouse.materialized(fct_returns=["*"]).orphaned_returns
    assert count_table_scans(orphans_df, "raw_order_lines") == 0
    assert_same_rows(orphans_df, warehouse.orphaned_returns)


def test_prepared_table_is_scanned_once_and_preserves_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["id"], {"parity": "id % 2"})
    duplicate_keys_df = spark.range(120000).selectExpr(
        "nullif(id DIV 2, 1) AS id", "'old' AS note"
    )
    table.replace(duplicate_keys_df)
    (base_dir,) = table.folders()
    updates_df = spark.range(0, 60000, 3).selectExpr(
        "id", "sha2(string(id), 256) AS note"
    )
    table.upsert(updates_df, removing=spark.range(4, 6))
    before_df = table.read()
    assert table.prepare_reads() == table.prepare_reads()
    false_positives_dir, *_ = table.folders()
    assert 0 < pq.read_table(false_positives_dir).num_rows < 1000
    assert (
        count_table_scans(before_df, base_dir),
        count_table_scans(table.read(), base_dir),
    ) == (2, 1)
    assert_same_rows(table.read().toArrow(), before_df.toArrow())
    assert table.read(parity=[1]).count() == before_df.filter("id % 2 = 1").count()
    table.upsert(
        spark.read.parquet(false_positives_dir)
        .selectExpr("id", "'new' AS note")
        .distinct()
    )
    assert (
        table.read().count()
        == before_df.count() - pq.read_table(false_positives_dir).num_rows // 2
    )


def test_order_lines_are_scanned_once_after_large_merge(
    spark, merged, tmp_path, monkeypatch
):
    monkeypatch.setattr("marginloom.sources.tables._SMALL_CHANGE_BYTES", 0)
    store = MartStore(spark, str(shutil.copytree(merged.path, tmp_path / "marts")))
    late_returns_df = make_warehouse(
        spark, raw_returns=[make_return("R6", "B1-1")]
    ).stage_returns
    assert_row_values(
        collect_one(merge_late_returns(store, late_returns_df)),
        channel=None,
        refunds_after="75",
    )
    *_, base_dir = store.table("fct_order_lines").folders()
    assert count_table_scans(store.open().fct_order_lines, base_dir) == 1


@pytest.fixture
def computed(spark, monkeypatch) -> list[DataFrame]:
    """Record every DataFrame that is written, checkpointed or counted."""
    recorded_dfs = []
    dataframe_cls = type(spark.range(0))

    def spy_on(action):
        return lambda df: recorded_dfs.append(df) or action(df)

    monkeypatch.setattr(
        dataframe_cls, "write", property(spy_on(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_on(dataframe_cls.checkpoint))
    monkeypatch.setattr(dataframe_cls, "count", spy_on(dataframe_cls.count))
    return recorded_dfs


@pytest.mark.parametrize("key, passes", [("A1-2", 2), ("A1-1", 1), (None, 1)])
def test_materialized_key_violations_select_same_order_lines_plan(
    spark, tmp_path, key, passes
):
    lines = [make_line(), make_line(order_line_key=key)]
    data_dir = write_folder(tmp_path, make_valid_tables() | {"raw_order_lines": lines})
    warehouse = Warehouse.from_folder(spark, data_dir).materialized(
        line_key_faults=["*"]
    )
    assert (
        count_table_scans(warehouse.for_writing("fct_order_lines"), "raw_order_lines")
        == passes
    )


@pytest.mark.parametrize("year", [2023, 2024])
@pytest.mark.parametrize(
    "sections",
    [
        ("sku_profitability", "worst_skus_vs_rest", "category_margins"),
        ("zone_discount_matrix", "deep_discount_segment"),
    ],
)
def test_related_sections_share_one_pass_over_order_lines(
    merged, computed, sections, year
):
    marts = merged.open(
        Policy(thresholds=Thresholds(yearly_min_units=1)).for_year(year)
    )
    report = Report(marts).compute(*sections)
    expected_scans = count_table_scans(marts.lines_of(year), "fct_order_lines")
    assert (
        sum(count_table_scans(df, "fct_order_lines") for df in computed)
        == expected_scans
    )
    for section in sections:
        assert_same_rows(report[section], Report(marts)[section])
