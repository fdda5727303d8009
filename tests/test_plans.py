"""Tests for the physical plan properties that jobs need to scale on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from marginloom.catalog import QUERIES
from marginloom.costing.baskets import allocate_charges, compute_basket_charges
from marginloom.operators.joins import lookup
from marginloom.plans.report import Report
from marginloom.plans.store import STORED_TABLES
from marginloom.plans.warehouse import Warehouse
from marginloom.policy import Tariff
from marginloom.session import overriding
from tests.support import sample_dir

# Simulate cluster scale on small data: disable auto-broadcast and lower the AQE skew thresholds.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def get_executed_plan(df: DataFrame) -> str:
    with overriding(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def warehouse(spark) -> Warehouse:
    return Warehouse.from_folder(spark, sample_dir("sf0.001"))


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(0, 60000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("name", STORED_TABLES)
def test_marts_use_only_equi_joins_and_no_python_udfs(warehouse, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow", get_executed_plan(warehouse[name])
    )


def test_line_fact_avoids_single_partition_and_forced_broadcast(spark, warehouse):
    with overriding(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(warehouse.fct_order_lines.select("*"))
    assert "SinglePartition" not in plan
    assert "Broadcast" not in plan


def test_query_scans_large_tables_once_and_prunes_unused_inputs(spark):
    scans = re.findall(
        "FileScan .*",
        get_executed_plan(QUERIES["worst_skus"](spark, sample_dir("sf0.001"))),
    )
    for table in ("raw_orders", "raw_order_lines", "raw_returns"):
        assert sum(f"{table}.parquet" in scan for scan in scans) == 1
    assert not re.search(
        "product_name|sales_tax|return_reason|raw_geography", "".join(scans)
    )


@pytest.mark.parametrize(
    "name", ["stage_order_lines", "conform_orders", "fct_order_lines"]
)
def test_codegen_method_size_is_below_jit_limit(spark, warehouse, name, capsys):
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        warehouse[name].select("*").explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_year_filter_is_pushed_down_to_fact_scan(warehouse):
    plan = get_executed_plan(Report(warehouse.with_line_fact()).category_margins)
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in plan


def test_monthly_fact_expands_aggregated_orders_not_lines(warehouse):
    plan = get_executed_plan(warehouse.with_line_fact().fct_channel_economics_monthly)
    assert (
        len(re.findall(r"Expand .*\n.*HashAggregate", plan))
        == plan.count("Expand")
        == 1
    )


def test_first_order_flags_do_not_repeat_order_deduplication(spark):
    assert "raw_orders" not in get_executed_plan(
        QUERIES["headline_waterfall"](spark, sample_dir("sf0.001"))
    )


def test_only_aggregates_and_uncosted_versions_are_shuffled_by_category(
    spark, warehouse
):
    with overriding(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(warehouse.dim_product.select("*"))
    first_shuffles = re.findall(
        r"(?s)Exchange(?:(?!Exchange|FileScan).)*FileScan[^\n]*", plan
    )
    assert first_shuffles
    assert all(re.search(r"partial_count|isnull\(", stage) for stage in first_shuffles)


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, skewed):
    with overriding(spark, NO_BROADCAST_CONF):
        joined_df = lookup(skewed, skewed.groupBy("key").count(), "key")
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").sum("id", "count")
        )


def test_charge_allocation_uses_skew_join_for_large_basket(spark, warehouse, skewed):
    priced_df = skewed.selectExpr(
        "id AS basket_line_id",
        "key AS basket_id",
        "string(id % 7) AS state_code",
        "int(id % 4) AS quantity",
        *(
            f"CAST(id AS DECIMAL(18,2)) AS {column}"
            for column in ("gross_revenue", "discounted_revenue", "billable_weight_lbs")
        ),
    )
    tax_rates_df = warehouse.inputs["state_tax_rates"]
    with overriding(spark, NO_BROADCAST_CONF):
        charges_df = compute_basket_charges(
            priced_df, warehouse.dim_geography, tax_rates_df, Tariff()
        )
        plan = get_final_plan(allocate_charges(priced_df, charges_df))
    assert re.search(r"skew=true\) \[key_hash#\w+, basket_id", plan)


def test_versions_are_partially_deduplicated_before_shuffle(warehouse):
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(warehouse.cost_index.spans)
    )


def test_cost_lookup_uses_skew_join_for_hot_sku(spark, warehouse, skewed):
    sales_df = skewed.selectExpr("id", "concat('TO-000000', key + 1) AS sku")
    dated_sales_df = sales_df.selectExpr("*", "DATE'2024-01-01' + int(id % 300) AS day")
    with overriding(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(warehouse.cost_index.attach(dated_sales_df, "day"))
    assert re.search(r"skew=true\) \[xxhash64\(sku", plan)
