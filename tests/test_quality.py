"""Tests that data quality checks pass on valid data and fail on invalid data."""

from __future__ import annotations

from decimal import Decimal

import pytest
from marginloom.quality import audits, invariants, queries, rules
from marginloom.quality.reconcile import compare_metrics, reconcile_marts
from marginloom.sources.tables import create_local_dataframe
from tests import random_shop
from tests.shop import (
    make_line,
    make_order,
    make_return,
    make_product_version,
    make_warehouse,
    write_folder,
)
from tests.support import assert_row_values, collect_one

CENT = Decimal("0.01")


@pytest.fixture(scope="module")
def books_and_export(tmp_path_factory) -> tuple[str, str]:
    clean_tables = random_shop.generate_clean_tables()
    return (
        write_folder(tmp_path_factory.mktemp("books"), clean_tables),
        write_folder(
            tmp_path_factory.mktemp("export"), random_shop.inject_defects(clean_tables)
        ),
    )


def test_column_rules_return_expected_violations(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("a", -1), ("B", None), (None, None)], "k string, n int"
    )
    parent_df = create_local_dataframe(spark, [("a",), ("b",), (None,)], "id string")
    null_counts_df = (
        rules.find_null_values(df, ["k", "n"]).groupBy("column_name").count()
    )
    assert dict(null_counts_df.collect()) == {"k": 1, "n": 2}
    assert rules.find_duplicate_values(df, "k").collect() == [("a", 2)]
    assert rules.find_duplicate_values(df, "n").collect() == []
    assert rules.find_unexpected_values(df, "k", ["a", "b"]).collect() == [("B", 1)]
    assert rules.find_orphaned_rows(df, "k", parent_df, "id").collect() == [("B", None)]
    assert rules.find_negative_values(df, "n").collect() == [("a", -1)]


def test_header_check_tolerates_one_cent_per_line_and_detects_missing_lines(spark):
    totals = {"near": "300.02", "off": "300.03", "bare": "150"}
    warehouse = make_warehouse(
        spark,
        raw_orders=[
            make_order(order_id, order_net_revenue=net)
            for order_id, net in totals.items()
        ],
        raw_order_lines=[
            make_line(f"{order_id}-{n}") for order_id in ("near", "off") for n in (1, 2)
        ],
    )
    mismatches_df = invariants.find_header_total_mismatches(
        warehouse.fct_order_lines, warehouse.conform_orders, CENT
    )
    assert dict(mismatches_df.select("order_id", "variance").collect()) == {
        "off": 3 * CENT,
        "bare": 150,
    }


def test_flags_returns_outside_window_or_exceeding_quantity_sold(spark):
    return_dates = ["2024-02-28", "2024-02-29", "2024-04-29", "2024-04-30"]
    warehouse = make_warehouse(
        spark, raw_returns=[make_return(day, return_date=day) for day in return_dates]
    )
    violations_df = invariants.find_implausible_returns(
        warehouse.fct_order_lines, warehouse.fct_returns, 60
    )
    assert sorted(violations_df.select("violation", "days_to_return").collect()) == [
        ("after_window", 61),
        ("before_sale", -1),
        ("more_than_sold", None),
    ]


def test_waterfall_mismatch_reports_failing_step(spark):
    fact_df = make_warehouse(spark).with_line_fact().fct_order_lines
    assert invariants.find_waterfall_mismatches(fact_df, CENT).isEmpty()
    invalid_df = fact_df.withColumn("net_revenue", fact_df.net_revenue + 2 * CENT)
    assert invariants.find_waterfall_mismatches(invalid_df, CENT).collect() == [
        ("A1-1", "discounted_to_net", -2 * CENT)
    ]


def test_dropped_lines_report_first_matching_reason(spark):
    reasons = {
        "Z9-1": "no_header",
        "A1-R2-1": "duplicate_order",
        "U1-1": "undated_order",
        "A1-2": "unknown_sku",
    }
    null_sku_lines = [make_line(key, sku=None) for key in reasons]
    warehouse = make_warehouse(
        spark,
        raw_orders=[
            make_order(),
            make_order("A1-R2"),
            make_order("U1", order_date="soon"),
        ],
        raw_order_lines=[make_line(), make_line("A1-3", sku="HAT"), *null_sku_lines],
        raw_products=[
            make_product_version(),
            make_product_version("HAT-V1", valid_from="2025-01-01"),
        ],
    )
    dropped_df = audits.find_dropped_lines(
        warehouse.stage_order_lines,
        warehouse.stage_orders,
        warehouse.dim_product,
        warehouse.cost_index,
    )
    actual = dict(dropped_df.select("order_line_key", "drop_reason").collect())
    assert actual == reasons | {"A1-3": "no_cost_version"}


def test_cost_overflow_is_reported_by_null_check(spark):
    warehouse = make_warehouse(
        spark,
        raw_order_lines=[make_line(), make_line("A1-2", quantity=2_000_000_000)],
        raw_products=[make_product_version(unit_cost=99_999_999)],
    )
    violations_df = rules.find_null_values(warehouse.fct_order_lines, ["cm2"])
    assert_row_values(collect_one(violations_df), order_line_key="A1-2", cogs=None)


def test_metrics_pass_at_tolerance_boundary_and_fail_when_missing(spark):
    schema = (
        "edge decimal(18,2), over decimal(18,2), zero decimal(18,2), lost decimal(18,2)"
    )
    expected_df = create_local_dataframe(
        spark, [tuple(map(Decimal, (-1000, 1000, 0, 1)))], schema
    )
    actual_df = create_local_dataframe(
        spark, [(Decimal(-999), Decimal("1001.01"), Decimal("0.5"), None)], schema
    )
    comparison_df = compare_metrics(
        expected_df, actual_df, dict.fromkeys(expected_df.columns, Decimal("0.001"))
    )
    assert sorted(comparison_df.select("metric", "variance", "status").collect()) == [
        ("edge", 0.001, "PASS"),
        ("lost", None, "FAIL"),
        ("over", 0.00101, "FAIL"),
        ("zero", 0.5, "FAIL"),
    ]
