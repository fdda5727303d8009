"""Tests for data cleaning and marts, using datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from marginloom.plans.store import STORED_TABLES
from marginloom.plans.warehouse import Warehouse
from marginloom.policy import Policy, PolicyError
from tests import crosscheck
from tests.shop import (
    make_customer,
    make_line,
    make_order,
    make_return,
    make_ad_spend,
    make_state,
    make_product_version,
    make_warehouse,
)
from tests.support import (
    DuckDBOracle,
    assert_row_values,
    assert_same_rows,
    collect_by_key,
    collect_one,
    sample_dir,
)


@pytest.fixture(scope="module")
def one_sale(spark) -> Warehouse:
    """Build a warehouse with one sale: two coats at 100 each, a discount of 50 and one returned unit.

    The raw price is ten times too high and the order is submitted twice.
    """
    inflated_amounts = {"unit_price_gross": "1000", "line_gross_revenue": "2000"}
    return make_warehouse(
        spark,
        raw_orders=[
            make_order("A1-R2", order_date="29-Feb-2024"),
            make_order(order_date="02/29/2024"),
        ],
        raw_order_lines=[
            make_line(**inflated_amounts),
            make_line("A1-R2-1", **inflated_amounts),
        ],
        raw_products=[
            make_product_version(valid_to="2024-02-29"),
            make_product_version("COAT-V2", unit_cost="44", valid_from="2024-03-01"),
        ],
    ).with_line_fact()


def test_margin_waterfall_for_single_line(one_sale):
    assert_row_values(
        collect_one(one_sale.fct_order_lines),
        gross_revenue="200",
        discounted_revenue="150",
        net_revenue="75",
        cogs="80",
        cm1="35",
        cm2="0.60",
        order_date_key=20240229,
        price_was_corrected=True,
        is_first_order=True,
    )


def test_refund_is_attributed_to_sale_month_and_paid_in_next_month(one_sale):
    monthly_row = collect_one(one_sale.fct_channel_economics_monthly)
    assert_row_values(monthly_row, month_start=date(2024, 2, 1), cm3="-9.40")
    assert_row_values(monthly_row, cm3_margin_pct="-0.1253", mer="7.5")
    return_row = collect_one(one_sale.fct_returns)
    assert_row_values(
        return_row,
        return_date_key=20240310,
        days_to_return=10,
        return_margin_impact="47.65",
    )


def test_order_retries_are_deduplicated_on_exact_typed_values(spark):
    orders = [
        make_order("B", order_net_revenue="150.0"),
        make_order("a", order_date="02/29/2024"),
        make_order("B", order_net_revenue="150.0"),
        make_order("C", order_net_revenue="150.01"),
        make_order("D", customer_key=None),
        make_order("E", customer_key=None),
    ]
    conformed_df = make_warehouse(spark, raw_orders=orders).conform_orders
    duplicate_flags = dict(conformed_df.select("order_id", "was_duplicated").collect())
    assert duplicate_flags == {"B": True, "C": False, "D": True}


def test_states_resolve_by_code_or_name_and_unmatched_orders_are_kept(spark):
    expected_codes = {
        " n.a. ": "NA",
        "north arvel": "NA",
        "ébrel": "EB",
        "Atlantis": None,
        None: None,
    }
    orders = [
        make_order(str(state), customer_key=state, state_code=state)
        for state in expected_codes
    ]
    geography = [make_state(), make_state("EB", state_name="Ébrel")]
    conformed_df = make_warehouse(
        spark, raw_orders=orders, raw_geography=geography
    ).conform_orders
    assert (
        dict(conformed_df.select("customer_key", "state_code").collect())
        == expected_codes
    )


def test_missing_costs_are_imputed_from_category_median(spark):
    products = [
        make_product_version("A-V1", unit_cost="20"),
        make_product_version("B-V1", unit_cost="40.02"),
        make_product_version("FREE-V1", list_price="0"),
        make_product_version("C-V1", unit_cost=None, list_price="50"),
        make_product_version("D-V1", unit_cost="N/A", category="Gift Sets"),
    ]
    products_by_sku = collect_by_key(
        make_warehouse(spark, raw_products=products).dim_product, "sku"
    )
    assert_row_values(
        products_by_sku["C"], unit_cost="15.01", unit_cost_is_imputed=True
    )
    assert_row_values(products_by_sku["D"], unit_cost=None, unit_cost_is_imputed=True)
    assert_row_values(
        products_by_sku["FREE"], list_gross_margin_pct=None, valid_to=date.max
    )


def test_product_version_join_uses_header_date_with_inclusive_bounds(spark):
    days = ["2024-01-09", "2024-01-10", "2024-01-20", "2024-01-21"]
    warehouse = make_warehouse(
        spark,
        raw_orders=[make_order(day, order_date=day) for day in days],
        raw_order_lines=[
            make_line(f"{day}-1", order_date="2024-01-15") for day in days
        ],
        raw_products=[
            make_product_version(valid_from="2024-01-10", valid_to="2024-01-20")
        ],
    )
    assert sorted(collect_by_key(warehouse.enrich_order_lines, "order_id")) == days[1:3]


def test_prices_are_corrected_once_and_only_above_three_times_list_price(spark):
    expected_prices = {"300": "300", "300.05": "30.01", "10000": "1000"}
    lines = [
        make_line(f"A1-{price}", unit_price_gross=price) for price in expected_prices
    ]
    warehouse = make_warehouse(spark, raw_order_lines=lines)
    enriched = collect_by_key(warehouse.enrich_order_lines, "order_line_key")
    for raw_price, expected_price in expected_prices.items():
        assert_row_values(
            enriched[f"A1-{raw_price}"],
            unit_price_gross=expected_price,
            line_discount="50",
        )


def test_returns_join_does_not_fan_out_and_quarantines_orphans(spark):
    line_keys = {
        "R1": "A1-1",
        "R2": "A1-1",
        "R3": None,
        "R4": "",
        "R5": "a1-1",
        "R6": "A1-R2-1",
    }
    warehouse = make_warehouse(
        spark,
        raw_orders=[make_order(), make_order("A1-R2")],
        raw_order_lines=[make_line(), make_line("A1-R2-1")],
        raw_returns=[
            make_return(return_id, key) for return_id, key in line_keys.items()
        ],
    )
    assert_row_values(
        collect_one(warehouse.fct_order_lines), gross_revenue="200", refund_amount="150"
    )
    assert dict(
        warehouse.quarantine_returns.select("return_id", "orphan_reason").collect()
    ) == {
        "R3": "missing_foreign_key",
        "R4": "missing_foreign_key",
        "R5": "foreign_key_not_found",
        "R6": "foreign_key_not_found",
    }


def test_first_order_determines_cohort_and_channel(spark):
    warehouse = make_warehouse(
        spark,
        raw_orders=[
            make_order("A0", order_date=None, acquisition_channel="Newsletter"),
            make_order("A2", order_date="2024-01-31", acquisition_channel="Affiliate"),
            make_order("A1", order_date="2024-02-01"),
        ],
        raw_order_lines=[make_line("A1-1"), make_line("A2-1")],
        raw_customers=[
            make_customer(
                acquisition_channel="Video Ads", first_order_date="2023-01-01"
            )
        ],
    )
    assert_row_values(
        collect_one(warehouse.dim_customer),
        cohort_month=date(2024, 1, 1),
        lifetime_orders=3,
    )
    cohorts_df = warehouse.fct_customer_cohorts.select(
        "acquisition_channel_key", "months_since_first"
    )
    assert sorted(cohorts_df.collect()) == [("Affiliate", 0), ("Affiliate", 1)]


def test_ad_spend_without_sales_yields_loss_and_null_margin_pct(spark):
    warehouse = make_warehouse(spark, raw_ad_spend=[make_ad_spend(channel="Podcast")])
    rows_by_channel = collect_by_key(
        warehouse.fct_channel_economics_monthly, "acquisition_channel_key"
    )
    assert_row_values(
        rows_by_channel["Podcast"],
        cm3="-10",
        mer="0",
        cm3_margin_pct=None,
        channel_type=None,
    )
    assert_row_values(
        rows_by_channel["Search Ads"], ad_spend="0", mer=None, ncac="0", new_customers=1
    )


def test_email_hash_ignores_case_and_surrounding_whitespace(spark):
    customers = [
        make_customer("C1"),
        make_customer("C2", email=f" {make_customer()['email'].upper()} "),
    ]
    hashes_df = make_warehouse(spark, raw_customers=customers).stage_customers.select(
        "email_hash"
    )
    assert hashes_df.distinct().count() == 1


def test_dim_date_matches_oracle_and_flags_bfcm(spark, empty_dir):
    calendar_df = make_warehouse(spark).dim_date
    assert_same_rows(
        calendar_df,
        DuckDBOracle(empty_dir).ask(crosscheck.get_relation_sql("dim_date")),
    )
    bfcm_days = collect_by_key(
        calendar_df.filter("is_bfcm AND cal_year = 2024"), "date_key"
    )
    assert sorted(bfcm_days) == [20241129, 20241130, 20241201, 20241202]


def test_stored_tables_exclude_planning_scores_and_pii(spark):
    warehouse = Warehouse.from_folder(spark, sample_dir("sf0.001"))
    stored_columns = {
        column for name in STORED_TABLES for column in warehouse[name].columns
    }
    score_columns = {
        "baseline_return_rate",
        "return_uplift",
        "repeat_propensity",
        "discount_affinity",
    }
    assert not stored_columns & {*score_columns, "first_name", "last_name", "email"}


def test_policy_toml_overrides_defaults(spark):
    policy = Policy.from_toml("""
        periods.as_of = 2024-06-30
        channels.prospecting = ["Billboards"]
        tariff.salvage_rate = 0.1
        """)
    warehouse = make_warehouse(spark, policy)
    assert policy.tariff.salvage_rate == Decimal("0.1")
    assert_row_values(collect_one(warehouse.dim_channel), channel_type="Owned")
    assert_row_values(
        collect_one(warehouse.dim_customer), has_complete_12m_window=False
    )


@pytest.mark.parametrize(
    "text", ["[tarif]", "periods.year = 1", "periods.as_of = 3", "not toml"]
)
def test_invalid_policy_raises(text):
    with pytest.raises(PolicyError):
        Policy.from_toml(text)
