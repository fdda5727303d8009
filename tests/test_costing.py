"""Tests for pricing, charges, allocation and cost history against hand-calculated values."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from marginloom.costing import queries
from marginloom.jobs.cost_history import CostHistory
from tests.shop import (
    make_dataframe,
    make_valid_tables,
    make_product_version,
    make_warehouse,
    write_folder,
)
from tests.support import assert_row_values, collect_by_key

BLACK_FRIDAY = date(2024, 11, 29)
CLEARANCE = date(2024, 11, 26)
PLAIN_DAY = date(2024, 5, 5)


def make_basket_line(line_id: int, basket_id: int, **overrides: object) -> dict:
    defaults = {
        "order_date": PLAIN_DAY,
        "state_code": "NA",
        "sku": "COAT",
        "quantity": 1,
    }
    return {"basket_line_id": line_id, "basket_id": basket_id} | defaults | overrides


def make_cost_notice(
    notice_id: int,
    effective_date: date | None,
    cost: int,
    hour: int = 0,
    sku: str = "COAT",
) -> dict:
    return {
        "notice_id": notice_id,
        "sku": sku,
        "effective_date": effective_date,
        "unit_cost": Decimal(cost),
        "received_at": datetime(2025, 1, 1, hour, tzinfo=UTC),
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    promo_fields = {
        "on_clearance": True,
        "affiliate_code": "FRIEND",
        "coupon_rate": Decimal("0.5"),
    }
    tables = make_valid_tables() | {
        "raw_products": [
            make_product_version(),
            make_product_version("SOCK-V1", list_price="10", category="Accessories"),
        ],
        "basket_lines": [
            make_basket_line(1, 1, order_date=BLACK_FRIDAY, **promo_fields),
            make_basket_line(2, 2, order_date=CLEARANCE, **promo_fields),
            make_basket_line(3, 3, quantity=2, **promo_fields),
            make_basket_line(4, 4, coupon_rate=Decimal("0.5")),
            *(make_basket_line(line_id, 5, sku="SOCK") for line_id in (5, 6, 7, 7)),
            make_basket_line(8, 6, quantity=0, state_code="??"),
        ],
        "return_requests": [
            {
                "request_id": n,
                "basket_line_id": 3,
                "units": 1,
                "disposition": disposition,
            }
            for n, disposition in enumerate(["restock", "destroy"])
        ],
        "promo_windows": [
            {"window_id": n, "kind": kind, "starts_on": start, "ends_on": BLACK_FRIDAY}
            for n, (kind, start) in enumerate(
                [
                    ("black_friday", BLACK_FRIDAY),
                    ("clearance", CLEARANCE),
                    ("clearance", CLEARANCE),
                ]
            )
        ],
        "state_tax_rates": [{"state_code": "NA", "tax_rate": Decimal("0.06")}],
    }
    return write_folder(tmp_path_factory.mktemp("baskets"), tables)


def test_only_highest_precedence_discount_applies(spark, folder):
    priced_lines = collect_by_key(
        queries.price_basket_lines(spark, folder), "basket_line_id"
    )
    assert_row_values(
        priced_lines[1], discount_kind="black_friday", discount="35", in_clearance=True
    )
    assert_row_values(priced_lines[2], discount_kind="clearance", discount="40")
    assert_row_values(
        priced_lines[3],
        discount_kind="affiliate",
        discount="50",
        billable_weight_lbs="3.5",
    )
    assert_row_values(priced_lines[4], discount_kind="coupon", discounted_revenue="50")
    assert_row_values(priced_lines[5], discount_kind="none", billable_weight_lbs="2")


def test_basket_charges_use_configured_rates(spark, folder):
    charges = collect_by_key(queries.basket_charges(spark, folder), "basket_id")
    assert_row_values(
        charges[3],
        shipping_cost="13.49",
        sales_tax="9",
        payment_fee="4.91",
        pick_pack_cost="5.10",
    )
    assert_row_values(charges[4], shipping_revenue="0")
    assert_row_values(charges[5], shipping_revenue="7.95", units=3)
    assert_row_values(charges[6], shipping_cost=None, sales_tax="0")


def test_allocations_round_per_line_and_zero_basis_gets_no_allocation(spark, folder):
    allocations = collect_by_key(
        queries.allocate_basket_costs(spark, folder), "basket_line_id"
    )
    for line_id in (5, 6, 7):
        assert_row_values(
            allocations[line_id],
            shipping_revenue_alloc="2.65",
            payment_fee_alloc="0.48",
        )
    assert_row_values(allocations[8], shipping_cost_alloc=None, pick_pack_alloc="0")


def test_cogs_recovery_depends_on_disposition(spark, folder):
    returns = collect_by_key(queries.value_return_requests(spark, folder), "restocked")
    assert_row_values(
        returns[True],
        refund_amount="75",
        cogs_recovered="40",
        return_shipping_cost="9.65",
    )
    assert_row_values(returns[False], cogs_recovered="10", restock_labor_cost="3")


@pytest.mark.parametrize(
    "batches", [[[0, 1, 2, 3, 4, 5]], [[2, 4], [3, 1, 0, 5], [2, 4], [1]]]
)
def test_cost_notices_split_validity_ranges_regardless_of_batching(
    spark, tmp_path, batches
):
    notices = [
        make_cost_notice(0, date(2023, 1, 1), 41),
        make_cost_notice(9, date(2024, 6, 1), 50, hour=1),
        make_cost_notice(2, date(2024, 6, 1), 52, hour=2),
        make_cost_notice(3, date(2023, 7, 1), 45, hour=3),
        make_cost_notice(4, None, 1),
        make_cost_notice(5, PLAIN_DAY, 1, sku="NOPE"),
    ]
    products = [
        make_product_version(),
        make_product_version("COAT-V2", valid_from="2024-01-01", unit_cost="44"),
    ]
    history = CostHistory(spark, str(tmp_path))
    history.start(make_warehouse(spark, raw_products=products).dim_product)
    for batch in batches:
        history.merge(
            make_dataframe(spark, "cost_notices", [notices[n] for n in batch])
        )
    assert sorted(history.read().drop("sku").collect()) == [
        (date(2023, 1, 1), date(2023, 6, 30), 41, False, "updated", 0),
        (date(2023, 7, 1), date(2023, 12, 31), 45, False, "inserted", 3),
        (date(2024, 1, 1), date(2024, 5, 31), 44, False, "kept", None),
        (date(2024, 6, 1), date.max, 52, True, "inserted", 2),
    ]
    rejection_reasons = dict(
        history.set_aside.read().select("notice_id", "reason").collect()
    )
    assert rejection_reasons == {4: "incomplete", 5: "unknown_sku"}
