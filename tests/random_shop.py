"""Seeded test data for a small shop in three variants: clean, with export defects, and fuzzed.

All values, including the corrupted text, are synthetic.
"""

from __future__ import annotations

import copy
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from marginloom.quality.suites import CATEGORIES, CENSUS_REGIONS, RETURN_REASONS
from marginloom.warehouse.staging import LAYOUTS
from tests import shop
from tests.shop import Tables

_CENT = Decimal("0.01")
_CHANNELS = (
    "Search Ads",
    "Social Prospecting",
    "Video Ads",
    "Social Retargeting",
    "Affiliate",
    "Newsletter",
)
_STATES = {
    "NA": "North Arvel",
    "EB": "Ébrel",
    "SO": "St. Orm",
    "KE": "Kell",
    "VO": "Vorn",
}
_CHARGES = {
    "shipping_revenue": "shipping_revenue_alloc",
    "shipping_cost": "shipping_cost_alloc",
    "payment_fee": "payment_fee_alloc",
    "pick_pack_cost": "pick_pack_alloc",
}
_EDGE_CASE_VALUES = {
    "date": (
        "",
        "3/7/2024",
        "2023-02-29",
        "0000-01-05",
        "9-MAR-2025",
        "2026-01-01",
        "12/30/2022",
    ),
    "number": (
        "",
        "N/A",
        "1,204.50",
        "1e2",
        ".5",
        "0",
        "-3",
        " +7 ",
        "2.0",
        "12.345",
        "9" * 20,
    ),
    "boolean": ("", " YES ", "f", "maybe"),
    "string": (
        "",
        " ",
        "affiliate",
        "size chart",
        'a "b",\\\nc\r\n',
        "～",
        "\U0001f9e5",
    ),
}
_NON_NULL_COLUMNS = {
    "raw_orders": ("order_id",),
    "raw_order_lines": ("order_id", "order_line_key"),
    "raw_returns": ("return_id",),
    "raw_products": ("product_key", "sku"),
    "raw_customers": ("customer_key",),
    "raw_ad_spend": (),
    "cost_notices": ("notice_id",),
    "basket_lines": ("basket_id", "basket_line_id"),
    "return_requests": ("request_id",),
}
_TABLES_ALLOWING_DUPLICATES = (
    "raw_orders",
    "raw_ad_spend",
    "cost_notices",
    "basket_lines",
    "return_requests",
)


def generate_clean_tables(seed: int = 1) -> Tables:
    """Generate consistent tables, skewed so one customer and one SKU get about a third of sales."""
    rng = Random(seed)
    products = [
        row for sku_index in range(12) for row in _random_cost_history(rng, sku_index)
    ]
    orders, lines = [], []
    for order_index in range(700):
        header, order_lines = _random_sale(rng, f"O{order_index}", products)
        orders.append(header)
        lines.extend(order_lines)
    return {
        "raw_orders": orders,
        "raw_order_lines": lines,
        "raw_returns": [
            _random_return(rng, n, line)
            for n, line in enumerate(rng.sample(lines, 450))
        ],
        "raw_products": products,
        "raw_customers": [
            shop.make_customer(
                f"C{n}",
                first_order_date=_random_date(rng),
                acquisition_channel=rng.choice(_CHANNELS),
            )
            for n in range(20, 320)
        ],
        "raw_ad_spend": [
            shop.make_ad_spend(
                spend_date=_random_date(rng),
                channel=rng.choice((*_CHANNELS, "Podcast")),
                campaign_id=f"campaign {n % 40}",
                spend=_random_amount(rng, 300),
                platform_reported_revenue=_random_amount(rng, 1500),
            )
            for n in range(500)
        ],
        "raw_geography": [
            shop.make_state(
                code,
                state_name=name,
                census_region=CENSUS_REGIONS[n % 4],
                shipping_zone=(2, 4, 6, 8, 8)[n],
                has_state_sales_tax=n > 0,
                nexus_threshold_usd=9000,
            )
            for n, (code, name) in enumerate(_STATES.items())
        ],
        **_random_feeds(rng),
    }


def inject_defects(clean_tables: Tables, seed: int = 2) -> Tables:
    """Return a copy with realistic export defects that cleaning must repair or quarantine."""
    rng = Random(seed)
    tables = copy.deepcopy(clean_tables)
    orders, lines = tables["raw_orders"], tables["raw_order_lines"]
    for header in rng.sample(orders, 25):
        retry_id = f"{header['order_id']}-R2"
        orders.append(header | {"order_id": retry_id})
        lines += [
            line
            | {
                "order_id": retry_id,
                "order_line_key": f"{retry_id}-{line['line_number']}",
            }
            for line in lines
            if line["order_id"] == header["order_id"]
        ]
    for header in rng.sample(orders, 200):
        code = header["state_code"]
        header["order_date"] = header["order_date"].strftime(
            rng.choice(("%m/%d/%Y", "%d-%b-%Y"))
        )
        header["state_code"] = rng.choice(
            (_STATES[code], f" {code[0]}.{code[1].lower()}.")
        )
    for line in rng.sample(lines, 15):
        line["unit_price_gross"] *= 10
        line["line_gross_revenue"] *= 10
    for product in rng.sample(tables["raw_products"], 4):
        product["unit_cost"] = None
    for return_row in rng.sample(tables["raw_returns"], 5):
        return_row.update(order_line_key="", order_id="")
    for customer in rng.sample(tables["raw_customers"], 30):
        customer["email"] = f"  {customer['email'].upper()} "
    return tables


def fuzz_tables(source_tables: Tables, seed: int = 3) -> Tables:
    """Return a copy with edge-case values, overlapping product versions and many duplicate rows."""
    rng = Random(seed)
    tables = copy.deepcopy(source_tables)
    for index, product in enumerate(rng.sample(tables["raw_products"], 20)):
        start = rng.choice((_random_date(rng), product["valid_from"]))
        overrides = {
            "product_key": f"{product['sku']}-V{index + 8}",
            "product_name": "Renamed",
            "unit_cost": rng.choice((None, _random_amount(rng, 60))),
            "valid_from": start,
            "valid_to": start + timedelta(rng.choice((-20, 0, 45, 500))),
        }
        tables["raw_products"].append(product | overrides)
    for line in tables["raw_order_lines"][:300:3]:
        line["order_id"] = "O7"
    for return_row in tables["raw_returns"][::6]:
        return_row["order_line_key"] = "O9-1"
    for name, non_null_columns in _NON_NULL_COLUMNS.items():
        dtypes = {field.raw_name: field.data_type for field in LAYOUTS.get(name, ())}
        for row in tables[name]:
            for column in row:
                if column not in non_null_columns and rng.random() < 0.04:
                    edge_cases = (
                        _EDGE_CASE_VALUES.get(
                            dtypes[column], _EDGE_CASE_VALUES["number"]
                        )
                        if dtypes
                        else [None]
                    )
                    row[column] = rng.choice(
                        (None, rng.choice(edge_cases), rng.choice(edge_cases))
                    )
    for name in _TABLES_ALLOWING_DUPLICATES:
        tables[name] += [*rng.sample(tables[name], 10), *[tables[name][3]] * 100]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_date(rng: Random) -> date:
    return date(2023, 1, 1) + timedelta(rng.randrange(1096))


def _random_amount(rng: Random, upper_bound: int) -> Decimal:
    return rng.randrange(100 * upper_bound) * _CENT


def _random_sku(rng: Random) -> str:
    return f"S{rng.choice((0, rng.randrange(12), rng.randrange(12)))}"


def _random_cost_history(rng: Random, sku_index: int) -> list[dict]:
    price = 20 + _random_amount(rng, 100)
    starts = [date(2022, 1, 1), *sorted({_random_date(rng) for _ in range(3)})]
    return [
        shop.make_product_version(
            f"S{sku_index}-V{n}",
            product_name=f"Item {sku_index}",
            category=CATEGORIES[sku_index % 4],
            list_price=price,
            unit_cost=(price * Decimal("0.4")).quantize(_CENT),
            weight_lbs=_random_amount(rng, 5),
            valid_from=start,
            valid_to=next_start and next_start - timedelta(1),
        )
        for n, (start, next_start) in enumerate(
            zip(starts, [*starts[1:], None]), start=1
        )
    ]


def _random_sale(
    rng: Random, order_id: str, products: list[dict]
) -> tuple[dict, list[dict]]:
    shared_fields = {
        "order_date": _random_date(rng),
        "customer_key": f"C{rng.choice((0, rng.randrange(300), rng.randrange(300)))}",
    }
    discount_rate = rng.choice((0, 0, 13, 25, 31, 40)) * _CENT
    lines = []
    for line_number in range(1, rng.randint(2, 5)):
        sku, quantity = _random_sku(rng), rng.choice((1, 1, 2, 3, 25))
        *_, product = (
            p
            for p in products
            if p["sku"] == sku and p["valid_from"] <= shared_fields["order_date"]
        )
        gross = product["list_price"] * quantity
        discount = (gross * discount_rate).quantize(_CENT)
        lines.append(
            shop.make_line(
                f"{order_id}-{line_number}",
                line_number=line_number,
                sku=sku,
                quantity=quantity,
                unit_price_gross=product["list_price"],
                line_gross_revenue=gross,
                line_discount=discount,
                line_net_revenue=gross - discount,
                line_cogs=product["unit_cost"] * quantity,
                discount_code="SAVE" if discount_rate else "",
                **{
                    alloc_column: _random_amount(rng, 9)
                    for alloc_column in _CHARGES.values()
                },
                **shared_fields,
            )
        )
    header = shop.make_order(
        order_id,
        state_code=rng.choice(list(_STATES)),
        acquisition_channel=rng.choice(_CHANNELS),
        sales_channel=rng.choice(("Web Store", "Marketplace")),
        shipping_zone=rng.randint(2, 8),
        is_first_order=rng.random() < 0.5,
        order_weight=_random_amount(rng, 30),
        order_gross_revenue=sum(line["line_gross_revenue"] for line in lines),
        order_net_revenue=sum(line["line_net_revenue"] for line in lines),
        **{
            charge: sum(line[alloc_column] for line in lines)
            for charge, alloc_column in _CHARGES.items()
        },
        **shared_fields,
    )
    return header, lines


def _random_return(rng: Random, return_index: int, line: dict) -> dict:
    return shop.make_return(
        f"R{return_index}",
        line["order_line_key"],
        sku=line["sku"],
        original_order_date=line["order_date"],
        return_date=line["order_date"] + timedelta(rng.randint(0, 60)),
        refund_amount=(line["line_net_revenue"] / line["quantity"]).quantize(_CENT),
        cogs_recovered=_random_amount(rng, 20),
        return_reason=rng.choice(RETURN_REASONS),
    )


def _random_feeds(rng: Random) -> Tables:
    received_timestamps = [datetime(2024, month, 1, tzinfo=UTC) for month in (1, 2, 3)]
    effective_dates = [date(2022, 1, 1), *(_random_date(rng) for _ in range(8))]
    window_starts = [_random_date(rng) for _ in range(10)]
    return {
        "cost_notices": [
            {
                "notice_id": n,
                "sku": rng.choice((_random_sku(rng), f"S{rng.randrange(14)}")),
                "effective_date": rng.choice(effective_dates),
                "unit_cost": _random_amount(rng, 50),
                "received_at": rng.choice(received_timestamps),
            }
            for n in range(200)
        ],
        "basket_lines": [
            {
                "basket_line_id": n,
                "basket_id": rng.choice((0, n // 3, n // 3)),
                "order_date": _random_date(rng),
                "state_code": rng.choice((*_STATES, "ZZ")),
                "sku": _random_sku(rng),
                "quantity": rng.randrange(4),
                "on_clearance": rng.random() < 0.5,
                "affiliate_code": rng.choice((None, None, None, "FRIEND", "")),
                "coupon_rate": rng.choice((None, Decimal("0.15"), Decimal("1.00"))),
            }
            for n in range(450)
        ],
        "return_requests": [
            {
                "request_id": n,
                "basket_line_id": rng.randrange(470),
                "units": rng.randrange(4),
                "disposition": rng.choice(
                    ("restock", "liquidate", "destroy", "Restock")
                ),
            }
            for n in range(200)
        ],
        "promo_windows": [
            {
                "window_id": n,
                "kind": ("black_friday", "clearance", "clearance", "flash")[n % 4],
                "starts_on": start,
                "ends_on": start + timedelta((0, 120, 30, -5, 60)[n % 5]),
            }
            for n, start in enumerate(window_starts)
        ],
        "state_tax_rates": [
            {"state_code": code, "tax_rate": Decimal("0.06625")}
            for code in list(_STATES)[1:]
        ],
    }
