"""Basket costing: line pricing, basket charges, cost allocation and return valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.costing.promotions import tag_promotions
from marginloom.functions.expressions import map_lookup, named_columns
from marginloom.functions.money import (
    money,
    or_zero,
    decimal_divide,
    total_or_zero,
    totals_or_zero,
)
from marginloom.operators.joins import merge_aggregates, lookup
from marginloom.operators.versions import VersionIndex
from marginloom.policy import Offers, Tariff

# Output column -> (basket charge, line allocation basis, basket total of that basis).
_ALLOCATIONS = {
    "shipping_revenue_alloc": ("shipping_revenue", "line_value", "discounted_revenue"),
    "shipping_cost_alloc": ("shipping_cost", "line_weight", "weight_lbs"),
    "payment_fee_alloc": ("payment_fee", "line_value", "discounted_revenue"),
    "pick_pack_alloc": ("pick_pack_cost", "quantity", "units"),
}


def price_lines(
    lines: DataFrame,
    catalog: VersionIndex,
    promo_windows: DataFrame,
    offers: Offers,
    tariff: Tariff,
) -> DataFrame:
    """Price each distinct line as of its order date and apply the highest-precedence discount.

    Lines with no quantity, or no list price in effect on that date, are unsellable and are dropped.
    """
    # (discount kind, condition, rate), in order of precedence.
    discount_rules = (
        ("black_friday", "in_black_friday", offers.black_friday),
        ("clearance", "in_clearance AND on_clearance", offers.clearance),
        ("affiliate", "affiliate_code IS NOT NULL", offers.affiliate),
        ("coupon", "coupon_rate IS NOT NULL", "coupon_rate"),
    )
    kind_clauses = " ".join(
        f"WHEN {condition} THEN '{kind}'" for kind, condition, _ in discount_rules
    )
    rate_clauses = " ".join(
        f"WHEN {condition} THEN {rate}" for _, condition, rate in discount_rules
    )
    discount = money("gross_revenue * discount_rate")
    billable_weight = money(
        f"weight_lbs * {map_lookup('category', tariff.bulk_factors, 1)}"
    )
    enriched_lines = catalog.attach(
        lines.filter("quantity IS NOT NULL").distinct(), "order_date"
    )
    return (
        tag_promotions(
            enriched_lines.filter("list_price IS NOT NULL"), promo_windows, "order_date"
        )
        .selectExpr(
            "*",
            f"CASE {kind_clauses} ELSE 'none' END AS discount_kind",
            f"CASE {rate_clauses} ELSE 0BD END AS discount_rate",
            f"{money('list_price * quantity')} AS gross_revenue",
        )
        .selectExpr(
            "basket_line_id",
            "basket_id",
            "state_code",
            "quantity",
            "unit_cost",
            "in_black_friday",
            "in_clearance",
            "discount_kind",
            "discount_rate",
            "gross_revenue",
            f"{discount} AS discount",
            f"{money(f'gross_revenue - {discount}')} AS discounted_revenue",
            f"{billable_weight} AS billable_weight_lbs",
        )
    )


def aggregate_baskets(priced_lines: DataFrame) -> DataFrame:
    """Aggregate revenue, units and billable weight by basket."""
    return priced_lines.groupBy("basket_id").agg(
        *named_columns(state_code="min(state_code)", units="sum(quantity)"),
        *totals_or_zero("gross_revenue", "discounted_revenue"),
        *named_columns(weight_lbs=total_or_zero("billable_weight_lbs * quantity")),
    )


def compute_basket_charges(
    priced_lines: DataFrame, geography: DataFrame, tax_rates: DataFrame, tariff: Tariff
) -> DataFrame:
    """Compute shipping revenue and cost, sales tax, payment fee and handling cost per basket."""
    shipping = f"IF(discounted_revenue < {tariff.free_shipping_from}, {tariff.shipping_charge}, 0)"
    freight = f"""{tariff.freight_base} + {tariff.freight_per_zone} * shipping_zone
        + ({tariff.freight_per_lb} + {tariff.freight_per_lb_zone} * shipping_zone) * weight_lbs"""
    # The payment processor's fee applies to the full amount charged, including tax.
    payment_fee = f"""{tariff.payment_rate} * (discounted_revenue + shipping_revenue + sales_tax)
        + {tariff.payment_flat}"""
    handling = f"{tariff.handling_per_order} + {tariff.handling_per_unit} * units"
    states = merge_aggregates(
        geography.select("state_code", "shipping_zone"), tax_rates, on=["state_code"]
    )
    return (
        lookup(aggregate_baskets(priced_lines), states, "state_code")
        .selectExpr(
            "*",
            f"{money(shipping)} AS shipping_revenue",
            f"{or_zero('discounted_revenue * tax_rate')} AS sales_tax",
        )
        .selectExpr(
            "basket_id",
            "state_code",
            "shipping_zone",
            "gross_revenue",
            "discounted_revenue",
            "units",
            "weight_lbs",
            "shipping_revenue",
            f"{money(freight)} AS shipping_cost",
            "sales_tax",
            f"{money(payment_fee)} AS payment_fee",
            f"{money(handling)} AS pick_pack_cost",
        )
    )


def allocate_charges(priced_lines: DataFrame, charges: DataFrame) -> DataFrame:
    """Allocate each basket's charges to its lines pro rata by weight, value or units.

    Allocations are rounded independently, so their sum may differ from the charge by a few cents.
    """

    def prorate(charge: str, basis: str, total_basis: str) -> str:
        pro_rata = or_zero(decimal_divide(f"{charge} * {basis}", total_basis, 2))
        return f"IF({charge} IS NULL, NULL, {pro_rata})"

    allocation_bases = priced_lines.selectExpr(
        "basket_line_id",
        "basket_id",
        "quantity",
        "discounted_revenue AS line_value",
        "billable_weight_lbs * quantity AS line_weight",
    )
    return lookup(allocation_bases, charges, "basket_id", "inner").select(
        "basket_line_id",
        "basket_id",
        *named_columns(**{name: prorate(*rule) for name, rule in _ALLOCATIONS.items()}),
    )


def value_returns(
    requests: DataFrame, priced_lines: DataFrame, charges: DataFrame, tariff: Tariff
) -> DataFrame:
    """Compute the refund, recovered COGS, shipping and labor cost of each distinct return request.

    Requests with no matching priced line are dropped.
    """
    matched_requests = lookup(
        requests.distinct(), priced_lines, "basket_line_id", "inner"
    )
    recovery_rate = map_lookup(
        "disposition", tariff.recovery_rates, tariff.salvage_rate
    )
    label_cost = (
        f"{tariff.return_label_base} + {tariff.return_label_per_zone} * shipping_zone"
    )
    return lookup(
        matched_requests, charges.select("basket_id", "shipping_zone"), "basket_id"
    ).select(
        "request_id",
        "basket_line_id",
        "units",
        *named_columns(
            refund_amount=decimal_divide("discounted_revenue * units", "quantity", 2),
            restocked="disposition <=> 'restock'",
            cogs_recovered=money(f"unit_cost * units * {recovery_rate}"),
            return_shipping_cost=money(label_cost),
            restock_labor_cost=money(str(tariff.restock_labor)),
        ),
    )
