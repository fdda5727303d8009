"""Carrier tariff estimation from billed freight costs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.expressions import is_in, named_columns
from marginloom.operators.regression import fit_least_squares
from marginloom.warehouse.dimensions import SHIPPING_ZONES

_TARIFF_TERMS = {
    "base_fee": "1",
    "fee_per_zone": "shipping_zone",
    "rate_per_lb": "order_billable_weight_lbs",
    "rate_per_lb_zone": "shipping_zone * order_billable_weight_lbs",
}


def fit_freight_tariff(orders: DataFrame, min_orders: int = 100) -> DataFrame:
    """Fit a least-squares tariff per year, for comparison with the contracted rates.

    Estimates are null for years with too few orders or too little variation to identify the rates.
    """
    billed_orders = (
        orders.dropna(
            subset=["order_date", "shipping_cost", "order_billable_weight_lbs"]
        )
        .filter(is_in("shipping_zone", SHIPPING_ZONES))
        .select("*", *named_columns(order_year="year(order_date)"))
    )
    is_reliable = f"is_unique AND observations >= {min_orders}"
    return fit_least_squares(
        billed_orders, "order_year", "shipping_cost", _TARIFF_TERMS
    ).select(
        "order_year",
        *named_columns(orders="observations"),
        *named_columns(
            **{
                name: f"IF({is_reliable}, {name}, NULL)"
                for name in (*_TARIFF_TERMS, "rmse")
            }
        ),
    )
