"""Join order lines to headers and cost versions, correct prices, and compute margins through cm2.

    discounted revenue = gross revenue - discount
    net revenue        = discounted revenue - refunds
    cm1                = net revenue - cost of goods + cost recovered from returns
    cm2                = cm1 + shipping revenue - freight, fees, handling and return costs

Sales tax is collected on behalf of the state and is excluded from all of these measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.dates import date_key
from marginloom.functions.money import money, or_zero, decimal_divide
from marginloom.operators.joins import sorted_lookup
from marginloom.operators.versions import VersionIndex
from marginloom.policy import PriceRepair
from marginloom.warehouse.returns import RETURN_AMOUNTS

# Order-level charges allocated to each line, mapped to their fact table column names.
ALLOCATED_CHARGES = {
    "shipping_revenue_alloc": "shipping_revenue",
    "shipping_cost_alloc": "shipping_cost",
    "payment_fee_alloc": "payment_fee",
    "pick_pack_alloc": "pick_pack_cost",
}

_FACT_COLUMN_NAMES = {
    "state_code": "geography_key",
    "acquisition_channel": "acquisition_channel_key",
    "line_gross_revenue": "gross_revenue",
    "line_discount": "discount",
    "line_net_revenue": "discounted_revenue",
    "line_cogs": "cogs",
    **ALLOCATED_CHARGES,
}

# The only columns needed to join a line to its header and cost version.
_JOIN_KEYS = ("order_id", "customer_key", "sku")

# Net fulfillment cost (cm1 - cm2). Valid for single lines and for totals with the same column names.
FULFILLMENT = """(shipping_cost + payment_fee + pick_pack_cost + return_shipping_cost
                  + restock_labor_cost - shipping_revenue)"""


def bind_lines(lines: DataFrame, orders: DataFrame, costs: VersionIndex) -> DataFrame:
    """Inner join lines to their header in ``orders`` and the cost version valid on the order date.

    ``orders`` must be conformed and have ``is_first_order``. The line's own date and product key
    are unreliable and are dropped.
    """
    headers = orders.selectExpr(
        "order_id",
        "order_date",
        "state_code",
        "acquisition_channel",
        "sales_channel",
        "shipping_zone",
        "IF(is_first_order, customer_key, NULL) AS acquired_customer",
    )
    with_headers = sorted_lookup(
        lines.drop("order_date", "product_key"), headers, "order_id", "inner"
    )
    flagged = with_headers.selectExpr(
        "* EXCEPT (acquired_customer)",
        "(customer_key = acquired_customer) IS TRUE AS is_first_order",
    )
    return costs.attach(flagged, "order_date")


def bind_keyed_lines(
    lines: DataFrame, orders: DataFrame, costs: VersionIndex
) -> DataFrame:
    """Apply ``bind_lines`` with less shuffling, given a unique, non-null ``order_line_key``.

    Only key columns go through the header and cost joins. The amounts are read in a second scan and
    shuffled once, by line key, and the returns join reuses that partitioning.
    """
    line_attributes = bind_lines(
        lines.select("order_line_key", *_JOIN_KEYS), orders, costs
    ).drop(*_JOIN_KEYS)
    return lines.drop("order_date", "product_key").join(
        line_attributes.hint("merge"), "order_line_key"
    )


def repair_prices(lines: DataFrame, repair_policy: PriceRepair) -> DataFrame:
    """Correct misplaced decimal points in a single pass and set ``price_was_corrected``."""

    def build_correction_expr(column: str) -> str:
        rescaled = decimal_divide(f"{column}_source", str(repair_policy.divisor), 2)
        return f"IF(price_was_corrected, {rescaled}, {column}_source) AS {column}"

    exceeds_threshold = (
        f"unit_price_gross_source > {repair_policy.trigger} * list_price"
    )
    return lines.selectExpr(
        "*", f"({exceeds_threshold}) IS TRUE AS price_was_corrected"
    ).selectExpr(
        "*",
        build_correction_expr("unit_price_gross"),
        build_correction_expr("line_gross_revenue"),
    )


def enrich_order_lines(
    lines: DataFrame,
    orders: DataFrame,
    costs: VersionIndex,
    repair_policy: PriceRepair,
    has_unique_keys: bool = False,
) -> DataFrame:
    """Return the matched lines with corrected prices and the cost of goods as of the order date.

    Set ``has_unique_keys`` only if ``order_line_key`` is unique and never null.
    """
    join_lines = bind_keyed_lines if has_unique_keys else bind_lines
    # On overflow, return null instead of failing the build. The data quality test on cm2 reports it.
    cogs = money("try_cast(unit_cost * quantity AS DECIMAL(16,2))")
    discount_rate = decimal_divide("line_discount_source", "line_gross_revenue", 4)
    return repair_prices(join_lines(lines, orders, costs), repair_policy).selectExpr(
        "order_line_key",
        "order_id",
        "line_number",
        "customer_key",
        "order_date",
        "state_code",
        "acquisition_channel",
        "sales_channel",
        "shipping_zone",
        "sku",
        "product_key",
        "product_name",
        "category",
        "list_price",
        "unit_cost",
        "unit_cost_is_imputed",
        "quantity",
        "unit_price_gross",
        "line_gross_revenue",
        f"{money('line_discount_source')} AS line_discount",
        f"{money('line_gross_revenue - line_discount_source')} AS line_net_revenue",
        f"{cogs} AS line_cogs",
        f"{money('line_cogs_source')} AS line_cogs_source",
        f"{money(f'{cogs} - line_cogs_source')} AS cogs_variance",
        "discount_code",
        f"IF(line_gross_revenue > 0, {discount_rate}, 0) AS discount_rate",
        "billable_weight_lbs",
        *(f"{money(charge)} AS {charge}" for charge in ALLOCATED_CHARGES),
        "price_was_corrected",
        "is_first_order",
    )


def fct_order_lines(lines: DataFrame, line_returns: DataFrame) -> DataFrame:
    """Compute the margin waterfall per enriched line. Refunds are attributed to the order date."""
    return apply_returns(lines.withColumnsRenamed(_FACT_COLUMN_NAMES), line_returns)


def apply_returns(line_facts: DataFrame, line_returns: DataFrame) -> DataFrame:
    """Compute line margins using ``line_returns``, replacing any existing return amounts.

    ``line_returns`` has at most one row per line, so the join cannot fan out and inflate revenue.
    """
    line_facts = line_facts.drop("units_returned", *RETURN_AMOUNTS)
    with_returns = line_facts.join(line_returns, "order_line_key", "left").selectExpr(
        f"* EXCEPT (units_returned, {', '.join(RETURN_AMOUNTS)})",
        "coalesce(units_returned, 0) AS units_returned",
        *(f"{or_zero(amount)} AS {amount}" for amount in RETURN_AMOUNTS),
    )
    net_revenue = "(discounted_revenue - refund_amount)"
    net_cogs = "(cogs - cogs_recovered)"
    return with_returns.selectExpr(
        "order_line_key",
        "order_id",
        "line_number",
        f"{date_key('order_date')} AS order_date_key",
        "order_date",
        "customer_key",
        "product_key",
        "sku",
        "category",
        "geography_key",
        "acquisition_channel_key",
        "sales_channel",
        "shipping_zone",
        "discount_code",
        "quantity",
        "units_returned",
        "billable_weight_lbs",
        "gross_revenue",
        "discount",
        "discounted_revenue",
        "refund_amount",
        f"{money(net_revenue)} AS net_revenue",
        "discount_rate",
        "cogs",
        "cogs_recovered",
        f"{money(net_cogs)} AS cogs_net_of_recovery",
        *ALLOCATED_CHARGES.values(),
        "return_shipping_cost",
        "restock_labor_cost",
        f"{money(f'{net_revenue} - {net_cogs}')} AS cm1",
        f"{money(f'{net_revenue} - {net_cogs} - {FULFILLMENT}')} AS cm2",
        "return_records IS NOT NULL AS has_return",
        "is_first_order",
        "unit_cost_is_imputed",
        "price_was_corrected",
    )
