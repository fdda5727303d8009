"""Deduplicate and conform order headers, and identify each customer's first order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.dates import month_start
from marginloom.functions.expressions import named_columns
from marginloom.operators.dedupe import dedupe_by_min
from marginloom.operators.joins import lookup, split_by_bloom_filter

# Deduplication key: submissions with equal typed values are one purchase, regardless of order id.
PURCHASE_KEY = (
    "customer_key",
    "order_date",
    "order_gross_revenue",
    "order_net_revenue",
)

# Sorts a customer's orders chronologically, with null dates last.
CHRONOLOGICAL_SORT_KEY = "struct(order_date IS NULL AS undated, order_date, order_id)"


def collapse_retries(orders: DataFrame) -> DataFrame:
    """Deduplicate by purchase key, keeping the lowest order id and counting ``submissions``."""
    return dedupe_by_min(orders, PURCHASE_KEY, "order_id", submissions="count(*)")


def collapse_rare_retries(orders: DataFrame) -> DataFrame:
    """Deduplicate like ``collapse_retries``, but scan three times and shuffle only likely duplicates.

    A submission with a unique purchase key hash cannot be a duplicate, so it can skip the shuffle.
    """
    hashed = orders.selectExpr("*", f"xxhash64({', '.join(PURCHASE_KEY)}) AS purchase")
    duplicate_hashes = (
        hashed.groupBy("purchase").count().filter("count > 1").select("purchase")
    )
    candidates, unique_orders = (
        df.drop("purchase") for df in split_by_bloom_filter(hashed, duplicate_hashes)
    )
    return collapse_retries(candidates).unionByName(
        unique_orders.selectExpr("*", "1L AS submissions")
    )


def resolve_states(orders: DataFrame, geography: DataFrame) -> DataFrame:
    """Add ``state_code`` by matching ``state_text`` to a state code or name; null if unmatched."""
    state_lookup = (
        geography.selectExpr(
            "state_code", "explode(array(state_code, upper(state_name))) AS state_text"
        )
        .groupBy("state_text")
        .agg(*named_columns(state_code="min(state_code)"))
    )
    return lookup(orders, state_lookup, "state_text")


def conform_orders(
    orders: DataFrame, geography: DataFrame, sifted: bool = False
) -> DataFrame:
    """Deduplicate orders to one header per purchase and resolve their state codes.

    ``sifted`` uses a Bloom filter, trading two more scans of ``orders`` for a much smaller shuffle.
    """
    deduplicate = collapse_rare_retries if sifted else collapse_retries
    # Downstream queries use all of these columns or none, and one struct is cheaper to process.
    detail_columns = """order_seq, order_units, order_billable_weight_lbs, shipping_revenue, shipping_cost,
        sales_tax, payment_fee, pick_pack_cost"""
    packed = orders.selectExpr(
        f"* EXCEPT ({detail_columns})", f"struct({detail_columns}) AS details"
    )
    purchases = deduplicate(packed).selectExpr("* EXCEPT (details)", "details.*")
    return resolve_states(purchases, geography).selectExpr(
        "order_id",
        "customer_key",
        "order_seq",
        "order_date",
        "state_code",
        "state_text AS state_code_source",
        "acquisition_channel",
        "sales_channel",
        "shipping_zone",
        "order_gross_revenue",
        "order_net_revenue",
        "order_units",
        "order_billable_weight_lbs",
        "shipping_revenue",
        "shipping_cost",
        "sales_tax",
        "payment_fee",
        "pick_pack_cost",
        "submissions > 1 AS was_duplicated",
    )


def first_orders(orders: DataFrame) -> DataFrame:
    """Return each customer's first order, which determines their cohort, channel and home state."""
    customer_orders = orders.filter("customer_key IS NOT NULL").select(
        "customer_key", "order_id", "order_date", "acquisition_channel", "state_code"
    )
    return dedupe_by_min(
        customer_orders,
        ["customer_key"],
        CHRONOLOGICAL_SORT_KEY,
        lifetime_orders="count(*)",
    ).selectExpr(
        "customer_key",
        "order_id AS first_order_id",
        "order_date AS first_order_date",
        f"{month_start('order_date')} AS cohort_month",
        "acquisition_channel",
        "state_code AS first_order_state_code",
        "lifetime_orders",
    )


def flag_first_orders(orders: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """Add ``is_first_order`` to every order.

    The join key includes the order id to avoid skew from customers with very many orders.
    """
    first_order_flags = first_purchases.selectExpr(
        "customer_key", "first_order_id AS order_id", "TRUE AS marked"
    )
    return orders.join(
        first_order_flags, ["customer_key", "order_id"], "left"
    ).selectExpr(*orders.columns, "marked IS NOT NULL AS is_first_order")
