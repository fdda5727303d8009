"""Streaming tables built from order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.dates import month_start
from marginloom.operators.dedupe import dedupe_by_min
from marginloom.streaming.live import LiveTable
from marginloom.warehouse.orders import (
    CHRONOLOGICAL_SORT_KEY,
    PURCHASE_KEY,
    collapse_retries,
)


def live_purchases(orders: DataFrame, path: str) -> LiveTable:
    """Track deduplicated purchases, each with its lowest order id so far and submission count."""
    purchases = collapse_retries(orders.select("order_id", *PURCHASE_KEY))
    return LiveTable(
        purchases.select("order_id", *PURCHASE_KEY, "submissions"), path, PURCHASE_KEY
    )


def live_first_orders(orders: DataFrame, path: str) -> LiveTable:
    """Track each customer's first order, cohort and order count.

    Every submission is a candidate for first order, since a late retry may have a lower id. The
    order count includes each purchase only once.
    """
    columns = ("customer_key", "order_id", "order_date", "acquisition_channel")
    submissions = orders.filter("customer_key IS NOT NULL")
    # Salt by input partition first, so a heavily duplicated key does not skew a single task.
    distinct_purchases = (
        submissions.selectExpr("*", "spark_partition_id() AS salt")
        .dropDuplicates([*PURCHASE_KEY, "salt"])
        .dropDuplicates([*PURCHASE_KEY])
    )
    events = submissions.selectExpr(*columns, "0 AS purchases").unionByName(
        distinct_purchases.selectExpr(*columns, "1 AS purchases")
    )
    first_purchases = dedupe_by_min(
        events, ["customer_key"], CHRONOLOGICAL_SORT_KEY, purchases="sum(purchases)"
    )
    customers = first_purchases.selectExpr(
        "customer_key",
        "order_id AS first_order_id",
        "order_date AS first_order_date",
        f"{month_start('order_date')} AS cohort_month",
        "acquisition_channel",
        "purchases AS lifetime_orders",
    )
    return LiveTable(customers, path, ["customer_key"])
