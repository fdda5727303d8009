"""Helpers that add a 1-based row number as ``sort_order``. The ordering must break all ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, broadcast, row_number

from marginloom.functions.expressions import named_columns
from marginloom.sources.scratch import checkpoint


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions, with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def add_row_number_single_partition(
    df: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Add row numbers in a single partition. Use only for small inputs, such as one row per channel."""
    return df.withColumn(
        "sort_order", row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with row numbers. Each task emits only its local top ``n``."""
    return add_row_number_single_partition(df.orderBy(*order_by).limit(n), order_by)


def add_row_number_distributed(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add row numbers at any scale, using a range-partitioned sort and per-partition offsets.

    Range boundaries are sampled, so the sorted rows are checkpointed to keep the boundaries stable
    across task retries.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS position",
        )
    )
    # One row per shuffle partition, which bounds the broadcast size.
    offsets = (
        sorted_df.groupBy("range_no")
        .agg(*named_columns(size="count(*)", last_position="max(position)"))
        .selectExpr(
            "range_no", "sum(size) OVER (ORDER BY range_no) - last_position AS shift"
        )
    )
    return sorted_df.join(broadcast(offsets), "range_no").selectExpr(
        *df.columns, "position + shift AS sort_order"
    )
