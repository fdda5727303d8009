"""Distributed exact median that avoids collecting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.expressions import named_columns
from marginloom.functions.money import ratio

# Ratios are assigned to ordered, log-scale buckets, which bounds the number of buckets per group
# regardless of row count or outliers.
_BUCKETS_PER_UNIT = 4096


def median_ratio(df: DataFrame, by: str, dividend: str, divisor: str) -> DataFrame:
    """Compute the median of ``dividend / divisor`` per non-null ``by``, as an exact fraction.

    Returns ``median_dividend`` and ``median_divisor``. With an even count the median is the mean of
    the middle two. Only rows with a non-null dividend and a positive divisor are included.

    Spark's exact percentile keeps a counter per distinct value in one task. This instead uses
    cumulative bucket counts to locate each group's median buckets, and ranks only the ratios in those.
    """
    bucket_expr = f"int(signum(value) * log1p(abs(value)) * {_BUCKETS_PER_UNIT})"
    bucketed = (
        df.selectExpr(by, f"{dividend} AS dividend", f"{divisor} AS divisor")
        .selectExpr(
            "*", f"IF(divisor > 0, {ratio('dividend', 'divisor')}, NULL) AS value"
        )
        .selectExpr("*", f"coalesce({bucket_expr}, 0) AS slice")
    )
    group_size = f"sum(size) OVER (PARTITION BY {by})"
    median_buckets = (
        bucketed.groupBy(by, "slice")
        .agg(*named_columns(size="count(value)"))
        .selectExpr(
            "*", f"sum(size) OVER (PARTITION BY {by} ORDER BY slice) - size AS below"
        )
        .select(
            "*",
            *named_columns(
                lower=f"({group_size} + 1) DIV 2", upper=f"{group_size} DIV 2 + 1"
            ),
        )
        .filter("below < upper AND below + size >= lower")
    )
    ratio_counts = bucketed.groupBy(bucketed.columns).agg(
        *named_columns(copies="count(value)")
    )
    value_window = f"OVER (PARTITION BY {by} ORDER BY value)"
    value_at_rank = (
        "min(struct(value, dividend, divisor)) FILTER (WHERE last_rank >= {})"
    )
    return (
        ratio_counts.filter("copies > 0")
        .join(median_buckets, [by, "slice"])
        .select(
            "*",
            *named_columns(
                last_rank=f"min(below) {value_window} + sum(copies) {value_window}"
            ),
        )
        .groupBy(by)
        .agg(
            *named_columns(
                a=value_at_rank.format("lower"), b=value_at_rank.format("upper")
            )
        )
        .selectExpr(
            by,
            "a.dividend * b.divisor + b.dividend * a.divisor AS median_dividend",
            "2 * a.divisor * b.divisor AS median_divisor",
        )
    )
