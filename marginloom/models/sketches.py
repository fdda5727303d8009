"""Approximate distinct counts and quantiles computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.dates import month_start
from marginloom.functions.expressions import named_columns
from marginloom.operators.grains import Grains, expand_to_grains, get_grain_dimensions

# 2**14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
_HLL_PRECISION = 14
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_hll_sketches(fact: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of orders and customers per month, channel and category."""
    return fact.groupBy(
        *named_columns(
            month_start=month_start("order_date"), channel="acquisition_channel_key"
        ),
        "category",
    ).agg(
        *named_columns(
            line_count="count(*)",
            order_sketch=f"hll_sketch_agg(order_id, {_HLL_PRECISION})",
            customer_sketch=f"hll_sketch_agg(customer_key, {_HLL_PRECISION})",
        )
    )


def roll_up_sketches(sketches: DataFrame, grains: Grains) -> DataFrame:
    """Estimate distinct counts at coarser grains by merging sketches, as the counts are not additive."""
    return (
        expand_to_grains(sketches, grains)
        .groupBy("grain", *get_grain_dimensions(grains))
        .agg(
            *named_columns(
                line_count="sum(line_count)",
                approx_orders="hll_sketch_estimate(hll_union_agg(order_sketch))",
                approx_customers="hll_sketch_estimate(hll_union_agg(customer_sketch))",
            )
        )
    )


def compute_margin_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate order-level cm2 quantiles by year, channel and zone, since a mean can hide losses."""
    quantiles = f"percentile_approx(cm2, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY})"
    return (
        orders.filter("cm2 IS NOT NULL")
        .groupBy(
            *named_columns(order_year="year(order_date)"), "channel", "shipping_zone"
        )
        .agg(
            *named_columns(
                orders="count(*)", loss_orders="count_if(cm2 < 0)", cm2=quantiles
            )
        )
        .select(
            "*", *named_columns(cm2_p05="cm2[0]", cm2_p50="cm2[1]", cm2_p95="cm2[2]")
        )
        .drop("cm2")
    )
