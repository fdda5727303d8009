"""Product profitability after returns and delivery costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from marginloom.functions.dates import in_year
from marginloom.functions.expressions import named_columns
from marginloom.functions.money import decimal_divide, ratio, total, totals
from marginloom.operators.joins import merge_aggregates
from marginloom.operators.ranking import (
    ascending,
    add_row_number_distributed,
    add_row_number_single_partition,
    top_n,
)
from marginloom.warehouse.returns import IS_SIZE_REASON, MARGIN_IMPACT, RETURN_AMOUNTS

# Each sum keeps its input column name, so it can be re-aggregated at a coarser grain.
_SUMS = {
    "quantity": "sum(quantity)",
    "units_returned": "sum(units_returned)",
    "net_revenue": total("net_revenue"),
    "cm1": total("cm1"),
    "cm2": total("cm2"),
}

_RATES = {
    "return_rate": decimal_divide("units_returned", "quantity", 4),
    "cm1_margin": decimal_divide("cm1", "net_revenue", 4),
    "cm2_margin": decimal_divide("cm2", "net_revenue", 4),
}

_WORST_SKU_SORT_KEYS = ("cm2", "sku", "product_name", "category")


def aggregate_product_sales(fact: DataFrame, year: int) -> DataFrame:
    """Aggregate the year's order lines by product cost version, with January 1 as ``order_date``.

    Valid input for ``compute_sku_margins``, ``compare_worst_skus_to_rest``, ``category_margins``.
    """
    return (
        fact.filter(in_year("order_date", year))
        .groupBy(
            *named_columns(order_date="trunc(order_date, 'YEAR')"),
            "product_key",
            "sku",
            "category",
        )
        .agg(*named_columns(**_SUMS), *totals(*RETURN_AMOUNTS))
    )


def compute_sku_margins(
    fact: DataFrame, products: DataFrame, year: int, min_units: int
) -> DataFrame:
    """Compute the year's margins for each SKU and product name with at least ``min_units`` sold."""
    return (
        fact.filter(in_year("order_date", year))
        .groupBy("product_key")
        .agg(*named_columns(**_SUMS))
        .join(products, "product_key")
        .groupBy("sku", "product_name", "category")
        .agg(*named_columns(**_SUMS))
        .filter(f"quantity >= {min_units}")
        .select(
            "sku",
            "product_name",
            "category",
            *named_columns(units="quantity"),
            "net_revenue",
            "cm2",
            *named_columns(**_RATES),
        )
    )


def sku_profitability(margins: DataFrame) -> DataFrame:
    """Add row numbers to the output of ``compute_sku_margins``, ordered by ascending cm2."""
    return add_row_number_distributed(margins, ascending(*_WORST_SKU_SORT_KEYS))


def get_least_profitable(margins: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ``sku_profitability`` order, without a full sort."""
    return margins.orderBy(*ascending(*_WORST_SKU_SORT_KEYS)).limit(limit)


def worst_skus(fact: DataFrame, min_units: int, limit: int) -> DataFrame:
    """Return the SKUs with the lowest all-time cm2 among those with over ``min_units`` sold."""
    return get_lowest_cm2_skus(
        fact.groupBy("sku").agg(*named_columns(**_SUMS)), min_units, limit
    ).select(
        "sku",
        "sort_order",
        *named_columns(
            units="quantity", return_rate=ratio("units_returned", "quantity")
        ),
        "cm1",
        "cm2",
    )


def get_lowest_cm2_skus(sku_totals: DataFrame, min_units: int, limit: int) -> DataFrame:
    """Apply the ``worst_skus`` filter and ranking to per-SKU ``quantity`` and ``cm2`` totals."""
    return top_n(
        sku_totals.filter(f"quantity > {min_units}"), ascending("cm2", "sku"), limit
    )


def compare_worst_skus_to_rest(
    fact: DataFrame, returns: DataFrame, bottom_skus: DataFrame, year: int
) -> DataFrame:
    """Return two rows comparing ``bottom_skus`` with the rest of the catalogue.

    Sales cover ``year``. The share of size-related returns uses all years for a sufficient sample.
    """
    sku_sales = (
        fact.filter(in_year("order_date", year))
        .groupBy("sku")
        .agg(*named_columns(return_impact=total(MARGIN_IMPACT), **_SUMS))
    )
    return_counts = (
        returns.filter("sku IS NOT NULL")
        .groupBy("sku")
        .agg(
            *named_columns(
                records="count(*)",
                on_size="count_if(startswith(return_reason, 'size'))",
            )
        )
    )
    segment_totals = (
        merge_aggregates(sku_sales, return_counts, on=["sku"])
        .join(
            bottom_skus.selectExpr("sku", "'worst' AS segment").distinct(),
            "sku",
            "left",
        )
        .groupBy(*named_columns(segment="coalesce(segment, 'rest')"))
        .agg(
            *named_columns(records="sum(records)", on_size="sum(on_size)", **_SUMS),
            *totals("return_impact"),
        )
    )
    all_segments = fact.sparkSession.sql(
        "VALUES ('worst'), ('rest') AS segments(segment)"
    )
    return merge_aggregates(all_segments, segment_totals, on=["segment"]).select(
        "segment",
        *named_columns(units="quantity"),
        "units_returned",
        "net_revenue",
        "cm1",
        "cm2",
        *named_columns(
            return_rate=_RATES["return_rate"],
            cm2_margin=_RATES["cm2_margin"],
            cm2_per_unit=decimal_divide("cm2", "quantity", 2),
            cost_per_return=decimal_divide("return_impact", "units_returned", 2),
            size_share_pct=decimal_divide("100 * on_size", "records", 1),
        ),
    )


def get_top_returned_skus(returns: DataFrame, limit: int) -> DataFrame:
    """Rank the most returned SKUs, with per-SKU and overall shares of size-related returns."""
    sort_keys = [desc("units_returned"), asc("sku")]
    # Keep the rollup's grand total as an extra row in the top N to avoid a second scan.
    top_skus_with_total = (
        returns.rollup("sku")
        .agg(
            *named_columns(
                is_total="grouping(sku) = 1",
                units_returned="coalesce(sum(quantity_returned), 0)",
                return_records="count(*)",
                size_reason_share=ratio(f"count_if({IS_SIZE_REASON})", "count(*)"),
            )
        )
        .filter("is_total OR sku IS NOT NULL")
        .orderBy(desc("is_total"), *sort_keys)
        .limit(limit + 1)
        .selectExpr(
            "*", "max_by(size_reason_share, is_total) OVER () AS overall_size_share"
        )
    )
    return add_row_number_single_partition(
        top_skus_with_total.filter("NOT is_total"), sort_keys
    ).select(
        "sku",
        "sort_order",
        "units_returned",
        "return_records",
        "size_reason_share",
        "overall_size_share",
    )


def category_margins(fact: DataFrame, year: int) -> DataFrame:
    """Compute the year's return rate and margins per category, ranked by ascending cm2 margin."""
    categories = (
        fact.filter(in_year("order_date", year))
        .groupBy("category")
        .agg(*named_columns(**_SUMS))
        .select(
            "category",
            *named_columns(units="quantity"),
            "net_revenue",
            *named_columns(**_RATES),
        )
    )
    return add_row_number_single_partition(
        categories, ascending("cm2_margin", "category")
    )
