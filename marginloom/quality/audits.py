"""Audits of the data that cleaning dropped, changed or failed to parse, to expose silent data loss."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marginloom.functions.dates import month_start
from marginloom.functions.expressions import named_columns
from marginloom.functions.money import (
    decimal_divide,
    ratio,
    round_decimal,
    total,
    total_or_zero,
    totals,
)
from marginloom.functions.parsing import parse_as
from marginloom.operators.dedupe import dedupe_by_max
from marginloom.operators.joins import merge_aggregates, lookup, union_by_name
from marginloom.operators.versions import VersionIndex
from marginloom.warehouse.orders import collapse_retries
from marginloom.warehouse.rollups import LINE_COUNTS
from marginloom.warehouse.staging import LAYOUTS


def find_unparseable_values(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each distinct raw value that parses to null, such as a date in a new format."""

    def extract_parse_failures(table_name: str) -> DataFrame:
        typed_fields = [
            field for field in LAYOUTS[table_name] if field.data_type != "string"
        ]
        stack_args = ", ".join(
            f"'{name}', IF({parse_as(name, data_type)} IS NULL, {name}, NULL)"
            for name, data_type in (
                (field.raw_name, field.data_type) for field in typed_fields
            )
        )
        return raw_tables[table_name].selectExpr(
            f"'{table_name}' AS table_name",
            f"stack({len(typed_fields)}, {stack_args}) AS (column_name, raw_value)",
        )

    return (
        union_by_name(map(extract_parse_failures, raw_tables))
        .filter("raw_value IS NOT NULL")
        .groupBy("table_name", "column_name", "raw_value")
        .agg(*named_columns(occurrences="count(*)"))
    )


def find_dropped_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, cost_index: VersionIndex
) -> DataFrame:
    """Return staged lines excluded from the fact table, with the first applicable drop reason."""
    deduped_orders = collapse_retries(orders).selectExpr(
        "order_id", "order_date", "TRUE AS kept"
    )
    headers = merge_aggregates(
        orders.selectExpr("order_id", "FALSE AS kept"), deduped_orders, on=["order_id"]
    )
    output_columns = ("order_line_key", "order_id", "sku", "line_net_revenue_source")
    lines_with_headers = lookup(lines.select(*output_columns), headers, "order_id")
    skus = products.selectExpr("sku", "TRUE AS listed").distinct()
    return lookup(
        cost_index.attach(lines_with_headers, "order_date", "left_anti"), skus, "sku"
    ).selectExpr(
        *output_columns,
        """CASE WHEN kept IS NULL THEN 'no_header'
                WHEN NOT kept THEN 'duplicate_order'
                WHEN order_date IS NULL THEN 'undated_order'
                WHEN listed IS NULL THEN 'unknown_sku'
                ELSE 'no_cost_version' END AS drop_reason""",
    )


def compute_cogs_variance(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compare COGS by month and category at point-in-time, source-system and latest cost.

    The latest-cost total shows how much a join to the latest version would restate history.
    """
    count_columns = ("line_count", "imputed_lines", "differing_lines")
    amount_columns = ("line_cogs", "line_cogs_source", "cogs_variance")
    per_sku = lines.groupBy(
        *named_columns(month_start=month_start("order_date")), "category", "sku"
    ).agg(
        *named_columns(
            line_count="count(*)",
            imputed_lines="count_if(unit_cost_is_imputed)",
            differing_lines="count_if(cogs_variance != 0)",
            units="sum(quantity)",
        ),
        *totals(*amount_columns),
    )
    latest_versions = dedupe_by_max(
        products, ["sku"], "struct(valid_from, product_key)"
    )
    return (
        per_sku.join(latest_versions.select("sku", "unit_cost"), "sku", "left")
        .groupBy("month_start", "category")
        .agg(
            *named_columns(**{name: f"sum({name})" for name in count_columns}),
            *totals(*amount_columns),
            *named_columns(cogs_at_latest_cost=total("units * unit_cost")),
        )
    )


def compute_retry_impact(orders: DataFrame) -> DataFrame:
    """Compute by month how much duplicate order retries would inflate revenue and repeat customers."""
    return (
        collapse_retries(orders)
        .groupBy("customer_key", *named_columns(month_start=month_start("order_date")))
        .agg(
            *named_columns(
                submitted="sum(submissions)",
                kept="count(*)",
                retried="count_if(submissions > 1)",
                invented=total("(submissions - 1) * order_net_revenue"),
            )
        )
        .selectExpr(
            "*", "sum(kept) OVER (PARTITION BY customer_key) AS lifetime_orders"
        )
        .groupBy("month_start")
        .agg(
            *named_columns(
                submitted_rows="sum(submitted)",
                kept_orders="sum(kept)",
                duplicate_groups="sum(retried)",
                invented_revenue=total_or_zero("invented"),
                false_repeat_customers=(
                    "count(customer_key) FILTER (WHERE lifetime_orders = 1 AND retried = 1)"
                ),
            )
        )
    )


def quality_disclosure(
    fact: DataFrame, products: DataFrame, cleaning_summary: DataFrame
) -> DataFrame:
    """Return a single-row summary of data cleaning, with a disclosure for the report footer.

    ``fact`` is either the line fact or ``monthly_sales``, which has pre-aggregated line counts.
    """
    rollup_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in LINE_COUNTS
        if name in fact.columns
    }
    line_stats = fact.agg(
        *named_columns(**LINE_COUNTS | rollup_exprs, cm2=total_or_zero("cm2"))
    )
    version_stats = products.agg(
        *named_columns(imputed_versions="count_if(unit_cost_is_imputed)")
    )
    refunds_expr = round_decimal("orphan_refunds", 0)
    percent_expr = f"concat({decimal_divide('100 * cm2_overstatement', 'cm2', 2)}, '%')"
    disclosure_expr = f"""concat('Refunds of $', {refunds_expr}, ' match no sale and are left out, ',
        'which overstates contribution by ', coalesce({percent_expr}, 'an unknown share'), '.')"""
    return merge_aggregates(line_stats, version_stats, cleaning_summary).select(
        "fact_rows",
        "imputed_cost_lines",
        "corrected_price_lines",
        "imputed_versions",
        *cleaning_summary.columns,
        *named_columns(
            overstatement_share=ratio("cm2_overstatement", "cm2"),
            disclosure=disclosure_expr,
        ),
    )
