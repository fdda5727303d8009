"""Period-over-period and cumulative measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from marginloom.functions.dates import month_start
from marginloom.functions.expressions import literal, named_columns, partition_by
from marginloom.functions.money import (
    money,
    or_zero,
    ratio,
    total,
    totals,
    totals_or_zero,
)
from marginloom.operators.joins import merge_aggregates, union_by_name
from marginloom.policy import Periods


def compute_year_over_year(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare each month with the same month of the prior year, yielding nulls if that is missing.

    ``monthly`` must have ``net_revenue`` and ``cm3``, with one row per ``month_start`` and ``by``.
    """
    prior_year_window = _prior_year("month_start", by)
    return (
        monthly.filter("month_start IS NOT NULL")
        .selectExpr(
            "month_start",
            *by,
            "net_revenue",
            "cm3",
            f"max(net_revenue) {prior_year_window} AS net_revenue_ly",
            f"max(cm3) {prior_year_window} AS cm3_ly",
        )
        .select(
            "*",
            *named_columns(
                net_revenue_yoy=ratio("net_revenue - net_revenue_ly", "net_revenue_ly"),
                cm3_margin_change=(
                    f"{ratio('cm3', 'net_revenue')} - {ratio('cm3_ly', 'net_revenue_ly')}"
                ),
            ),
        )
    )


def build_executive_summary(fact: DataFrame, spend: DataFrame) -> DataFrame:
    """Summarize the whole business by month and by year, with prior-year comparisons.

    Periods are compared in full rather than to date. Undated spend is excluded, and prior-year
    values are null if that period is missing.
    """
    sums = {
        "net_revenue": total("net_revenue"),
        "cm2": total("cm2"),
        "quantity": "sum(quantity)",
        "units_returned": "sum(units_returned)",
    }
    monthly_totals = [
        fact.groupBy(*named_columns(month=month_start("order_date"))).agg(
            *named_columns(**sums)
        ),
        spend.groupBy(*named_columns(month=month_start("spend_date"))).agg(
            *totals("spend")
        ),
    ]
    measures = {
        "net_revenue": "net_revenue",
        "cm3": money("cm2 - spend"),
        "cm2_margin": ratio("cm2", "net_revenue"),
        "cm3_margin": ratio("cm2 - spend", "net_revenue"),
        "unit_return_rate": ratio("units_returned", "quantity"),
    }
    prior_year_window = _prior_year("period_start", ["grain"])
    return (
        union_by_name(monthly_totals)
        .filter("month IS NOT NULL")
        .selectExpr("*", "explode(array('month', 'year')) AS grain")
        .groupBy("grain", *named_columns(period_start="trunc(month, grain)"))
        .agg(
            *named_columns(
                **{name: f"coalesce({sql}, 0)" for name, sql in sums.items()}
            ),
            *totals_or_zero("spend"),
        )
        .select("grain", "period_start", *named_columns(**measures))
        .select(
            "*",
            *named_columns(
                **{
                    f"{name}_ly": f"max({name}) {prior_year_window}"
                    for name in measures
                }
            ),
        )
        .select(
            "*",
            *named_columns(
                net_revenue_yoy=ratio("net_revenue - net_revenue_ly", "net_revenue_ly"),
                cm3_margin_change="cm3_margin - cm3_margin_ly",
            ),
        )
    )


def _prior_year(period_col: str, by: Sequence[str]) -> str:
    """Build the prior-year window with a range frame, since lag picks the wrong year after a gap."""
    return f"""OVER ({partition_by(*by, f"month({period_col})")}
        ORDER BY year({period_col}) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""


def compute_year_to_date(
    fact: DataFrame, periods: Periods, by: Sequence[str] = ()
) -> DataFrame:
    """Compute daily and year-to-date net revenue and cm2 for every calendar day in each group."""
    first_day = literal(periods.first_day)
    last_day = literal(periods.as_of)
    date_window = f"OVER ({partition_by(*by)} ORDER BY order_date)"
    ytd_window = f"OVER ({partition_by(*by, 'year(date_day)')} ORDER BY date_day)"
    # Fill date gaps: each order date covers the gap after it, and the first also the gap before it.
    fill_from = f"greatest(IF(lag(order_date) {date_window} IS NULL, NULL, order_date), {first_day})"
    fill_to = f"least(date_sub(lead(order_date) {date_window}, 1), {last_day})"
    amount_cols = ("net_revenue", "cm2")
    return (
        fact.groupBy(*by, "order_date")
        .agg(*totals(*amount_cols))
        .select("*", *named_columns(fill_from=fill_from, fill_to=fill_to))
        .filter("fill_from <= fill_to")
        .selectExpr("*", "explode(sequence(fill_from, fill_to)) AS date_day")
        .selectExpr(
            "date_day",
            *by,
            *(
                f"{or_zero(f'IF(date_day = order_date, {name}, 0)')} AS {name}"
                for name in amount_cols
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{money(f'sum({name}) {ytd_window}')} AS {name}_ytd"
                for name in amount_cols
            ),
        )
    )


def cash_basis_refunds(
    fact: DataFrame, returns: DataFrame, period: str = "month"
) -> DataFrame:
    """Compare refunds by sale date with refunds by date paid, per week, month, quarter or year."""
    period_col = f"{period}_start"
    accrued = fact.groupBy(trunc("order_date", period).alias(period_col)).agg(
        *named_columns(accrued=total("refund_amount"))
    )
    paid = returns.groupBy(trunc("return_date", period).alias(period_col)).agg(
        *named_columns(paid=total("refund_amount"), records="count(*)")
    )
    return merge_aggregates(accrued, paid, on=[period_col]).select(
        period_col,
        *named_columns(
            refunds_by_sale_date=or_zero("accrued"),
            refunds_by_return_date=or_zero("paid"),
            return_records="coalesce(records, 0)",
            difference=money(f"{or_zero('paid')} - {or_zero('accrued')}"),
        ),
    )
