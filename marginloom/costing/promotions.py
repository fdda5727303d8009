"""The promotion calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.expressions import named_columns
from marginloom.operators.joins import lookup

PROMOTION_KINDS = ("black_friday", "clearance")


def tag_promotions(df: DataFrame, promo_windows: DataFrame, date_col: str) -> DataFrame:
    """Add an ``in_<kind>`` flag per promotion kind, true if ``date_col`` is in one of its windows.

    Windows are first exploded to one row per day. This turns the range join into an equi-join and
    prevents overlapping windows from duplicating rows.
    """
    calendar = (
        promo_windows.filter("starts_on <= ends_on")
        .selectExpr("kind", f"explode(sequence(starts_on, ends_on)) AS {date_col}")
        .groupBy(date_col)
        .agg(
            *named_columns(
                **{kind: f"bool_or(kind = '{kind}')" for kind in PROMOTION_KINDS}
            )
        )
    )
    return lookup(df, calendar, date_col).selectExpr(
        *df.columns, *(f"{kind} IS TRUE AS in_{kind}" for kind in PROMOTION_KINDS)
    )
