"""Exact monetary arithmetic. Amounts are decimals and are rounded once, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column

from marginloom.functions.expressions import named_columns


def round_decimal(amount: str, scale: int) -> str:
    """Round an exact amount by casting it to ``decimal(18, scale)``."""
    return f"CAST({amount} AS DECIMAL(18,{scale}))"


def money(amount: str) -> str:
    """Round an exact amount to the nearest cent."""
    return round_decimal(amount, 2)


def or_zero(amount: str) -> str:
    """Round an amount to the nearest cent, treating null as 0."""
    return money(f"coalesce({amount}, 0)")


def total(amount: str) -> str:
    """Sum a monetary amount, returning null if there are no non-null values.

    Values are summed as integer cents, which is about twice as fast as Spark's wide decimal sum.
    """
    return money(f"sum(bigint(({amount}) * 100L)) * 0.01")


def total_or_zero(amount: str) -> str:
    """Sum a monetary amount, returning 0 if there are no non-null values."""
    return or_zero(total(amount))


def totals(*columns: str) -> list[Column]:
    """Apply ``total`` to each column, preserving column names."""
    return named_columns(**{column: total(column) for column in columns})


def totals_or_zero(*columns: str) -> list[Column]:
    """Apply ``total_or_zero`` to each column, preserving column names."""
    return named_columns(**{column: total_or_zero(column) for column in columns})


def decimal_divide(dividend: str, divisor: str, scale: int) -> str:
    """Return the exact quotient rounded to ``scale`` decimal places, or null if the divisor is zero.

    Spark rounds decimal division to a scale it chooses, and double rounding can change the last
    digit: 0.1234496 would become 0.1235. Truncating after one guard digit never crosses a rounding
    midpoint, so the single rounding that follows is exact.
    """
    guard_scale = scale + 1
    unscaled = f"(({dividend}) * {10**guard_scale}BD DIV nullif({divisor}, 0))"
    return round_decimal(f"{unscaled} * 1E-{guard_scale}BD", scale)


def ratio(dividend: str, divisor: str) -> str:
    """Return the unrounded ratio of two amounts or counts as a double; null if the divisor is zero.

    Both operands are converted to cents, which doubles represent exactly, so equal fractions
    produce equal doubles and ties are preserved.
    """
    return f"try_divide(double(({dividend}) * 100L), double(({divisor}) * 100L))"


def if_positive(amount: str) -> str:
    """Return the amount if positive, else null. Guards ratios that are meaningless when negative."""
    return f"IF({amount} > 0, {amount}, NULL)"
