"""Time-zone-independent calendar arithmetic on date columns."""

from __future__ import annotations

from datetime import date

from marginloom.functions.expressions import literal

OPEN_END_DATE = literal(date.max)


def date_key(date_expr: str) -> str:
    """Convert a date to a ``yyyymmdd`` integer key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'MONTH')"


def year_month(date_expr: str) -> str:
    """Format a date as ``YYYY-MM``."""
    return f"substr(string({date_expr}), 1, 7)"


def months_apart(start: str, end: str) -> str:
    """Count month boundaries between two dates; January 31 and February 1 are one month apart."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def in_year(date_expr: str, year: int) -> str:
    """Check whether a date falls in ``year``, using a range to allow Parquet predicate pushdown."""
    return f"({date_expr} >= {literal(date(year, 1, 1))} AND {date_expr} <= {literal(date(year, 12, 31))})"


def explode_date_range(start: date, end: date) -> str:
    """Build a generator expression with one row per day from ``start`` to ``end``, inclusive."""
    return f"explode(sequence({literal(start)}, {literal(end)}))"
