"""Helpers for building Spark expressions from Python values and SQL strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Alias each expression by keyword, e.g. ``df.select(*named_columns(net="gross - discount"))``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def literal(value: object) -> str:
    """Format a Python value as a SQL literal, preserving decimal precision."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).upper()
        case float():
            return f"{value!r}D"
        case Decimal():
            return f"{value:f}BD"
        case date():
            return f"DATE'{value.isoformat()}'"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def quote_identifier(name: str) -> str:
    """Quote and escape a column name derived from data so it is safe to use in an expression."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, allowed: Iterable[object]) -> str:
    """Build an IN predicate on ``value``. A None in ``allowed`` matches null."""
    allowed = list(allowed)
    literals = ", ".join(literal(item) for item in allowed if item is not None)
    predicate = f"({value} IN ({literals}))" if literals else "FALSE"
    return f"({predicate} OR ({value}) IS NULL)" if None in allowed else predicate


def partition_by(*columns: str) -> str:
    """Build a window's PARTITION BY clause, or an empty string if no columns are given."""
    return f"PARTITION BY {', '.join(columns)}" if columns else ""


def value_where(value: str, **filters: object) -> str:
    """Build an aggregate selecting ``value`` from the one row matching ``filters``; null if none."""
    predicate = " AND ".join(
        f"{column} = {literal(expected)}" for column, expected in filters.items()
    )
    return f"max({value}) FILTER (WHERE {predicate or 'TRUE'})"


def map_lookup(
    key_expr: str, mapping: Mapping[object, object], default: object = None
) -> str:
    """Build a CASE expression that looks up ``key_expr`` in a small Python mapping."""
    clauses = " ".join(
        f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items()
    )
    return (
        f"CASE {key_expr} {clauses} ELSE {literal(default)} END"
        if clauses
        else literal(default)
    )
