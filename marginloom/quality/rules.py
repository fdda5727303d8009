"""Generic data quality rules. Each returns its violations, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from marginloom.functions.expressions import is_in, named_columns
from marginloom.operators.joins import sorted_lookup


def any_null(columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true if any of the columns is null."""
    return " OR ".join(f"{column} IS NULL" for column in columns)


def find_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the column identified by ``column_name``."""
    name_exprs = ", ".join(
        f"IF({column} IS NULL, '{column}', NULL)" for column in columns
    )
    return df.filter(any_null(columns)).selectExpr(
        "*", f"explode(array_compact(array({name_exprs}))) AS column_name"
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicated non-null values with their counts in ``occurrences``."""
    return _count_occurrences(df.filter(f"{column} IS NOT NULL"), column).filter(
        "occurrences > 1"
    )


def find_unexpected_values(
    df: DataFrame, column: str, allowed_values: Iterable[object]
) -> DataFrame:
    """Return non-null values outside ``allowed_values`` with their counts in ``occurrences``."""
    return _count_occurrences(df.filter(f"NOT {is_in(column, allowed_values)}"), column)


def find_orphaned_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null foreign key has no match in the parent table."""
    parent_keys_df = parent_df.selectExpr(f"{parent_key} AS {foreign_key}")
    return sorted_lookup(
        child_df.filter(f"{foreign_key} IS NOT NULL"),
        parent_keys_df,
        foreign_key,
        "left_anti",
    )


def find_negative_values(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is negative."""
    return df.filter(f"{column} < 0")


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(*named_columns(occurrences="count(*)"))
