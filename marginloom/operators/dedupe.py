"""Choosing one row per group.

These are aggregations rather than ranking windows: each task reduces its own rows before the
shuffle, so a group of any size costs one row per task, and unused columns are pruned away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom.functions.expressions import named_columns


def dedupe_by_min(
    rows: DataFrame, by: Sequence[str], rank: str, **aggregates: str
) -> DataFrame:
    """The row with the lowest ``rank`` in each group, plus ``aggregates`` over the whole group.

    ``rank`` must not be null, and rows that tie on it must be copies of each other.
    """
    return _dedupe_by_rank("min_by", rows, by, rank, aggregates)


def dedupe_by_max(
    rows: DataFrame, by: Sequence[str], rank: str, **aggregates: str
) -> DataFrame:
    """Like ``keep_lowest``, from the other end."""
    return _dedupe_by_rank("max_by", rows, by, rank, aggregates)


def find_key_violations(rows: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that repeat or are null, with their ``occurrences``."""
    counted = rows.groupBy(column).agg(*named_columns(occurrences="count(*)"))
    return counted.filter(f"occurrences > 1 OR {column} IS NULL")


def is_primary_key(
    rows: DataFrame, column: str, faults: DataFrame | None = None
) -> bool:
    """Whether ``column`` is never null and never repeats. This runs a job.

    If its ``key_faults`` are given as ``faults``, the rows are not read again.
    """
    return (
        find_key_violations(rows, column) if faults is None else faults
    ).count() == 0


def _dedupe_by_rank(
    pick: str, rows: DataFrame, by: Sequence[str], rank: str, aggregates: dict[str, str]
) -> DataFrame:
    picked = {
        column: f"{pick}({column}, {rank})"
        for column in rows.columns
        if column not in by
    }
    return rows.groupBy(*by).agg(*named_columns(**picked | aggregates))
