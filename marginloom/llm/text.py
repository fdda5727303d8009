"""Spark expressions for text columns. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform

from marginloom.functions.expressions import literal

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_matches(text: str, pattern: str = WORD_PATTERN) -> str:
    """Build SQL that extracts all matches of ``pattern`` in order. Null text has no matches."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, 0)"


def count_words(text: str) -> str:
    return f"CAST(size({extract_matches(text)}) AS bigint)"


def let(result: str, **bindings: str) -> str:
    """Wrap ``result`` in ``bindings``, each evaluated once and able to reference earlier ones.

    Spark inlines an aliased column's expression into the filters and lambdas that use it, so an
    array of words would be recomputed for each of its elements. Lambda arguments are never inlined.
    """
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def let_column(value: Column, func: Callable[[Column], Column]) -> Column:
    """Like ``let``, but bind a single Column and pass it to ``func``."""
    return transform(array(value), lambda bound: func(bound))[0]
