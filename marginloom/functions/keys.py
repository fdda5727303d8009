"""Composite and surrogate key expressions."""

from __future__ import annotations


def composite_key(array_expr: str) -> str:
    """Concatenate an array of strings with ``|``, replacing nulls with ``~``."""
    return f"array_join({array_expr}, '|', '~')"


def surrogate_key(*columns: str) -> str:
    """Hash the columns' ``composite_key`` with MD5 for a fixed-width key any tool can reproduce."""
    key_parts = ", ".join(f"string({column})" for column in columns)
    return f"md5({composite_key(f'array({key_parts})')})"
