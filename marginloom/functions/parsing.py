"""Parsing rules that convert exported strings to typed values.

Spark's casts are lenient: they accept ``1e3`` as an amount and ``2024`` as a date. These helpers
validate the format first and return null for malformed values so that the audits can report them.
"""

from __future__ import annotations

# Anchor with "\z" because "$" would also match before a trailing newline.
_INTEGER = r"^ *+[+-]?+[0-9]++ *+\z"
_DECIMAL = r"^ *+[+-]?+[0-9]++(?:\.[0-9]++)?+ *+\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_US_DATE = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
_NAMED_DATE = r"^[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z"

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_TRUE_VALUES = "'true', 't', 'yes', 'y', '1'"
_FALSE_VALUES = "'false', 'f', 'no', 'n', '0'"


def parse_as(text: str, data_type: str) -> str:
    """Parse ``text`` as a string, date, boolean, int, bigint or decimal(p,s)."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_date(text)
    if data_type == "boolean":
        return parse_boolean(text)
    if data_type in ("int", "bigint"):
        return _cast_if_matches(text, _INTEGER, data_type)
    if data_type.startswith("decimal("):
        return _cast_if_matches(text, _DECIMAL, data_type)
    raise ValueError(f"no reading rule for type {data_type}")


def parse_date(text: str) -> str:
    """Parse dates like ``2024-03-07`` (with an optional time), ``03/07/2024`` or ``7-Mar-2024``.

    Each format is rearranged to ISO order and cast once, which keeps the result independent of the
    session's time zone and parser policy.
    """
    month = f"string(find_in_set(lower(substr({text}, -8, 3)), '{_MONTHS}'))"
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_ISO_DATE}' THEN substr({text}, 1, 10)
        WHEN {text} RLIKE r'{_US_DATE}'
            THEN concat_ws('-', substr({text}, 7), substr({text}, 1, 2), substr({text}, 4, 2))
        WHEN {text} RLIKE r'{_NAMED_DATE}'
            THEN concat_ws('-', substr({text}, -4), {month}, substring_index({text}, '-', 1))
        END AS DATE)"""


def parse_boolean(text: str) -> str:
    """Parse common boolean strings, ignoring case."""
    normalized = f"lower(trim({text}))"
    return f"""CASE WHEN {normalized} IN ({_TRUE_VALUES}) THEN TRUE
                    WHEN {normalized} IN ({_FALSE_VALUES}) THEN FALSE END"""


def tidy_code(text: str) -> str:
    """Normalize a manually entered code, e.g. `` v.e.`` to ``VE``."""
    return f"upper(trim(replace({text}, '.', '')))"


def tidy_email(text: str) -> str:
    """Trim and lowercase an email address."""
    return f"lower(trim({text}))"


def empty_as_null(text: str) -> str:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return f"nullif({text}, '')"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"IF({text} RLIKE r'{pattern}', try_cast({text} AS {data_type}), NULL)"
