"""Tests for parsing, exact rounding and surrogate keys. The malformed inputs are synthetic."""

from __future__ import annotations

import hashlib
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product
from random import Random

import pytest

from marginloom.functions.dates import months_apart
from marginloom.functions.expressions import is_in, literal, map_lookup
from marginloom.functions.keys import surrogate_key
from marginloom.functions.money import decimal_divide, ratio
from marginloom.functions.parsing import parse_as, tidy_code
from marginloom.sources.scratch import materialize
from marginloom.sources.tables import create_local_dataframe
from tests.support import round_half_up

MARCH_7 = date(2024, 3, 7)

PARSE_CASES = {
    "date": {
        "2024-03-07": MARCH_7,
        "2024-03-07T23:30:00-08:00": MARCH_7,
        "03/07/2024": MARCH_7,
        "7-MAR-2024": MARCH_7,
        "07-mar-2024": MARCH_7,
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["3/7/2024", "2024/03/07", "02/30/2024", "2024-3-7", "2024", "", None]
        ),
        **dict.fromkeys(
            ["0000-01-01", "7-Mrz-2024", " 2024-03-07", "03/07/2024\n", "0-Jan-2024"]
        ),
    },
    "int": {
        " +12 ": 12,
        "-007": -7,
        **dict.fromkeys(["2.0", "1e3", "12\n", "\t12", "١٢", "2147483648", "", "- 1"]),
    },
    "decimal(6,2)": {
        " 12.5 ": Decimal("12.50"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999999999999999999999999": Decimal("1.00"),
        **dict.fromkeys(["9999.995", "1,204.50", ".5", "5.", "1e2", "NaN", "N/A", ""]),
    },
    "boolean": {
        **dict.fromkeys(["True", " t ", "YES", "y", "1"], True),
        **dict.fromkeys(["FALSE", "f", "no", "N", "0"], False),
        **dict.fromkeys(["on", "2", "true\n", ""]),
    },
}


def evaluate(spark, expression: str) -> object:
    return spark.sql(f"SELECT {expression}").first()[0]


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_parse_as_accepts_only_valid_formats(spark, data_type):
    input_df = create_local_dataframe(
        spark, [(text,) for text in PARSE_CASES[data_type]], "text string"
    )
    parsed_df = input_df.selectExpr("text", parse_as("text", data_type))
    assert dict(parsed_df.collect()) == PARSE_CASES[data_type]


def test_decimal_parsing_matches_regex_for_all_short_strings(spark):
    alphabet = "05.+- eEd\t\x7f,\u0665"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    input_df = materialize(
        create_local_dataframe(spark, [(text,) for text in texts], "text string")
    )
    parsed_df = input_df.selectExpr(
        "text", f"{parse_as('text', 'decimal(12,2)')} AS amount"
    ).dropna()
    valid_texts = [
        text for text in texts if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text)
    ]
    assert dict(parsed_df.collect()) == {text: Decimal(text) for text in valid_texts}


def test_parse_as_rejects_unsupported_type():
    with pytest.raises(ValueError, match="double"):
        parse_as("text", "double")


def test_tidy_code_removes_dots_trims_and_uppercases(spark):
    assert evaluate(spark, tidy_code(literal(". é.b. "))) == "ÉB"


@pytest.mark.parametrize("places", [0, 2, 4])
def test_decimal_divide_rounds_half_up_without_double_rounding(spark, places):
    rng = Random(places)
    cents = [
        (rng.randint(-(10**12), 10**12), rng.randint(1, 10**9)) for _ in range(200)
    ]
    cents += [(n, d) for n in range(-25, 26) for d in (2, -8, 200, 20000)] + [
        (1234496, 10**7)
    ]
    pairs = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in cents]
    df = create_local_dataframe(spark, pairs, "n decimal(38,2), d decimal(38,2)")
    for n, d, rounded in df.selectExpr(
        "n", "d", decimal_divide("n", "d", places)
    ).collect():
        assert rounded == round_half_up(Fraction(n) / Fraction(d), places)


def test_division_by_zero_returns_null(spark):
    assert evaluate(spark, decimal_divide("1.00", "0.00", 2)) is None
    assert evaluate(spark, ratio("1.00", "0")) is None


def test_equal_fractions_give_equal_ratios(spark):
    assert evaluate(spark, f"{ratio('0.10', '0.30')} = {ratio('7.00', '21.00')}")


def test_months_apart_counts_month_boundaries(spark):
    assert evaluate(spark, months_apart("DATE'2023-12-31'", "DATE'2024-02-01'")) == 2


def test_surrogate_keys_are_reproducible_outside_spark(spark):
    rows = [(MARCH_7, None, "é"), (None, "", None)]
    df = create_local_dataframe(spark, rows, "a date, b string, c string")
    keys = materialize(df).selectExpr(surrogate_key("a", "b", "c")).collect()
    expected = {
        hashlib.md5(text.encode()).hexdigest() for text in ("2024-03-07|~|é", "~||~")
    }
    assert {key for (key,) in keys} == expected


@pytest.mark.parametrize(
    "value", ['it\'s a \\ "test"\n', Decimal("1E+3"), MARCH_7, True, -4, 0.1]
)
def test_literals_round_trip_through_sql(spark, value):
    assert evaluate(spark, literal(value)) == value


def test_empty_lists_and_mappings_are_valid(spark):
    assert evaluate(spark, is_in("1", [])) is False
    assert evaluate(spark, map_lookup("1", {}, default=5)) == 5
