"""Test column expressions on boundary values and edge cases."""

from __future__ import annotations

import hashlib
import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, parse_json

from claimloom.functions.dates import hour_of
from claimloom.functions.documents import (
    format_extract_field,
    parse_timestamp,
    format_local_time,
    skip_reason,
)
from claimloom.functions.json_text import (
    json_type,
    parse_string_fields,
    parse_variant_fields,
)
from claimloom.functions.money import round_to_cents, line_value
from claimloom.functions.text import item, parse_integer
from tests.support import make_df, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column `x` produces the expected result for each input."""

    def assert_expression(expression, data_type: str, expected: dict) -> None:
        df = make_df(spark, f"x {data_type}", [(value,) for value in expected])
        assert [result for (result,) in collect_rows(df.select(expression))] == list(
            expected.values()
        )

    return assert_expression


def test_round_to_cents_rounds_half_up_and_returns_null_for_non_finite_amounts(check):
    rounded = {
        0.125: Decimal("0.13"),
        -0.125: Decimal("-0.13"),
        1.005: Decimal("1.01"),
        -0.004: Decimal(0),
    }
    check(
        round_to_cents("x"),
        "double",
        rounded | {math.nan: None, -math.inf: None, None: None},
    )


def test_line_value_matches_decimal_arithmetic_for_small_large_and_unrounded_numbers(
    spark,
):
    def round_half_up(number: float) -> Decimal:
        return Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    rng = Random(2)
    numbers = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(12), rng.randrange(5))
        for _ in range(3000)
    ]
    pairs = [*pairwise(numbers), (999_999_999.99, 99_999.99), (1.005, 0.5), (-0.0, 3.0)]
    lines_df = make_df(
        spark,
        "price double, quantity double",
        [*pairs, (math.nan, 1.0), (1.0, math.inf), (None, 1.0)],
    )
    expected = [
        round_half_up(price) * round_half_up(quantity) for price, quantity in pairs
    ] + [0, 0, 0]
    assert [
        value for (value,) in collect_rows(lines_df.select(line_value()))
    ] == expected


def test_parse_integer_accepts_only_ascii_integers_with_optional_space_padding(check):
    valid_cases = {" 007 ": 7, "+8": 8, "-3": -3, "9" * 18: 10**18 - 1}
    invalid_cases = dict.fromkeys(
        ["9" * 19, "1.0", "1e3", "\t6", "6\n", "٣", "", "-", None]
    )
    check(parse_integer(col("x"), signed=True), "string", valid_cases | invalid_cases)
    check(
        parse_integer(col("x"), signed=False),
        "string",
        {"8": 8, "+8": None, "-3": None},
    )


def test_item_lowercases_and_trims_only_spaces(check):
    check(
        item("x"),
        "string",
        {
            " X-Ray  ": "x-ray",
            "\tGauze": "\tgauze",
            "A  B": "a  b",
            "  ": None,
            None: None,
        },
    )


def test_hour_of_preserves_hour_in_session_timezone_dst_gap(check):
    check(
        hour_of("x"),
        "timestamp_ntz",
        {datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2), None: None},
    )


def test_skip_reason_distinguishes_missing_flag_from_null(check):
    reasons = {
        "{}": None,
        '{"TO_SKIP": null}': "null",
        '{"TO_SKIP": "VALUE_TO_SKIP"}': "value",
        '{"TO_SKIP": "value_to_skip"}': None,
        '{"to_skip": null, "inner": {"TO_SKIP": null}}': None,
        '[{"TO_SKIP": null}]': None,
    }
    check(skip_reason(parse_string_fields(col("x"))), "string", reasons)


def test_format_extract_field_marks_missing_keys_and_compacts_json(check):
    # Some of these JSON inputs are deliberately malformed.
    cases = {
        '{"a": "caf\\u00e9"}': "café",
        '{"a": null}': "",
        '{"a": {"z": [1, true], "b": "x"}}': '{"z":[1,true],"b":"x"}',
        '{"A": 1}': "Null",
        '{"a": 1} tail': "Null",
        '{"a": 1}, {"a": 2}': "Null",
        "{'a': 1}": "Null",
    }
    check(format_extract_field(parse_string_fields(col("x")), "a"), "string", cases)


def test_parse_string_fields_preserves_numeric_literals(check):
    literals = [
        "1234567890123456789.25",
        "1e400",
        "12345678.5",
        "-0.10",
        "1" * 50,
        '[1.50,{"b":2E-3},"3.0\\"",-7]',
    ]
    # These JSON inputs are deliberately malformed.
    malformed_cases = dict.fromkeys(['{"a": 01.5}', '{"a": 1.}', '{1.5: 2, "a": 1}'])
    valid_cases = {
        f'{{"z": "\\\\", "a": {literal} }}': literal for literal in literals
    } | {'{"a": "x: 1.50,"}': "x: 1.50,"}
    check(parse_string_fields(col("x"))["a"], "string", valid_cases | malformed_cases)


def test_json_parsers_keep_last_value_for_duplicate_keys(check):
    cases = {'{"id": 1, "b": 2, "id": 3}': "3", '{"id": 1, "id": null}': None}
    for fields in (
        parse_string_fields(col("x")),
        parse_variant_fields(col("x")),
        parse_variant_fields(col("x"), ["id"]),
    ):
        check(fields["id"].cast("string"), "string", cases)


def test_json_types(check):
    types = {
        '"7"': "string",
        "7": "number",
        "7e300": "number",
        "true": "boolean",
        "[]": "array",
        "{}": "object",
    }
    check(json_type(parse_json("x")), "string", types | {"null": "null"})


def test_format_local_time_handles_dst_transition(check):
    cases = {
        '{"_seconds": 1711846799, "_nanoseconds": 120000999}': "2024-03-31 01:59:59.120000+01:00",
        '{"_seconds": 1711846800, "_nanoseconds": 0}': "2024-03-31 03:00:00+02:00",
        '{"_seconds": -1, "_nanoseconds": 0}': None,
        '"2024-01-01"': None,
    }
    check(
        format_local_time(parse_timestamp(parse_json("x")), "Europe/Berlin"),
        "string",
        cases,
    )
