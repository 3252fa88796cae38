"""Tests for column expressions, covering known feed values, edge cases and malformed input."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from reelmart.functions import dates, lists, numbers, text
from reelmart.schemas import BIGINT, INT, PERCENT
from tests.awkward import NFD_TITLE
from tests.rows import create_df, values

DAY = date(2025, 10, 1)
INVALID_DATES = dict.fromkeys(
    [None, "", " ", "20250631", "2025-06-31", "00000101", "0000-01-01", "NaT"]
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Assert that an expression maps each dict key to its value, in ANSI and legacy modes."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_mapping(function, expected):
        input_df = create_df(session, "value string", [(value,) for value in expected])
        assert dict(input_df.select("value", function("value")).collect()) == expected

    return assert_mapping


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            dates.iso_date,
            {
                "2025-10-01": DAY,
                "2025-10-1": None,
                "2025-10-01 ": None,
                "2025-10-01\n": None,
            },
        ),
        (
            dates.compact_date,
            {"20251001": DAY, "2025101": None, "202510011": None, "-20251001": None},
        ),
        (dates.either_date, {"20251001": DAY, "2025-10-01": DAY, "2025-1-1": None}),
        (
            dates.chart_day,
            {"20251001~20251002": DAY, "20251001": DAY, " 20251001": None},
        ),
    ],
)
def test_date_parsers_require_exact_format(check, function, expected):
    check(function, expected | INVALID_DATES)


def test_coerce_date_allows_space_padding(check):
    check(
        dates.coerce_date, {" 2025-10-01 ": DAY, " 20251001": DAY, "\t20251001": None}
    )


def test_range_bounds_are_parsed_independently(check):
    expected = {
        "20251001 ~ 20251001": [DAY, DAY],
        "20251001": [DAY, None],
        "20250631~20251001~x": [None, DAY],
    }
    check(lambda value: F.array(*dates.parse_range_bounds(value)), expected)


def test_week_keys_use_iso_week_year(check):
    week_keys = {"2025-12-28": "202552", "2025-12-29": "202601", "2021-01-03": "202053"}
    check(lambda value: dates.week_key(dates.iso_date(value)), week_keys)
    mondays = {"202601": date(2025, 12, 29), "202053": date(2020, 12, 28)}
    invalid_weeks = dict.fromkeys(["202553", "202500", "20251", "abcdef", ""])
    check(lambda value: dates.week_key_monday(F.col(value)), mondays | invalid_weeks)


def test_integer_coercion_accepts_only_whole_numbers(check):
    valid = {
        "12": 12,
        "12.0": 12,
        " -3 ": -3,
        "+007": 7,
        "1.2E1": 12,
        "2147483647": 2**31 - 1,
    }
    invalid = dict.fromkeys(
        [None, "", "1,000", "12.7", "2147483648", "N/A", "1d", "1e999"]
    )
    check(lambda value: numbers.coerce_number(value, INT), valid | invalid)
    bigint_cases = {"9223372036854775807.0": 2**63 - 1, "9223372036854775808": None}
    check(lambda value: numbers.coerce_number(value, BIGINT), bigint_cases)


def test_decimals_round_half_away_from_zero(check):
    expected = {
        "0.125": Decimal("0.13"),
        "-0.005": Decimal("-0.01"),
        "1e16": None,
        "NaN": None,
    }
    check(lambda value: numbers.coerce_number(value, PERCENT), expected)


def test_padded_integer_allows_spaces_and_rejects_invalid_values(check):
    expected = {
        "121": 121,
        " +9 ": 9,
        "98.5": None,
        "": None,
        "n/a": None,
        "9" * 11: None,
    }
    check(numbers.padded_integer, expected)


def test_text_is_truncated_at_code_point_boundaries(check):
    expected = {
        "한" * 86: "한" * 85,
        "a" * 256: "a" * 256,
        "a" + "🎬" * 64: "a" + "🎬" * 63,
    }
    check(lambda value: text.cut_to_width(value, 256), expected | {"": "", None: None})


def test_title_keys_normalise_case_whitespace_and_unicode(check):
    expected = {NFD_TITLE: "가을바다", " Autumn\n SEA": "autumnsea", None: ""}
    check(lambda value: text.title_key(F.col(value)), expected)


def test_list_functions_handle_null_and_empty_arrays(spark):
    df = create_df(
        spark,
        "id int, items array<struct<nm: string>>",
        [
            (1, None),
            (2, []),
            (3, [{"nm": None}, None]),
            (4, [{"nm": "한"}, {"nm": "b"}]),
        ],
    )
    items = F.col("items")
    exprs = (
        F.size(lists.take_first(items, 1)),
        lists.first_element_name(items, "nm"),
        lists.as_json(items),
    )
    assert values(df, "id", *exprs) == [
        (1, 0, None, None),
        (2, 0, None, "[]"),
        (3, 1, None, '[{"nm":null},null]'),
        (4, 1, "한", '[{"nm":"한"},{"nm":"b"}]'),
    ]


def _generate_random_strings(tokens: list[str], max_tokens: int) -> set[str]:
    rng = random.Random(1)
    return {
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(5_000)
    }


def test_number_coercion_matches_python_on_random_input(check):
    def parse_decimal(value: str) -> Decimal | None:
        return (
            Decimal(value)
            if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", value)
            else None
        )

    def to_int(number: Decimal | None) -> int | None:
        in_range = number is not None and -(2**31) <= number < 2**31
        return int(number) if in_range and number % 1 == 0 else None

    def to_percent(number: Decimal | None) -> Decimal | None:
        in_range = number is not None and abs(number) < 10**16
        return number.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None

    tokens = [
        "0",
        "5",
        "995",
        "214748364",
        "7",
        "8",
        ".",
        ".",
        "-",
        "+",
        " ",
        ",",
        "\n",
    ]
    parsed = {
        value: parse_decimal(value) for value in _generate_random_strings(tokens, 5)
    }
    for data_type, convert in ((INT, to_int), (PERCENT, to_percent)):
        expected = {value: convert(number) for value, number in parsed.items()}
        check(
            lambda value, data_type=data_type: numbers.coerce_number(value, data_type),
            expected,
        )


def test_truncation_matches_python_on_random_input(check):
    inputs = _generate_random_strings(
        ["a", "é", "한", "🎬", "\N{COMBINING ACUTE ACCENT}"], 7
    )
    expected = {value: value.encode()[:10].decode(errors="ignore") for value in inputs}
    check(lambda value: text.cut_to_width(value, 10), expected)


def test_number_coercion_handles_tiny_fractions_and_extreme_exponents(check):
    integer_cases = {
        f"12.{'0' * 19}1": None,
        f"12.{'0' * 60}": 12,
        "1.2e0001": 12,
        "1200e-2": 12,
        "1201e-2": None,
        "0e99999": 0,
        "1e-999999999": None,
        "1e999999999": None,
    }
    check(lambda value: numbers.coerce_number(value, BIGINT), integer_cases)
    decimal_cases = {
        "1e-999999999": Decimal(0),
        "15e-0003": Decimal("0.02"),
        "1e999999999": None,
    }
    check(lambda value: numbers.coerce_number(value, PERCENT), decimal_cases)
