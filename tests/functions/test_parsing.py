"""Test strict parsing against Python's own numeric and date parsing."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support.rows import table
from tillhouse.functions.dates import date_key, date_from_key
from tillhouse.functions.parsing import (
    SALES_DATE_FORMATS,
    parse_as,
    parse_date,
    parse_decimal,
    parse_integer,
)

NUMERIC_STRINGS = st.from_regex(
    r" ?[+-]?[0-9]{0,20}(\.[0-9]{0,45})?([eE][+-]?[0-9]{1,3})? ?", fullmatch=True
)
NUMBER_INPUTS = st.lists(
    NUMERIC_STRINGS | st.text("0123456789+-.eE ,\t\ndNa", max_size=8),
    min_size=60,
    max_size=60,
)
DATE_INPUTS = st.lists(
    st.from_regex(
        r"[0-9]{4}-[01]?[0-9]-[0-3][0-9]|[0-3][0-9]/[0-3][0-9]/[0-9]{4}", fullmatch=True
    ),
    min_size=60,
)
batches = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply_conversion(spark, conversion, texts):
    return [
        row[0]
        for row in table(spark, "text string", [(text,) for text in texts])
        .select(conversion)
        .collect()
    ]


def reference_parse_amount(text):
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    number = Decimal(text)
    return (
        number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if number.copy_abs() < Decimal("999999999999.995")
        else None
    )


def reference_parse_date(text):
    templates = {
        "%Y-%m-%d": "{0:04}-{1:02}-{2:02}",
        "%m/%d/%Y": "{1:02}/{2:02}/{0:04}",
        "%d/%m/%Y": "{2:02}/{1:02}/{0:04}",
    }
    for pattern, template in templates.items():
        try:
            parsed_date = datetime.strptime(text, pattern).date()
        except ValueError:
            continue
        if (
            template.format(parsed_date.year, parsed_date.month, parsed_date.day)
            == text
        ):
            return parsed_date
    return None


@batches
@given(NUMBER_INPUTS)
@example(
    [
        "0e50",
        "1e-999999999",
        "1e999999999",
        "1e2147483647",
        "999999999999.995",
        "-0.005",
        "NaN",
        "1\n",
        "",
    ]
)
def test_parse_decimal_rounds_half_up_or_returns_null(spark, texts):
    assert apply_conversion(spark, parse_decimal("text"), texts) == [
        reference_parse_amount(text) for text in texts
    ]


@batches
@given(NUMBER_INPUTS)
@example(["2147483647", "2147483648", "-2147483648", "2.0", "0" * 40 + "7", "\t1"])
def test_parse_integer_accepts_only_in_range_integers(spark, texts):
    valid_flags = [
        bool(re.fullmatch(r" *[+-]?[0-9]+ *", text)) and -(2**31) <= int(text) < 2**31
        for text in texts
    ]
    expected = [
        int(text) if is_valid else None for text, is_valid in zip(texts, valid_flags)
    ]
    assert apply_conversion(spark, parse_integer("text", "int"), texts) == expected


@batches
@given(DATE_INPUTS)
@example(
    [
        "2024-02-29",
        "2025-02-29",
        "1582-10-10",
        "0000-01-01",
        "01/02/2025",
        "13/02/2025",
        "2025",
        "2025-01-01 ",
    ]
)
def test_parse_date_uses_first_exactly_matching_format(spark, texts):
    assert apply_conversion(spark, parse_date("text", SALES_DATE_FORMATS), texts) == [
        reference_parse_date(text) for text in texts
    ]


def test_parse_date_supports_custom_formats(spark):
    conversion = parse_date("text", ["yyyyMMdd", "dd.MM.yyyy", "dd MMM yyyy"])
    expected = date(2025, 3, 4)
    assert apply_conversion(
        spark, conversion, ["20250304", "04.03.2025", "04 Mar 2025", "04x03x2025"]
    ) == [expected] * 3 + [None]


def test_float_parsing_rejects_nan_and_infinity(spark):
    assert apply_conversion(
        spark, parse_as("text", "double"), ["1.5", "NaN", "Infinity", None]
    ) == [1.5, None, None, None]


def test_rejects_whitespace_when_padding_is_disabled(spark):
    assert apply_conversion(
        spark, parse_as("text", "bigint", padded=False), ["7", " 7"]
    ) == [7, None]


def test_date_keys_round_trip(spark):
    dates = [date(1, 1, 1), date(2024, 2, 29), date(9999, 12, 31)]
    assert (
        apply_conversion(
            spark,
            date_from_key(date_key(parse_date("text"))),
            [day.isoformat() for day in dates],
        )
        == dates
    )
