"""Strict parsing of raw strings into numbers and dates. Invalid values become null instead of raising.

Spark's built-in casts are too lenient for source data: they accept ``2025`` as a date and ``NaN`` as a number. These
functions validate the format first, which also avoids most slow cast failures.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import column

ISO_DATE = "yyyy-MM-dd"
# Date formats used in sales files, in order of precedence: 01/02/2025 parses as 2 January.
SALES_DATE_FORMATS = (ISO_DATE, "MM/dd/yyyy", "dd/MM/yyyy")
# Strings that represent null in source files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "null")
# Types that can be inferred for a string column. Each is a superset of the preceding types.
INFERRED_TYPES = ("empty", "integer", "decimal", "text")

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_FIXED_POINT_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = _FIXED_POINT_PATTERN + r"(?:[eE][+-]?[0-9]++)?"
_DATE_PART_PATTERNS = {
    "yyyy": r"(?<year>(?!0000)[0-9]{4})",
    "MM": r"(?<month>0[1-9]|1[0-2])",
    "dd": r"(?<day>0[1-9]|[12][0-9]|3[01])",
}


def _matches_pattern(text: Column, pattern: str, padded: bool = False) -> Column:
    padding = " *+" if padded else ""
    return text.rlike(rf"\A{padding}{pattern}{padding}\z")


def is_integer_string(text: str | Column, padded: bool = False) -> Column:
    """Check whether the string is ASCII digits with an optional sign. ``padded`` allows surrounding spaces."""
    return _matches_pattern(column(text), _INTEGER_PATTERN, padded)


def is_decimal_string(text: str | Column, padded: bool = False) -> Column:
    """Check whether the string is ASCII digits with an optional sign, decimal point and exponent."""
    return _matches_pattern(column(text), _DECIMAL_PATTERN, padded)


def null_if_marker(text: str | Column, words: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values that exactly match a null marker in ``words`` with null."""
    text = column(text)
    return F.when(~text.isin(list(words)), text)


def parse_integer(
    text: str | Column, data_type: str = "bigint", padded: bool = True
) -> Column:
    """Parse an integer within the range of ``data_type``. Decimal strings such as ``2.0`` are rejected."""
    text = column(text)
    return F.when(is_integer_string(text, padded), text.try_cast(data_type))


def parse_decimal(
    text: str | Column, data_type: str = "decimal(14,2)", padded: bool = True
) -> Column:
    """Parse a decimal as ``data_type``, rounding half up. Overflow, separators and currency symbols yield null."""
    text = column(text)
    # An extreme exponent makes the decimal cast fail or take minutes, so check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    with_exponent = F.when(magnitude == 0, "0").when(magnitude < 1e39, text)
    is_fixed_point = _matches_pattern(text, _FIXED_POINT_PATTERN, padded)
    return (
        F.when(is_fixed_point, text)
        .when(is_decimal_string(text, padded), with_exponent)
        .try_cast(data_type)
    )


def parse_date(text: str | Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a valid date using the first of ``formats`` that matches exactly, including leading zeros."""
    text = column(text)
    return F.coalesce(
        *(_parse_date_with_format(text, date_format) for date_format in formats)
    )


def _parse_date_with_format(text: Column, date_format: str) -> Column:
    tokens = re.split("(yyyy|MM|dd)", date_format)
    date_parts = tokens[1::2]
    separators = "".join(tokens[::2])
    if sorted(date_parts) != sorted(_DATE_PART_PATTERNS) or re.search(
        "[A-Za-z]", separators
    ):
        return F.try_to_date(text, date_format)
    pattern = "".join(
        _DATE_PART_PATTERNS.get(token, re.escape(token)) for token in tokens
    )
    iso_text = (
        text
        if date_format == ISO_DATE
        else F.regexp_replace(text, pattern, "${year}-${month}-${day}")
    )
    return F.when(_matches_pattern(text, pattern), iso_text.try_cast("date"))


def parse_as(
    value: str | Column,
    data_type: str,
    date_formats: Sequence[str] = (ISO_DATE,),
    padded: bool = True,
) -> Column:
    """Cast a value to a string, then parse it using the strict rules for ``data_type``."""
    text = column(value).cast("string")
    if data_type in INTEGER_TYPES:
        return parse_integer(text, data_type, padded)
    if data_type.startswith("decimal"):
        return parse_decimal(text, data_type, padded)
    if data_type in FLOAT_TYPES:
        return F.when(is_decimal_string(text, padded), text.try_cast(data_type))
    if data_type == "date":
        return parse_date(text, date_formats)
    return text.try_cast(data_type)


def infer_type_index(text: str | Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of a value's narrowest type. The maximum index gives the column's type."""
    text = column(text)
    return (
        F.when(text.isNull(), 0)
        .when(is_integer_string(text), 1)
        .when(is_decimal_string(text), 2)
        .otherwise(3)
    )
