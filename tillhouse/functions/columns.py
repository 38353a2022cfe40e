"""Helpers for referencing columns, building literals and reshaping report rows."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructField, StructType

ColumnNames = str | Sequence[str]


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str | Column) -> Column:
    """Reference a column by its exact name, so a dot in a file header is not parsed as a nested field."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def as_list(items: str | Column | Iterable) -> list:
    """Normalize a single name, a single column or an iterable to a list."""
    return [items] if isinstance(items, (str, Column)) else list(items)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(or_, conditions, F.lit(False))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, independent of the system and session time zones."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast(
        "timestamp_ntz"
    )


def literal(value: Any) -> Column:
    """Like ``lit``, but map datetimes to ``timestamp_ntz`` and support any date, such as the sentinel 0001-01-01."""
    if isinstance(value, datetime):
        return timestamp_ntz_literal(value)
    return (
        F.lit(value.isoformat()).cast("date")
        if isinstance(value, date)
        else F.lit(value)
    )


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Encode a list or dict as a single literal, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def cast_to_string(field: StructField) -> Column:
    """Convert a column of any type to a string, keeping distinct values distinct."""
    value = column(field.name)
    if isinstance(field.dataType, BinaryType):
        return F.hex(value)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.to_json(value)
    return value.cast("string")


def stack_rows(column_names: Sequence[str], rows: Sequence[Sequence[Any]]) -> Column:
    """Expand each input row into ``rows``, whose cells may be columns or literal values."""
    return F.stack(
        F.lit(len(rows)), *(F.lit(cell) for row in rows for cell in row)
    ).alias(*column_names)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none match."""
    return F.coalesce(
        *(F.when(cond, label) for label, cond in conditions.items()),
        F.lit(None).cast("string")
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all matching conditions, or null if none match."""
    labels = F.concat_ws(
        ",", *(F.when(cond, label) for label, cond in conditions.items())
    )
    return F.when(any_of(conditions.values()), labels)


def percent_of(numerator: str | Column, denominator: str | Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(column(numerator) * 100.0, column(denominator))
