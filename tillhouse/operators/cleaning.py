"""Row-level cleaning, type conversion and filtering. None of these transformations triggers a shuffle."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.columns import (
    ColumnNames,
    as_list,
    column,
    literal,
    quoted,
    timestamp_ntz_literal,
)
from tillhouse.functions.money import (
    AMOUNT_TYPE,
    TAX_PERCENT,
    Number,
    decimal_literal,
    calculate_tax,
)
from tillhouse.functions.parsing import ISO_DATE, SALES_DATE_FORMATS, parse_as

COMPLETED = "Completed"


def to_staging(
    rows: DataFrame, run_time: datetime, keep: ColumnNames = ()
) -> DataFrame:
    """Prepare rows for staging: cast columns to strings to preserve malformed values, and add a ``load_date``.

    Metadata columns listed in ``keep`` and any existing ``load_date`` column are left unchanged.
    """
    preserved_columns = {"load_date", *as_list(keep)}
    staged = rows.withColumns(
        {
            name: column(name).cast("string")
            for name in rows.columns
            if name not in preserved_columns
        }
    )
    return (
        staged
        if "load_date" in rows.columns
        else staged.withColumn("load_date", timestamp_ntz_literal(run_time))
    )


def stage_clean(
    rows: DataFrame,
    trim: ColumnNames = (),
    lower: ColumnNames = (),
    run_time: datetime | None = None,
) -> DataFrame:
    """Trim the ``trim`` columns, lowercase the ``lower`` columns, and set ``processed_at`` if ``run_time`` is given.

    No rows are dropped, nulls are preserved, and the operation is idempotent.
    """
    rows = rows.withColumns({name: F.trim(column(name)) for name in as_list(trim)})
    rows = rows.withColumns({name: F.lower(column(name)) for name in as_list(lower)})
    return (
        rows
        if run_time is None
        else rows.withColumn("processed_at", timestamp_ntz_literal(run_time))
    )


def normalize_column_name(name: str) -> str:
    """Lowercase a column name and remove non-alphanumeric characters so that variants compare equal."""
    return re.sub(r"[\W_]", "", name.lower())


def standardize_columns(rows: DataFrame, canonical_names: Sequence[str]) -> DataFrame:
    """Rename variants such as ``Customer Id`` and ``CustomerID`` to the matching name in ``canonical_names``.

    Other columns keep their names. Raises ``ValueError`` if two columns would get the same name.
    """
    name_mapping = {normalize_column_name(name): name for name in canonical_names}
    new_names = [
        name_mapping.get(normalize_column_name(name), name) for name in rows.columns
    ]
    duplicates = [name for name, count in Counter(new_names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Several columns stand for: {', '.join(duplicates)}")
    return rows.toDF(*new_names)


def coerce_columns(
    rows: DataFrame,
    types: Mapping[str, str],
    date_formats: Sequence[str] = SALES_DATE_FORMATS,
) -> DataFrame:
    """Cast columns to the given types; values that can't be cast become null."""
    current_types = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: parse_as(name, target_type, date_formats)
            for name, target_type in types.items()
            if current_types[name] != target_type
        }
    )


def coerce_numeric(
    rows: DataFrame, columns: ColumnNames, data_type: str = AMOUNT_TYPE
) -> DataFrame:
    """Cast columns to a numeric type; non-numeric text, NaN and overflowing values become null."""
    return rows.withColumns(
        {name: parse_as(name, data_type) for name in as_list(columns)}
    )


def coerce_dates(
    rows: DataFrame,
    columns: ColumnNames,
    date_formats: Sequence[str] = SALES_DATE_FORMATS,
) -> DataFrame:
    """Parse columns as dates using the first matching format in ``date_formats``; unparseable values become null."""
    return coerce_columns(rows, dict.fromkeys(as_list(columns), "date"), date_formats)


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``rows.where(condition)``, but prevent predicate pushdown. Use for conditions on newly cast columns.

    Spark pushes a filter below a cast by duplicating the cast in the predicate, which nearly doubles the cost of
    a scan. Exploding an array that is non-null only for matching rows blocks the pushdown.
    """
    return rows.withColumn(
        "_wanted", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_wanted")


def fails_to_convert(
    name: str, data_type: str, date_formats: Sequence[str] = (ISO_DATE,)
) -> Column:
    """Return a predicate that is true when a value can't be parsed as ``data_type``. Nulls don't count as failures."""
    return column(name).isNotNull() & parse_as(name, data_type, date_formats).isNull()


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; a value that can't be cast fails the job and is included in the error."""

    def cast_or_raise(name: str, data_type: str) -> Column:
        cast_error = F.raise_error(
            F.concat(
                F.lit(f"{name} is not of type {data_type}: "),
                column(name).cast("string"),
            )
        )
        return F.when(
            column(name).isNotNull(), F.coalesce(parse_as(name, data_type), cast_error)
        )

    return rows.withColumns(
        {name: cast_or_raise(name, data_type) for name, data_type in types.items()}
    )


def fill_nulls(rows: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with per-column defaults. Unlike ``fillna``, this also accepts dates, decimals and expressions."""
    return rows.withColumns(
        {
            name: F.coalesce(column(name), literal(value))
            for name, value in defaults.items()
        }
    )


def add_line_totals(
    rows: DataFrame,
    quantity: str = "quantity",
    price: str = "unit_price",
    name: str = "order_total",
) -> DataFrame:
    """Add a line total column of quantity times price, which is null if either input is null."""
    return rows.withColumn(name, column(quantity) * column(price))


def add_tax(
    rows: DataFrame,
    amount_column: str = "amount",
    percent: Number = TAX_PERCENT,
    net: bool = False,
) -> DataFrame:
    """Add the unrounded ``tax_amount`` and, if ``net`` is true, ``net_amount`` (the amount minus tax)."""
    tax = calculate_tax(amount_column, percent)
    new_columns = (
        {"tax_amount": tax, "net_amount": column(amount_column) - tax}
        if net
        else {"tax_amount": tax}
    )
    input_type = rows.schema[amount_column].dataType
    if isinstance(input_type, DecimalType):
        # Use one decimal type for both columns, with extra scale for the rate and precision for rates far above 100%.
        extra_scale = 2 + max(-Decimal(str(percent)).as_tuple().exponent, 0)
        result_type = DecimalType(
            min(input_type.precision + extra_scale + 2, 38),
            input_type.scale + extra_scale,
        )
        new_columns = {
            name: value.cast(result_type) for name, value in new_columns.items()
        }
    return rows.withColumns(new_columns)


def filter_status(
    rows: DataFrame, status: str = COMPLETED, name: str = "order_status"
) -> DataFrame:
    """Return rows whose status exactly matches ``status``."""
    return rows.where(column(name) == status)


def filter_min_amount(
    rows: DataFrame, name: str = "amount", minimum: Number = 0
) -> DataFrame:
    """Return rows whose amount is strictly greater than ``minimum``, excluding null and NaN amounts."""
    return filter_without_pushdown(
        rows, (column(name) > decimal_literal(minimum)) & _is_number(rows, name)
    )


def _is_number(rows: DataFrame, name: str) -> Column:
    return (
        F.lit(True)
        if isinstance(rows.schema[name].dataType, DecimalType)
        else ~F.isnan(column(name))
    )


def find_invalid_rows(
    rows: DataFrame,
    amount_column: str = "amount",
    date_column: str = "order_date",
    date_formats: Sequence[str] = SALES_DATE_FORMATS,
) -> DataFrame:
    """Return each invalid raw row once per ``issue``: a non-positive amount, or a missing or unparseable date."""
    issues = F.array(
        F.when(parse_as(amount_column, AMOUNT_TYPE) <= 0, "invalid_amount"),
        F.when(parse_as(date_column, "date", date_formats).isNull(), "invalid_date"),
    )
    return rows.select(
        *map(quoted, rows.columns), F.explode(issues).alias("issue")
    ).dropna(subset="issue")


def find_uncastable_rows(rows: DataFrame, name: str, data_type: str) -> DataFrame:
    """Return rows where the column is null or can't be parsed as ``data_type``."""
    return rows.where(parse_as(name, data_type).isNull())
