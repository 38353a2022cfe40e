"""Exact monetary arithmetic. Amounts remain decimals, so totals don't depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import column

AMOUNT_TYPE = "decimal(14,2)"
PRICE_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(38,2)"
# Spark loses a digit of scale when adding two precision-38 decimals, so running totals leave two digits of headroom.
RUNNING_TOTAL_TYPE = "decimal(36,2)"
# Default sales tax rate, which jobs can override.
TAX_PERCENT = 18

Number = int | float | Decimal


def decimal_literal(number: Number) -> Column:
    """Build a decimal literal; a float literal would promote the whole expression to double."""
    return F.lit(Decimal(str(number)))


def calculate_tax(amount: str | Column, percent: Number = TAX_PERCENT) -> Column:
    """Calculate the tax on an amount without rounding."""
    return column(amount) * decimal_literal(Decimal(str(percent)).scaleb(-2))


def total(amount: str | Column) -> Column:
    """Sum the amounts in a group, returning null if all are null."""
    return F.sum(column(amount)).cast(TOTAL_TYPE)


def sum_or_zero(amount: str | Column) -> Column:
    """Sum the amounts in a group, returning zero if all are null."""
    return F.coalesce(F.sum(column(amount)), F.lit(0)).cast(TOTAL_TYPE)
