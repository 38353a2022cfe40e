"""Exact quantiles for columns of any size, plus summary statistics and outlier reports built on them.

Spark's exact ``percentile`` collects every distinct value in a single task. This module instead uses a histogram to
locate the value range containing each target rank, then refines it with finer histograms until one value remains.
This typically takes two scans of the column, requires no sort, and shuffles and collects only the histograms.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.functions.columns import ColumnNames, as_list, column
from tillhouse.functions.money import Number
from tillhouse.functions.parsing import FLOAT_TYPES
from tillhouse.operators.cleaning import filter_without_pushdown
from tillhouse.operators.profiling import union_with_labels

# The first histogram is logarithmic: under 15,000 bins for any decimal(14,2), and under 400,000 for any double.
_BINS_PER_LOG_UNIT = 256
# Each subsequent histogram splits a value range into this many equal-width bins.
_BINS_PER_RANGE = 4096
# Enough digits to interpolate between any two Spark decimals without rounding.
_DECIMAL_PRECISION = 80


@dataclass(frozen=True)
class _ValueRange:
    """An inclusive range whose bounds both occur in the data. ``below`` counts the values less than ``low``."""

    low: Number
    high: Number
    below: int


def exact_quantiles(
    df: DataFrame, col_name: str, probabilities: Sequence[Number]
) -> list[Number | None]:
    """Compute exact quantiles of a numeric column, ignoring missing values. All are ``None`` if there are no values.

    Quantile q of n sorted values lies at the zero-based position (n - 1) * q, interpolated linearly. The results
    are exact decimals, or floats for a floating-point column, where NaN and infinities count as missing.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(
            f"Quantile levels must lie between 0 and 1: {list(probabilities)}"
        )
    values_df = df.select(_finite_or_null(df, col_name).alias("value"))
    double_value = F.col("value").cast("double")
    bins = _collect_histogram(
        values_df,
        F.floor(
            F.signum(double_value) * F.log1p(F.abs(double_value)) * _BINS_PER_LOG_UNIT
        ),
    )
    if not bins:
        return [None] * len(probabilities)

    max_rank = sum(bin_row.rows for bin_row in bins) - 1
    positions = [max_rank * Decimal(str(probability)) for probability in probabilities]
    full_range = _ValueRange(bins[0].low, bins[-1].high, below=0)
    range_by_rank = {
        rank: full_range
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    }
    while True:
        range_by_rank = {
            rank: _narrow_range(value_range, rank, bins)
            for rank, value_range in range_by_rank.items()
        }
        unresolved_ranges = list(
            {
                value_range
                for value_range in range_by_rank.values()
                if value_range.low != value_range.high
            }
        )
        if not unresolved_ranges:
            break
        bins = _collect_histogram(
            values_df,
            F.coalesce(
                *(
                    _bin_index(value_range, index)
                    for index, value_range in enumerate(unresolved_ranges)
                )
            ),
        )

    return [
        _interpolate(
            range_by_rank[math.floor(position)].low,
            range_by_rank[math.ceil(position)].low,
            position % 1,
        )
        for position in positions
    ]


def _finite_or_null(df: DataFrame, col_name: str) -> Column:
    value = column(col_name)
    return (
        F.when(F.abs(value) < math.inf, value)
        if dict(df.dtypes)[col_name] in FLOAT_TYPES
        else value
    )


def _collect_histogram(values_df: DataFrame, bin_index: Column) -> list[Row]:
    """Collect the row count, min and max of each bin in ascending order, excluding values with a null bin index."""
    bound_aggs = F.min("value").alias("low"), F.max("value").alias("high")
    bins = (
        values_df.groupBy(bin_index.alias("bar"))
        .agg(F.count("*").alias("rows"), *bound_aggs)
        .collect()
    )
    return sorted((row for row in bins if row.bar is not None), key=lambda row: row.low)


def _bin_index(value_range: _ValueRange, range_index: int) -> Column:
    """Return a value's bin index, offset by ``range_index`` to be unique across ranges, or null outside the range."""
    value = F.col("value")
    low = F.lit(value_range.low)
    high = F.lit(value_range.high)
    bin_index = F.floor(
        (value - low).cast("double")
        / float(value_range.high - value_range.low)
        * _BINS_PER_RANGE
    )
    return F.when(
        value.between(low, high), bin_index + range_index * 2 * _BINS_PER_RANGE
    )


def _narrow_range(
    value_range: _ValueRange, rank: int, bins: Sequence[Row]
) -> _ValueRange:
    if value_range.low == value_range.high:
        return value_range
    count_below = value_range.below
    for bin_row in bins:
        if value_range.low <= bin_row.low <= value_range.high:
            if rank < count_below + bin_row.rows:
                return _ValueRange(bin_row.low, bin_row.high, count_below)
            count_below += bin_row.rows
    raise RuntimeError("The rows changed while their quantiles were being found")


def _interpolate(start: Number, end: Number, fraction: Number) -> Number:
    """Interpolate linearly from ``start`` to ``end``, extrapolating if ``fraction`` is outside [0, 1]."""
    if isinstance(start, float):
        return start + (end - start) * float(fraction)
    with localcontext(prec=_DECIMAL_PRECISION):
        return start + (end - start) * Decimal(str(fraction))


def _double_literal(number: Number | None) -> Column:
    return F.lit(None if number is None else float(number)).cast("double")


def describe_numeric(df: DataFrame, col_names: ColumnNames = ()) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, exact quartiles (q1 to q3) and max of each column.

    ``col_names`` defaults to all numeric columns.
    """
    col_names = as_list(col_names) or [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return union_with_labels(
        {col_name: _describe_column(df, col_name) for col_name in col_names},
        "column_name",
    )


def _describe_column(df: DataFrame, col_name: str) -> DataFrame:
    value = _finite_or_null(df, col_name)
    quartiles = exact_quantiles(df, col_name, [0.25, 0.5, 0.75])
    widened_value = (
        value.cast("decimal(20,0)") if dict(df.dtypes)[col_name] == "bigint" else value
    )
    return df.agg(
        F.count(value).alias("count"),
        F.try_divide(F.sum(widened_value).cast("double"), F.count(value)).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        *(
            _double_literal(quartile).alias(f"q{index}")
            for index, quartile in enumerate(quartiles, start=1)
        ),
        F.max(value).alias("max"),
    )


def filter_above_quantile(
    df: DataFrame, col_name: str, probability: Number = 0.95
) -> DataFrame:
    """Return the rows whose value is strictly above a quantile, adding that quantile as ``threshold``."""
    [threshold] = exact_quantiles(df, col_name, [probability])
    return filter_without_pushdown(
        df, _finite_or_null(df, col_name) > F.lit(threshold)
    ).withColumn("threshold", _double_literal(threshold))


def find_iqr_outliers(
    df: DataFrame, col_name: str, iqr_multiplier: Number = 1.5
) -> DataFrame:
    """Return the rows more than ``iqr_multiplier`` * IQR below Q1 or above Q3, with their ``side`` and the limits."""
    q1, q3 = exact_quantiles(df, col_name, [0.25, 0.75])
    lower, upper = (
        (None, None)
        if q1 is None
        else (
            _interpolate(q1, q3, -iqr_multiplier),
            _interpolate(q3, q1, -iqr_multiplier),
        )
    )
    value = _finite_or_null(df, col_name)
    side = F.when(value < F.lit(lower), "low").when(value > F.lit(upper), "high")
    limits = {
        "lower_limit": _double_literal(lower),
        "upper_limit": _double_literal(upper),
    }
    return filter_without_pushdown(df, side.isNotNull()).withColumns(
        {"side": side, **limits}
    )
