"""Exploratory reports on a raw sales feed. Amounts and dates may be strings; duplicates and negative amounts count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnNames, as_list
from tillhouse.functions.dates import is_weekend
from tillhouse.functions.money import AMOUNT_TYPE, sum_or_zero
from tillhouse.operators.cleaning import (
    coerce_columns,
    coerce_dates,
    filter_without_pushdown,
)
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.operators.ranking import sort_order, sort_rows, top_rows
from tillhouse.runtime import get_shuffle_partitions
from tillhouse.sources.csv_tables import write_csv


def with_parsed_amounts(sales: DataFrame) -> DataFrame:
    """Parse ``amount`` as a number. Missing or invalid values become null."""
    return coerce_columns(sales, {"amount": AMOUNT_TYPE})


def _aggregate_sales(sales: DataFrame, keys: list[str]) -> DataFrame:
    grouped = with_parsed_amounts(sales).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("row_count"), sum_or_zero("amount").alias("total_sales")
    )


def _aggregate_daily_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Return totals for valid ``order_date`` values. Groups by the raw date string first, so each is parsed once."""
    parsed_totals = coerce_dates(
        _aggregate_sales(sales, ["order_date", *keys]), "order_date"
    )
    return filter_without_pushdown(parsed_totals, F.col("order_date").isNotNull())


def sales_by(sales: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return total sales per combination of non-null ``keys``, in descending order."""
    keys = as_list(keys)
    return sort_rows(
        _aggregate_sales(sales.dropna(subset=keys), keys).drop("row_count"),
        "total_sales",
        ascending=False,
    )


def sales_with_breakdown(sales: DataFrame, key: str, subkey: str) -> DataFrame:
    """Compute ``sales_by`` for both columns, plus subtotals per ``key`` with a null ``subkey``, in a single scan."""
    per_subkey = _aggregate_sales(sales.dropna(subset=key), [key, subkey])
    rollup = per_subkey.groupingSets([[key], [key, subkey]], key, subkey).agg(
        sum_or_zero("total_sales").alias("total_sales"),
        (F.grouping(subkey) == 1).alias("is_total"),
    )
    report = rollup.where(F.col("is_total") | F.col(subkey).isNotNull()).drop(
        "is_total"
    )
    return sort_rows(report, "total_sales", ascending=False)


def daily_sales(sales: DataFrame) -> DataFrame:
    """Return total sales per valid order date, regardless of its input format."""
    per_day = _aggregate_daily_sales(sales).groupBy(
        F.col("order_date").alias("sales_date")
    )
    return per_day.agg(sum_or_zero("total_sales").alias("total_sales"))


def weekend_sales(sales: DataFrame, channel: str = "channel") -> DataFrame:
    """Compare weekend and weekday row counts, trading days and sales for each channel."""
    per_day = _aggregate_daily_sales(sales.dropna(subset=channel), channel)
    totals = per_day.groupBy(channel, is_weekend("order_date").alias("is_weekend")).agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("order_date").alias("day_count"),
        sum_or_zero("total_sales").alias("total_sales"),
    )
    return totals.withColumn(
        "sales_per_day", F.col("total_sales").cast("double") / F.col("day_count")
    )


def top_customers(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by total sales, breaking ties by ascending id."""
    per_customer = _aggregate_sales(sales.dropna(subset="customer_id"), ["customer_id"])
    top_n = top_rows(
        per_customer,
        sort_order(["total_sales", "customer_id"], [False, True]),
        n,
        "sales_rank",
    )
    return top_n.select("sales_rank", "customer_id", "total_sales")


def export_sorted(sales: DataFrame, target: str, tiebreak: str = "row_no") -> DataFrame:
    """Write all rows as CSV, globally sorted by descending amount (nulls last) when files are read in name order.

    Returns the export, with ``sort_position`` as its first column. Spark pads file numbers to five digits, beyond
    which names wouldn't sort correctly, so more than 100,000 shuffle partitions raise ``ValueError``.
    """
    initial_partitions = sales.sparkSession.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if int(initial_partitions or get_shuffle_partitions(sales)) > 100_000:
        raise ValueError(
            "A sorted export can have at most 100,000 files; use fewer shuffle partitions"
        )
    sorted_df = add_row_numbers(
        with_parsed_amounts(sales),
        "sort_position",
        sort_order(["amount", tiebreak], [False, True]),
    )
    return write_csv(sorted_df.select("sort_position", *sales.columns), target)
