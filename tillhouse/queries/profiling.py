"""Source data profiling queries: shape, distributions, outliers and skew."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import profiling, quantiles, sketches
from tillhouse.operators.profiling import union_with_labels
from tillhouse.operators.ranking import (
    fetch_rows_by_key,
    head_rows,
    sample_rows,
    tail_rows,
)
from tillhouse.plans.assessment import (
    assess_source,
    recommend_rules,
    save_column_profile,
)
from tillhouse.plans.contract_drafting import draft_contract
from tillhouse.plans.feed_reports import with_parsed_amounts
from tillhouse.queries.settings import RUN_TIME
from tillhouse.runtime import new_workspace
from tillhouse.sources.objects import get_delivery_metadata
from tillhouse.sources.retail import (
    FEED_DATA_COLUMNS,
    LAKE_OBJECTS,
    POS_LINES,
    SALES_FEED,
    SHOP_ORDERS,
    SRC_ORDERS,
    WAREHOUSE_SOURCES,
    read_stored,
    read_table,
    read_tables,
)

_INSPECTED_COLUMNS = (
    "row_no",
    "order_id",
    "customer_id",
    "order_date",
    "amount",
    "city",
)


def _read_feed_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales feed with its stored schema, dropping the lineage columns."""
    return read_stored(spark, data_dir, SALES_FEED).drop("row_no", "file_date")


def _read_feed_amounts(
    spark: SparkSession, data_dir: str, *other_columns: str
) -> DataFrame:
    return with_parsed_amounts(
        read_table(spark, data_dir, SALES_FEED).select(*other_columns, "amount")
    )


def source_assessment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Profile the sales feed, save the reports, and return its size and its null, duplicate and invalid counts."""
    return assess_source(
        _read_feed_data(spark, data_dir), target or new_workspace(spark, "assessment")
    )


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend prioritized load rules based on the sales feed's data quality issues."""
    return recommend_rules(_read_feed_data(spark, data_dir))


def data_contract_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a data contract for the sales feed, with supporting evidence.

    Covers data types, required and unique columns, accepted values and delivery times.
    """
    return draft_contract(
        _read_feed_data(spark, data_dir),
        get_delivery_metadata(read_table(spark, data_dir, LAKE_OBJECTS)),
    )


def column_profile_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save and return each feed column's type, null count, distinct count and first value."""
    feed = read_stored(spark, data_dir, SALES_FEED)
    target = target or new_workspace(spark, "profile")
    return save_column_profile(feed, target, FEED_DATA_COLUMNS, order_by="row_no")


def source_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each warehouse source's shape and duplicates, with null counts and data size per column."""
    tables = read_tables(spark, data_dir, WAREHOUSE_SOURCES)
    return union_with_labels(
        {name: profiling.quality_summary(df) for name, df in tables.items()}
    )


def till_column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, type, null count and data size of each POS feed column, without shuffling its rows."""
    return profiling.column_overview(read_table(spark, data_dir, POS_LINES))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's earliest and latest order date, and its lag in days."""
    tables = read_tables(
        spark, data_dir, [SRC_ORDERS, POS_LINES, SALES_FEED, SHOP_ORDERS]
    )
    today = RUN_TIME.date()
    return union_with_labels(
        {
            name: profiling.date_range(df, "order_date", today)
            for name, df in tables.items()
        }
    )


def _get_head_and_tail(feed: DataFrame) -> DataFrame:
    return union_with_labels(
        {"head": head_rows(feed, "row_no"), "tail": tail_rows(feed, "row_no")}, "edge"
    )


def first_and_last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five rows of the sales feed, in file order."""
    feed = read_table(spark, data_dir, SALES_FEED).select(*_INSPECTED_COLUMNS)
    head_tail_df = _get_head_and_tail(
        fetch_rows_by_key(feed, _get_head_and_tail(feed.select("row_no")), "row_no")
    )
    return head_tail_df.selectExpr(
        "edge", "position AS edge_position", *_INSPECTED_COLUMNS
    )


def random_sales_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five rows from the full sales feed."""
    feed = read_table(spark, data_dir, SALES_FEED).select(*_INSPECTED_COLUMNS)
    return fetch_rows_by_key(
        feed, sample_rows(feed.select("row_no"), "row_no"), "row_no"
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each city and each payment mode in the sales feed."""
    return profiling.value_shares(
        read_table(spark, data_dir, SALES_FEED), ["city", "payment_mode"]
    )


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw order status, most frequent first, to expose variants an exact-match filter would miss."""
    return profiling.value_counts(
        read_table(spark, data_dir, SRC_ORDERS), "order_status"
    )


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skew of each sales feed column, based on its most frequent value."""
    return profiling.skew_report(
        read_table(spark, data_dir, SALES_FEED), FEED_DATA_COLUMNS
    )


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales feed rows per date format, including ambiguous dates."""
    return profiling.date_format_profile(
        read_table(spark, data_dir, SALES_FEED), "order_date", order_by="row_no"
    )


def amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of the sales amounts."""
    stats_df = quantiles.describe_numeric(_read_feed_amounts(spark, data_dir)).drop(
        "column_name"
    )
    return stats_df.toDF(
        "amount_count",
        "mean_amount",
        "std_amount",
        "min_amount",
        "q1",
        "q2",
        "q3",
        "max_amount",
    )


def high_value_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales above the exact 95th percentile of all amounts."""
    return quantiles.filter_above_quantile(
        _read_feed_amounts(spark, data_dir, "row_no", "order_id", "customer_id"),
        "amount",
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose amount is more than 1.5 * IQR below Q1 or above Q3."""
    return quantiles.find_iqr_outliers(
        _read_feed_amounts(spark, data_dir, "row_no", "order_id"), "amount"
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts for every column of the large sources."""
    tables = read_tables(spark, data_dir, [SRC_ORDERS, SALES_FEED, POS_LINES])
    return union_with_labels(
        {name: sketches.approx_distinct(df) for name, df in tables.items()}
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and 95th and 99th percentiles of the sales amounts per city."""
    amounts = _read_feed_amounts(spark, data_dir, "city").dropna(subset="city")
    estimates = sketches.approx_quantiles(
        amounts, "amount", by="city", percentiles=[25, 50, 75, 95, 99]
    )
    return estimates.toDF("city", "percentile_no", "amount_count", "approx_amount")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and store keys that each account for roughly 1% or more of the order rows."""
    return sketches.frequent_keys(
        read_table(spark, data_dir, SRC_ORDERS), list(SRC_ORDERS.foreign_keys)
    )
