"""Data quality queries: validation, cleaning and diagnostics for sales data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import cleaning, constraints
from tillhouse.operators.data_contracts import union_with_destination
from tillhouse.operators.profiling import duplicate_keys, union_with_labels, union_all
from tillhouse.operators.reconciliation import (
    FilterStep,
    JoinStep,
    count_funnel,
    profile_join_fanout,
)
from tillhouse.operators.validation import (
    check_not_null,
    check_positive,
    run_checks,
    schema_drift,
)
from tillhouse.plans.feed_reports import with_parsed_amounts
from tillhouse.plans.sales_cleaning import (
    DAILY_SALES_CONTRACT,
    bronze_to_silver,
    load_gold,
    load_silver,
)
from tillhouse.plans.tills import convert_deliveries
from tillhouse.runtime import new_workspace
from tillhouse.sources.retail import (
    FEED_DATA_COLUMNS,
    ORDER_ITEMS,
    POS_LINES,
    SALES_FEED,
    SHOP_ORDERS,
    SHOP_TABLES,
    SRC_CUSTOMERS,
    SRC_ORDERS,
    SRC_PRODUCTS,
    WAREHOUSE_SOURCES,
    Shop,
    Sources,
    read_stored,
    read_table,
    read_tables,
)


def standardize_sales_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date and amount of every sales row, and fill null descriptive columns with defaults."""
    feed = read_table(spark, data_dir, SALES_FEED).drop("file_date")
    typed_df = cleaning.coerce_numeric(
        cleaning.coerce_dates(feed, "order_date"), "amount"
    )
    defaults = {
        "city": "Unknown",
        "payment_mode": "Unknown",
        "channel": "Unknown",
        "is_refund": False,
    }
    return cleaning.fill_nulls(typed_df, defaults)


def bronze_to_silver_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the sales rows, keep positive amounts, add tax and write the result as CSV."""
    bronze_df = read_table(spark, data_dir, SALES_FEED).select(*FEED_DATA_COLUMNS)
    return bronze_to_silver(spark, bronze_df, target or new_workspace(spark, "silver"))


def gold_sales_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load valid, deduplicated sales into a gold table with tax and net sales.

    Deduplication keeps the first occurrence. Exception rows are also stored.
    """
    return load_gold(
        read_stored(spark, data_dir, SALES_FEED), target or new_workspace(spark, "gold")
    )


def sales_contract_enforcement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enforce the daily sales data contract, and return each row's destination and rule violations."""
    feed = read_stored(spark, data_dir, SALES_FEED)
    target = target or new_workspace(spark, "silver")
    accepted, exceptions = load_silver(feed, DAILY_SALES_CONTRACT, target)
    id_columns = ["row_no", "order_id"]
    return union_with_destination(
        accepted.select(*id_columns),
        exceptions.select(*id_columns, "broken_rules"),
        "exception",
    )


def invalid_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales rows with an invalid amount or date."""
    invalid_df = cleaning.find_invalid_rows(read_table(spark, data_dir, SALES_FEED))
    return invalid_df.select("row_no", "issue", "order_id", "order_date", "amount")


def validator_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null and positive-amount checks for a sales load, and return the results."""
    checks = [
        check_not_null("order_id"),
        check_not_null("customer_id"),
        check_positive("amount"),
    ]
    return run_checks(
        with_parsed_amounts(read_table(spark, data_dir, SALES_FEED)), checks
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the stored sales feed and its data contract's required columns and types."""
    return schema_drift(
        read_stored(spark, data_dir, SALES_FEED),
        DAILY_SALES_CONTRACT.columns,
        DAILY_SALES_CONTRACT.date_formats,
    )


def duplicate_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's duplicate orders and the revenue they would double-count."""
    feed = read_table(spark, data_dir, SALES_FEED).drop("file_date")
    return duplicate_keys(feed, "order_id", order_by="row_no", amount="amount")


def uncastable_pos_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POS lines whose quantity is null or cannot be cast to an integer."""
    lines = cleaning.find_uncastable_rows(
        read_table(spark, data_dir, POS_LINES), "quantity", "int"
    )
    issue = (
        F.when(F.col("quantity").isNull(), "missing")
        .otherwise("not_integer")
        .alias("issue")
    )
    return lines.select(
        "order_id", "store_id", "product_id", "quantity", "load_date", issue
    )


def pos_strict_cast_gate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cast each store's nightly delivery and return its status. Any cast failure rejects the whole delivery."""
    report = convert_deliveries(
        read_table(spark, data_dir, POS_LINES),
        target or new_workspace(spark, "deliveries"),
    )
    return report.drop("bad_column", "bad_value")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each not-null, length and value constraint in the source tables."""
    tables = read_tables(spark, data_dir, WAREHOUSE_SOURCES)
    return union_with_labels(
        {
            spec.name: constraints.check_constraints(tables[spec.name], spec)
            for spec in WAREHOUSE_SOURCES
        }
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, distinguishing exact duplicates from conflicting records."""
    specs = (*WAREHOUSE_SOURCES, SHOP_ORDERS)
    tables = read_tables(spark, data_dir, specs)
    return union_with_labels(
        {
            spec.name: constraints.find_duplicate_keys(
                tables[spec.name], *spec.primary_key
            )
            for spec in specs
        }
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in orders and order lines that have no match in their parent tables."""
    specs = (*WAREHOUSE_SOURCES, *SHOP_TABLES)
    return constraints.find_foreign_key_orphans(
        specs, read_tables(spark, data_dir, specs)
    )


def orders_of_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full order rows with no matching customer, for the source owners to investigate."""
    sources = Sources.read(spark, data_dir)
    return constraints.find_orphan_rows(
        sources.orders, sources.customers, "customer_id"
    )


def join_fanout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the output rows, dropped rows and fan-out of four joins between raw tables.

    The last join is an example of an incorrect many-to-many join.
    """
    joins = [
        (SRC_ORDERS, SRC_CUSTOMERS, "customer_id"),
        (SRC_ORDERS, SRC_PRODUCTS, "product_id"),
        (SHOP_ORDERS, ORDER_ITEMS, "order_id"),
        (SRC_ORDERS, SHOP_ORDERS, "customer_id"),
    ]
    return union_all(
        profile_join_fanout(
            read_table(spark, data_dir, left),
            read_table(spark, data_dir, right),
            join_key,
        ).select(
            F.lit(left.name).alias("left_table"),
            F.lit(right.name).alias("right_table"),
            F.lit(join_key).alias("join_column"),
            "*",
        )
        for left, right, join_key in joins
    )


def join_count_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and orders remaining after the monthly report's filter and after each of its joins."""
    shop = Shop.read(spark, data_dir)
    steps = [
        FilterStep("completed", F.col("order_status") == cleaning.COMPLETED),
        JoinStep("with_customer", shop.customers, "customer_id"),
        JoinStep("with_items", shop.items, "order_id"),
    ]
    order_headers = shop.orders.select("order_id", "customer_id", "order_status")
    return count_funnel(
        order_headers, "orders", steps, entity="order_id"
    ).withColumnRenamed("entity_count", "order_count")
