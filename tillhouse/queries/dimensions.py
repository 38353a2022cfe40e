"""Dimensions, surrogate keys and customer history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.dimensions import diff_against_target, map_unknown_member
from tillhouse.operators.history import lookup_as_of
from tillhouse.plans.customers import (
    find_duplicate_customers,
    load_current_customers,
    load_customer_cities,
    load_customer_history,
)
from tillhouse.plans.orders import assign_order_keys
from tillhouse.plans.star import CUSTOMER, build_order_date_dim
from tillhouse.plans.tills import append_new_products
from tillhouse.plans.warehouse import DIM_DATE, extend_calendar
from tillhouse.queries.settings import RUN_TIME, THIRD_QUARTER, build_period_filters
from tillhouse.runtime import materialized, new_workspace
from tillhouse.sources.retail import (
    POS_LINES,
    SALES_FEED,
    SRC_CUSTOMERS,
    SRC_ORDERS,
    read_table,
)
from tillhouse.sources.tables import AppendTable


def _load_in_two_batches(
    load_fn: Callable[[DataFrame, str], DataFrame], rows: DataFrame, target: str | None
) -> DataFrame:
    target = target or new_workspace(rows.sparkSession, "dimension")
    is_historical, is_recent = build_period_filters("updated_at", THIRD_QUARTER)
    load_fn(rows.where(is_historical), target)
    return load_fn(rows.where(is_recent), target)


def date_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return a date dimension of the distinct order dates."""
    table = AppendTable(spark, target or new_workspace(spark, "dimension"), DIM_DATE)
    extend_calendar(table, read_table(spark, data_dir, SRC_ORDERS))
    return table.read()


def continuous_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free date dimension from the first order to the last, so that reports can show days without sales."""
    return build_order_date_dim(read_table(spark, data_dir, SRC_ORDERS), fill_gaps=True)


def product_dimension_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new POS products to the product dimension in two loads, leaving existing rows unchanged."""
    lines = read_table(spark, data_dir, POS_LINES)
    target = target or new_workspace(spark, "dimension")
    is_historical, is_recent = build_period_filters("load_date", THIRD_QUARTER)
    append_new_products(lines.where(is_historical), target, THIRD_QUARTER)
    return append_new_products(lines.where(is_recent), target, RUN_TIME)


def customer_scd1_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the SCD Type 1 customer dimension in two loads, overwriting attributes and preserving surrogate keys."""
    return _load_in_two_batches(
        load_current_customers, read_table(spark, data_dir, SRC_CUSTOMERS), target
    )


def customer_scd2_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 customer dimension in two loads, adding a version only when attributes change."""
    return _load_in_two_batches(
        load_customer_history, read_table(spark, data_dir, SRC_CUSTOMERS), target
    )


def customer_scd3_city(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each customer's current and previous city (SCD Type 3) after two loads."""
    return _load_in_two_batches(
        load_customer_cities, read_table(spark, data_dir, SRC_CUSTOMERS), target
    ).drop("updated_at")


def order_surrogate_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign dense, stable surrogate keys to all order IDs, continuing the sequence across loads."""
    keys = _load_in_two_batches(
        assign_order_keys, read_table(spark, data_dir, SRC_ORDERS), target
    )
    return keys.selectExpr("order_id", "sales_key", "int(batch_no) AS load_no")


def customer_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer as new, changed, unchanged or absent in the recent rows, compared with the earlier ones."""
    customers = read_table(spark, data_dir, SRC_CUSTOMERS)
    existing, staged = (
        CUSTOMER.latest(customers.where(period))
        for period in build_period_filters("updated_at", THIRD_QUARTER)
    )
    return diff_against_target(
        staged, existing, CUSTOMER.natural_key, CUSTOMER.attributes
    )


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order row to the customer version in effect as of the row's ``updated_at``."""
    orders = read_table(spark, data_dir, SRC_ORDERS).select(
        "order_id", "customer_id", "updated_at"
    )
    versions = CUSTOMER.versions(read_table(spark, data_dir, SRC_CUSTOMERS))
    versions = versions.select(
        "customer_id", "effective_from", "customer_name", "city", "country"
    )
    return lookup_as_of(
        orders, materialized(versions, "customer-versions"), "customer_id", "updated_at"
    )


def unknown_customer_mapping(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Look up the customer key and name for each sales feed row, falling back to the Unknown member."""
    customers = read_table(spark, data_dir, SRC_CUSTOMERS)
    target = target or new_workspace(spark, "dimension")
    dim_customer = load_current_customers(customers, target, unknown_member=True)
    sales = read_table(spark, data_dir, SALES_FEED).select(
        "row_no", "order_id", "customer_id"
    )
    mapped = map_unknown_member(sales, dim_customer, CUSTOMER, "customer_name")
    return mapped.select(
        *sales.columns, "customer_key", "customer_name", "match_status"
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer ID with its duplicate group, which links IDs through shared email addresses."""
    return find_duplicate_customers(read_table(spark, data_dir, SRC_CUSTOMERS))
