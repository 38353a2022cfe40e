"""Streaming queries that process all available files and then stop.

Rerunning a query with the same ``target`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.settings import FILES_PER_BATCH, RUN_TIME
from tillhouse.runtime import new_workspace
from tillhouse.sources.retail import (
    LAKE_OBJECTS,
    SALES_FEED,
    SRC_CUSTOMERS,
    SRC_ORDERS,
    Sources,
    table_path,
)
from tillhouse.specs import TableSpec
from tillhouse.streaming.batches import read_parquet_stream
from tillhouse.streaming.customers import CustomerHistory
from tillhouse.streaming.orders import OrderValidator, StoreDailySales
from tillhouse.streaming.sales import CuratedZone, QualityMonitor


def _read_stream(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, spec), spec, FILES_PER_BATCH)


def raw_to_curated_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest each incoming CSV sales file into the typed curated zone, exactly once."""
    zone = CuratedZone(spark, target or new_workspace(spark, "curated"))
    zone.start(_read_stream(spark, data_dir, LAKE_OBJECTS)).awaitTermination()
    return zone.read()


def stream_order_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate incoming orders, and return each row with its destination and any rejection reason."""
    validator = OrderValidator(
        spark, target or new_workspace(spark, "order-validation")
    )
    orders = _read_stream(spark, data_dir, SRC_ORDERS)
    validator.start(
        orders, lambda: Sources.read(spark, data_dir).masters, clock=lambda: RUN_TIME
    ).awaitTermination()
    return validator.read()


def stream_customer_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the customer history from change records, which may arrive out of order."""
    history = CustomerHistory(spark, target or new_workspace(spark, "customer-history"))
    history.start(_read_stream(spark, data_dir, SRC_CUSTOMERS)).awaitTermination()
    return history.read()


def stream_store_daily_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update daily completed sales per store as orders and corrections arrive."""
    sales = StoreDailySales(spark, target or new_workspace(spark, "store-daily-sales"))
    sales.start(_read_stream(spark, data_dir, SRC_ORDERS)).awaitTermination()
    return sales.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count data quality issues in each daily sales file as its rows arrive."""
    monitor = QualityMonitor(spark, target or new_workspace(spark, "quality-monitor"))
    monitor.start(_read_stream(spark, data_dir, SALES_FEED)).awaitTermination()
    return monitor.read()
