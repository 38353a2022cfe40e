"""Full builds and incremental refreshes of the monthly regional sales table for dashboards."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import RUNNING_TOTAL_TYPE, TOTAL_TYPE
from tillhouse.operators.cleaning import COMPLETED
from tillhouse.operators.joins import join_dimensions, prefilter_by_keys
from tillhouse.operators.ranking import sort_rows
from tillhouse.plans.order_reports import MONTH_AND_REGION, aggregate_order_sales
from tillhouse.plans.running_totals import RunningTotals
from tillhouse.runtime import run_in_parallel, logged
from tillhouse.sources.catalog import (
    create_database,
    create_table_as,
    publish_table,
    publish_view,
    table_append,
)
from tillhouse.sources.retail import SHOP_ORDERS, SHOP_TABLES, Shop
from tillhouse.specs import RUN_TIME, Field, TableSpec, fields

# priced_orders distinguishes groups with unknown sales from groups whose sales sum to zero.
MONTHLY_TOTALS = TableSpec(
    "monthly_sales_totals",
    fields(
        sales_month="date",
        region="string",
        total_orders="bigint",
        priced_orders="bigint",
        total_sales=RUNNING_TOTAL_TYPE,
    ),
    primary_key=MONTH_AND_REGION,
    ranged_by="sales_month",
)
MONTHLY_SUMMARY_VIEW = "monthly_sales_summary"
_SUMMARY_VIEW_SQL = f"""
SELECT sales_month, region, total_orders, CAST(if(priced_orders > 0, total_sales, NULL) AS {TOTAL_TYPE}) AS total_sales
FROM {{database}}.{MONTHLY_TOTALS.name}
"""


def build_monthly_summary(
    shop: Shop, database: str, run_time: datetime, location: str | None = None
) -> DataFrame:
    """Stage and validate the order system's tables in a catalog database, rebuild the summary and return it sorted.

    Creates a ``stg_`` table per source, the data quality tables ``orders_missing_customer`` and ``repeated_orders``,
    and ``monthly_sales_summary``. Each overwrites the output of any earlier build or refresh.
    """
    spark = shop.orders.sparkSession
    audit_field = Field("processed_at", "timestamp_ntz", default=RUN_TIME)
    with logged("Monthly summary build"):
        folder = create_database(spark, database, location)
        staging_tasks = (
            partial(
                table_append,
                df,
                database,
                spec.extended(f"stg_{spec.name}", audit_field),
                run_time,
                recreate=True,
            )
            for df, spec in zip((shop.orders, shop.customers, shop.items), SHOP_TABLES)
        )
        staged = Shop(
            *(
                table.drop(audit_field.name)
                for table in run_in_parallel(spark, *staging_tasks)
            )
        )
        duplicates = (
            staged.orders.groupBy("order_id")
            .agg(F.count("*").alias("row_count"))
            .where("row_count > 1")
        )
        summary = _build_running_totals(staged, folder)
        run_in_parallel(
            spark,
            lambda: summary.rebuild(staged.orders),
            lambda: create_table_as(
                staged.orders.where("customer_id IS NULL"),
                database,
                "orders_missing_customer",
            ),
            lambda: create_table_as(duplicates, database, "repeated_orders"),
        )
        return sort_rows(_publish_summary_view(summary, database), MONTH_AND_REGION)


def refresh_monthly_summary(
    increment: Shop, database: str, location: str | None = None
) -> DataFrame:
    """Apply the order rows of one increment to the database's ``monthly_sales_summary``, and return that.

    ``increment`` has the new order rows, and all customers and items. It continues a build or earlier increments, or
    else starts the summary. Only the months that it touches are rewritten, including the one that a corrected order
    leaves. The result equals a build from all rows so far, also if an increment is repeated or resumed.
    """
    with logged("Monthly summary refresh"):
        summary = _build_running_totals(
            increment,
            create_database(increment.orders.sparkSession, database, location),
        )
        summary.apply(increment.orders)
        return _publish_summary_view(summary, database)


def _build_running_totals(shop: Shop, folder: str) -> RunningTotals:
    def add_contribution(orders: DataFrame, batch: DataFrame) -> DataFrame:
        customers = prefilter_by_keys(shop.customers, batch, "customer_id").select(
            "customer_id", "region"
        )
        order_sales = aggregate_order_sales(
            prefilter_by_keys(shop.items, batch, "order_id")
        )
        lookups = {
            "order_id": order_sales.withColumn("has_items", F.lit(True)),
            "customer_id": customers.withColumn("has_customer", F.lit(True)),
        }
        is_eligible = F.expr(
            "has_items AND has_customer AND order_date IS NOT NULL"
        ) & (F.col("order_status") == COMPLETED)
        delta = F.struct(
            month_start("order_date"),
            "region",
            F.lit(1),
            F.col("sales").isNotNull().cast("int"),
            "sales",
        )
        return join_dimensions(orders, lookups, "left", sample_from=batch).withColumn(
            "added", F.when(is_eligible, delta)
        )

    return RunningTotals(
        shop.orders.sparkSession, folder, SHOP_ORDERS, MONTHLY_TOTALS, add_contribution
    )


def _publish_summary_view(summary: RunningTotals, database: str) -> DataFrame:
    publish_table(summary.totals, database)
    return publish_view(
        summary.totals.spark, database, MONTHLY_SUMMARY_VIEW, _SUMMARY_VIEW_SQL
    )
