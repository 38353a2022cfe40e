"""Queries that load the warehouse and its quarantine and summary tables."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import stage_clean
from tillhouse.plans.enforced_staging import load_enforced_staging
from tillhouse.plans.monthly_summary import (
    build_monthly_summary,
    refresh_monthly_summary,
)
from tillhouse.plans.orders import (
    OrderQuarantine,
    PendingOrderBuffer,
    merge_order_corrections,
)
from tillhouse.plans.publishing import PublishedWarehouse, run_published_reports
from tillhouse.plans.revenue import reconcile_revenue
from tillhouse.plans.star import CUSTOMER, PRODUCT, STORE
from tillhouse.plans.tills import TillStarSchema
from tillhouse.plans.warehouse import Warehouse, run_warehouse
from tillhouse.queries.settings import (
    FOURTH_QUARTER,
    INCREMENT_DAYS,
    RUN_TIME,
    THIRD_QUARTER,
    build_period_filters,
)
from tillhouse.runtime import new_workspace
from tillhouse.sources.folders import overwrite_parquet
from tillhouse.sources.retail import (
    POS_LINES,
    SRC_CUSTOMERS,
    SRC_ORDERS,
    Shop,
    Sources,
    read_table,
)


def _get_database_name(kind: str, target: str) -> str:
    """Derive the catalog name of the database stored at ``target``."""
    return f"{kind}_{hashlib.sha256(target.encode()).hexdigest()[:12]}"


def _load_warehouse(
    spark: SparkSession, data_dir: str, target: str | None
) -> Warehouse:
    return run_warehouse(
        Sources.as_stored(spark, data_dir),
        target or new_workspace(spark, "warehouse"),
        RUN_TIME,
    )


def warehouse_full_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load an empty warehouse from the four source tables, and return the fact table."""
    return (
        _load_warehouse(spark, data_dir, target)
        .fct_sales.read()
        .drop("customer_id", "sales_month")
    )


def warehouse_audit_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the warehouse, and return the input, output and rejected row counts for each layer."""
    return (
        _load_warehouse(spark, data_dir, target)
        .audit.read()
        .drop("pipeline_name", "load_no", "comments")
    )


def warehouse_integrity_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the warehouse, and count the violations of every key and value constraint in its star schema."""
    return _load_warehouse(spark, data_dir, target).integrity_report()


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the sources in three batches, and return each fact row with its batch number and customer version."""
    sources = Sources.as_stored(spark, data_dir)
    warehouse = Warehouse(spark, target or new_workspace(spark, "warehouse"))
    batches = zip(
        build_period_filters("updated_at", THIRD_QUARTER, FOURTH_QUARTER),
        (THIRD_QUARTER, FOURTH_QUARTER, RUN_TIME),
    )
    for batch_no, (period_filter, run_time) in enumerate(batches, start=1):
        warehouse.load(sources.where(period_filter), batch_no, run_time)

    facts = warehouse.star().described(
        {STORE: [], PRODUCT: [], CUSTOMER: ["effective_from", "is_current"]}
    )
    return facts.selectExpr(
        *("sales_key", "order_id", "int(batch_no) AS batch_no"),
        *(
            "customer_id",
            "effective_from AS customer_from",
            "is_current AS customer_is_current",
        ),
        *("product_id", "store_id", "date_key", "quantity", "amount", "order_status"),
    )


def layer_row_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the warehouse, and count order rows in the source and the stored staging, quarantine and fact tables."""
    return _load_warehouse(spark, data_dir, target).layer_counts(
        read_table(spark, data_dir, SRC_ORDERS)
    )


def published_warehouse_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load and publish the warehouse, then run its standard reports in a new session using only catalog names."""
    target = target or new_workspace(spark, "warehouse")
    warehouse = PublishedWarehouse(
        spark, target, _get_database_name("warehouse", target)
    )
    warehouse.load(Sources.as_stored(spark, data_dir), 1, RUN_TIME)
    return run_published_reports(spark.newSession(), warehouse.database)


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the warehouse, reconcile monthly source amounts by load outcome, and store the unreconciled rows."""
    target = target or new_workspace(spark, "warehouse")
    reconciliation = reconcile_revenue(
        _load_warehouse(spark, data_dir, target), Sources.read(spark, data_dir)
    )
    overwrite_parquet(reconciliation.unexplained, f"{target}/unexplained_orders")
    return reconciliation.outcomes


def enforced_staging_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the sources in two batches into staging tables that enforce constraints, and return the orders."""
    sources = Sources.read(spark, data_dir)
    target = target or new_workspace(spark, "enforced-staging")
    for period_filter, run_time in zip(
        build_period_filters("updated_at", THIRD_QUARTER), (THIRD_QUARTER, RUN_TIME)
    ):
        orders = load_enforced_staging(
            sources.where(period_filter),
            _get_database_name("staging", target),
            run_time,
            target,
        )
    return orders


def stage_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage every customer row with a trimmed name, a lowercase email and the processing timestamp."""
    staged_df = stage_clean(
        read_table(spark, data_dir, SRC_CUSTOMERS),
        CUSTOMER.trim,
        CUSTOMER.lower,
        RUN_TIME,
    )
    return overwrite_parquet(
        staged_df, f"{target or new_workspace(spark, 'staging')}/staged_customers"
    )


def order_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split orders into accepted and rejected rows, and return the rejected rows with their reasons."""
    sources = Sources.read(spark, data_dir)
    quarantine = OrderQuarantine(spark, target or new_workspace(spark, "quarantine"))
    quarantine.load(sources.orders, sources.masters, RUN_TIME, batch_no=1)
    return quarantine.rejected.read().drop("updated_at")


def rejected_orders_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return orders buffered for a late-arriving customer, product or store, and when each was released."""
    pending_buffer = PendingOrderBuffer(
        spark, target or new_workspace(spark, "waiting-room")
    )
    pending_buffer.replay(Sources.read(spark, data_dir))
    return pending_buffer.ever_waited()


def order_correction_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert three batches out of order (the middle batch last), and return each order's current state."""
    orders = read_table(spark, data_dir, SRC_ORDERS)
    target = target or new_workspace(spark, "current-orders")
    early, middle, late = build_period_filters(
        "updated_at", THIRD_QUARTER, FOURTH_QUARTER
    )
    for period_filter in (early, late, middle):
        current_orders = merge_order_corrections(orders.where(period_filter), target)
    return current_orders


def pos_star_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the string-typed POS feed into its star schema, and return the facts joined to their dimensions."""
    star_schema = TillStarSchema(spark, target or new_workspace(spark, "till-star"))
    star_schema.load(read_table(spark, data_dir, POS_LINES), RUN_TIME)
    return star_schema.sales()


def monthly_summary_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage and validate the shop orders, then fully rebuild the table of monthly sales by region."""
    target = target or new_workspace(spark, "shop")
    return build_monthly_summary(
        Shop.read(spark, data_dir), _get_database_name("shop", target), RUN_TIME, target
    )


def monthly_summary_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the monthly summary from historical shop orders, then apply three daily incremental refreshes."""
    shop = Shop.read(spark, data_dir)
    target = target or new_workspace(spark, "monthly-summary")
    for period_filter in build_period_filters("updated_at", *INCREMENT_DAYS):
        increment = Shop(shop.orders.where(period_filter), shop.customers, shop.items)
        summary = refresh_monthly_summary(
            increment, _get_database_name("shop", target), target
        )
    return summary
