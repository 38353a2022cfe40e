"""Reports on the sales star schema. Single-dimension reports pre-aggregate sales by key before joining."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, date_from_key, month_start
from tillhouse.functions.money import total
from tillhouse.operators.cleaning import filter_status
from tillhouse.operators.dedup import dedup_keep_latest
from tillhouse.operators.history import forward_fill_versions
from tillhouse.operators.ranking import sort_order, sort_rows, top_rows
from tillhouse.plans.star import CUSTOMER, PRODUCT, STORE, StarSchema

SALES_DETAIL_VIEW = "vw_sales_detail"
# Attributes that follow each dimension's natural key in the detail view.
_DETAIL_COLUMNS = {
    CUSTOMER: ("customer_name", "email", "city AS customer_city", "country"),
    PRODUCT: ("product_name", "category", "price AS unit_price"),
    STORE: ("store_name", "region", "city AS store_city"),
}


def sales_detail(star: StarSchema, current_only: bool = True) -> DataFrame:
    """Return each sale with its date, customer, product and store attributes.

    With ``current_only``, sales that reference an expired customer version are excluded.
    """
    detail = star.described(
        _DETAIL_COLUMNS | {CUSTOMER: (*_DETAIL_COLUMNS[CUSTOMER], "is_current")}
    )
    order_date = date_from_key("date_key")
    date_columns = (
        order_date.alias("order_date"),
        F.year(order_date).alias("year"),
        F.date_format(order_date, "MMMM").alias("month_name"),
    )
    dimension_columns = (
        expr.split()[-1]
        for spec, attributes in _DETAIL_COLUMNS.items()
        for expr in (spec.natural_key, *attributes)
    )
    filtered = detail.where("is_current") if current_only else detail
    return filtered.select(
        "sales_key",
        "order_id",
        "order_status",
        *date_columns,
        *dimension_columns,
        "quantity",
        "amount"
    )


def publish_sales_detail(star: StarSchema, name: str = SALES_DETAIL_VIEW) -> DataFrame:
    """Register ``sales_detail`` as a temporary view for ``spark.sql``, and return the view."""
    detail = sales_detail(star)
    detail.createOrReplaceTempView(name)
    return detail.sparkSession.table(name)


def sales_by_region_category(star: StarSchema) -> DataFrame:
    """Return sales and quantity by store region and product category across all statuses, highest sales first."""
    sales = star.described({PRODUCT: ["category"], STORE: ["region"]})
    report = sales.groupBy("region", "category").agg(
        total("amount").alias("total_sales"), F.sum("quantity").alias("total_quantity")
    )
    return sort_rows(report, ["total_sales", "region", "category"], [False, True, True])


def _sales_by_attributes(
    star: StarSchema, dimension: DataFrame, join_key: str, by: Sequence[str]
) -> DataFrame:
    enriched = (
        star.sales.groupBy(join_key)
        .agg(F.sum("amount").alias("amount"))
        .join(dimension.select(join_key, *by), join_key)
    )
    return sort_rows(
        enriched.groupBy(*by).agg(total("amount").alias("total_sales")),
        "total_sales",
        ascending=False,
    )


def sales_by_category(star: StarSchema) -> DataFrame:
    """Return total sales by product category, highest first."""
    return _sales_by_attributes(star, star.products, "product_key", ["category"])


def customer_sales(
    star: StarSchema, by: Sequence[str] = ("customer_name", "city")
) -> DataFrame:
    """Return total sales by customer attributes, highest first. Customers with the same ``by`` values are combined."""
    return _sales_by_attributes(star, star.customers, "customer_key", by)


def top_stores(star: StarSchema, n: int = 1) -> DataFrame:
    """Return the top ``n`` stores by revenue, breaking ties by lowest id."""
    per_store = star.sales.groupBy("store_key").agg(
        F.count("*").alias("order_count"), total("amount").alias("total_sales")
    )
    enriched = per_store.join(star.stores, "store_key").select(
        "store_id", "store_name", "region", "city", "order_count", "total_sales"
    )
    return sort_rows(enriched, ["total_sales", "store_id"], [False, True]).limit(n)


def top_recent_customers(
    star: StarSchema, as_of: date, months: int = 6, n: int = 5
) -> DataFrame:
    """Return the top ``n`` customers by spend in the ``months`` ending on ``as_of``, breaking ties by lowest id."""
    end_date = F.lit(as_of)
    start_date = F.add_months(F.date_add(end_date, 1), -months)
    in_period = F.col("date_key").between(date_key(start_date), date_key(end_date))
    recent_sales = star.sales.where(
        F.col("sales_month").between(month_start(start_date), end_date) & in_period
    )
    per_customer = recent_sales.groupBy("customer_id").agg(
        total("amount").alias("total_amount")
    )
    top_customers = top_rows(
        per_customer,
        sort_order(["total_amount", "customer_id"], [False, True]),
        n,
        "sales_rank",
    )
    enriched = top_customers.join(star.customers.where("is_current"), "customer_id")
    return (
        enriched.select("sales_rank", "customer_id", "customer_name", "total_amount")
        .orderBy("sales_rank")
        .limit(n)
    )


def sales_by_historical_city(
    star: StarSchema, customer_changes: DataFrame
) -> DataFrame:
    """Return order counts and sales by month and the customer's city as of the end of the order date.

    The city is null if the customer had no record yet. A later city change never affects an earlier month.
    """
    # Reduce both sides to one row per customer and day to limit the skew any one customer can cause.
    daily_sales = star.sales.groupBy("customer_id", "date_key").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("amount")
    )
    dated_changes = customer_changes.withColumn(
        "since", date_key(F.col("updated_at").cast("date"))
    )
    city_history = dedup_keep_latest(dated_changes, ["customer_id", "since"]).select(
        "customer_id", "since", "city"
    )
    return (
        forward_fill_versions(
            daily_sales, city_history, ["customer_id"], at="date_key", since="since"
        )
        .groupBy(month_start(date_from_key("date_key")).alias("sales_month"), "city")
        .agg(F.sum("orders").alias("order_count"), total("amount").alias("total_sales"))
    )


def repeat_purchase_cohorts(star: StarSchema) -> DataFrame:
    """Return active customers, orders and sales by cohort (month of first completed purchase) and months elapsed."""
    # Aggregate before each window: one row per customer and month, then one per cohort and month offset.
    monthly = filter_status(star.sales).groupBy("customer_id", "sales_month")
    monthly = monthly.agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    cohorts = (
        monthly.withColumn(
            "cohort_month", F.min("sales_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("sales_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            total("amount").alias("total_sales"),
        )
    )
    cohort_size = (
        F.max("active_customers")
        .over(Window.partitionBy("cohort_month"))
        .alias("cohort_size")
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size,
        "active_customers",
        "order_count",
        "total_sales",
    )
