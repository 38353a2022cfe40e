"""Sales reports and models."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import add_line_totals
from tillhouse.plans import (
    churn,
    feed_reports,
    order_reports,
    star_reports,
    tills,
    trends,
)
from tillhouse.plans.star import CurrentVersionStarSchema, DerivedStarSchema
from tillhouse.queries.settings import FIRST_DAY, LAST_DAY, THIRD_QUARTER
from tillhouse.runtime import new_workspace
from tillhouse.sources.retail import (
    ORDER_ITEMS,
    POS_LINES,
    SALES_FEED,
    SRC_ORDERS,
    SRC_PRODUCTS,
    Shop,
    Sources,
    read_table,
)


def _build_star_schema(spark: SparkSession, data_dir: str) -> DerivedStarSchema:
    return DerivedStarSchema(Sources.read(spark, data_dir))


def sales_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and quantity by store region and product category, highest sales first."""
    return star_reports.sales_by_region_category(_build_star_schema(spark, data_dir))


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer name and city, highest sales first."""
    return star_reports.customer_sales(_build_star_schema(spark, data_dir))


def customer_sales_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer name only, highest sales first."""
    return star_reports.customer_sales(
        _build_star_schema(spark, data_dir), by=["customer_name"]
    )


def top_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store with the highest revenue."""
    return star_reports.top_stores(_build_star_schema(spark, data_dir))


def top_recent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by sales in the last six months."""
    return star_reports.top_recent_customers(
        _build_star_schema(spark, data_dir), as_of=LAST_DAY
    )


def sales_detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of sales with date, customer, product and store attributes, using current customer versions."""
    return star_reports.publish_sales_detail(
        CurrentVersionStarSchema(Sources.read(spark, data_dir))
    )


def sales_by_historical_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the customer's city at the time of the order."""
    sources = Sources.read(spark, data_dir)
    return star_reports.sales_by_historical_city(
        DerivedStarSchema(sources), sources.customers
    )


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat customer counts and spend for each month after the first purchase."""
    return star_reports.repeat_purchase_cohorts(_build_star_schema(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate POS sales by product category, highest sales first."""
    return tills.sales_by_category(read_table(spark, data_dir, POS_LINES))


def monthly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly POS line counts with the totals and means of sales, quantity, discount and tax."""
    return tills.monthly_measures(read_table(spark, data_dir, POS_LINES))


def profit_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate POS sales, cost and profit by region."""
    return tills.profit_by_region(read_table(spark, data_dir, POS_LINES))


def order_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its line total (quantity * unit price)."""
    return add_line_totals(read_table(spark, data_dir, ORDER_ITEMS))


def order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each shop order row with the customer name."""
    shop = Shop.read(spark, data_dir)
    return order_reports.order_customers(shop.orders, shop.customers)


def completed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed orders with their customer, product and value at list price."""
    sources = Sources.read(spark, data_dir)
    return order_reports.completed_order_lines(
        sources.orders, sources.customers, sources.products
    )


def monthly_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed shop sales by month and customer region, at the prices charged."""
    return order_reports.monthly_sales_by_region(Shop.read(spark, data_dir))


def monthly_sales_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed shop sales by month and customer region, at list prices."""
    return order_reports.monthly_sales_list_price(
        Shop.read(spark, data_dir), read_table(spark, data_dir, SRC_PRODUCTS)
    )


def sales_by_city_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw feed sales by city, with a breakdown by payment mode."""
    return feed_reports.sales_with_breakdown(
        read_table(spark, data_dir, SALES_FEED), "city", "payment_mode"
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw feed sales by order date."""
    return feed_reports.daily_sales(read_table(spark, data_dir, SALES_FEED))


def weekend_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw feed's weekend and weekday sales by channel."""
    return feed_reports.weekend_sales(read_table(spark, data_dir, SALES_FEED))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer IDs by sales in the raw feed."""
    return feed_reports.top_customers(read_table(spark, data_dir, SALES_FEED))


def sales_trend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily sales with the values expected from trend and seasonality, and flag anomalies."""
    return trends.sales_trend_anomalies(
        read_table(spark, data_dir, SALES_FEED), FIRST_DAY, LAST_DAY
    )


def customer_churn_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each customer's probability of no purchase in the second half of the year, training on earlier orders."""
    orders = read_table(spark, data_dir, SRC_ORDERS)
    return churn.run_churn_scoring(
        orders, THIRD_QUARTER.date(), target or new_workspace(spark, "churn")
    )
