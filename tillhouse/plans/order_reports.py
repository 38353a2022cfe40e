"""Reports computed directly from the order tables, without a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import total
from tillhouse.operators.cleaning import filter_status, add_line_totals
from tillhouse.operators.dedup import dedup_keep_latest
from tillhouse.operators.joins import join_dimension, join_dimensions
from tillhouse.operators.ranking import sort_rows
from tillhouse.plans.star import CUSTOMER, PRODUCT
from tillhouse.sources.retail import Shop

MONTH_AND_REGION = ("sales_month", "region")


def order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order id and customer name for each order row with a matching customer."""
    customer_names = customers.select("customer_id", "customer_name")
    joined = join_dimension(
        orders.select("order_id", "customer_id"), customer_names, "customer_id"
    )
    return joined.select("order_id", "customer_name")


def completed_order_lines(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orders whose latest row is completed, with their customer, product and total at the latest list price."""
    completed = filter_status(dedup_keep_latest(orders, "order_id"))
    lookups = {
        "product_id": PRODUCT.latest(products).select(
            "product_id", "product_name", "price"
        ),
        "customer_id": CUSTOMER.latest(customers).select(
            "customer_id", "customer_name"
        ),
    }
    lines = join_dimensions(
        completed.select("order_id", "quantity", *lookups), lookups, sample_from=orders
    )
    lines = lines.select(
        "order_id", "customer_name", "product_name", "quantity", "price"
    )
    return add_line_totals(lines, price="price", name="total_amount")


def aggregate_order_sales(items: DataFrame, price_col: str = "unit_price") -> DataFrame:
    """Sum line items into ``sales`` per order. The total is null if no item has both a quantity and a price.

    Pre-aggregating avoids join fan-out between duplicate order headers and the line items of a large order.
    """
    return (
        add_line_totals(items, price=price_col)
        .groupBy("order_id")
        .agg(F.sum("order_total").alias("sales"))
    )


def _get_completed_sales(
    orders: DataFrame, shop: Shop, order_sales: DataFrame
) -> DataFrame:
    """Return completed order rows that have a matching customer and items, with their month, region and sales."""
    headers = filter_status(orders).select(
        "order_id", "customer_id", month_start("order_date").alias("sales_month")
    )
    lookups = {
        "order_id": order_sales,
        "customer_id": shop.customers.select("customer_id", "region"),
    }
    return join_dimensions(headers, lookups, sample_from=shop.orders)


def _sum_by_month_and_region(sales: DataFrame) -> DataFrame:
    return sort_rows(
        sales.groupBy(*MONTH_AND_REGION).agg(total("sales").alias("total_sales")),
        MONTH_AND_REGION,
    )


def monthly_sales_by_region(shop: Shop) -> DataFrame:
    """Sum completed sales by month and customer region at the prices charged, including duplicates."""
    return _sum_by_month_and_region(
        _get_completed_sales(shop.orders, shop, aggregate_order_sales(shop.items))
    )


def monthly_sales_list_price(shop: Shop, products: DataFrame) -> DataFrame:
    """Sum completed sales by month and customer region at each product's latest list price, including duplicates."""
    prices = PRODUCT.latest(products).select("product_id", "price")
    priced_items = join_dimension(
        shop.items.select("order_id", "product_id", "quantity"), prices, "product_id"
    )
    return _sum_by_month_and_region(
        _get_completed_sales(
            shop.orders, shop, aggregate_order_sales(priced_items, "price")
        )
    )


def monthly_sales_summary(shop: Shop) -> DataFrame:
    """Aggregate orders and sales by month and customer region, using each order's latest row if dated and completed."""
    latest_orders = dedup_keep_latest(shop.orders, "order_id").dropna(
        subset="order_date"
    )
    grouped = _get_completed_sales(
        latest_orders, shop, aggregate_order_sales(shop.items)
    ).groupBy(*MONTH_AND_REGION)
    return grouped.agg(
        F.count("*").alias("total_orders"), total("sales").alias("total_sales")
    )
