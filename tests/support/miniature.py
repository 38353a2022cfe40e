"""A synthetic retail dataset with one example of each data quality issue, small enough to verify results by hand."""

from decimal import Decimal

from pyspark.sql import SparkSession

from tests.support.rows import at, table
from tillhouse.sources.retail import WAREHOUSE_SOURCES, Sources


def order(
    order_id,
    customer=1,
    product=10,
    store=20,
    day="2025-01-05",
    quantity=1,
    amount="10.00",
    status="Completed",
    time=at(5),
):
    return (
        order_id,
        customer,
        product,
        store,
        day,
        quantity,
        amount and Decimal(amount),
        status,
        time,
    )


def sources(
    spark: SparkSession, orders=(), customers=(), products=(), stores=()
) -> Sources:
    source_rows = orders, customers, products, stores
    return Sources(
        *(
            table(spark, spec, list(rows))
            for spec, rows in zip(WAREHOUSE_SOURCES, source_rows)
        )
    )


def make_first_batch(spark: SparkSession) -> Sources:
    return sources(
        spark,
        orders=[
            order(101),
            order(102, customer=2, product=11, quantity=2, amount="40.00"),
            order(103, customer=3, day="2025-02-01", amount="0.00", status="Pending"),
            order(101, amount="12.00", time=at(6)),
            order(104, customer=2, day="BAD_DATE"),
            order(105, day="2025-01-08", quantity=None),
            order(106, customer=4),
        ],
        customers=[
            (1, "  Ana Bell ", "ANA@MAIL.TEST", "Avon", "NA", at(1)),
            (2, "Bo Dane", "bo@mail.test", "Avon", "NA", at(1)),
            (2, "Bo Dane", "bo@mail.test", "Brée", "NA", at(2)),
            (3, "Cy East", None, "Cole", "NA", at(1)),
        ],
        products=[
            (10, "Pen", "Stationery", Decimal("9.00"), at(1)),
            (11, " Lamp", "Home", Decimal("20.00"), at(1)),
        ],
        stores=[(20, "Main", "South", "Avon", at(1))],
    )


def make_second_batch(spark: SparkSession) -> Sources:
    """Build a batch that updates Ana's city, the pen's price and order 101, resends Bo unchanged, and adds Di and a product."""
    return sources(
        spark,
        orders=[
            order(101, amount="99.00", time=at(21)),
            order(100, product=9, day="2025-01-21", time=at(21)),
            order(107, customer=4, time=at(21)),
            order(108, store=21, time=at(21)),
        ],
        customers=[
            (1, "Ana Bell", "ana@mail.test", "Cole", "NA", at(20)),
            (2, "Bo Dane ", "BO@mail.test", "Brée", "NA", at(20)),
            (4, "Di Frey", "di@mail.test", None, "NA", at(20)),
        ],
        products=[
            (9, "Mug", "Home", Decimal("4.00"), at(20)),
            (10, "Pen", "Stationery", Decimal("9.50"), at(20)),
        ],
    )
