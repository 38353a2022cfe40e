"""Test reports on a small synthetic dataset against hand-computed schemas and values."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support.compare import assert_rows_equal
from tests.support.miniature import order
from tests.support.rows import NOW, at, table
from tillhouse.cli import all_queries
from tillhouse.sources import retail

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
AUGUST = datetime(2025, 8, 1)


def make_pos_line(
    day, region, quantity, price, discount=None, cost=None, customer="C1"
):
    return (
        "T1",
        day,
        customer,
        None,
        "SKU1",
        None,
        None,
        None,
        "S1",
        None,
        region,
        quantity,
        price,
        discount,
        cost,
        NOW,
    )


def make_sale(row_no, day, amount, channel="Store"):
    return row_no, JANUARY, row_no, 1, day, amount, None, None, channel, False


ROWS = {
    "src_orders": [
        order(1, quantity=2),
        order(1, quantity=3, time=at(6)),
        order(2, day="2025-02-01", status="Pending"),
        order(3, customer=2, quantity=None),
        order(4, customer=9),
        order(5, customer=3, product=11, amount="7.50"),
    ],
    "src_customers": [
        (1, " Ana", "ana@mail.test", "Avon", "NA", at(1)),
        (1, "Ana ", "ana@mail.test", "Brée", "NA", at(31, 23)),
        (1, "Ana ", "ANA@mail.test", None, "UK", AUGUST),
        (2, "Bo", None, None, None, at(1)),
        (2, "Bo ", None, None, None, AUGUST),
        (3, "Cy", None, "Cole", None, AUGUST),
        (4, "Di", None, None, None, at(1)),
    ],
    "src_products": [
        (10, "Pen", None, Decimal("1.00"), at(1)),
        (10, " Pen", None, Decimal("1.50"), at(2)),
        (11, "Lamp", None, None, at(1)),
    ],
    "src_stores": [(20, "Main", None, None, at(1))],
    "pos_lines": [
        make_pos_line("2025-01-05", "South", "2", "10.005", discount="1", cost="4"),
        make_pos_line("2025-01-31", "South", " -1", "5", discount="10%"),
        make_pos_line("2025-02-01", None, "3", "1e1"),
        make_pos_line("2025-02-30", "South", "1", "1"),
        make_pos_line("2025-01-05", "South", "two", "1"),
        make_pos_line("2025-01-05", "South", "1", "1", customer=None),
    ],
    "sales_feed": [
        make_sale(1, "2025-01-04", "10"),
        make_sale(2, "01/05/2025", "-2.505"),
        make_sale(3, "13/01/2025", "lots"),
        make_sale(4, "01/13/2025", "4", channel=None),
        make_sale(5, "2025-01-04", "1"),
        make_sale(6, "", "1"),
        make_sale(7, "2025-1-4", "1"),
        make_sale(8, None, "1"),
    ],
    "lake_objects": [
        ("raw/sales/north/2025-12-22/a.csv", datetime(2025, 12, 23, 0, 59), b""),
        ("raw/sales/north/2025-12-22/b.json", datetime(2025, 12, 24), b""),
        ("raw/sales/north/2025-12-23/a.csv", datetime(2025, 12, 24, 1), b""),
        ("raw/sales/south/2025-12-22/_DONE", datetime(2025, 12, 23), b""),
    ],
    "shop_customers": [(1, "Ana", "South"), (2, "Bo", None)],
    "shop_orders": [
        *[(1, 1, date(2025, 1, 5), "Completed", NOW)] * 2,
        (2, 2, None, "Completed", NOW),
        (3, 1, JANUARY, "completed", NOW),
        (4, None, JANUARY, "Completed", NOW),
        (5, 1, JANUARY, "Completed", NOW),
    ],
    "order_items": [
        (1, 10, 2, Decimal("9.00")),
        (1, 99, 1, None),
        (2, 11, 1, None),
        (8, 10, 1, None),
    ],
}
TOTAL_TYPE = "decimal(38,2)"
EXPECTED = {
    "monthly_measures": (
        f"sales_month date, line_count bigint, total_sales {TOTAL_TYPE}, avg_sales double, total_quantity bigint,"
        f"avg_quantity double, total_discount {TOTAL_TYPE}, avg_discount double, total_tax decimal(38,4), avg_tax double",
        (
            JANUARY,
            2,
            Decimal("15.02"),
            7.51,
            1,
            0.5,
            Decimal("1.00"),
            1.0,
            Decimal("2.7036"),
            1.3518,
        ),
        (
            FEBRUARY,
            1,
            Decimal("30.00"),
            30.0,
            3,
            3.0,
            None,
            None,
            Decimal("5.4000"),
            5.4,
        ),
    ),
    "profit_by_region": (
        "region string, costed_lines bigint, uncosted_lines bigint,"
        f"total_sales {TOTAL_TYPE}, total_cost {TOTAL_TYPE}, profit {TOTAL_TYPE}",
        ("South", 1, 1, Decimal("20.02"), Decimal("8.00"), Decimal("12.02")),
        (None, 0, 1, None, None, None),
    ),
    "weekend_sales_by_channel": (
        "channel string, is_weekend boolean, row_count bigint, day_count bigint,"
        f"total_sales {TOTAL_TYPE}, sales_per_day double",
        ("Store", True, 3, 2, Decimal("8.49"), 4.245),
        ("Store", False, 1, 1, Decimal("0.00"), 0.0),
    ),
    "monthly_sales_list_price": (
        f"sales_month date, region string, total_sales {TOTAL_TYPE}",
        (JANUARY, "South", Decimal("6.00")),
        (None, None, None),
    ),
    "completed_order_lines": (
        "order_id bigint, customer_name string, product_name string, quantity int, price decimal(12,2),"
        "total_amount decimal(23,2)",
        (1, "Ana", "Pen", 3, Decimal("1.50"), Decimal("4.50")),
        (3, "Bo", "Pen", None, Decimal("1.50"), None),
        (5, "Cy", "Lamp", 1, None, None),
    ),
    "sales_by_historical_city": (
        f"sales_month date, city string, order_count bigint, total_sales {TOTAL_TYPE}",
        (JANUARY, "Avon", 1, Decimal("10.00")),
        (JANUARY, None, 1, Decimal("7.50")),
        (FEBRUARY, "Brée", 1, Decimal("10.00")),
    ),
    "join_count_funnel": (
        "step_no int, step_name string, row_count bigint, order_count bigint",
        (1, "orders", 6, 5),
        (2, "completed", 5, 4),
        (3, "with_customer", 4, 3),
        (4, "with_items", 5, 2),
    ),
    "join_fanout_forecast": (
        "left_table string, right_table string, join_column string, left_rows bigint, right_rows bigint,"
        "joined_rows bigint, left_unmatched bigint, right_unmatched bigint, left_multiplied bigint, max_matches bigint",
        ("src_orders", "src_customers", "customer_id", 6, 7, 12, 1, 1, 4, 3),
        ("src_orders", "src_products", "product_id", 6, 3, 11, 0, 0, 5, 2),
        ("shop_orders", "order_items", "order_id", 6, 4, 5, 3, 1, 2, 2),
        ("src_orders", "shop_orders", "customer_id", 6, 6, 13, 2, 1, 3, 4),
    ),
    "feed_arrival_check": (
        "feed string, business_date date, file_count bigint, first_arrival timestamp_ntz, arrival_status string",
        ("north", date(2025, 12, 22), 2, datetime(2025, 12, 23, 0, 59), "on_time"),
        ("north", date(2025, 12, 23), 1, datetime(2025, 12, 24, 1), "late"),
        *(("north", date(2025, 12, day), 0, None, "missing") for day in range(24, 32)),
    ),
    "date_format_profile": (
        "date_format string, row_count bigint, percent double, sample_value string",
        ("yyyy-MM-dd", 2, 25.0, "2025-01-04"),
        ("ambiguous", 1, 12.5, "01/05/2025"),
        ("dd/MM/yyyy", 1, 12.5, "13/01/2025"),
        ("MM/dd/yyyy", 1, 12.5, "01/13/2025"),
        ("invalid", 2, 25.0, ""),
        ("missing", 1, 12.5, None),
    ),
    "customer_change_detection": (
        "customer_id bigint, change_type string, changed_columns string",
        (1, "changed", "city,country"),
        (2, "unchanged", None),
        (3, "new", None),
        (4, "absent", None),
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("worked"))
    for spec in retail.ALL_TABLES:
        pq.write_table(
            table(spark, spec, ROWS[spec.name]).toArrow(),
            retail.table_path(folder, spec),
        )
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows_and_schema(spark, data_dir, name):
    (expected_schema, *expected_rows), report = EXPECTED[name], all_queries()[name](
        spark, data_dir
    )
    assert (
        report.schema.simpleString()
        == StructType.fromDDL(expected_schema).simpleString()
    )
    assert_rows_equal(report, expected_rows)
