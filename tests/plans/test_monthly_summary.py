"""Tests for full builds and incremental refreshes of the monthly summary."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import NOW, Stopped, at, table, values
from tillhouse.plans.monthly_summary import (
    MONTHLY_TOTALS,
    build_monthly_summary,
    refresh_monthly_summary,
)
from tillhouse.plans.order_reports import monthly_sales_summary
from tillhouse.sources.catalog import scan_table
from tillhouse.sources.retail import ORDER_ITEMS, SHOP_CUSTOMERS, SHOP_ORDERS, Shop
from tillhouse.sources.tables import UpsertTable


def make_order_header(order_id, month, updated_day, status="Completed", customer=1):
    return order_id, customer, date(2024, month, 15), status, at(updated_day)


def make_shop(spark, headers) -> Shop:
    items = [(order_id, 1, 2, Decimal("5.00")) for order_id in (1, 2, 3)] + [
        (4, 1, None, Decimal("5.00"))
    ]
    customers_df = table(spark, SHOP_CUSTOMERS, [(1, "Ana", None)])
    return Shop(
        table(spark, SHOP_ORDERS, headers),
        customers_df,
        table(spark, ORDER_ITEMS, items),
    )


def test_full_build_reports_quality_issues_and_overwrites_previous_build(spark, target):
    build_monthly_summary(
        make_shop(spark, [make_order_header(3, 6, 1)]), "summary_tests", NOW, target
    )
    headers = [
        make_order_header(1, 1, 1),
        make_order_header(1, 1, 1),
        make_order_header(2, 1, 1, customer=None),
    ]
    summary_df = build_monthly_summary(
        make_shop(spark, headers), "summary_tests", NOW, target
    )
    assert_rows_equal(summary_df, [(date(2024, 1, 1), None, 1, Decimal("10.00"))])
    assert values(
        scan_table(spark, "summary_tests", "orders_missing_customer"), "order_id"
    ) == [2]
    assert_rows_equal(scan_table(spark, "summary_tests", "repeated_orders"), [(1, 2)])


def test_full_build_overwrites_files_not_registered_in_catalog(spark, target):
    build_monthly_summary(
        make_shop(spark, [make_order_header(3, 6, 1)]), "earlier_session", NOW, target
    )
    summary_df = build_monthly_summary(
        make_shop(spark, [make_order_header(1, 1, 1)]), "later_session", NOW, target
    )
    assert values(summary_df, "sales_month") == [date(2024, 1, 1)]


def test_refresh_rewrites_only_affected_months_even_after_failure(
    spark, target, stop_at
):
    history = [
        make_order_header(1, 1, 1),
        make_order_header(2, 2, 1),
        make_order_header(4, 2, 1),
        make_order_header(3, 3, 1),
    ]
    # Move January's only order to April and cancel February's only order with a non-null total.
    updates = [
        make_order_header(1, 4, 2),
        make_order_header(2, 2, 2, status="Cancelled"),
    ]
    refresh_monthly_summary(make_shop(spark, history), "stopped_refresh", target)
    stop_at("monthly_sales_totals/versions")
    with pytest.raises(Stopped):
        refresh_monthly_summary(make_shop(spark, updates), "stopped_refresh")

    summary_df = refresh_monthly_summary(make_shop(spark, updates), "stopped_refresh")
    assert_rows_equal(
        summary_df, monthly_sales_summary(make_shop(spark, history + updates))
    )
    assert_rows_equal(
        summary_df.selectExpr("month(sales_month)", "int(total_sales)"),
        [(2, None), (3, 10), (4, 10)],
    )
    rewritten_df = UpsertTable(spark, target, MONTHLY_TOTALS).read_batch(2)
    assert sorted(month.month for month in values(rewritten_df, "sales_month")) == [
        2,
        4,
    ]


def test_refreshes_update_built_table_and_rebuild_overwrites_them(spark, target):
    def read_published_summary():
        return spark.newSession().table("shared_summary.monthly_sales_summary")

    headers = [
        make_order_header(1, 1, 1),
        make_order_header(2, 2, 1),
        make_order_header(3, 3, 1),
    ]
    build_monthly_summary(make_shop(spark, headers), "shared_summary", NOW, target)
    january_files = {
        file for file in read_published_summary().inputFiles() if "=202401/" in file
    }
    for day in range(2, 14):
        headers.append(make_order_header(2 + day % 2, 2 + day % 5, day))
        refresh_monthly_summary(make_shop(spark, headers[-1:]), "shared_summary")
    assert_rows_equal(
        read_published_summary(), monthly_sales_summary(make_shop(spark, headers))
    )
    assert january_files and january_files < set(read_published_summary().inputFiles())

    build_monthly_summary(
        make_shop(spark, [make_order_header(2, 9, 1)]), "shared_summary", NOW
    )
    refresh_monthly_summary(
        make_shop(spark, [make_order_header(3, 9, 1)]), "shared_summary"
    )
    assert_rows_equal(
        read_published_summary(), [(date(2024, 9, 1), None, 2, Decimal("20.00"))]
    )
