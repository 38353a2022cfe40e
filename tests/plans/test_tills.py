"""Tests for the point-of-sale (POS) feed's star schema load and type conversion checks."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import NOW, Stopped, at, table, values
from tillhouse.plans.tills import TILL_PRODUCT, TillStarSchema, convert_deliveries
from tillhouse.sources.retail import POS_LINES


def make_pos_line(**overrides) -> tuple:
    defaults = {
        "order_date": "2025-01-01",
        "customer_id": "C1",
        "product_id": "P1",
        "store_id": "S1",
        "load_date": at(2),
    }
    defaults |= {"category": "Home", "quantity": "2", "unit_price": "1.505"}
    return tuple((defaults | overrides).get(name) for name in POS_LINES.columns)


def test_lines_are_loaded_exactly_once_across_retries_and_incremental_loads(
    spark, target, stop_at
):
    initial_lines = [
        make_pos_line(),
        make_pos_line(),
        make_pos_line(quantity="two"),
        make_pos_line(store_id=None),
    ]
    all_lines = [
        *initial_lines,
        make_pos_line(),
        make_pos_line(category="Toys", load_date=at(3)),
        make_pos_line(product_id="P0", load_date=at(3)),
    ]
    star_schema = TillStarSchema(spark, target)
    stop_at("fact_sales")
    with pytest.raises(Stopped):
        star_schema.load(table(spark, POS_LINES, initial_lines), NOW)
    star_schema.load(table(spark, POS_LINES, initial_lines), NOW)
    assert star_schema.facts.read().count() == 2

    star_schema.load(table(spark, POS_LINES, all_lines), NOW)
    sales_df = star_schema.sales().select("sales_key", "category", "sales_amount")
    assert_rows_equal(sales_df, [(key, "Home", Decimal("3.02")) for key in range(1, 6)])
    assert_rows_equal(
        star_schema.members[TILL_PRODUCT].read().select("product_key", "product_id"),
        [(1, "P1"), (2, "P0")],
    )
    assert sorted(values(star_schema.unconverted.read(), "rejection_reason")) == [
        "Invalid quantity",
        "Missing store_id",
    ]
    assert_rows_equal(star_schema.staging.read(), all_lines)


def test_failed_delivery_writes_no_lines(spark, target):
    lines = [
        make_pos_line(),
        make_pos_line(quantity=None),
        make_pos_line(store_id=None),
        make_pos_line(store_id=None, unit_price="12,50"),
    ]
    report_df = convert_deliveries(table(spark, POS_LINES, lines), target)
    status_df = report_df.select("store_id", "load_status", "bad_column", "bad_value")
    assert_rows_equal(
        status_df,
        [("S1", "SUCCESS", None, None), (None, "FAILED", "unit_price", "12,50")],
    )
    written_df = spark.read.parquet(f"{target}/lines").select(
        "store_id", "order_date", "quantity"
    )
    assert_rows_equal(
        written_df, [("S1", date(2025, 1, 1), 2), ("S1", date(2025, 1, 1), None)]
    )
