"""Tests for the files written by the sales cleaning and export jobs. The input data is synthetic."""

import logging
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import at, read_csv_rows, make_lake_objects_df, table
from tillhouse.operators.validation import DataQualityError
from tillhouse.plans.feed_reports import export_sorted
from tillhouse.plans.sales_cleaning import (
    DAILY_SALES_CONTRACT,
    bronze_to_silver,
    load_gold,
    load_silver,
    run_sales_etl,
)
from tillhouse.sources.retail import SALES_FEED, read_table

SALES_SCHEMA = "row_no bigint, order_id bigint, customer_id bigint, order_date string, amount string"


def test_bronze_to_silver_applies_options_and_logs_status(
    spark, tmp_path, target, caplog
):
    caplog.set_level(logging.INFO, "tillhouse")
    (tmp_path / "bronze.csv").write_text("OrderId,Amount\n1,10.0\n1,10.0\n1,10\n2,5\n")
    bronze_to_silver(spark, str(tmp_path / "bronze.csv"), target)
    bronze_to_silver(
        spark, str(tmp_path / "bronze.csv"), target, minimum_amount=5, tax_percent=10
    )
    assert (
        read_csv_rows(target)
        == [{"OrderId": "1", "amount": "10.00", "tax_amount": "1.0000"}] * 2
    )
    assert (
        "Bronze to silver started" in caplog.text
        and "Bronze to silver succeeded" in caplog.text
    )

    with pytest.raises(ValueError, match="lies in the target"):
        bronze_to_silver(spark, target, target)
    assert "Bronze to silver failed" in caplog.text and len(read_csv_rows(target)) == 2


def test_sales_etl_keeps_first_occurrence_and_reports_missing_columns(spark, target):
    csv_contents = {
        "a.csv": b"Amount,OrderId,CustomerId\n-1,1,9\n5,2,9\n",
        "b.csv": b"OrderId,CustomerId,Amount\n1,9,7\n2,9,7\n",
        "c.csv": b"OrderId,Total\n3,1\n",
    }
    run_sales_etl(spark, make_lake_objects_df(spark, csv_contents), target)
    assert [
        (row["order_id"], row["tax_amount"]) for row in read_csv_rows(f"{target}/sales")
    ] == [("2", "0.9000")]
    rejected_df = spark.read.parquet(f"{target}/set_aside").select(
        "object_key", "reason"
    )
    assert_rows_equal(
        rejected_df, [("c.csv", "Missing required columns: CustomerId, Amount")]
    )


def test_load_silver_writes_nothing_when_required_columns_are_missing(spark, target):
    with pytest.raises(DataQualityError, match="customer_id, amount"):
        load_silver(
            table(spark, SALES_SCHEMA, []).drop("amount", "customer_id"),
            DAILY_SALES_CONTRACT,
            target,
        )
    assert not Path(target).exists()


def test_load_gold_idempotently_splits_input_into_valid_rows_and_exceptions(
    spark, target
):
    rows = [
        (1, 1, 9, "13/02/2025", " 10 "),
        (2, 2, 9, "2025-01-01", "0"),
        (3, 2, None, "2025-01-01", "4"),
    ]
    for _ in range(2):
        gold_df = load_gold(table(spark, SALES_SCHEMA, rows), target)
    assert_rows_equal(
        gold_df.select("order_date", "city", "net_amount"),
        [(date(2025, 2, 13), None, Decimal("8.2"))],
    )
    expected_exceptions = [
        (*rows[1], "amount_not_positive"),
        (*rows[2], "duplicate_order_id,missing_customer_id"),
    ]
    assert_rows_equal(spark.read.parquet(f"{target}/exceptions"), expected_exceptions)
    violation_counts = dict(
        spark.read.parquet(f"{target}/rule_counts")
        .select("rule", "broken_rows")
        .collect()
    )
    assert (
        violation_counts["duplicate_order_id"],
        violation_counts["missing_order_id"],
        len(violation_counts),
    ) == (1, 0, 6)


def test_export_is_globally_sorted_when_read_in_filename_order(
    spark, awkward_tables, target, as_if_large
):
    feed_df = read_table(spark, awkward_tables, SALES_FEED)
    export_sorted(feed_df, target)
    assert len(list(Path(target).glob("*.csv"))) > 1
    assert [int(row["sort_position"]) for row in read_csv_rows(target)] == list(
        range(1, feed_df.count() + 1)
    )
