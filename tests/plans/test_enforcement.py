"""Tests for constraint enforcement and violation reporting in staging tables. The invalid data is synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.miniature import make_first_batch, make_second_batch
from tests.support.rows import NOW, Stopped, at, table
from tillhouse.plans import enforced_staging
from tillhouse.plans.enforced_staging import enforced_insert, load_enforced_staging
from tillhouse.sources.catalog import create_database, table_append
from tillhouse.specs import TableSpec, required


def test_each_row_is_inserted_or_rejected_with_violated_constraint(spark, target):
    first_batch = make_first_batch(spark)
    with_duplicates_df = first_batch.orders.union(
        first_batch.orders.where("order_id = 102")
    )
    load_enforced_staging(
        replace(first_batch, orders=with_duplicates_df), "enforced", at(10), target
    )
    orders_df = load_enforced_staging(make_second_batch(spark), "enforced", at(30))
    assert_rows_equal(
        orders_df.selectExpr("order_id", "int(amount)", "processed_at"),
        [(101, 12, at(10)), (102, 40, at(10)), (100, 10, at(30)), (107, 10, at(30))],
    )
    assert_rows_equal(
        spark.table("enforced.stg_orders_refused").select(
            "order_id", "broken_constraint"
        ),
        [
            *((order_id, "primary_key(order_id)") for order_id in (101, 101, 102)),
            *((order_id, "foreign_key(customer_id)") for order_id in (103, 106)),
            (104, "type(order_date)"),
            (105, "not_null(quantity)"),
            (108, "foreign_key(store_id)"),
        ],
    )
    customer_df = spark.table("enforced.stg_customers").where("customer_id = 1")
    assert_rows_equal(
        customer_df.select("customer_name", "email", "city"),
        [("Ana Bell", "ana@mail.test", "Avon")],
    )
    assert (
        spark.table("enforced.stg_customers_refused")
        .where("customer_name = 'Bo Dane '")
        .count()
        == 1
    )
    assert (
        load_enforced_staging(first_batch, "enforced", NOW, recreate=True).count() == 2
    )


def test_retry_after_failure_does_not_duplicate_rejected_rows(
    spark, target, monkeypatch
):
    spec = TableSpec(
        "tills",
        required(till_id="bigint", updated_at="timestamp_ntz"),
        primary_key=("till_id",),
    )
    source_df = table(spark, spec, [(1, at(1)), (1, at(2)), (2, None)])
    pending_errors = [Stopped("tills")]

    def fail_first_insert(df, database, table_spec, *args):
        if table_spec is spec and pending_errors:
            raise pending_errors.pop()
        return table_append(df, database, table_spec, *args)

    def assert_loaded_once():
        assert_rows_equal(
            enforced_insert(source_df, "repeated", spec, NOW), [(1, at(2))]
        )
        assert_rows_equal(
            spark.table("repeated.tills_refused").select(*spec.columns),
            [(1, at(1)), (2, None)],
        )

    monkeypatch.setattr(enforced_staging, "table_append", fail_first_insert)
    create_database(spark, "repeated", target)
    with pytest.raises(Stopped):
        enforced_insert(source_df, "repeated", spec, NOW)
    assert_loaded_once()
    assert_loaded_once()
    assert enforced_insert(
        source_df.limit(0), "repeated", spec, NOW, recreate=True
    ).isEmpty()
    assert_loaded_once()
