"""Tests that dimension and surrogate key loads are idempotent and preserve existing data."""

from datetime import date

import pytest

from tests.support.compare import assert_rows_equal, sorted_rows
from tests.support.miniature import order
from tests.support.rows import Stopped, at, table, values
from tillhouse.plans.customers import (
    STALE_CHANGES,
    load_current_customers,
    load_customer_cities,
    load_customer_history,
)
from tillhouse.plans.orders import assign_order_keys
from tillhouse.plans.warehouse import DIM_DATE, extend_calendar
from tillhouse.sources.retail import SRC_CUSTOMERS, SRC_ORDERS
from tillhouse.sources.tables import AppendTable


def make_customer_changes(spark, *changes):
    rows = [
        (customer_id, "Ana", None, city, None, at(day))
        for customer_id, city, day in changes
    ]
    return table(spark, SRC_CUSTOMERS, rows)


@pytest.mark.parametrize(
    "load", [load_current_customers, load_customer_history, load_customer_cities]
)
def test_customer_loads_are_resumable_and_idempotent(spark, tmp_path, stop_at, load):
    first_df = make_customer_changes(
        spark, (2, "Avon", 1), (2, "Brée", 2), (2, "Brée", 3), (3, "Avon", 1)
    )
    second_df = make_customer_changes(
        spark, (2, None, 5), (2, "Avon", 6), (1, "Cole", 5), (3, "Avon", 5)
    )
    load(first_df, f"{tmp_path}/plain")
    expected = sorted_rows(load(second_df, f"{tmp_path}/plain"))

    load(first_df, f"{tmp_path}/troubled")
    stop_at("/versions")
    with pytest.raises(Stopped):
        load(second_df, f"{tmp_path}/troubled")
    for batch_df in (second_df, second_df, first_df):
        assert_rows_equal(load(batch_df, f"{tmp_path}/troubled"), expected)


def test_stale_changes_are_quarantined_once(spark, target):
    load_customer_history(make_customer_changes(spark, (1, "Avon", 5)), target)
    late_df = make_customer_changes(
        spark, (1, "Brée", 3), (1, "Cole", 5), (1, "Dale", 7)
    )
    load_customer_history(late_df, target)
    history_df = load_customer_history(late_df, target).select(
        "customer_key", "city", "effective_to"
    )
    assert_rows_equal(history_df, [(1, "Avon", at(7)), (2, "Dale", None)])
    assert sorted(values(AppendTable(spark, target, STALE_CHANGES).read(), "city")) == [
        "Brée",
        "Cole",
    ]


def test_quarantines_late_revert_to_stored_value_but_not_replayed_changes(
    spark, target
):
    applied_df = make_customer_changes(spark, (1, "Avon", 1), (1, "Brée", 10))
    late_df = make_customer_changes(
        spark, (1, "Cole", 5), (1, "Avon", 7), (1, "Avon", 7)
    ).replace("Ana", " Ana ")
    for batch_df in (applied_df, late_df, applied_df, late_df):
        assert load_customer_history(batch_df, target).count() == 2
    assert_rows_equal(
        AppendTable(spark, target, STALE_CHANGES).read(), late_df.distinct()
    )


def test_unknown_member_is_not_duplicated_across_loads(spark, target):
    load_current_customers(
        make_customer_changes(spark, (5, "Avon", 1)), target, unknown_member=True
    )
    dim_df = load_current_customers(
        make_customer_changes(spark, (4, "Avon", 2)), target, unknown_member=True
    )
    assert_rows_equal(
        dim_df.select(dim_df.columns[:3]),
        [(-1, None, "Unknown"), (1, 5, "Ana"), (2, 4, "Ana")],
    )


def test_order_surrogate_keys_are_assigned_once(spark, target):
    for order_ids in ([7, 5, 7], [1, 5], [1, 5]):
        keys_df = assign_order_keys(
            table(spark, SRC_ORDERS, [order(order_id) for order_id in order_ids]),
            target,
        )
    assert_rows_equal(keys_df, [(5, 1, 1), (7, 2, 1), (1, 3, 2)])


def test_extend_calendar_appends_only_new_dates(spark, target):
    dim_date = AppendTable(spark, target, DIM_DATE)
    for days in (["2024-02-29"], ["2024-02-29", "2025-10-01", "2025-02-29"]):
        extend_calendar(
            dim_date, table(spark, SRC_ORDERS, [order(1, day=day) for day in days])
        )
    assert_rows_equal(
        dim_date.read_batch(2),
        [(20251001, date(2025, 10, 1), 2025, 4, 10, 1, "October")],
    )
