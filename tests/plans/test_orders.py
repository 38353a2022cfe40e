"""Tests for quarantining, releasing and correcting orders."""

from datetime import date

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.miniature import make_first_batch, order, make_second_batch, sources
from tests.support.rows import NOW, Stopped, at, table, values
from tillhouse.plans.orders import (
    OrderQuarantine,
    PendingOrderBuffer,
    merge_order_corrections,
)
from tillhouse.sources.batch_inputs import BatchInputChangedError
from tillhouse.sources.retail import SRC_ORDERS


@pytest.mark.parametrize("stopped_table", ["accepted_orders", "rejected_orders"])
def test_rows_are_written_exactly_once_when_customer_arrives_before_retry(
    spark, target, stop_at, stopped_table
):
    batch = make_first_batch(spark)
    quarantine = OrderQuarantine(spark, target)
    stop_at(stopped_table)
    with pytest.raises(Stopped):
        quarantine.load(batch.orders, batch.masters, NOW, 1)
    updated_masters = {
        **batch.masters,
        "customer_id": batch.customers.union(make_second_batch(spark).customers),
    }
    quarantine.load(batch.orders, updated_masters, NOW, 1)
    assert date(2025, 2, 1) in values(quarantine.accepted.read(), "order_date")
    accepted_df, rejected_df = (
        SRC_ORDERS.conform(sink.read())
        for sink in (quarantine.accepted, quarantine.rejected)
    )
    assert_rows_equal(accepted_df.union(rejected_df), batch.orders)


def test_rerunning_committed_batch_with_different_orders_raises(spark, target):
    batch = make_first_batch(spark)
    quarantine = OrderQuarantine(spark, target)
    for orders_df in (batch.orders, batch.orders.orderBy("amount")):
        quarantine.load(orders_df, batch.masters, NOW, 1)
    with pytest.raises(BatchInputChangedError):
        quarantine.load(
            batch.orders.replace("Pending", "Returned"), batch.masters, NOW, 1
        )
    assert (quarantine.accepted.read().count(), quarantine.rejected.read().count()) == (
        4,
        3,
    )


def test_pending_order_is_released_once_when_customer_arrives(spark, target, stop_at):
    orders = [
        order(1),
        order(2, customer=2),
        order(2, customer=2),
        order(3, product=99),
        order(4, quantity=0),
    ]
    master_data = {
        "products": [(10, "Pen", None, None, at(1))],
        "stores": [(20, "Main", None, None, at(5))],
    }
    existing_customer = (1, "Ana", None, None, None, at(1))
    late_customer = (2, "Bo", None, None, None, at(9))
    buffer = PendingOrderBuffer(spark, target)
    buffer.replay(sources(spark, orders, [existing_customer], **master_data))
    assert sorted(values(buffer.waiting.read(), "order_id")) == [2, 3]

    stop_at("waiting_orders/versions")
    with pytest.raises(Stopped):
        buffer.replay(
            sources(spark, [], [existing_customer, late_customer], **master_data)
        )
    buffer.replay(
        sources(spark, orders, [existing_customer, late_customer], **master_data)
    )
    accepted_df = buffer.admitted.read().select(
        "order_id", "rejection_reason", "released_at"
    )
    assert_rows_equal(accepted_df, [(1, None, None), (2, "Customer not found", at(9))])
    assert_rows_equal(
        buffer.waiting.read().select("order_id", "rejection_reason"),
        [(3, "Product not found")],
    )


def test_merging_corrections_is_idempotent_and_independent_of_batch_order(
    spark, tmp_path
):
    expected = [order(1, amount=None, time=at(9)), order(2, status="Returned")]
    batches = [
        [order(1), order(2, status=None)],
        [expected[0], order(2)],
        [expected[1], order(1, time=at(8))],
    ]
    for sequence in ("012", "2101"):
        for index in sequence:
            merged_df = merge_order_corrections(
                table(spark, SRC_ORDERS, batches[int(index)]), f"{tmp_path}/{sequence}"
            )
        assert_rows_equal(merged_df, expected)
