"""Tests that order loads and reconciliation minimize full-row shuffles and stay correct with skewed or null keys."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.miniature import make_first_batch, order
from tests.support.rows import at, table
from tillhouse.operators import numbering
from tillhouse.operators.dimensions import load_fact
from tillhouse.operators.joins import hot_keys
from tillhouse.plans.orders import (
    REJECTED_ORDERS,
    prepare_orders_for_validation,
    rejection_reason,
)
from tillhouse.plans.revenue import reconcile_revenue
from tillhouse.plans.warehouse import FCT_SALES
from tillhouse.runtime import checkpointed, materialized
from tillhouse.sources.retail import SRC_ORDERS

JANUARY = date(2025, 1, 1)


def count_shuffles(df: DataFrame) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning") + plan.count(
        "Exchange rangepartitioning"
    )


def make_fact_row(order_id, customer_key=71, customer_id=1, amount="10.00"):
    return (
        1,
        order_id,
        customer_key,
        81,
        91,
        20250105,
        1,
        Decimal(amount),
        "Completed",
        customer_id,
        JANUARY,
    )


def make_stub_warehouse(spark, fact_rows: list[tuple]) -> SimpleNamespace:
    """Return a stub warehouse with the given fact rows and no rejected orders."""
    star_schema = SimpleNamespace(
        sales=table(spark, FCT_SALES, fact_rows),
        customers=table(
            spark,
            "customer_key bigint, customer_id bigint",
            [(71, 1), (72, 2), (73, 3)],
        ),
        products=table(spark, "product_key bigint, product_id bigint", [(81, 10)]),
        stores=table(spark, "store_key bigint, store_id bigint", [(91, 20)]),
    )
    rejected_orders = SimpleNamespace(read=lambda: REJECTED_ORDERS.empty(spark))
    return SimpleNamespace(star=lambda: star_schema, rejected_orders=rejected_orders)


def test_validation_against_large_lookup_does_not_shuffle_or_copy_orders(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    rows = [
        order(1),
        order(2, customer=-5),
        order(3, customer=None),
        order(4, customer=-5),
        order(5, product=99),
    ]
    orders_df = materialized(table(session, SRC_ORDERS, rows), "orders")
    lookup_sizes = {"customer_id": 20_000, "product_id": 30, "store_id": 30}
    prepared_df = prepare_orders_for_validation(
        orders_df,
        {key: session.range(size).toDF(key) for key, size in lookup_sizes.items()},
    )

    assert count_shuffles(prepared_df) == 0 and set(orders_df.inputFiles()) <= set(
        prepared_df.inputFiles()
    )
    assert_rows_equal(
        prepared_df.select("order_id", rejection_reason().alias("reason")),
        [
            (1, None),
            *((order_id, "Customer not found") for order_id in (2, 3, 4)),
            (5, "Product not found"),
        ],
    )


@pytest.mark.parametrize(
    ("states_of_one_order", "expected_shuffles"), [(1, 1), (5000, 2)]
)
def test_load_fact_deduplicates_and_assigns_keys_in_one_shuffle_unless_skewed(
    spark, monkeypatch, states_of_one_order, expected_shuffles
):
    shuffle_counts = []

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        if "ticket" in df.columns:
            shuffle_counts.append(count_shuffles(df))
        return checkpointed(df)

    monkeypatch.setattr(numbering, "checkpointed", checkpoint_spy)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    versions = [
        (ticket, updated_at)
        for ticket in (*range(200, 0, -1), None)
        for updated_at in (2, 1)
    ]
    versions += [(201, updated_at) for updated_at in range(states_of_one_order)]
    existing_df = table(session, "ticket int, sales_key bigint", [(1, 40)])
    new_facts_df = load_fact(
        existing_df,
        table(session, "ticket int, updated_at int", versions),
        "ticket",
        "sales_key",
    )

    assert shuffle_counts == [expected_shuffles]
    assert_rows_equal(
        new_facts_df,
        [
            (None, 2, 41),
            *((ticket, 2, ticket + 40) for ticket in range(2, 201)),
            (*versions[-1], 241),
        ],
    )


@pytest.mark.parametrize("earlier_states", [1, 5000])
def test_reconciliation_reuses_one_comparison_for_outcomes_and_unmatched_rows(
    spark, earlier_states
):
    orders = [
        order(None),
        order(None, time=at(4)),
        order(0),
        order(0),
        order(1),
        order(2),
        order(3),
        order(4),
    ]
    orders += [order(5), order(6, customer=3), order(7)]
    orders += [
        order(1, quantity=2 + version, amount="1.00", time=at(4))
        for version in range(earlier_states)
    ]
    sources = replace(make_first_batch(spark), orders=table(spark, SRC_ORDERS, orders))
    # Injected errors: a duplicate fact row, three wrong customer keys, a wrong customer ID and a wrong amount.
    fact_rows = [
        make_fact_row(None),
        make_fact_row(0),
        make_fact_row(1),
        make_fact_row(1),
        make_fact_row(2, 72),
        make_fact_row(3, None),
        make_fact_row(4, 99),
        make_fact_row(5, customer_id=2),
    ]
    fact_rows += [make_fact_row(6, 73, 3), make_fact_row(7, amount="11.00")]
    outcomes_df, unmatched_df = reconcile_revenue(
        make_stub_warehouse(spark, fact_rows), sources
    )

    assert hot_keys(sources.orders, "order_id") == ([1] if earlier_states > 1 else [])
    shuffle_counts = count_shuffles(outcomes_df), count_shuffles(unmatched_df)
    assert_rows_equal(
        outcomes_df,
        [
            (JANUARY, "Loaded", 5, Decimal("50.00")),
            (JANUARY, "Lost", 4, Decimal("40.00")),
            (JANUARY, "Repeated", 1, Decimal("10.00")),
            (
                JANUARY,
                "Superseded",
                1 + earlier_states,
                Decimal("10.00") + earlier_states,
            ),
        ],
    )
    assert_rows_equal(
        unmatched_df.select("order_id", "customer_id", "row_count"),
        [(1, 1, 1), (2, 2, 1), (3, None, 1), (4, None, 1), (7, 1, 1)],
    )
    assert unmatched_df.columns == [*SRC_ORDERS.columns, "outcome", "row_count"]
    assert shuffle_counts == (0, 0)
