"""Warehouse load tests on the miniature retail dataset: all layers, incremental batches, failures and reruns."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import assert_rows_equal, sorted_rows, get_physical_plan
from tests.support.miniature import make_first_batch, make_second_batch
from tests.support.rows import NOW, Stopped, at, values
from tillhouse.operators.validation import DataQualityError
from tillhouse.plans import star_reports
from tillhouse.plans.audit import REPLAY_MESSAGE
from tillhouse.plans.star import DerivedStarSchema
from tillhouse.plans.warehouse import Warehouse, run_warehouse
from tillhouse.sources.batch_inputs import BatchInputChangedError
from tillhouse.sources.retail import SRC_ORDERS, read_table

AUDIT_COLUMNS = [
    "layer_name",
    "input_count",
    "output_count",
    "rejected_count",
    "status",
]


def snapshot_tables(warehouse: Warehouse) -> dict:
    return {
        name: sorted_rows(table.read())
        for name, table in warehouse.tables().items()
        if table is not warehouse.audit
    }


def get_layer_statuses(warehouse: Warehouse, run_id: int) -> dict:
    return dict(
        warehouse.audit.read_batch(run_id).select("layer_name", "status").collect()
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    return run_warehouse(
        make_first_batch(spark), str(tmp_path_factory.mktemp("one-batch")), NOW
    )


@pytest.fixture(scope="module")
def extended(spark, tmp_path_factory) -> Warehouse:
    warehouse = run_warehouse(
        make_first_batch(spark), str(tmp_path_factory.mktemp("two-batches")), NOW
    )
    warehouse.load(make_second_batch(spark), 2, NOW)
    return warehouse


def test_staging_cleans_and_keeps_every_row(loaded):
    staged_df = loaded.stg_customers.read().select(
        "customer_name", "email", "processed_at"
    )
    duplicate_row = ("Bo Dane", "bo@mail.test", NOW)
    assert_rows_equal(
        staged_df,
        [
            ("Ana Bell", "ana@mail.test", NOW),
            duplicate_row,
            duplicate_row,
            ("Cy East", None, NOW),
        ],
    )


def test_invalid_orders_are_rejected_once_with_raw_values(loaded):
    assert_rows_equal(
        loaded.rejected_orders.read().select(
            "order_id", "order_date", "rejection_reason", "rejected_at"
        ),
        [
            (104, "BAD_DATE", "Invalid order date", NOW),
            (105, "2025-01-08", "Invalid quantity", NOW),
            (106, "2025-01-05", "Customer not found", NOW),
        ],
    )


def test_date_dimension_includes_rejected_order_dates(loaded):
    assert sorted(values(loaded.dim_date.read(), "date_key")) == [
        20250105,
        20250108,
        20250201,
    ]


def test_layers_are_audited_and_reconciled(spark, loaded):
    assert loaded.audit.read().orderBy("audit_id").select(AUDIT_COLUMNS).collect() == [
        ("Source", 7, 7, 0, "SUCCESS"),
        ("Staging", 7, 7, 0, "SUCCESS"),
        ("Rejected", 7, 4, 3, "SUCCESS"),
        ("Dimensions", 7, 6, 0, "SUCCESS"),
        ("Fact", 7, 3, 3, "SUCCESS"),
    ]
    counts = dict(loaded.layer_counts(make_first_batch(spark).orders).collect())
    assert counts == {
        "src_orders": 7,
        "stg_orders": 7,
        "rejected_orders": 3,
        "fct_sales": 3,
    }


def test_registered_views_can_be_queried_with_sql(spark, loaded):
    loaded.register_views()
    join_sql = "fct_sales JOIN dim_product USING (product_key)"
    category_sales_df = spark.sql(
        f"SELECT category, sum(amount) FROM {join_sql} GROUP BY 1"
    )
    assert_rows_equal(
        category_sales_df,
        [("Stationery", Decimal("12.00")), ("Home", Decimal("40.00"))],
    )
    assert_rows_equal(
        spark.sql("SELECT category, sum(amount) FROM vw_sales_detail GROUP BY 1"),
        category_sales_df,
    )


@pytest.mark.parametrize(
    "report",
    [
        star_reports.sales_by_region_category,
        star_reports.sales_by_category,
        star_reports.customer_sales,
        star_reports.top_stores,
        star_reports.repeat_purchase_cohorts,
        lambda star: star_reports.top_recent_customers(star, date(2025, 1, 31)),
        lambda star: star_reports.sales_detail(star).drop("sales_key"),
    ],
)
def test_reports_match_on_stored_and_derived_star_schemas(spark, loaded, report):
    assert_rows_equal(
        report(loaded.star()), report(DerivedStarSchema(make_first_batch(spark)))
    )


def test_recent_customers_report_prunes_partitions(loaded):
    plan = get_physical_plan(
        star_reports.top_recent_customers(loaded.star(), date(2025, 2, 28), months=1)
    )
    assert any(
        "PartitionFilters" in line and ">= 2025-02-01" in line
        for line in plan.splitlines()
    )


def test_incremental_batch_tracks_history_and_preserves_surrogate_keys(extended):
    assert_rows_equal(
        extended.dim_customer.read().select(
            "customer_key", "customer_id", "city", "effective_from", "effective_to"
        ),
        [
            (1, 1, "Avon", at(1), at(20)),
            (2, 2, "Brée", at(2), None),
            (3, 3, "Cole", at(1), None),
            (4, 1, "Cole", at(20), None),
            (5, 4, None, at(20), None),
        ],
    )
    prices_df = extended.dim_product.read().select("product_key", "product_id", "price")
    assert_rows_equal(
        prices_df,
        [(1, 10, Decimal("9.50")), (2, 11, Decimal("20.00")), (3, 9, Decimal("4.00"))],
    )
    assert sorted(values(extended.rejected_orders.read(), "rejection_id")) == [
        1,
        2,
        3,
        4,
    ]


def test_incremental_batch_inserts_only_new_orders(extended):
    facts_df = extended.fct_sales.read().selectExpr(
        "sales_key", "order_id", "customer_key", "int(amount)"
    )
    assert_rows_equal(
        facts_df,
        [
            (1, 101, 1, 12),
            (2, 102, 2, 40),
            (3, 103, 3, 0),
            (4, 100, 4, 10),
            (5, 107, 5, 10),
        ],
    )


def test_sales_detail_excludes_expired_dimension_versions_by_default(extended):
    assert sorted(values(star_reports.sales_detail(extended.star()), "order_id")) == [
        100,
        102,
        103,
        107,
    ]
    assert star_reports.sales_detail(extended.star(), current_only=False).count() == 5


def test_null_email_is_the_only_constraint_violation(extended):
    assert_rows_equal(
        extended.integrity_report().where("violations > 0"),
        [("dim_customer", "email", "not_null", 1, 5)],
    )


def test_batch_resumed_after_layer_failures_matches_uninterrupted_load(
    spark, target, extended, stop_at
):
    warehouse = run_warehouse(make_first_batch(spark), target, NOW)
    failure_cases = {
        "stg_products": {"Staging": "FAILED", "Dimensions": "PARTIAL"},
        "dim_product/versions": {"Dimensions": "FAILED"},
        "fct_sales": {"Fact": "FAILED"},
    }
    for run_id, (failing_table, expected_statuses) in enumerate(
        failure_cases.items(), start=2
    ):
        stop_at(failing_table)
        with pytest.raises(Stopped):
            warehouse.load(make_second_batch(spark), 2, NOW)
        statuses = get_layer_statuses(warehouse, run_id)
        assert {
            layer: status for layer, status in statuses.items() if status != "SUCCESS"
        } == expected_statuses
        assert warehouse.star().customers.count() == 3
    with pytest.raises(ValueError, match="Batch 2 is the next"):
        warehouse.load(make_second_batch(spark), 3, NOW)

    warehouse.load(make_second_batch(spark), 2, NOW)
    warehouse.load(make_first_batch(spark), 1, at(31))
    assert snapshot_tables(warehouse) == snapshot_tables(extended)
    assert_rows_equal(
        warehouse.audit.read_batch(5).select(AUDIT_COLUMNS),
        extended.audit.read_batch(2).select(AUDIT_COLUMNS),
    )
    assert sorted(values(warehouse.audit.read(), "audit_id")) == list(range(1, 27))


def test_committed_batch_rejects_changed_input_and_audits_identical_input_as_replay(
    spark, target
):
    warehouse = run_warehouse(make_first_batch(spark), target, NOW)
    initial_snapshot = snapshot_tables(warehouse)
    with pytest.raises(BatchInputChangedError):
        run_warehouse(make_second_batch(spark), target, NOW)
    assert warehouse.audit.read_batch(2).select(AUDIT_COLUMNS).collect() == [
        ("Source", 4, 0, 0, "FAILED")
    ]
    run_warehouse(make_first_batch(spark), target, NOW)
    assert [
        values(warehouse.audit.read_batch(run_id), "comments") for run_id in (1, 3)
    ] == [[None] * 5, [REPLAY_MESSAGE] * 5]
    assert snapshot_tables(warehouse) == initial_snapshot


def test_source_with_missing_column_is_rejected_and_audited(spark, target):
    sources = make_first_batch(spark)
    with pytest.raises(DataQualityError, match="region"):
        run_warehouse(
            replace(sources, stores=sources.stores.drop("region")), target, NOW
        )
    assert get_layer_statuses(Warehouse(spark, target), 1) == {"Source": "FAILED"}
    assert not any(snapshot_tables(Warehouse(spark, target)).values())


def test_source_read_error_is_audited_and_propagated(spark, tmp_path, target):
    # The corrupt file is synthetic.
    (tmp_path / "src_orders.parquet").write_bytes(b"not a Parquet file")
    corrupt_sources = replace(
        make_first_batch(spark), orders=read_table(spark, str(tmp_path), SRC_ORDERS)
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_warehouse(corrupt_sources, target, NOW)
    assert get_layer_statuses(Warehouse(spark, target), 1) == {"Source": "FAILED"}
