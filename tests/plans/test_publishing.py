"""Tests that the published warehouse and revenue reconciliation read from storage and therefore expose data loss."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.miniature import make_first_batch, make_second_batch
from tests.support.rows import NOW
from tillhouse.plans.publishing import PublishedWarehouse, run_published_reports
from tillhouse.plans.revenue import reconcile_revenue
from tillhouse.plans.star_reports import sales_detail
from tillhouse.plans.warehouse import run_warehouse
from tillhouse.sources.catalog import create_database, create_table_as

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def rewrite_table_files(folder: str, transform) -> None:
    """Apply `transform` to a table's Parquet files in place, bypassing the library."""
    for file in Path(folder).rglob("*.parquet"):
        pq.write_table(transform(pq.ParquetFile(file).read()), file)
        file.with_name(f".{file.name}.crc").unlink()


def drop_order(order_id: int):
    return lambda arrow_table: arrow_table.filter(pc.field("order_id") != order_id)


def test_published_tables_reflect_later_loads_and_deleted_rows(spark, tmp_path):
    def get_row_counts() -> dict:
        reports_df = run_published_reports(spark.newSession(), "published")
        return dict(
            reports_df.where("report = 'tables'")
            .select("group_1", "record_count")
            .collect()
        )

    warehouse = PublishedWarehouse(
        spark, str(tmp_path / "with space and 100%"), "published"
    )
    warehouse.load(make_first_batch(spark), 1, NOW)
    counts = get_row_counts()
    assert len(counts) == 16 and (
        counts["src_orders"],
        counts["dim_customer"],
        counts["vw_sales_detail"],
    ) == (7, 3, 3)
    assert_rows_equal(
        run_published_reports(spark, "published")
        .where("report = 'region_category'")
        .drop("report"),
        [
            ("South", "Stationery", 2, Decimal("12.00"), 2),
            ("South", "Home", 1, Decimal("40.00"), 2),
        ],
    )

    warehouse.load(make_second_batch(spark), 2, NOW)
    rewrite_table_files(warehouse.stg_orders.path, drop_order(102))
    updated_counts = get_row_counts()
    assert [
        updated_counts[name]
        for name in ("src_orders", "stg_orders", "dim_customer", "fct_sales")
    ] == [11, 10, 5, 5]
    assert_rows_equal(
        spark.table("published.vw_sales_detail"), sales_detail(warehouse.star())
    )
    assert warehouse.dim_customer.read(through=1).count() == 3


def test_publish_does_not_overwrite_unrelated_table_with_same_name(spark, target):
    create_database(spark, "occupied")
    create_table_as(spark.range(3), "occupied", "dim_date")
    with pytest.raises(ValueError, match="another table"):
        PublishedWarehouse(spark, target, "occupied").publish()
    assert spark.table("occupied.dim_date").count() == 3


def test_reconciles_all_source_rows_and_marks_deleted_or_modified_rows_as_lost(
    spark, target
):
    sources = make_first_batch(spark)
    sources = replace(
        sources,
        orders=sources.orders.union(sources.orders.where("order_id IN (102, 104)")),
    )
    warehouse = run_warehouse(sources, target, NOW)
    rewrite_table_files(warehouse.rejected_orders.path, drop_order(106))

    def corrupt_order_id(arrow_table):
        return arrow_table.set_column(
            1,
            "order_id",
            pc.if_else(
                pc.equal(arrow_table["order_id"], 103), 999, arrow_table["order_id"]
            ),
        )

    rewrite_table_files(warehouse.fct_sales.path, corrupt_order_id)
    outcomes_df, unmatched_df = reconcile_revenue(warehouse, sources)
    assert_rows_equal(
        outcomes_df,
        [
            (JANUARY, "Loaded", 2, Decimal("52.00")),
            (JANUARY, "Superseded", 1, Decimal("10.00")),
            (JANUARY, "Repeated", 1, Decimal("40.00")),
            (JANUARY, "Invalid quantity", 1, Decimal("10.00")),
            (JANUARY, "Lost", 1, Decimal("10.00")),
            (FEBRUARY, "Lost", 1, Decimal("0.00")),
            (None, "Invalid order date", 2, Decimal("20.00")),
        ],
    )
    assert_rows_equal(
        unmatched_df.select("order_id", "outcome", "row_count"), [(999, "Loaded", 1)]
    )
