"""Tests that streaming jobs match batch results despite out-of-order input and mid-run failures."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.rows import make_lake_objects_df
from tillhouse.queries.plain_sql import load_plain_sql
from tillhouse.sources.retail import (
    LAKE_OBJECTS,
    SALES_FEED,
    SRC_CUSTOMERS,
    SRC_ORDERS,
    Sources,
    table_path,
)
from tillhouse.streaming.batches import read_parquet_stream
from tillhouse.streaming.customers import CustomerHistory
from tillhouse.streaming.orders import OrderValidator, StoreDailySales
from tillhouse.streaming.sales import (
    CuratedZone,
    QualityMonitor,
    ingest_new_sales_files,
)

# Job name -> (job class, input table spec, last table written in each micro-batch).
JOBS = {
    "raw_to_curated_stream": (CuratedZone, LAKE_OBJECTS, "sales_quarantine"),
    "stream_order_validation": (OrderValidator, SRC_ORDERS, "accepted_orders"),
    "stream_customer_history": (
        CustomerHistory,
        SRC_CUSTOMERS,
        "customer_history/versions",
    ),
    "stream_store_daily_sales": (
        StoreDailySales,
        SRC_ORDERS,
        "store_daily_sales/versions",
    ),
    "stream_quality_monitor": (QualityMonitor, SALES_FEED, "file_quality/versions"),
}


@pytest.mark.parametrize("name", JOBS)
def test_output_is_independent_of_arrival_order_batching_and_restarts(
    spark, awkward_tables, tmp_path, target, stop_at, name
):
    job_cls, spec, last_table = JOBS[name]
    rows = pq.read_table(table_path(awkward_tables, spec))
    input_dir = tmp_path / "inbox"
    shuffled_indices = random.Random(7).sample(range(len(rows)), len(rows))
    extra_args = (
        [lambda: Sources.read(spark, awkward_tables).masters]
        if job_cls is OrderValidator
        else []
    )
    input_dir.mkdir()

    def write_and_run(*parts: int) -> None:
        for part in parts:
            pq.write_table(
                rows.take(shuffled_indices[part::3]),
                input_dir / f"delivery{part}.parquet",
            )
        job_cls(spark, target).start(
            read_parquet_stream(spark, str(input_dir), spec, files_per_batch=1),
            *extra_args,
        ).awaitTermination()

    write_and_run(0)
    stop_at(last_table)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        write_and_run(1)
    # Fail after the micro-batch is fully written but before Spark commits it to the checkpoint.
    stop_at(last_table, after_writing=True)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        write_and_run()
    write_and_run(2)

    files_before_rerun = set(Path(target).rglob("*.parquet"))
    write_and_run()
    assert set(Path(target).rglob("*.parquet")) == files_before_rerun
    assert_matches_sql(
        job_cls(spark, target).read(), awkward_tables, load_plain_sql(name)
    )


def test_running_stream_quarantines_invalid_records_with_reasons(
    spark, tmp_path, target
):
    # The invalid records are synthetic.
    body = b"OrderId,OrderDate,Amount\n1,2025-01-01,0\nx,2025-01-01,1\n2,soon,1\n3,01/02/2025,-1\n4\n"
    make_lake_objects_df(
        spark, {"raw/sales/a.csv": body, "raw/sales/b.csv": b"\xff"}
    ).write.parquet(f"{tmp_path}/inbox")
    zone = CuratedZone(spark, target)
    query = zone.start(
        read_parquet_stream(spark, f"{tmp_path}/inbox", LAKE_OBJECTS), every="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert zone.read().count() == 1
    assert_rows_equal(
        zone.quarantine.read().drop("object_key"),
        [
            (2, "Invalid order id", "x,2025-01-01,1"),
            (3, "Invalid order date", "2,soon,1"),
            (4, "Invalid amount", "3,01/02/2025,-1"),
            (5, "Wrong number of fields", "4"),
            (None, "Not UTF-8 text", None),
        ],
    )


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, target):
    landing_dir = tmp_path / "landing"
    for order_id, key in enumerate(["north/_a.csv", ".south/day 2/b.csv"]):
        (landing_dir / key).parent.mkdir(parents=True)
        (landing_dir / key).write_text(
            f"OrderId,OrderDate,Amount\n{order_id},2025-01-01,5\n"
        )
        curated_df = ingest_new_sales_files(spark, str(landing_dir), target)
    assert_rows_equal(
        curated_df.select("object_key", "order_id"),
        [("north/_a.csv", 0), (".south/day 2/b.csv", 1)],
    )
    (landing_dir / "empty.csv").touch()
    assert ingest_new_sales_files(spark, str(landing_dir), target).count() == 2
    assert_rows_equal(
        CuratedZone(spark, target).quarantine.read(),
        [("empty.csv", None, "No header", None)],
    )
