"""Test that approximate profiles stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support.compare import get_physical_plan
from tillhouse.operators.sketches import frequent_keys
from tillhouse.queries.profiling import (
    approx_amount_quantiles,
    approx_distinct_profile,
    approx_hot_keys,
)
from tillhouse.queries.quality import standardize_sales_values


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, sample_data, awkward_tables, empty_tables) -> str:
    return {
        "large": str(sample_data / "sf0.1"),
        "awkward": awkward_tables,
        "empty": empty_tables,
    }[request.param]


def read_column_values(data_dir: str, table_name: str, column_name: str) -> list:
    return pq.read_table(f"{data_dir}/{table_name}.parquet", columns=[column_name])[
        column_name
    ].to_pylist()


def assert_heavy_hitters(heavy_hitters: list, column_values: list) -> None:
    counts = Counter(value for value in column_values if value is not None)
    total = len(column_values)
    assert {value for value, count in counts.items() if count >= 0.01 * total} <= {
        row.key_value for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert row.total_rows == total and counts[row.key_value] >= 0.005 * total
        assert abs(row.approx_count - counts[row.key_value]) <= 0.0025 * total


def test_distinct_counts(spark, data_dir):
    profile = approx_distinct_profile(spark, data_dir).collect()
    assert len(profile) == 35
    for row in profile:
        column_values = read_column_values(data_dir, row.table_name, row.column_name)
        exact_distinct = len(set(column_values) - {None})
        assert (row.row_count, row.null_count) == (
            len(column_values),
            column_values.count(None),
        )
        assert abs(row.approx_distinct - exact_distinct) <= 0.05 * exact_distinct


def test_quantiles(spark, data_dir):
    city_by_row = dict(
        zip(
            read_column_values(data_dir, "sales_feed", "row_no"),
            read_column_values(data_dir, "sales_feed", "city"),
        )
    )
    typed_df = standardize_sales_values(spark, data_dir)
    amounts_by_city = defaultdict(list)
    for row_no, amount in (
        typed_df.select("row_no", "amount").dropna().sort("amount").collect()
    ):
        amounts_by_city[city_by_row[row_no]].append(amount)
    amounts_by_city.pop(None, None)

    estimates = approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(amounts_by_city)
    for city, percentile, count, estimate in estimates:
        min_rank = bisect_left(amounts_by_city[city], estimate) + 1
        max_rank = bisect_right(amounts_by_city[city], estimate)
        rank_tolerance = 0.001 * count + 1
        assert count == len(amounts_by_city[city]) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_hot_keys(spark, data_dir):
    heavy_hitters = approx_hot_keys(spark, data_dir).collect()
    for name in ("customer_id", "product_id", "store_id"):
        assert_heavy_hitters(
            [row for row in heavy_hitters if row.column_name == name],
            read_column_values(data_dir, "src_orders", name),
        )


def test_hot_keys_near_thresholds_with_long_tail_across_partitions(spark):
    key_expr = "CASE WHEN id < 3000 THEN -1 WHEN id % 100 = 1 OR id >= 299950 THEN -2 WHEN id % 205 = 2 THEN -3 ELSE id END"
    df = spark.range(300_000, numPartitions=12).selectExpr(f"{key_expr} AS key")
    assert_heavy_hitters(
        frequent_keys(df, "key").collect(), df.toArrow()["key"].to_pylist()
    )


def test_quantile_sketches_are_merged_in_two_levels(spark, typical_tables):
    plan = get_physical_plan(approx_amount_quantiles(spark, typical_tables))
    assert [
        "_merge_group" in line
        for line in plan.splitlines()
        if "hashpartitioning" in line
    ] == [True, False]
