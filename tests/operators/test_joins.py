"""Test that the join operators match plain Spark joins and mitigate key skew."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.rows import table
from tillhouse.operators.joins import (
    fits_broadcast,
    hot_keys,
    find_hot_keys_by_column,
    join_dimension,
    prefilter_by_keys,
    anti_join_null_safe,
)


@pytest.fixture
def sales(spark):
    """Return skewed sales: a third of the rows have customer 7 and another third have a null customer."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS customer"
    )


@pytest.fixture
def customers(spark):
    return spark.range(900).selectExpr("id AS customer", "concat('c', id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(sales, customers, as_if_large, how):
    assert_rows_equal(
        join_dimension(sales, customers, "customer", how),
        sales.join(customers, "customer", how),
    )


def test_hot_keys_returns_only_frequent_values(sales):
    assert set(hot_keys(sales, "customer")) == {7, None}
    assert hot_keys(sales.limit(0), "customer") == []


def test_finds_all_hot_keys_across_multiple_columns(spark, configure):
    configure({"spark.sql.shuffle.partitions": 600})
    df = spark.range(3_000_000).selectExpr(
        "id", "id % 300 AS store", "if(id % 2 = 0, 'walk-in', string(id)) AS name"
    )
    keys_by_column = find_hot_keys_by_column(df, df.columns)
    assert (
        keys_by_column["id"],
        sorted(keys_by_column["store"]),
        keys_by_column["name"],
    ) == ([], list(range(300)), ["walk-in"])


def test_hot_and_null_keys_are_distributed_across_partitions(
    sales, customers, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": 32})

    def get_max_partition_size(df):
        return max(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )

    assert get_max_partition_size(sales.join(customers, "customer", "left")) >= 10_000
    assert (
        get_max_partition_size(join_dimension(sales, customers, "customer", "left"))
        < 3_000
    )


def test_aqe_skew_join_splits_duplicate_rows_joined_to_aggregate(
    spark, customers, as_if_large, configure
):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{setting}": "1k" for setting in size_settings})
    duplicates_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 1000 = 0, id / 1000, 7)::bigint AS customer"
    )
    joined_df = join_dimension(
        duplicates_df, customers.groupBy("customer").count(), "customer"
    )
    assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_dimension_is_broadcast_only_within_threshold(sales, customers, configure):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_dimension(sales, customers, "customer")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": 100})
    assert not fits_broadcast(customers)
    assert "Broadcast" not in get_physical_plan(
        join_dimension(sales, customers, "customer")
    )


def test_prefilter_uses_exact_keys_for_small_batch_of_large_source(
    sales, customers, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1000})
    assert_rows_equal(
        prefilter_by_keys(customers, sales.where("id < 4"), "customer"),
        [(1, "c1"), (7, "c7")],
    )
    assert prefilter_by_keys(
        customers, sales.where("customer IS NULL"), "customer"
    ).isEmpty()


def test_prefilter_uses_key_ranges_for_large_batch_of_integer_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 16_000})
    existing_df = spark.range(-50_000, 50_000)
    batch_df = existing_df.where("id >= 48000 OR id IN (-49999, -7)")
    filtered_df = prefilter_by_keys(existing_df, batch_df, "id")
    assert batch_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 2500


def test_prefilter_is_skipped_for_large_batch_of_string_keys(customers, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1000})
    assert prefilter_by_keys(customers, customers, "name") is customers


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    df = table(spark, "a int, b string", [(1, None), (1, "x"), (None, None)])
    assert_rows_equal(
        anti_join_null_safe(df, df.where("b IS NULL"), ["a", "b"]), [(1, "x")]
    )
