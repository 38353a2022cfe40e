"""Test consecutive row numbers and surrogate keys across many partitions."""

from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import table, values
from tillhouse.operators.numbering import assign_surrogate_keys, add_row_numbers


def test_row_numbers_follow_sort_order_with_skewed_key(spark, as_if_large):
    df = spark.range(6000, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, 50, id * 7919 % 101) AS amount"
    )
    numbered_df = add_row_numbers(df, "n", [F.desc("amount"), "id"])
    expected = sorted(df.collect(), key=lambda row: (-row.amount, row.id))
    assert numbered_df.collect() == [
        (*row, n) for n, row in enumerate(expected, start=1)
    ]
    assert (
        max(values(numbered_df.groupBy(F.spark_partition_id()).count(), "count")) < 1500
    )


def test_unordered_row_numbers_are_consecutive_and_stable_across_reads(spark):
    numbered_df = add_row_numbers(
        spark.range(40).repartition(64).sortWithinPartitions(F.rand()), "n"
    )
    assert sorted(values(numbered_df, "n")) == list(range(1, 41))
    assert_rows_equal(numbered_df.coalesce(1), numbered_df)


def test_surrogate_keys_continue_from_max_and_preserve_existing_keys(
    spark, as_if_large
):
    existing_df = table(spark, "key bigint", [(-1,), (4,), (9,)])
    df = table(spark, "id string, key bigint", [("c", None), ("a", 4), ("b", None)])
    assert_rows_equal(
        assign_surrogate_keys(df, "key", "id", after=existing_df),
        [("a", 4), ("b", 10), ("c", 11)],
    )


def test_surrogate_keys_start_at_one_when_only_unknown_member_exists(spark):
    keyed_df = assign_surrogate_keys(
        table(spark, "id int", [(5,)]), "key", after=table(spark, "key bigint", [(-1,)])
    )
    assert_rows_equal(keyed_df, [(5, 1)])
