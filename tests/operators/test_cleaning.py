"""Test the cleaning and row selection operators. Names and addresses are synthetic."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.rows import NOW, at, table, values
from tillhouse.operators import cleaning
from tillhouse.operators.profiling import union_all
from tillhouse.operators.ranking import head_rows, sample_rows, sort_rows, tail_rows
from tillhouse.queries.profiling import random_sales_sample
from tillhouse.sources.retail import SALES_FEED, read_table


def test_to_staging_casts_to_string_and_preserves_existing_load_date(spark):
    assert_rows_equal(
        cleaning.to_staging(
            table(spark, "n int, line int", [(1, 2)]), NOW, keep="line"
        ),
        [("1", 2, NOW)],
    )
    dated_df = table(spark, "n int, load_date timestamp_ntz", [(None, at(1))])
    assert_rows_equal(cleaning.to_staging(dated_df, NOW), [(None, at(1))])


def test_stage_clean_is_idempotent(spark):
    df = table(
        spark,
        "name string, email string",
        [("  \tAna  B ", " ÉA@Mail.TEST"), (None, None)],
    )
    staged_df = cleaning.stage_clean(df, "name", "email", NOW)
    assert_rows_equal(
        staged_df, [("\tAna  B", " éa@mail.test", NOW), (None, None, NOW)]
    )
    assert_rows_equal(cleaning.stage_clean(staged_df, "name", "email", NOW), staged_df)


def test_standardizes_column_names_and_rejects_collisions(spark):
    df = spark.sql("SELECT 1 AS `Customer Id`, 2 AS Remark, 3 AS CustomerID")
    assert cleaning.standardize_columns(
        df.drop("CustomerID"), ["customer_id"]
    ).columns == ["customer_id", "Remark"]
    with pytest.raises(ValueError, match="customer_id"):
        cleaning.standardize_columns(df, ["customer_id"])


def test_strict_cast_error_includes_invalid_value(spark):
    df = table(spark, "quantity string", [(" 3 ",), (None,), ("2.0",)])
    assert values(
        cleaning.cast_columns(df.limit(2), {"quantity": "int"}), "quantity"
    ) == [3, None]
    with pytest.raises(SparkRuntimeException, match="quantity is not of type int: 2.0"):
        cleaning.cast_columns(df, {"quantity": "int"}).collect()


def test_filter_without_pushdown_evaluates_cast_once(spark):
    typed_df = cleaning.coerce_columns(
        spark.range(5).selectExpr("string(id) AS n"), {"n": "int"}
    )
    filtered_df = cleaning.filter_without_pushdown(typed_df, typed_df.n > 2)
    assert values(filtered_df, "n") == [3, 4]
    assert get_physical_plan(filtered_df).count("RLIKE") == 1


def test_tax_is_exact_for_fractional_rate(spark):
    taxed_df = cleaning.add_tax(
        table(spark, "amount decimal(14,2)", [(Decimal("0.01"),)]),
        percent=7.25,
        net=True,
    )
    assert_rows_equal(
        taxed_df, [(Decimal("0.01"), Decimal("0.000725"), Decimal("0.009275"))]
    )


def test_nan_amount_is_treated_as_null(spark):
    df = table(spark, "amount double", [(math.nan,), (5.0,), (5.5,), (None,)])
    assert values(cleaning.filter_min_amount(df, minimum=5), "amount") == [5.5]
    assert values(cleaning.coerce_numeric(df, "amount", "double"), "amount") == [
        None,
        5.0,
        5.5,
        None,
    ]


def test_fill_nulls_supports_any_type(spark):
    filled_df = cleaning.fill_nulls(
        table(spark, "day date, city string", [(None, "")]),
        {"day": date.min, "city": "?"},
    )
    assert_rows_equal(filled_df, [(date.min, "")])


def test_nulls_sort_last_in_both_directions(spark):
    df = table(spark, "n int", [(None,), (1,), (2,)])
    assert values(sort_rows(df, "n"), "n") == [1, 2, None]
    assert values(sort_rows(df, "n", ascending=False), "n") == [2, 1, None]


def test_head_and_tail_return_all_rows_of_small_table(spark):
    df = table(spark, "n int", [(9,), (3,)])
    assert (
        head_rows(df, "n").collect() == tail_rows(df, "n").collect() == [(3, 1), (9, 2)]
    )


def test_sample_returns_same_five_rows_regardless_of_partitioning(
    spark, awkward_tables
):
    sample_df = random_sales_sample(spark, awkward_tables)
    feed_df = read_table(spark, awkward_tables, SALES_FEED).select(*sample_df.columns)
    assert len(set(sample_df.collect()) & set(feed_df.collect())) == 5
    assert_rows_equal(sample_rows(feed_df.repartition(7), "row_no"), sample_df)


def test_sampling_is_approximately_uniform(spark):
    df = spark.range(10, numPartitions=1)
    sample_counts = Counter(
        values(union_all(sample_rows(df, "id", seed=seed) for seed in range(60)), "id")
    )
    assert len(sample_counts) == 10 and all(
        18 <= count <= 42 for count in sample_counts.values()
    )
