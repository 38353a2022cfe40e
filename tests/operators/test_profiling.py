"""Test profiling and deduplication against pandas."""

import random

import pandas as pd
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import table, values
from tillhouse.operators import profiling
from tillhouse.operators.dedup import (
    dedup_keep_first,
    dedup_keep_latest,
    deduplicate_rows,
)

COLUMNS = ["Order Id", "ship.city", "`note`"]


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    rng = random.Random(5)
    ids = [None, *range(40)]
    cities = [None, "", "Avon", "avon", "Brée"]
    rows = [(rng.choice(ids), rng.choice(cities), None) for _ in range(160)]
    return pd.DataFrame(rows, columns=COLUMNS, dtype=object)


@pytest.fixture(scope="module")
def rows(spark, frame):
    return table(
        spark, "line int, a bigint, b string, c string", list(frame.itertuples())
    ).toDF("line", *COLUMNS)


def test_null_counts_and_shape(rows, frame):
    assert_rows_equal(
        profiling.null_summary(rows.drop("line")), frame.isna().sum().items()
    )
    assert {row[-2:] for row in profiling.table_shape(rows.drop("line")).collect()} == {
        frame.shape
    }


def test_counts_and_removes_duplicates(rows, frame):
    expected = (
        len(frame),
        frame.duplicated().sum(),
        frame.duplicated(["Order Id"]).sum(),
    )
    assert profiling.duplicate_counts(rows.drop("line"), "Order Id").first() == expected
    assert set(
        values(profiling.quality_summary(rows.drop("line")), "duplicate_rows")
    ) == {expected[1]}
    assert_rows_equal(
        deduplicate_rows(rows, ignore="line"),
        frame.drop_duplicates().itertuples(index=False),
    )


@pytest.mark.parametrize(
    ("keep", "dedup"), [("first", dedup_keep_first), ("last", dedup_keep_latest)]
)
def test_deduplicates_by_key(rows, frame, keep, dedup):
    deduped_df = dedup(rows.repartition(5), "Order Id", "line")
    assert_rows_equal(
        deduped_df, frame.drop_duplicates(["Order Id"], keep=keep).itertuples()
    )


def test_value_counts_and_shares(rows, frame):
    counts = frame["ship.city"].value_counts()
    assert_rows_equal(profiling.value_counts(rows, "ship.city"), counts.items())
    shares_df = profiling.value_shares(rows, "ship.city").select(
        "column_value", "percent"
    )
    assert_rows_equal(shares_df, (counts / counts.sum() * 100).items())


def test_profile_report(rows, frame):
    report = {
        row.column_name: row
        for row in profiling.profile_report(rows, COLUMNS, order_by="line").collect()
    }
    for name, series in frame.items():
        assert float(report[name].null_percentage) == round(
            series.isna().mean() * 100, 2
        )
        assert report[name].unique_count == series.nunique()
        assert report[name].sample_value == next(map(str, series.dropna()), None)


def test_null_percentage_is_rounded_half_to_even(spark):
    df = spark.range(32).selectExpr(
        "nullif(id, 0) AS one_null", "if(id < 3, NULL, id) AS three_nulls"
    )
    assert sorted(
        map(str, values(profiling.profile_report(df), "null_percentage"))
    ) == ["3.12", "9.38"]


def test_profiles_binary_and_array_columns(spark):
    df = spark.sql(
        "VALUES (X'FF', array('a, b')), (X'FE', array('a', 'b')) AS t(bytes, tags)"
    )
    assert values(profiling.profile_report(df), "unique_count") == [2, 2]
    assert dict(profiling.column_sizes(df).collect())["bytes"] == 2


def test_skew_threshold_is_inclusive(spark):
    report_df = profiling.skew_report(
        spark.range(10).selectExpr("if(id < 8, NULL, id) AS at", "id < 7 AS below")
    )
    assert_rows_equal(
        report_df, [("at", None, 8, 0.8, 3, True), ("below", "true", 7, 0.7, 2, False)]
    )
