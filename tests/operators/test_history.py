"""Test SCD Type 2 version periods and as-of lookups against a row-by-row reference implementation."""

import random
from bisect import bisect_right
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.rows import at, table, values
from tillhouse.operators.history import (
    lookup_as_of,
    choose_time_buckets,
    build_version_periods,
)
from tillhouse.operators.joins import hot_keys


def random_timestamp(rng: random.Random):
    return at(1) + timedelta(minutes=10 * rng.randrange(1500))


@pytest.mark.parametrize(
    "minutes", [[], [25], [360], [1440], [1, 1440], [30, 120, 1440]], ids=str
)
def test_version_periods_are_independent_of_time_buckets(spark, minutes):
    rng = random.Random(1)
    changes = {
        (rng.choice([1, 1, 1, 2, 3]), random_timestamp(rng)): rng.choice(
            ["a"] * 5 + ["b", None]
        )
        for _ in range(900)
    }
    expected = []
    for key in (1, 2, 3):
        timeline = sorted(
            (timestamp, city)
            for (change_key, timestamp), city in changes.items()
            if change_key == key
        )
        version_starts = [
            next(run) for _, run in groupby(timeline, key=lambda change: change[1])
        ]
        end_times = [timestamp for timestamp, _ in version_starts[1:]] + [None]
        expected += [
            (key, city, start, end, end is None)
            for (start, city), end in zip(version_starts, end_times)
        ]

    rows = [(key, timestamp, city) for (key, timestamp), city in changes.items()]
    rows = table(spark, "id int, updated_at timestamp_ntz, city string", rows)
    bucket_sizes = [timedelta(minutes=size) for size in minutes]
    assert_rows_equal(
        build_version_periods(rows, "id", ["city"], slices=bucket_sizes), expected
    )


@pytest.mark.parametrize("seconds_apart", [600, 0.01])
def test_hot_key_versions_are_distributed_across_partitions(
    spark, as_if_large, seconds_apart
):
    timestamp_expr = f"timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, id * {seconds_apart}) AS updated_at"
    changes_df = spark.range(20_000).selectExpr(
        "1 AS key", timestamp_expr, "id AS city"
    )
    versions_df = build_version_periods(
        changes_df, "key", ["city"], slices=choose_time_buckets(changes_df, "key")
    )
    assert (
        max(values(versions_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 5_000
    )
    assert choose_time_buckets(changes_df, "city") == ()


def test_as_of_lookup_handles_hot_regular_null_and_unmatched_keys(spark, as_if_large):
    rng = random.Random(2)
    starts = {
        key: sorted({random_timestamp(rng) for _ in range(count)})
        for key, count in {1: 300, 2: 2, 50: 9, 51: 1}.items()
    }
    keys = [1, 2, 3] * 40 + [None] * 10 + [50, 51, 52]
    events = [
        (event_id, rng.choice(keys), random_timestamp(rng))
        for event_id in range(12_000)
    ]
    events += [events[0]] * 50 + [(-1, 1, None), (-2, 50, None)]

    def get_version_as_of(key, timestamp):
        version_no = bisect_right(starts.get(key, []), timestamp) if timestamp else 0
        return (
            (starts[key][version_no - 1], f"v{version_no}")
            if version_no
            else (None, None)
        )

    events_df = table(spark, "number int, id int, at timestamp_ntz", events)
    versions = [
        (key, start, f"v{version_no}")
        for key in starts
        for version_no, start in enumerate(starts[key], start=1)
    ]
    versions = table(
        spark, "id int, effective_from timestamp_ntz, name string", versions
    )
    assert set(hot_keys(events_df, "id")) - {None} == {1, 2, 3}
    assert_rows_equal(
        lookup_as_of(events_df, versions, "id", "at"),
        [(*event, *get_version_as_of(*event[1:])) for event in events],
    )


def test_hot_key_rows_with_same_timestamp_are_distributed_and_scanned_once(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": 32})
    events_df = spark.range(20_000).selectExpr(
        "id AS number", "1 AS key", "timestamp_ntz'2025-01-05 00:30:00' AS at"
    )
    versions_df = table(
        spark,
        "key int, effective_from timestamp_ntz",
        [(1, at(1)), (1, at(5)), (1, at(6))],
    )
    joined_df = lookup_as_of(events_df, versions_df, "key", "at")
    assert_rows_equal(joined_df.groupBy("effective_from").count(), [(at(5), 20_000)])
    assert (
        max(values(joined_df.dropna().groupBy(F.spark_partition_id()).count(), "count"))
        < 4_000
    )
    assert get_physical_plan(joined_df).count(") Range") == 1
