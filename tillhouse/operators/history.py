"""Temporal operators: building version history from changes, and point-in-time (as-of) joins.

Both need each key's rows in time order, and a plain window would put all rows of a hot key in one task. To avoid this
skew, rows are split into time buckets that are sorted independently, and only a row or two per bucket are combined
across buckets.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import time_bucket
from tillhouse.operators.dedup import dedup_keep_latest
from tillhouse.operators.joins import hot_keys, find_hot_keys_by_column, row_hash
from tillhouse.runtime import materialized, get_shuffle_partitions

# These bound each key's window size: a million timestamps per second, two boundary rows per second within a day,
# and two boundary rows per day overall.
DEFAULT_TIME_BUCKETS = (timedelta(seconds=1), timedelta(days=1))
# Salts are hash-partitioned, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 4


def choose_time_buckets(changes: DataFrame, key: str) -> Sequence[timedelta]:
    """Return the bucket sizes for ``build_version_periods``. Empty if no key is hot, which saves two shuffles."""
    return DEFAULT_TIME_BUCKETS if hot_keys(changes, key) else ()


def build_version_periods(
    changes: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    at: str = "updated_at",
    slices: Sequence[timedelta] = DEFAULT_TIME_BUCKETS,
) -> DataFrame:
    """Return the ``changes`` that start a version, with ``at`` replaced by the version's validity period.

    ``changes`` must have at most one row per key and timestamp. A row starts a version if it is the first for its key
    or differs from the previous row in any of ``tracked_columns``, using null-safe equality. The version is valid from
    ``effective_from`` (inclusive) to ``effective_to`` (exclusive), which is null while ``is_current``.

    ``slices`` are time bucket sizes, each a multiple of the previous one. Versions are built within the smallest
    buckets, then merged at each larger size and finally over all time. They affect the plan, never the result.
    """
    state = F.struct(*tracked_columns)
    finest_bucket, *coarser_buckets = [
        *(time_bucket(at, size) for size in slices),
        F.lit(0),
    ]
    bucket_window = Window.partitionBy(key, "_slice").orderBy(at)
    versions = (
        changes.withColumn("_slice", finest_bucket)
        .withColumn("_before", F.lag(state).over(bucket_window))
        .where(~state.eqNullSafe(F.col("_before")))
        .withColumns(
            {
                "_is_first": F.col("_before").isNull(),
                "effective_to": F.lead(at).over(bucket_window),
            }
        )
    )
    for bucket in coarser_buckets:
        versions = _merge_time_buckets(
            versions.withColumn("_longer_slice", bucket), key, state, at
        )
    return versions.select(
        *(name for name in changes.columns if name != at),
        F.col(at).alias("effective_from"),
        "effective_to",
        F.col("effective_to").isNull().alias("is_current"),
    )


def _merge_time_buckets(
    versions: DataFrame, key: str, state: Column, at: str
) -> DataFrame:
    """Resolve bucket boundaries: whether each bucket's first row is a change, and when its last version ends.

    Only these boundary rows share a window partition in the coarser bucket. Resolved rows pass through unchanged,
    partitioned by their original bucket.
    """
    is_first, effective_to, previous_state, starts_version = map(
        F.col, ("_is_first", "effective_to", "_before", "_opens")
    )
    boundary_window = Window.partitionBy(key, "_longer_slice", "_settled_in").orderBy(
        at
    )
    # A first row that only continues the previous version still provides that version's end time.
    next_change = F.lead(
        F.when(starts_version, F.col(at)).otherwise(effective_to)
    ).over(boundary_window)
    return (
        versions.withColumn(
            "_settled_in", F.when(~is_first & effective_to.isNotNull(), F.col("_slice"))
        )
        .withColumn("_before", F.lag(state).over(boundary_window))
        .withColumn("_opens", ~is_first | ~state.eqNullSafe(previous_state))
        .where(starts_version | effective_to.isNotNull())
        .withColumns(
            {
                "effective_to": F.coalesce(effective_to, next_change),
                "_is_first": is_first & previous_state.isNull(),
            }
        )
        .where(starts_version)
    )


def forward_fill_versions(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Add to each row the non-key columns of the latest version for its ``keys`` that started at or before ``at``.

    Rows and versions are unioned and sorted rather than joined, which avoids fan-out. Each key is sorted in a single
    task: use this when rows per key are bounded, as with one row a day, and ``lookup_as_of`` otherwise.
    """
    attributes = [name for name in versions.columns if name not in keys]
    version_starts = versions.select(
        *keys, F.col(since).alias(at), F.struct(*attributes).alias("_version")
    )
    timeline = df.unionByName(version_starts, allowMissingColumns=True).withColumn(
        "_is_row", F.col("_version").isNull()
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(at, "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumn(
        "_version", F.last("_version", ignorenulls=True).over(window)
    )
    return filled.where("_is_row").select(*df.columns, "_version.*")


def lookup_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    since: str = "effective_from",
    bucket_size: timedelta = timedelta(hours=1),
) -> DataFrame:
    """As-of join each row to the version of its key that was valid at ``at``, with nulls if there was none.

    A version is valid from ``since`` until the next one starts. No row is dropped or duplicated, and each is shuffled
    once. Keys that are hot on either side are partitioned by time bucket, and hot buckets are also salted. Each
    partition receives the versions that start in its bucket, plus the one carried forward from earlier buckets.
    """
    bucket = time_bucket(at, bucket_size)
    key_bucket_hash = F.xxhash64(key, bucket)
    combined_keys = df.select(key, key_bucket_hash.alias("_both")).union(
        versions.select(key, F.lit(None))
    )
    hot_values, hot_buckets = (
        list(set(values) - {None})
        for values in find_hot_keys_by_column(combined_keys, [key, "_both"]).values()
    )
    is_hot = F.col(key).isin(hot_values)
    partition_columns = [key, "_slice", "_salt"]

    # Null keys never match, so their rows can be salted to any partition.
    is_salted = F.col(key).isNull() | (is_hot & key_bucket_hash.isin(hot_buckets))
    salt = F.when(
        is_salted,
        F.pmod(row_hash(df), F.lit(_SALTS_PER_PARTITION * get_shuffle_partitions(df))),
    )
    salted = df.withColumns({"_slice": F.when(is_hot, bucket), "_salt": salt})
    candidates = versions.where(F.col(key).isNotNull() & ~is_hot).withColumns(
        dict.fromkeys(partition_columns[1:], F.lit(None))
    )
    if hot_values:
        hot_partitions = salted.where(is_hot).select(*partition_columns).distinct()
        hot_versions = versions.where(is_hot).withColumn(
            "_slice", time_bucket(since, bucket_size)
        )
        # Carry the latest version from earlier buckets forward into each bucket.
        latest_per_bucket = dedup_keep_latest(
            hot_versions, [key, "_slice"], since
        ).withColumn("_heir", F.col("_slice") + 1)
        carried_forward = forward_fill_versions(
            hot_partitions, latest_per_bucket.drop("_slice"), [key], "_slice", "_heir"
        )
        carried_forward = materialized(carried_forward, "inherited-versions")
        candidates = candidates.unionByName(
            carried_forward.dropna(subset="_heir").drop("_heir")
        )
        candidates = candidates.unionByName(
            hot_versions.join(
                carried_forward.select(*partition_columns), [key, "_slice"]
            )
        )
    return forward_fill_versions(salted, candidates, partition_columns, at, since).drop(
        "_slice", "_salt"
    )
