"""Skew-aware joins for data in which one key, such as the walk-in customer, has a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    ColumnNames,
    all_of,
    as_list,
    column,
    first_matching_label,
    literal,
    quoted,
)
from tillhouse.runtime import estimate_size_bytes, get_shuffle_partitions

# Hot keys are detected by sampling. This affects only partitioning, never the result: a hot key that the sample
# misses is joined without salting.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
# Per-row broadcast overhead, in addition to the key's string length.
_BYTES_PER_ENTRY = 16


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``. Starts no job."""
    return estimate_size_bytes(rows) <= max(_get_broadcast_threshold(rows), 0)


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the values of ``key``, including null, that would each fill over half of an average shuffle partition."""
    return find_hot_keys_by_column(rows, [key])[key]


def find_hot_keys_by_column(rows: DataFrame, keys: Sequence[str]) -> dict[str, list]:
    """Find the ``hot_keys`` of several columns in one scan. A column can have at most two per shuffle partition."""
    if not keys:
        return {}
    max_hot_keys = 2 * get_shuffle_partitions(rows)
    columns = list(map(column, keys))
    sample = rows.select(*columns).sample(_SAMPLE_FRACTION, seed=0)
    grouping_label = first_matching_label(
        {key: F.grouping(column(key)) == 0 for key in keys}
    )
    counts = sample.groupingSets([[], *([col] for col in columns)], *columns).agg(
        F.count("*").alias("_rows"), grouping_label.alias("_counted")
    )
    # The grand total is the largest count, so it sorts first.
    top_counts = counts.orderBy(F.desc("_rows")).take(1 + max_hot_keys * len(keys))
    threshold = max(
        [
            _MIN_SAMPLED_ROWS,
            *(total["_rows"] / max_hot_keys for total in top_counts[:1]),
        ]
    )
    hot_counts = [row for row in top_counts if row["_rows"] >= threshold]
    return {
        key: [row[key] for row in hot_counts if row["_counted"] == key] for key in keys
    }


def row_hash(rows: DataFrame) -> Column:
    """Hash each row's values for salting. The hash is deterministic, so a retried task partitions rows the same way."""
    return F.hash(
        *(
            quoted(name)
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` that has one row per ``key``. Supports inner, left, left_semi and left_anti.

    A dimension within the broadcast threshold is left for Spark to broadcast. Otherwise both sides are shuffled:
    rows with hot keys are salted across all partitions, and the dimension row of each hot key is replicated once
    per salt. Exact duplicates share a salt, but adaptive query execution can split the salted join's skewed partitions
    further. If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same key distribution as
    ``sample_from`` for hot key detection.
    """
    hot_values = (
        []
        if fits_broadcast(dimension)
        else hot_keys(rows if sample_from is None else sample_from, key)
    )
    return _salted_join(rows, dimension, key, how, hot_values)


def _salted_join(
    rows: DataFrame, dimension: DataFrame, key: str, how: str, hot_values: list
) -> DataFrame:
    if not hot_values:
        return rows.join(dimension, key, how)
    num_salts = get_shuffle_partitions(rows)
    is_hot = column(key).isin(*map(literal, hot_values)) | column(key).isNull()
    salted = rows.withColumn(
        "_salt", F.when(is_hot, F.pmod(row_hash(rows), F.lit(num_salts))).otherwise(0)
    )
    replicated = dimension.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_dimensions(
    rows: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join several dimensions, keyed by join column, as in ``join_dimension``, detecting all hot keys in one scan.

    The columns of ``rows`` come first, in their original order.
    """
    shuffle_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    hot_keys_by_column = find_hot_keys_by_column(
        rows if sample_from is None else sample_from, shuffle_keys
    )
    joined = rows
    for key, dimension in dimensions.items():
        joined = _salted_join(
            joined, dimension, key, how, hot_keys_by_column.get(key, [])
        )
    return joined.select(*map(quoted, dict.fromkeys(rows.columns + joined.columns)))


def prefilter_by_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter ``stored`` before a join, returning a superset of the rows whose ``key`` occurs in ``batch``.

    A large table is filtered during the scan, so the join shuffles little more than the batch. The batch's keys are
    broadcast if their measured size fits the threshold. Integer keys that exceed it are bucketed into ranges wide
    enough to fit, which still prunes most of a table whose ids increase over time. Otherwise the table is returned
    unfiltered.
    """
    threshold = _get_broadcast_threshold(stored)
    if threshold <= 0 or fits_broadcast(stored):
        return stored
    join_key = column(key)
    entry_bytes = F.octet_length(join_key.cast("string")) + _BYTES_PER_ENTRY
    total_bytes, min_key, max_key = batch.agg(
        F.sum(entry_bytes), F.min(join_key), F.max(join_key)
    ).first()
    if total_bytes is None:
        return stored.limit(0)
    if isinstance(min_key, int):
        stored = stored.where(join_key.between(min_key, max_key))
        if total_bytes > threshold:
            bucket_width = (max_key - min_key) * _BYTES_PER_ENTRY // threshold
            join_key = F.shiftright(
                join_key.cast("bigint"), min(bucket_width.bit_length(), 63)
            )
    elif total_bytes > threshold:
        return stored
    batch_keys = F.broadcast(batch.select(join_key.alias("_wanted")).distinct())
    return stored.join(batch_keys, join_key == F.col("_wanted"), "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: ColumnNames, how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner joins and all left join types."""
    right_keys = {key: f"_right_{key}" for key in as_list(keys)}
    condition = all_of(
        column(key).eqNullSafe(column(right_key))
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def anti_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Return the ``rows`` whose ``keys`` have no match in ``other``, using null-safe equality."""
    return join_null_safe(
        rows, other.select(*map(quoted, as_list(keys))), keys, "left_anti"
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
