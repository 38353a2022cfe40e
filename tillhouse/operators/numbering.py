"""Distributed generation of consecutive row numbers and surrogate keys."""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import as_list, column, collection_literal
from tillhouse.operators.dedup import Ordering
from tillhouse.runtime import checkpointed, run_in_parallel

# Number of low bits in which monotonically_increasing_id stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33

# A table with existing keys, or its batches ordered newest first. Only the first batch containing a key is needed.
StoredTables = DataFrame | Iterable[DataFrame]


def add_row_numbers(rows: DataFrame, name: str, order_by: Ordering = ()) -> DataFrame:
    """Add consecutive 1-based row numbers as column ``name``, ordered by ``order_by`` or else by partition order.

    An unpartitioned ``row_number`` runs in a single task. Instead, each partition numbers its own rows, offset by
    the sizes of the preceding partitions, and only those sizes are collected. The data is checkpointed first, so
    row numbers are stable if an executor is lost or the result is read twice. ``order_by`` should be unique,
    because ties end up in the same partition. The result is stored in that order.
    """
    order_by = [column(sort_key) for sort_key in as_list(order_by)]
    if order_by:
        rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpointed(
        rows.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number = collection_literal(list(offsets), "array<bigint>")[
        partition_id
    ] + F.col("_place") % (1 << _ROW_OFFSET_BITS)
    return indexed_df.withColumn(name, row_number).drop("_place")


def assign_surrogate_keys(
    rows: DataFrame, name: str, order_by: Ordering = (), after: StoredTables = ()
) -> DataFrame:
    """Assign consecutive surrogate keys in column ``name``, continuing from the maximum key in the table ``after``.

    If ``rows`` already has that column, existing keys are preserved and only nulls are filled.
    """
    has_key_column = name in rows.columns
    null_keys_first = (
        [column(name).isNotNull(), *as_list(order_by)] if has_key_column else order_by
    )
    numbered_df, max_key = run_in_parallel(
        rows.sparkSession,
        lambda: add_row_numbers(rows, "_number", null_keys_first),
        lambda: get_max_key(after, name),
    )
    new_key = F.col("_number") + max_key
    return numbered_df.withColumn(
        name, F.coalesce(column(name), new_key) if has_key_column else new_key
    ).drop("_number")


def get_max_key(tables: StoredTables, name: str) -> int:
    """Return the maximum positive key in a column, or 0. Special dimension members have negative keys and are ignored."""
    for df in [tables] if isinstance(tables, DataFrame) else tables:
        max_row = (
            df.select(column(name))
            .where(column(name) > 0)
            .orderBy(column(name).desc())
            .first()
        )
        if max_row:
            return max_row[0]
    return 0
