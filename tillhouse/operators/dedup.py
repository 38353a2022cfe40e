"""Deduplication to one row per key.

These operators use aggregations rather than windows to benefit from map-side partial aggregation: even a heavily
skewed key sends only one row per task through the shuffle. Null keys form one group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnNames, as_list, quoted

Ordering = str | Column | Sequence[str | Column]


def deduplicate_rows(rows: DataFrame, ignore: ColumnNames = ()) -> DataFrame:
    """Return distinct rows, treating nulls as equal. Metadata columns in ``ignore`` are dropped first."""
    return rows.drop(*as_list(ignore)).distinct()


def dedup_keep_first(
    rows: DataFrame, keys: ColumnNames, order_by: Ordering
) -> DataFrame:
    """Return the first row per key according to ``order_by``, such as its position in a file."""
    return _deduplicate_by_key(F.min, rows, as_list(keys), as_list(order_by))


def dedup_keep_latest(
    rows: DataFrame, keys: ColumnNames, order_by: Ordering = "updated_at"
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key.

    Ties are broken by the greatest remaining columns in schema order, with nulls lowest and strings compared by code
    point, so the result is deterministic regardless of physical row order.
    """
    return _deduplicate_by_key(F.max, rows, as_list(keys), as_list(order_by))


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: list[str],
    order_by: list,
) -> DataFrame:
    sort_columns = [
        quoted(col) if isinstance(col, str) else col.alias(f"_rank{index}")
        for index, col in enumerate(order_by)
    ]
    key_and_sort_names = {*keys, *(col for col in order_by if isinstance(col, str))}
    other_columns = [
        quoted(name) for name in rows.columns if name not in key_and_sort_names
    ]
    deduplicated = rows.groupBy(*map(quoted, keys)).agg(
        agg_func(F.struct(*sort_columns, *other_columns)).alias("_row")
    )
    return deduplicated.select(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in rows.columns
        )
    )
