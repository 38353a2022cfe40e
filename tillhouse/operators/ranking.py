"""Sorting, top-N selection and sampling for large tables.

The top-N and sampling functions avoid a global sort: each task keeps its top ``n`` rows, and only those are merged
and ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnNames, as_list, column
from tillhouse.operators.dedup import Ordering


def sort_order(
    keys: ColumnNames, ascending: bool | Sequence[bool] = True
) -> list[Column]:
    """Build sort expressions that put nulls last in either direction."""
    keys = as_list(keys)
    directions = [ascending] * len(keys) if isinstance(ascending, bool) else ascending
    return [
        column(key).asc_nulls_last() if is_ascending else column(key).desc_nulls_last()
        for key, is_ascending in zip(keys, directions, strict=True)
    ]


def sort_rows(
    df: DataFrame, keys: ColumnNames, ascending: bool | Sequence[bool] = True
) -> DataFrame:
    """Sort all rows by ``keys``, with nulls last."""
    return df.orderBy(*sort_order(keys, ascending))


def top_rows(df: DataFrame, order_by: Ordering, n: int, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1 in ``rank_col``."""
    order_by = [column(sort_key) for sort_key in as_list(order_by)]
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def head_rows(df: DataFrame, order_by: ColumnNames, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1 in ``position``."""
    return top_rows(df, order_by, n, "position")


def tail_rows(df: DataFrame, order_by: ColumnNames, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows by ``order_by`` in ascending order, numbered from 1 in ``position``."""
    tail_df = df.orderBy(
        *(column(col_name).desc() for col_name in as_list(order_by))
    ).limit(n)
    return tail_df.withColumn(
        "position", F.row_number().over(Window.orderBy(*map(column, as_list(order_by))))
    )


def sample_rows(
    df: DataFrame, key: ColumnNames, n: int = 5, seed: int = 0
) -> DataFrame:
    """Return a random sample of exactly ``n`` rows, or all rows if there are fewer.

    Rows are selected by a hash of the seed and their unique ``key``, so the sample is independent of data layout.
    """
    key = [column(col_name) for col_name in as_list(key)]
    return df.orderBy(F.xxhash64(F.lit(seed), *key), *key).limit(n)


def fetch_rows_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Fetch the full rows for a small set of integer or string keys in ``keys_df``.

    Select the keys by running a top-N or sampling function on the key column alone. On a stored table, that scans
    a single column, and this lookup reads only the parts of the table that contain those keys.
    """
    return df.where(
        column(key).isin([row[0] for row in keys_df.select(column(key)).collect()])
    )
