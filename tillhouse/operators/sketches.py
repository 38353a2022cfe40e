"""Approximate profiles for tables too large to count exactly. Each takes one scan and shuffles only small sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    ColumnNames,
    as_list,
    column,
    collection_literal,
    stack_rows,
)
from tillhouse.operators.cleaning import filter_without_pushdown

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14
# Pre-merge sketches in this many groups, so that no single task receives a sketch from every task of a large scan.
_MERGE_GROUPS = 256


def _group_for_merge(df: DataFrame, *by: str) -> GroupedData:
    return df.withColumn(
        "_merge_group", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy(*by, "_merge_group")


def approx_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact row and null counts, and a HyperLogLog estimate of its distinct non-null count."""
    partial_aggs = [F.count("*").alias("rows")]
    total_rows = F.coalesce(F.sum("rows"), F.lit(0))
    report_rows = []
    for index, col_name in enumerate(df.columns):
        value = column(col_name)
        non_null_count_col = f"filled{index}"
        sketch_col = f"sketch{index}"
        partial_aggs.append(F.count(value).alias(non_null_count_col))
        partial_aggs.append(
            F.hll_sketch_agg(
                F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
            ).alias(sketch_col)
        )
        null_count = total_rows - F.coalesce(F.sum(non_null_count_col), F.lit(0))
        report_rows.append(
            (
                col_name,
                total_rows,
                null_count,
                F.hll_sketch_estimate(F.hll_union_agg(sketch_col)),
            )
        )
    output_cols = ["column_name", "row_count", "null_count", "approx_distinct"]
    return (
        _group_for_merge(df)
        .agg(*partial_aggs)
        .agg(stack_rows(output_cols, report_rows))
    )


def approx_quantiles(
    df: DataFrame,
    col_name: str,
    by: ColumnNames,
    percentiles: Sequence[int],
    sketch_size: int = 16_384,
) -> DataFrame:
    """Estimate percentiles with KLL sketches for each group that has non-null values.

    Returns the exact ``value_count`` and an ``approx_value`` per group and ``percentile_no``. The estimate is one
    of the group's values, provided that they have at most 15 digits. With high probability, its rank error is less
    than ``value_count * 6 / sketch_size``.
    """
    by = as_list(by)
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    non_null_df = filter_without_pushdown(df, column(col_name).isNotNull())
    value = column(col_name).cast("double")
    partial_df = _group_for_merge(non_null_df, *by).agg(
        F.kll_sketch_agg_double(value, sketch_size).alias("_sketch")
    )
    merged_df = partial_df.groupBy(*by).agg(
        F.kll_merge_agg_double("_sketch", sketch_size).alias("_sketch")
    )
    counts_df = merged_df.withColumn(
        "value_count", F.kll_sketch_get_n_double("_sketch")
    )
    estimates = F.when(
        F.col("value_count") > 0,
        F.kll_sketch_get_quantile_double("_sketch", probabilities),
    )
    exploded_df = counts_df.select(
        *by, "value_count", F.posexplode(estimates).alias("_place", "_value")
    )
    percentile_no = collection_literal(list(percentiles), "array<int>")[
        F.col("_place")
    ].alias("percentile_no")
    estimate = F.col("_value").cast(df.schema[col_name].dataType).alias("approx_value")
    return exploded_df.select(*by, percentile_no, "value_count", estimate)


def frequent_keys(
    df: DataFrame, col_names: ColumnNames, min_support: float = 0.01
) -> DataFrame:
    """Find frequent non-null values (heavy hitters) in columns of the same type, using a Misra-Gries sketch.

    Regardless of row order, every value with a relative frequency of at least ``min_support`` is returned, and
    none below half of that. The count error is less than ``min_support / 4`` times the total row count.
    """
    col_names = as_list(col_names)
    top_k = F.lit(int(2 / min_support) + 1)
    max_items_tracked = F.lit(int(20 / min_support))
    sketch_aggs = [
        F.call_function(
            "approx_top_k_accumulate", column(col_name), max_items_tracked
        ).alias(f"sketch{index}")
        for index, col_name in enumerate(col_names)
    ]
    merge_aggs = [
        F.call_function(
            "approx_top_k_combine", F.col(f"sketch{index}"), max_items_tracked
        ).alias(f"sketch{index}")
        for index in range(len(col_names))
    ]
    partial_df = _group_for_merge(df).agg(F.count("*").alias("rows"), *sketch_aggs)
    merged_df = partial_df.groupBy(F.lit(True).alias("_all")).agg(
        F.sum("rows").alias("total_rows"), *merge_aggs
    )
    top_k_estimates = [
        (
            col_name,
            F.call_function("approx_top_k_estimate", F.col(f"sketch{index}"), top_k),
        )
        for index, col_name in enumerate(col_names)
    ]
    candidates_df = merged_df.select(
        stack_rows(["column_name", "_top"], top_k_estimates), "total_rows"
    ).select(
        "column_name", F.inline("_top").alias("key_value", "approx_count"), "total_rows"
    )
    return candidates_df.dropna(subset="key_value").where(
        F.col("approx_count") >= 0.75 * min_support * F.col("total_rows")
    )
