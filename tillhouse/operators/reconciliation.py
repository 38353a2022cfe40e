"""Row count reconciliation across layers, through a report's joins, and ahead of a join.

Join results are never materialized. Rows are counted per join key and the counts multiplied, so an accidental
many-to-many join costs no more to analyze than a correct one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import stack_rows
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.profiling import union_all


def _sum_or_zero(expr: str | Column) -> Column:
    return F.coalesce(F.sum(expr), F.lit(0))


def layer_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``record_count`` for each ``table_name``."""
    tagged_df = union_all(
        df.selectExpr(f"{index} AS place") for index, df in enumerate(tables.values())
    )
    counts = [
        (table_name, F.expr(f"count_if(place = {index})"))
        for index, table_name in enumerate(tables)
    ]
    return tagged_df.agg(stack_rows(["table_name", "record_count"], counts))


@dataclass(frozen=True)
class FilterStep:
    """A funnel step that filters rows by a condition on the base table's columns."""

    name: str
    condition: Column


@dataclass(frozen=True)
class JoinStep:
    """A funnel step that joins to another table on one of the base table's columns."""

    name: str
    other: DataFrame
    key: str


def count_funnel(
    base_df: DataFrame,
    base_name: str,
    steps: Sequence[FilterStep | JoinStep],
    entity: str,
) -> DataFrame:
    """Return ``row_count`` and ``entity_count`` (distinct ``entity`` ids) for the base table and after each step."""
    # weightN is the number of output rows that a base row produces after N steps.
    weighted_df = base_df.withColumn("weight0", F.lit(1).cast("bigint"))
    for index, step in enumerate(steps):
        if isinstance(step, FilterStep):
            weighted_df = weighted_df.withColumn("_factor", step.condition.cast("int"))
        else:
            match_counts_df = step.other.groupBy(step.key).agg(
                F.count("*").alias("_factor")
            )
            weighted_df = join_dimension(
                weighted_df, match_counts_df, step.key, "left", sample_from=base_df
            )
        weighted_df = weighted_df.withColumn(
            f"weight{index + 1}", F.col(f"weight{index}") * F.col("_factor")
        ).drop("_factor")

    label_by_weight_col = {
        f"weight{index}": label
        for index, label in enumerate([base_name, *(step.name for step in steps)])
    }
    per_entity_df = weighted_df.groupBy(entity).agg(
        *(F.sum(weight_col).alias(weight_col) for weight_col in label_by_weight_col)
    )
    report_rows = [
        (
            step_no,
            label,
            _sum_or_zero(weight_col),
            F.count(F.when(F.col(weight_col) > 0, F.col(entity))),
        )
        for step_no, (weight_col, label) in enumerate(
            label_by_weight_col.items(), start=1
        )
    ]
    return per_entity_df.agg(
        stack_rows(["step_no", "step_name", "row_count", "entity_count"], report_rows)
    )


def profile_join_fanout(
    left_df: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    """Return one row with the output size, unmatched rows per side and fan-out of an inner join on ``join_key``.

    ``joined_rows`` is null if the count overflows a 64-bit integer.
    """
    tagged_keys_df = left_df.select(join_key, F.lit(True).alias("is_left")).union(
        right_df.select(join_key, F.lit(False))
    )
    key_counts_df = tagged_keys_df.groupBy(join_key).agg(
        F.expr("count_if(is_left) AS lefts"), F.expr("count_if(NOT is_left) AS rights")
    )
    left_count = F.col("lefts")
    right_count = F.col("rights")
    is_matched = F.col(join_key).isNotNull() & (left_count > 0) & (right_count > 0)
    return key_counts_df.agg(
        _sum_or_zero(left_count).alias("left_rows"),
        _sum_or_zero(right_count).alias("right_rows"),
        _sum_or_zero(F.when(is_matched, left_count.cast("decimal(19,0)") * right_count))
        .try_cast("bigint")
        .alias("joined_rows"),
        _sum_or_zero(F.when(~is_matched, left_count)).alias("left_unmatched"),
        _sum_or_zero(F.when(~is_matched, right_count)).alias("right_unmatched"),
        _sum_or_zero(F.when(is_matched & (right_count > 1), left_count)).alias(
            "left_multiplied"
        ),
        F.coalesce(F.max(F.when(is_matched, right_count)), F.lit(0)).alias(
            "max_matches"
        ),
    )
