"""Exact data profiling for any table: shape, nulls, duplicates and value distributions.

Each profile scans its table once, regardless of how many columns it covers, and pre-aggregates value counts within
each task before the shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from tillhouse.functions.columns import (
    ColumnNames,
    as_list,
    cast_to_string,
    column,
    collection_literal,
    percent_of,
    quoted,
    stack_rows,
)
from tillhouse.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from tillhouse.functions.parsing import SALES_DATE_FORMATS, parse_as, parse_date
from tillhouse.operators.cleaning import coerce_dates
from tillhouse.operators.joins import join_dimension

# Size in bytes of one value of each fixed-width type.
_TYPE_WIDTH_BYTES = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
    "bigint": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(
    reports: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union several reports, prepending a column with the name of each row's report."""
    return union_all(
        report_df.select(F.lit(name).alias(label_col), "*")
        for name, report_df in reports.items()
    )


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``_copies``. Nulls compare equal."""
    return rows.groupBy(*map(quoted, rows.columns)).agg(F.count("*").alias("_copies"))


def count_original_rows(condition: Column | bool = True) -> Column:
    """Count the original rows that match a condition, as an aggregate over ``deduplicate_with_counts`` output."""
    return F.coalesce(F.sum(F.when(F.lit(condition), F.col("_copies"))), F.lit(0))


def _value_size_bytes(field: StructField) -> Column:
    """Return the logical size of a value in bytes, or null for a null value."""
    value = column(field.name)
    data_type = field.dataType
    width = (
        (8 if data_type.precision <= 18 else 16)
        if isinstance(data_type, DecimalType)
        else _TYPE_WIDTH_BYTES.get(data_type.simpleString())
    )
    if width:
        return F.when(value.isNotNull(), width)
    return F.octet_length(
        value if data_type.simpleString() == "binary" else cast_to_string(field)
    )


def column_overview(rows: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Compute the given per-column ``metrics``, or all of them, in a single scan without shuffling the rows."""
    total_rows = F.count("*")
    metric_builders = {
        "column_no": lambda field: rows.columns.index(field.name) + 1,
        "data_type": lambda field: field.dataType.simpleString(),
        "total_rows": lambda _: total_rows,
        "total_columns": lambda _: len(rows.columns),
        "null_count": lambda field: total_rows - F.count(column(field.name)),
        "size_bytes": lambda field: F.coalesce(
            F.sum(_value_size_bytes(field)), F.lit(0)
        ),
    }
    metrics = metrics or list(metric_builders)
    report_rows = [
        (field.name, *(metric_builders[metric](field) for metric in metrics))
        for field in rows.schema
    ]
    return rows.agg(stack_rows(["column_name", *metrics], report_rows))


def table_shape(rows: DataFrame) -> DataFrame:
    """Return each column's position, name and type, with the table's row and column counts."""
    return column_overview(
        rows, ["column_no", "data_type", "total_rows", "total_columns"]
    )


def null_summary(rows: DataFrame) -> DataFrame:
    """Return the null count of each column."""
    return column_overview(rows, ["null_count"])


def column_sizes(rows: DataFrame) -> DataFrame:
    """Return each column's size in bytes: the UTF-8 length of its text, or its type width per non-null value."""
    return column_overview(rows, ["size_bytes"])


def quality_summary(rows: DataFrame) -> DataFrame:
    """Return each column's type, null count and size, with the table's shape and duplicate row count."""
    total_rows = count_original_rows()
    table_metrics = total_rows, len(rows.columns), total_rows - F.count("*")
    report_rows = [
        (
            field.name,
            field.dataType.simpleString(),
            *table_metrics,
            count_original_rows(column(field.name).isNull()),
            F.coalesce(F.sum(_value_size_bytes(field) * F.col("_copies")), F.lit(0)),
        )
        for field in rows.schema
    ]
    output_cols = [
        "column_name",
        "data_type",
        "total_rows",
        "total_columns",
        "duplicate_rows",
        "null_count",
        "size_bytes",
    ]
    return deduplicate_with_counts(rows).agg(stack_rows(output_cols, report_rows))


def duplicate_counts(rows: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return one row with the total row count and the duplicate counts by full row and by ``keys``.

    First occurrences are not counted as duplicates. Nulls compare equal.
    """
    per_key = deduplicate_with_counts(rows).groupBy(*map(quoted, as_list(keys)))
    per_key = per_key.agg(
        F.sum("_copies").alias("_copies"), F.count("*").alias("_variants")
    )
    return per_key.agg(
        count_original_rows().alias("total_rows"),
        F.coalesce(F.sum(F.col("_copies") - F.col("_variants")), F.lit(0)).alias(
            "duplicate_rows"
        ),
        (count_original_rows() - F.count("*")).alias("duplicate_keys"),
    )


def duplicate_keys(
    rows: DataFrame, key: str, order_by: str, amount: str | None = None
) -> DataFrame:
    """Return the duplicated non-null keys and how much their duplicates inflate the sum of ``amount``.

    ``order_by`` must be unique; the first row in that order is the one deduplication would keep. ``is_exact_copy``
    is true if all rows for the key are identical in every other column.
    """
    first_col = f"first_{order_by}"
    key_counts_df = rows.groupBy(key).agg(
        F.count("*").alias("row_count"), F.min(order_by).alias(first_col)
    )
    duplicates_df = join_dimension(rows, key_counts_df.where("row_count > 1"), key)
    parsed_amount = (
        parse_as(amount, AMOUNT_TYPE) if amount else F.lit(None).cast(AMOUNT_TYPE)
    )
    variants_df = duplicates_df.groupBy(
        *(
            quoted(col_name)
            for col_name in duplicates_df.columns
            if col_name != order_by
        )
    ).agg(
        F.sum(F.when(F.col(order_by) != F.col(first_col), parsed_amount)).alias(
            "_surplus"
        )
    )
    return variants_df.groupBy(key, "row_count", first_col).agg(
        (F.count("*") == 1).alias("is_exact_copy"),
        F.coalesce(F.sum("_surplus"), F.lit(0))
        .cast(TOTAL_TYPE)
        .alias("overcounted_amount"),
    )


def _count_values(
    rows: DataFrame, col_names: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count rows per column and stringified ``column_value``, including null. ``_place`` indexes ``col_names``."""
    exploded_values = F.posexplode(
        F.array(*(cast_to_string(rows.schema[col_name]) for col_name in col_names))
    ).alias("_place", "_value")
    counts_df = (
        rows.select("*", exploded_values)
        .groupBy("_place", "_value")
        .agg(F.count("*").alias("row_count"), *extra_aggs)
    )
    return counts_df.withColumnRenamed("_value", "column_value")


def _label_by_column_index(labels: Sequence[str], output_col: str) -> Column:
    return collection_literal(list(labels), "array<string>")[F.col("_place")].alias(
        output_col
    )


def _include_all_columns(profile_df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Add a placeholder row per column so that the profile of an empty table still lists every column."""
    indices_df = profile_df.sparkSession.range(len(col_names), numPartitions=1).select(
        F.col("id").cast("int").alias("_place")
    )
    return profile_df.unionByName(indices_df, allowMissingColumns=True)


def value_frequencies(rows: DataFrame, col_names: ColumnNames) -> DataFrame:
    """Return the ``row_count`` per column and stringified value, including null.

    ``filled_rows`` is the column's non-null count.
    """
    col_names = as_list(col_names)
    counts_df = _count_values(rows, col_names)
    non_null_count = F.sum(
        F.when(F.col("column_value").isNotNull(), F.col("row_count"))
    ).alias("filled_rows")
    # Small enough to broadcast: one row per column.
    totals_df = F.broadcast(counts_df.groupBy("_place").agg(non_null_count))
    return (
        counts_df.join(totals_df, "_place", "left")
        .select(_label_by_column_index(col_names, "column_name"), "*")
        .drop("_place")
    )


def value_shares(rows: DataFrame, col_names: ColumnNames) -> DataFrame:
    """Return each column's non-null values with their count and ``percent`` of non-null rows, most frequent first."""
    non_null_df = value_frequencies(rows, col_names).where(
        F.when(F.col("column_value").isNotNull(), F.col("filled_rows")) > 0
    )
    shares_df = non_null_df.withColumn(
        "percent", percent_of("row_count", "filled_rows")
    ).drop("filled_rows")
    return shares_df.orderBy("column_name", F.desc("row_count"), "column_value")


def value_counts(rows: DataFrame, col_name: str) -> DataFrame:
    """Count the occurrences of each non-null value in a column, most frequent first."""
    counts_df = (
        rows.where(column(col_name).isNotNull())
        .groupBy(column(col_name))
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.orderBy(F.desc("row_count"), column(col_name))


def column_counts(
    rows: DataFrame, col_names: Sequence[str] | None = None, order_by: str | None = None
) -> DataFrame:
    """Return each column's type, row, null and exact distinct counts, text length in code points, and a sample value.

    The sample is the first non-null value by ``order_by`` if given, otherwise the smallest stringified value.
    """
    col_names = list(col_names or rows.columns)
    data_types = [
        rows.schema[col_name].dataType.simpleString() for col_name in col_names
    ]
    value = F.col("column_value")
    count = F.col("row_count")
    if order_by:
        counts_df = _count_values(
            rows, col_names, F.min(column(order_by)).alias("_first")
        )
        sample = F.min_by(value, F.when(value.isNotNull(), F.col("_first")))
    else:
        counts_df = _count_values(rows, col_names)
        sample = F.min(value)
    sum_exprs = {
        "row_count": count,
        "null_count": F.when(value.isNull(), count),
        "text_length": F.length(value) * count,
    }
    per_column_df = (
        _include_all_columns(counts_df, col_names)
        .groupBy("_place")
        .agg(
            *(
                F.coalesce(F.sum(expr), F.lit(0)).alias(metric)
                for metric, expr in sum_exprs.items()
            ),
            F.count(value).alias("distinct_count"),
            sample.alias("sample_value"),
        )
    )
    profile_df = per_column_df.select(
        _label_by_column_index(col_names, "column_name"),
        _label_by_column_index(data_types, "data_type"),
        "*",
    ).drop("_place")
    return profile_df.withColumn(
        "text_length", F.when(F.col("data_type") == "string", F.col("text_length"))
    )


def profile_report(
    rows: DataFrame, col_names: Sequence[str] | None = None, order_by: str | None = None
) -> DataFrame:
    """Return each column's type, null count, null percentage, distinct count and a sample value.

    The percentage is rounded half to even, to two decimal places.
    """
    null_percent = F.try_divide(
        F.col("null_count").cast("decimal(16,0)") * 100,
        F.col("row_count").cast("decimal(16,0)"),
    )
    return column_counts(rows, col_names, order_by).select(
        "column_name",
        "data_type",
        "null_count",
        F.bround(null_percent, 2).cast("decimal(5,2)").alias("null_percentage"),
        F.col("distinct_count").alias("unique_count"),
        "sample_value",
    )


def skew_report(
    rows: DataFrame, col_names: Sequence[str] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Return each column's most frequent value and its share of the rows.

    A share at or above ``threshold`` marks the column as skewed, and so a poor partition key. Null counts as a
    value. Ties resolve to null first, then to the smallest stringified value.
    """
    col_names = list(col_names or rows.columns)
    per_column_df = (
        _count_values(rows, col_names)
        .groupBy("_place")
        .agg(
            F.min(F.struct((-F.col("row_count")).alias("rarity"), "column_value"))[
                "column_value"
            ].alias("top_value"),
            F.max("row_count").alias("top_count"),
            (F.max("row_count") / F.sum("row_count")).alias("top_share"),
            F.count("*").alias("distinct_values"),
        )
    )
    is_skewed = (F.col("top_share") >= threshold).alias("is_skewed")
    return per_column_df.select(
        _label_by_column_index(col_names, "column_name"), "*", is_skewed
    ).drop("_place")


def date_range(
    rows: DataFrame,
    col_name: str,
    today: date,
    formats: Sequence[str] = SALES_DATE_FORMATS,
) -> DataFrame:
    """Summarize a date or string column in one row.

    Reports the min and max date, the days from the max to ``today``, and the row counts with and without a date.
    """
    # Dates have low cardinality, so deduplicate first and parse each distinct string only once.
    dates_df = coerce_dates(
        deduplicate_with_counts(rows.select(column(col_name).alias("day"))),
        "day",
        formats,
    )
    return dates_df.agg(
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
        F.datediff(F.lit(today), F.max("day")).alias("days_behind"),
        count_original_rows(F.col("day").isNotNull()).alias("dated_rows"),
        count_original_rows(F.col("day").isNull()).alias("undated_rows"),
    )


def date_format_profile(
    rows: DataFrame,
    col_name: str,
    order_by: str,
    formats: Sequence[str] = SALES_DATE_FORMATS,
) -> DataFrame:
    """Return the row count, percentage and first sample by ``order_by`` for each ``date_format`` in a string column.

    Each value is labelled with the first matching format, 'ambiguous' if two formats parse it to different dates,
    'invalid' if none matches, or 'missing' if it is null.
    """
    distinct_df = rows.groupBy(column(col_name).alias("text")).agg(
        F.count("*").alias("row_count"), F.min(column(order_by)).alias("first_seen")
    )
    parsed_df = distinct_df.withColumn(
        "readings",
        F.array(*(parse_date("text", [date_format]) for date_format in formats)),
    )
    parsed_dates = F.col("readings")
    label = F.when(F.col("text").isNull(), "missing").when(
        F.array_min(parsed_dates) != F.array_max(parsed_dates), "ambiguous"
    )
    for index, date_format in enumerate(formats):
        label = label.when(parsed_dates[index].isNotNull(), date_format)
    per_label_df = parsed_df.groupBy(
        label.otherwise("invalid").alias("date_format")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.min_by("text", "first_seen").alias("sample_value"),
    )
    # Safe to collect into one row: there are at most len(formats) + 3 labels.
    collected_df = per_label_df.agg(
        F.collect_list(F.struct("*")).alias("labels"), F.sum("row_count").alias("total")
    )
    return collected_df.select(F.inline("labels"), "total").select(
        "date_format",
        "row_count",
        percent_of("row_count", "total").alias("percent"),
        "sample_value",
    )
