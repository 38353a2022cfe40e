"""Pre-load profiling of a sales source, with load rules recommended from the findings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    column,
    collection_literal,
    percent_of,
    stack_rows,
)
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.functions.parsing import SALES_DATE_FORMATS, parse_as
from tillhouse.operators.profiling import (
    count_original_rows,
    duplicate_counts,
    profile_report,
    table_shape,
    union_all,
    deduplicate_with_counts,
)
from tillhouse.operators.validation import require_columns
from tillhouse.plans.feed_reports import sales_by, top_customers
from tillhouse.runtime import run_in_parallel, logged
from tillhouse.sources.csv_tables import write_csv
from tillhouse.sources.retail import FEED_DATA_COLUMNS

# Recommended load rule and priority for each finding.
RECOMMENDATIONS = {
    "duplicate_order_id": ("deduplicate", "High"),
    "invalid_amount": ("reject", "High"),
    "invalid_date": ("quarantine", "Medium"),
    "missing_customer_id": ("exception_table", "Medium"),
    "schema_drift": ("log_and_alert", "High"),
    "city_skew": ("review_partitioning", "Medium"),
}
# If one city has at least this percentage of all rows, the column is too skewed to be a good partition key.
SKEW_PERCENT = 80


def source_assessment(sales: DataFrame) -> DataFrame:
    """Report a raw sales source's size, nulls, duplicates and invalid values as counts and percentages of its rows.

    Nulls and duplicates are counted on the raw strings; invalid dates and amounts are counted after parsing.
    """
    output_cols = ["metric", "column_name", "metric_value", "total_rows"]
    total_rows = F.count("*")
    amount = F.col("_amount")
    parsed_df = sales.withColumns(
        {
            "_amount": parse_as("amount", AMOUNT_TYPE),
            "_date": parse_as("order_date", "date", SALES_DATE_FORMATS),
        }
    )
    count_metrics = [
        ("rows", "*", total_rows, total_rows),
        ("columns", "*", F.lit(len(sales.columns)).cast("bigint"), None),
        *(
            ("nulls", col_name, total_rows - F.count(column(col_name)), total_rows)
            for col_name in sales.columns
        ),
        ("invalid_dates", "order_date", total_rows - F.count("_date"), total_rows),
        ("invalid_amounts", "amount", F.count_if(amount <= 0), total_rows),
        ("non_numeric", "amount", F.count("amount") - F.count(amount), total_rows),
    ]
    duplicate_metrics = [
        ("duplicate_rows", "*", F.col("duplicate_rows"), F.col("total_rows")),
        ("duplicate_keys", "order_id", F.col("duplicate_keys"), F.col("total_rows")),
    ]
    findings_df = parsed_df.agg(stack_rows(output_cols, count_metrics)).union(
        duplicate_counts(sales, "order_id").select(
            stack_rows(output_cols, duplicate_metrics)
        )
    )
    return findings_df.withColumn(
        "percent", percent_of("metric_value", "total_rows")
    ).drop("total_rows")


def assess_source(sales: DataFrame, report_dir: str) -> DataFrame:
    """Write all assessment reports for a sales source as CSV, and return the saved ``findings`` report.

    The other reports are ``columns``, ``sales_by_city`` and ``top_customers``.
    """
    require_columns(sales, ["order_id", "customer_id", "order_date", "amount", "city"])
    report_builders = {
        "findings": source_assessment,
        "columns": table_shape,
        "sales_by_city": partial(sales_by, keys="city"),
        "top_customers": top_customers,
    }

    def write_report(name: str) -> DataFrame:
        return write_csv(report_builders[name](sales), f"{report_dir}/{name}")

    with logged("Source assessment"):
        return run_in_parallel(
            sales.sparkSession,
            *(partial(write_report, name) for name in report_builders),
        )[0]


def save_column_profile(
    df: DataFrame,
    output_path: str,
    col_names: Sequence[str] | None = None,
    order_by: str | None = None,
) -> DataFrame:
    """Write any table's ``profile_report`` as CSV for its data owners, overwriting ``output_path``, and return it."""
    return write_csv(profile_report(df, col_names, order_by), output_path)


def recommend_rules(
    sales: DataFrame, expected_columns: Sequence[str] = FEED_DATA_COLUMNS
) -> DataFrame:
    """Recommend a load rule and priority for each finding that affects at least one row of a raw sales source.

    If the source's columns differ from ``expected_columns``, schema drift is reported for all rows, and checks
    that depend on a missing column are skipped.
    """
    source_cols = set(sales.columns)
    output_cols = ["finding", "affected_rows", "total_rows"]
    total_rows = F.count("*")
    row_checks = {
        "invalid_amount": ("amount", parse_as("amount", AMOUNT_TYPE) <= 0),
        "invalid_date": (
            "order_date",
            parse_as("order_date", "date", SALES_DATE_FORMATS).isNull(),
        ),
        "missing_customer_id": ("customer_id", F.col("customer_id").isNull()),
    }
    violation_counts = [
        (finding, F.count_if(is_violated), total_rows)
        for finding, (col_name, is_violated) in row_checks.items()
        if col_name in source_cols
    ]
    finding_dfs = [
        sales.agg(
            stack_rows(
                output_cols,
                [*violation_counts, ("schema_drift", total_rows, total_rows)],
            )
        )
    ]

    original_count = count_original_rows()
    top_city_count = F.max(F.when(F.col("city").isNotNull(), F.col("_copies")))
    frequency_checks = {
        "order_id": (
            "duplicate_order_id",
            original_count - F.count("*"),
            original_count,
        ),
        "city": (
            "city_skew",
            F.when(
                top_city_count * 100 >= original_count * SKEW_PERCENT, top_city_count
            ),
            original_count,
        ),
    }
    finding_dfs += [
        deduplicate_with_counts(sales.select(col_name)).agg(
            stack_rows(output_cols, [finding])
        )
        for col_name, finding in frequency_checks.items()
        if col_name in source_cols
    ]

    has_schema_drift = source_cols != set(expected_columns)
    is_applicable = F.when(
        F.col("finding") == "schema_drift", has_schema_drift
    ).otherwise(F.col("affected_rows") > 0)
    recommendation = collection_literal(RECOMMENDATIONS, "map<string, array<string>>")[
        F.col("finding")
    ]
    return (
        union_all(finding_dfs)
        .where(is_applicable)
        .select(
            "finding",
            "affected_rows",
            percent_of("affected_rows", "total_rows").alias("percent"),
            recommendation[0].alias("recommended_rule"),
            recommendation[1].alias("priority"),
        )
    )
