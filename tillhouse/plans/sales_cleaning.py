"""Clean daily sales through the bronze, silver and gold layers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import AMOUNT_TYPE, TAX_PERCENT, Number
from tillhouse.functions.parsing import null_if_marker
from tillhouse.operators.cleaning import (
    add_tax,
    coerce_columns,
    filter_min_amount,
    standardize_columns,
)
from tillhouse.operators.data_contracts import (
    DataContract,
    Rule,
    UniqueRule,
    apply_contract,
    enforce_contract,
    count_rule_violations,
)
from tillhouse.operators.dedup import dedup_keep_first, deduplicate_rows
from tillhouse.operators.validation import require_columns
from tillhouse.plans.feed_reports import with_parsed_amounts
from tillhouse.plans.landing import SALES_FIELDS, SALES_HEADINGS
from tillhouse.runtime import checkpointed, run_in_parallel, logged
from tillhouse.sources.csv_objects import (
    read_csv_objects,
    get_rejected_records,
    get_valid_records,
)
from tillhouse.sources.csv_tables import read_csv, write_csv
from tillhouse.sources.folders import overwrite_parquet, validate_no_path_overlap
from tillhouse.sources.objects import ObjectSource, read_objects

# Data contract for the sales system's daily file. Only refunds may have a negative amount.
DAILY_SALES_CONTRACT = DataContract(
    columns={
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "amount": AMOUNT_TYPE,
    },
    optional_columns={"is_refund": "boolean"},
    rules=(
        Rule("missing_order_id", "order_id IS NULL"),
        UniqueRule("duplicate_order_id", "order_id"),
        Rule("missing_customer_id", "customer_id IS NULL"),
        Rule("invalid_date", "order_date IS NULL"),
        Rule("missing_amount", "amount IS NULL"),
        Rule("negative_amount", "amount < 0 AND is_refund IS NOT TRUE"),
    ),
    owner="Sales System Team",
    consumer="Data Engineering and BI Team",
)
# The gold table requires positive amounts, which excludes refunds and free orders.
GOLD_SALES_CONTRACT = replace(
    DAILY_SALES_CONTRACT,
    optional_columns={"city": "string", "payment_mode": "string", "channel": "string"},
    rules=(
        *DAILY_SALES_CONTRACT.rules[:-1],
        Rule("amount_not_positive", "amount <= 0"),
    ),
)


def clean_sales(
    sales: DataFrame, minimum_amount: Number = 0, tax_percent: Number = TAX_PERCENT
) -> DataFrame:
    """Deduplicate raw sales, parse their amounts, keep those above the minimum and add tax."""
    filtered = filter_min_amount(
        with_parsed_amounts(deduplicate_rows(sales)), minimum=minimum_amount
    )
    return add_tax(filtered, percent=tax_percent)


def bronze_to_silver(
    spark: SparkSession,
    source: DataFrame | str,
    target: str,
    minimum_amount: Number = 0,
    tax_percent: Number = TAX_PERCENT,
) -> DataFrame:
    """Run ``clean_sales`` on a DataFrame or CSV path, overwrite the target CSV, and return it as read back."""
    with logged("Bronze to silver"):
        if isinstance(source, str):
            validate_no_path_overlap(spark, source, target)
            source = read_csv(
                spark, source, null_words=[""], multiline=True, infer_types=False
            )
        bronze = require_columns(standardize_columns(source, ["amount"]), ["amount"])
        return write_csv(clean_sales(bronze, minimum_amount, tax_percent), target)


def run_sales_etl(
    spark: SparkSession,
    source: ObjectSource,
    target: str,
    minimum_amount: Number = 0,
    tax_percent: Number = TAX_PERCENT,
) -> DataFrame:
    """Clean the sales CSV files in a directory or object table, write ``target/sales``, and return that CSV.

    Orders are deduplicated to their first record, by file name and position, before amounts are validated, so an
    invalid first record drops the order. Files missing an order, customer or amount column, and any unreadable
    input, are recorded with a rejection reason in ``target/set_aside``.
    """
    with logged("Sales file ETL"):
        files = read_objects(spark, source, suffixes=".csv")
        records = checkpointed(
            read_csv_objects(
                files, SALES_HEADINGS, required=("OrderId", "CustomerId", "Amount")
            )
        )
        typed = coerce_columns(
            get_valid_records(records),
            {name: data_type for name, (_, data_type) in SALES_FIELDS.items()},
        )
        typed = typed.withColumns(
            {name: null_if_marker(name, [""]) for name in ("order_date", "city")}
        )
        deduplicated = dedup_keep_first(typed, "order_id", ["object_key", "record_no"])
        sales = add_tax(
            filter_min_amount(deduplicated, minimum=minimum_amount), percent=tax_percent
        )
        written, _ = run_in_parallel(
            spark,
            lambda: write_csv(
                sales.select(*SALES_HEADINGS, "tax_amount", "object_key"),
                f"{target}/sales",
            ),
            lambda: overwrite_parquet(
                get_rejected_records(records), f"{target}/set_aside"
            ),
        )
    return written


def load_silver(
    sales: DataFrame, contract: DataContract, target: str
) -> tuple[DataFrame, DataFrame]:
    """Enforce a data contract, then write and return the accepted rows and exceptions.

    Nothing is written on a critical failure. Otherwise, typed accepted rows go to ``target/silver``, raw rejected rows
    and their violations to ``target/exceptions``, and violation counts per rule to ``target/rule_counts``.
    """
    with logged("Data contract enforcement"):
        validation_results = checkpointed(apply_contract(sales, contract))
        accepted, exceptions = enforce_contract(validation_results, contract)
        accepted, exceptions = run_in_parallel(
            sales.sparkSession,
            lambda: overwrite_parquet(accepted, f"{target}/silver"),
            lambda: overwrite_parquet(exceptions, f"{target}/exceptions"),
        )
        overwrite_parquet(
            count_rule_violations(exceptions, contract), f"{target}/rule_counts"
        )
    return accepted, exceptions


def load_gold(
    sales: DataFrame, target: str, tax_percent: Number = TAX_PERCENT
) -> DataFrame:
    """Run ``load_silver`` with the gold rules, write ``target/gold`` with tax and net sales, and return it."""
    silver, _ = load_silver(sales, GOLD_SALES_CONTRACT, target)
    projected = silver.select(
        "order_id",
        "customer_id",
        "order_date",
        *GOLD_SALES_CONTRACT.optional_columns,
        "amount",
    )
    return overwrite_parquet(
        add_tax(projected, percent=tax_percent, net=True), f"{target}/gold"
    )
