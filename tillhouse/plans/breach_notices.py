"""Validate daily CSV deliveries against a data contract and record breach notices for its owner and consumer."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import collection_literal
from tillhouse.operators.data_contracts import (
    STOP,
    DataContract,
    Rule,
    UniqueRule,
    apply_contract,
    check_arrivals,
)
from tillhouse.plans.sales_cleaning import DAILY_SALES_CONTRACT
from tillhouse.runtime import checkpointed, run_in_parallel, logged, materialized
from tillhouse.sources.csv_objects import MISSING_COLUMNS, read_csv_objects
from tillhouse.sources.folders import overwrite_parquet
from tillhouse.sources.objects import SALES_PREFIX, get_delivered_files, filter_objects

# The sales system's data contract for the daily file from each till.
TILL_DELIVERY_CONTRACT = replace(
    DAILY_SALES_CONTRACT,
    optional_columns={},
    rules=(
        Rule("invalid_order_id", "order_id IS NULL"),
        UniqueRule("duplicate_order_id", "order_id"),
        Rule("invalid_date", "order_date IS NULL"),
        Rule("invalid_amount", "(amount >= 0) IS NOT TRUE"),
    ),
)


def store_breach_notices(
    objects: DataFrame,
    contract: DataContract,
    header_mapping: Mapping[str, str],
    date_range: tuple[date, date],
    target: str,
    prefix: str = SALES_PREFIX,
) -> DataFrame:
    """Validate the files keyed PREFIX/FEED/DAY/NAME.csv and return the stored notices. No notifications are sent.

    ``header_mapping`` maps contract columns to CSV headers. Every feed is expected to deliver a file on each day of
    ``date_range`` (inclusive). Uniqueness is checked per file.

    ``target/notices`` has one row per feed, day and breach, with the contract's action and recipients and the number of
    files, records or days ``affected``. ``target/stopped_files`` lists each file that must not be loaded, with the
    reason, and ``target/exceptions`` stores the raw invalid records with their breaches.
    """
    with logged("Contract breach notices"):
        files = get_delivered_files(filter_objects(objects, suffixes=".csv"), prefix)
        failures = materialized(
            _find_breaches(files, contract, header_mapping), "breaches"
        )
        action = collection_literal(contract.action_by_breach, "map<string,string>")[
            F.col("breach")
        ].alias("action")
        breaches = failures.withColumn(
            "breach", F.explode(F.split("breaches", ","))
        ).select("*", action)

        counts_per_file = breaches.groupBy("object_key", "breach").agg(
            F.count("*").alias("affected")
        )
        arrivals = check_arrivals(
            files.withColumnRenamed("modified_at", "arrived_at"),
            *date_range,
            contract.deadline,
        )
        overdue = arrivals.where("arrival_status <> 'on_time'").selectExpr(
            "feed", "business_date", "'overdue'", "1L"
        )
        notices = (
            get_delivered_files(counts_per_file, prefix)
            .groupBy("feed", "business_date", "breach")
            .agg(F.sum("affected").alias("affected"))
            .union(overdue)
            .select("feed", "business_date", "breach", action, "affected")
            .withColumns(
                {
                    role: F.lit(getattr(contract, role)).cast("string")
                    for role in ("owner", "consumer")
                }
            )
        )
        stopped_files = (
            breaches.where(F.col("action") == STOP)
            .select("object_key", "breach", "reason")
            .distinct()
        )
        notices, *_ = run_in_parallel(
            objects.sparkSession,
            lambda: overwrite_parquet(notices, f"{target}/notices"),
            lambda: overwrite_parquet(stopped_files, f"{target}/stopped_files"),
            lambda: overwrite_parquet(
                failures.dropna(subset="record_no").drop("reason"),
                f"{target}/exceptions",
            ),
        )
    return notices


def _find_breaches(
    files: DataFrame, contract: DataContract, header_mapping: Mapping[str, str]
) -> DataFrame:
    """Return invalid records with their ``breaches``, plus a row with a null ``record_no`` per file-level failure."""
    column_headers = {
        name: header_mapping[name]
        for name in (*contract.columns, *contract.optional_columns)
    }
    required_headers = [header_mapping[name] for name in contract.columns]
    records = checkpointed(
        read_csv_objects(files, column_headers, required_headers, keep_raw_text=True)
    )
    validated = apply_contract(
        records.where("problem IS NULL"),
        replace(contract, order_by="record_no"),
        "object_key",
    )
    file_breach = F.when(
        F.col("problem").startswith(MISSING_COLUMNS), "missing_columns"
    ).otherwise("unreadable")
    breach = F.when(F.col("record_no").isNull(), file_breach).otherwise("malformed")
    read_errors = records.dropna(subset="problem").withColumn("broken_rules", breach)
    projection = (
        "object_key",
        "record_no",
        "raw_text",
        "broken_rules AS breaches",
        "problem AS reason",
    )
    return read_errors.selectExpr(*projection).union(
        validated.dropna(subset="broken_rules").selectExpr(*projection)
    )
