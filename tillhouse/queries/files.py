"""Queries for ingesting data lake files and exporting tables as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.data_contracts import check_arrivals
from tillhouse.plans import landing
from tillhouse.plans.breach_notices import TILL_DELIVERY_CONTRACT, store_breach_notices
from tillhouse.plans.feed_reports import export_sorted
from tillhouse.plans.sales_cleaning import DAILY_SALES_CONTRACT, run_sales_etl
from tillhouse.queries.settings import FIRST_DELIVERY_DAY, LAST_DAY, RUN_TIME
from tillhouse.runtime import new_workspace
from tillhouse.sources.csv_objects import infer_file_schemas
from tillhouse.sources.objects import (
    SALES_PREFIX,
    get_delivery_metadata,
    filter_objects,
    ingest_prefix,
    build_prefix_manifest,
    read_raw_store,
)
from tillhouse.sources.retail import (
    LAKE_OBJECTS,
    SALES_FEED,
    WAREHOUSE_SOURCES,
    read_table,
    read_tables,
)


def _read_sales_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_objects(read_table(spark, data_dir, LAKE_OBJECTS), SALES_PREFIX)


def lake_prefix_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the path, size and timestamp of the objects in the whole lake and under its sales and returns prefixes."""
    return build_prefix_manifest(
        read_table(spark, data_dir, LAKE_OBJECTS),
        ["", "raw/sales", SALES_PREFIX, "raw/returns/"],
    )


def lake_prefix_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the lake's sales objects into a raw store, and return the size and digest of each stored copy."""
    target = target or new_workspace(spark, "raw-store")
    ingest_prefix(
        spark, read_table(spark, data_dir, LAKE_OBJECTS), SALES_PREFIX, target
    )
    metadata_exprs = (
        "relative_path",
        "bigint(octet_length(body)) AS size_bytes",
        "sha2(body, 256) AS sha256",
        "modified_at",
    )
    return read_raw_store(spark, target).selectExpr(*metadata_exprs)


def feed_arrival_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each till's daily file was on time (before 01:00), late or missing."""
    arrivals = get_delivery_metadata(read_table(spark, data_dir, LAKE_OBJECTS))
    return check_arrivals(
        arrivals, FIRST_DELIVERY_DAY, LAST_DAY, DAILY_SALES_CONTRACT.deadline
    )


def contract_breach_notices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the POS CSV deliveries against their data contract, and store a stakeholder notice for each breach."""
    objects = read_table(spark, data_dir, LAKE_OBJECTS)
    target = target or new_workspace(spark, "breaches")
    date_range = FIRST_DELIVERY_DAY, LAST_DAY
    return store_breach_notices(
        objects, TILL_DELIVERY_CONTRACT, landing.SALES_HEADINGS, date_range, target
    )


def csv_files_landing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land the CSV sales files in one string-typed table, regardless of header spelling and column order."""
    target = target or new_workspace(spark, "csv-landing")
    return landing.land_csv_files(
        spark, _read_sales_objects(spark, data_dir), target, RUN_TIME
    ).drop("load_date")


def json_files_landing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land the JSON sales files with their declared schema, and return every line, flagging corrupt records."""
    target = target or new_workspace(spark, "json-landing")
    staged, quarantined = landing.land_json_files(
        spark, _read_sales_objects(spark, data_dir), target, RUN_TIME
    )
    lines = staged.unionByName(
        quarantined.dropna(subset="line_no"), allowMissingColumns=True
    )
    is_corrupt = F.col("raw_text").isNotNull().alias("is_corrupt")
    return lines.select("object_key", "line_no", is_corrupt, *landing.SALES_FIELDS)


def sales_file_etl(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Combine the CSV sales files into one cleaned CSV: deduplicate orders, keep positive amounts and add tax."""
    return run_sales_etl(
        spark,
        _read_sales_objects(spark, data_dir),
        target or new_workspace(spark, "sales-etl"),
    )


def file_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type and missing values of each column in each CSV sales file."""
    return infer_file_schemas(
        filter_objects(_read_sales_objects(spark, data_dir), suffixes=".csv")
    )


def schema_drift_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save and return each CSV sales file's missing columns, extra columns and type mismatches."""
    return landing.report_schema_drift(
        spark,
        _read_sales_objects(spark, data_dir),
        target or new_workspace(spark, "drift"),
    )


def layer_csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the source layer as CSV snapshots, and summarize the data read back to verify a lossless round trip."""
    layer = read_tables(spark, data_dir, WAREHOUSE_SOURCES)
    return landing.export_layer(spark, layer, target or new_workspace(spark, "export"))


def sorted_sales_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the sales feed as CSV sorted by amount descending, and return each row's position in the export."""
    export = export_sorted(
        read_table(spark, data_dir, SALES_FEED),
        target or new_workspace(spark, "export"),
    )
    return export.select("sort_position", "row_no", "order_id", "amount")
