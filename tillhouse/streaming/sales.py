"""Streaming jobs for sales file ingestion and data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.columns import first_matching_label
from tillhouse.operators.cleaning import coerce_columns
from tillhouse.plans.landing import SALES_HEADINGS
from tillhouse.plans.running_totals import add_to_totals
from tillhouse.plans.sales_cleaning import DAILY_SALES_CONTRACT
from tillhouse.runtime import checkpointed, run_in_parallel
from tillhouse.sources.csv_objects import (
    read_csv_objects,
    get_rejected_records,
    get_valid_records,
)
from tillhouse.sources.folder_walk import with_bodies
from tillhouse.sources.objects import SALES_PREFIX, filter_objects
from tillhouse.sources.tables import AppendTable, UpsertTable
from tillhouse.specs import TableSpec, fields, required
from tillhouse.streaming.batches import read_file_listing_stream, for_each_batch

# Data quality metrics per daily file, as SQL predicates on the typed columns. A row can match several.
QUALITY_COUNTS = {
    "row_count": "true",
    "missing_order_ids": "order_id IS NULL",
    "missing_customers": "customer_id IS NULL",
    "invalid_dates": "order_date IS NULL",
    "missing_amounts": "amount IS NULL",
    "invalid_amounts": "amount <= 0",
    "late_rows": "order_date < file_date",
}

CURATED_SALES = TableSpec(
    "curated_sales",
    fields(object_key="string", record_no="bigint", **DAILY_SALES_CONTRACT.columns),
)
SALES_QUARANTINE = TableSpec(
    "sales_quarantine",
    fields(object_key="string", record_no="bigint", reason="string", raw_text="string"),
)
FILE_QUALITY = TableSpec(
    "file_quality",
    required(file_date="date", **dict.fromkeys(QUALITY_COUNTS, "bigint")),
    primary_key=("file_date",),
)


def parse_sales_files(objects_df: DataFrame) -> DataFrame:
    """Parse sales CSV files into typed records, setting ``problem`` if the order ID, date or amount is invalid."""
    headers = {name: SALES_HEADINGS[name] for name in DAILY_SALES_CONTRACT.columns}
    records_df = read_csv_objects(objects_df, headers, keep_raw_text=True)
    rejection_rules = {
        "Invalid order id": F.col("order_id").isNull(),
        "Invalid order date": F.col("order_date").isNull(),
        "Invalid amount": F.expr("(amount >= 0) IS NOT TRUE"),
    }
    typed_df = coerce_columns(
        records_df, DAILY_SALES_CONTRACT.columns, DAILY_SALES_CONTRACT.date_formats
    )
    validated_df = typed_df.withColumn(
        "problem", F.coalesce("problem", first_matching_label(rejection_rules))
    )
    return validated_df.withColumn(
        "raw_text", F.when(F.col("problem").isNotNull(), F.col("raw_text"))
    )


class CuratedZone:
    """Loads each raw sales file exactly once, routing its records to the curated or quarantine table at ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self._target = target
        self.sales = AppendTable(spark, target, CURATED_SALES)
        self.quarantine = AppendTable(spark, target, SALES_QUARANTINE)

    def start(
        self,
        objects_df: DataFrame,
        prefix: str = SALES_PREFIX,
        every: str | None = None,
    ) -> StreamingQuery:
        """Ingest the CSV files under ``prefix`` from a stream of objects."""
        return for_each_batch(
            filter_objects(objects_df, prefix, ".csv"), self._target, self._apply, every
        )

    def read(self) -> DataFrame:
        """Read the curated sales table."""
        return self.sales.read()

    def _apply(self, files_df: DataFrame, batch_no: int) -> None:
        records_df = checkpointed(parse_sales_files(files_df))
        run_in_parallel(
            records_df.sparkSession,
            lambda: self.sales.append(get_valid_records(records_df), batch_no),
            lambda: self.quarantine.append(get_rejected_records(records_df), batch_no),
        )


def ingest_new_sales_files(
    spark: SparkSession, landing_dir: str, target: str, prefix: str = ""
) -> DataFrame:
    """Ingest the CSV files added to ``landing_dir`` since the last run and return all curated sales."""
    zone = CuratedZone(spark, target)
    listing_df = filter_objects(
        read_file_listing_stream(spark, landing_dir, prefix, target), suffixes=".csv"
    )
    zone.start(with_bodies(listing_df, landing_dir), prefix).awaitTermination()
    return zone.read()


class QualityMonitor:
    """Maintains data quality metrics per daily sales file at ``target``. Late-arriving rows are always counted."""

    def __init__(self, spark: SparkSession, target: str):
        self._target = target
        self.counts = UpsertTable(spark, target, FILE_QUALITY)

    def start(self, sales_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Add each micro-batch's counts to the stored totals."""
        return for_each_batch(sales_df, self._target, self._apply, every)

    def read(self) -> DataFrame:
        """Read the stored data quality metrics."""
        return self.counts.read()

    def _apply(self, sales_df: DataFrame, batch_no: int) -> None:
        typed_df = coerce_columns(
            sales_df, DAILY_SALES_CONTRACT.columns, DAILY_SALES_CONTRACT.date_formats
        )
        count_exprs = (
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in QUALITY_COUNTS.items()
        )
        add_to_totals(
            self.counts, typed_df.groupBy("file_date").agg(*count_exprs), batch_no
        )
