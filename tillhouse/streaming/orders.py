"""Streaming jobs for order validation and daily sales aggregation."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import RUNNING_TOTAL_TYPE, TOTAL_TYPE
from tillhouse.functions.parsing import parse_date
from tillhouse.operators.cleaning import COMPLETED
from tillhouse.operators.data_contracts import union_with_destination
from tillhouse.plans.orders import OrderQuarantine
from tillhouse.plans.running_totals import RunningTotals
from tillhouse.sources.retail import SRC_ORDERS
from tillhouse.specs import TableSpec, required
from tillhouse.streaming.batches import for_each_batch

STORE_DAILY_SALES = TableSpec(
    "store_daily_sales",
    (
        *required(store_id="bigint", sales_date="date"),
        *required(
            order_count="bigint",
            total_quantity="bigint",
            total_sales=RUNNING_TOTAL_TYPE,
        ),
    ),
    primary_key=("store_id", "sales_date"),
    ranged_by="sales_date",
)


class OrderValidator:
    """Validates incoming orders and routes them to the accepted or rejected table at ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self._target = target
        self.tables = OrderQuarantine(spark, target)

    def start(
        self,
        orders_df: DataFrame,
        read_master_data: Callable[[], Mapping[str, DataFrame]],
        every: str | None = None,
        clock: Callable[[], datetime] = datetime.now,
    ) -> StreamingQuery:
        """Validate each micro-batch against customers, products and stores reloaded by ``read_master_data``."""
        return for_each_batch(
            orders_df,
            self._target,
            lambda df, batch_no: self.tables.load(
                df, read_master_data(), clock(), batch_no
            ),
            every,
        )

    def read(self) -> DataFrame:
        """Read all processed orders with their raw values, ``destination`` and any rejection reason."""
        accepted_df = SRC_ORDERS.conform(self.tables.accepted.read())
        rejected_df = SRC_ORDERS.conform(
            self.tables.rejected.read(), "rejection_reason"
        )
        return union_with_destination(accepted_df, rejected_df, "rejected")


class StoreDailySales:
    """Maintains daily completed sales per store at ``target``, applying order updates however late they arrive."""

    def __init__(self, spark: SparkSession, target: str):
        self._target = target
        self.tables = RunningTotals(
            spark, target, SRC_ORDERS, STORE_DAILY_SALES, self._contribution
        )

    def start(self, orders_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Update the stored totals after each micro-batch."""
        return for_each_batch(orders_df, self._target, self.tables.apply, every)

    def read(self) -> DataFrame:
        """Read the stored totals."""
        return self.tables.totals.read().withColumn(
            "total_sales", F.col("total_sales").cast(TOTAL_TYPE)
        )

    @staticmethod
    def _contribution(orders_df: DataFrame, _batch_df: DataFrame) -> DataFrame:
        is_valid = F.expr(
            "store_id IS NOT NULL AND sales_date IS NOT NULL AND quantity > 0 AND amount >= 0"
        )
        contribution = F.struct(
            "store_id", "sales_date", F.lit(1), "quantity", "amount"
        )
        parsed_df = orders_df.withColumn("sales_date", parse_date("order_date"))
        return parsed_df.withColumn(
            "added",
            F.when(is_valid & (F.col("order_status") == COMPLETED), contribution),
        )
