"""Maintain customer history from a change stream that may contain late or duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import join_dimension, prefilter_by_keys
from tillhouse.plans.star import CUSTOMER
from tillhouse.plans.warehouse import DIM_CUSTOMER
from tillhouse.runtime import materialized
from tillhouse.sources.retail import SRC_CUSTOMERS
from tillhouse.sources.tables import AppendTable, UpsertTable
from tillhouse.specs import TableSpec
from tillhouse.streaming.batches import for_each_batch

CUSTOMER_CHANGES = SRC_CUSTOMERS.extended(
    "customer_changes", primary_key=(), ranged_by="customer_id"
)
# Late records can split or merge versions, so versions are identified by effective_from instead of a surrogate key.
CUSTOMER_HISTORY = TableSpec(
    "customer_history",
    tuple(
        field for field in DIM_CUSTOMER.fields if field.name != CUSTOMER.surrogate_key
    ),
    primary_key=("customer_id", "effective_from"),
    ranged_by="customer_id",
)


class CustomerHistory:
    """An SCD Type 2 customer dimension at ``target`` whose contents are independent of arrival order.

    A late record can turn a no-op update into a real change, so all records are retained in a change log. Each
    micro-batch recomputes the versions of the affected customers and writes those that differ from the stored ones.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._target = target
        self.changes = AppendTable(spark, target, CUSTOMER_CHANGES)
        self.versions = UpsertTable(spark, target, CUSTOMER_HISTORY)

    def start(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Merge each micro-batch into the stored dimension."""
        return for_each_batch(changes_df, self._target, self._apply, every)

    def read(self) -> DataFrame:
        """Read the stored dimension."""
        return self.versions.read()

    def _apply(self, changes_df: DataFrame, batch_no: int) -> None:
        batch_df = self.changes.read_batch(self.changes.append(changes_df, batch_no))

        def read_affected_customers(table: AppendTable | UpsertTable) -> DataFrame:
            df = prefilter_by_keys(table.read_around(batch_df), batch_df, "customer_id")
            return join_dimension(
                df,
                batch_df.select("customer_id").distinct(),
                "customer_id",
                "left_semi",
                sample_from=batch_df,
            )

        log_df = (
            materialized(read_affected_customers(self.changes), "touched-customers")
            if batch_no > 1
            else batch_df
        )
        stored_df = read_affected_customers(self.versions)

        key_cols = list(CUSTOMER_HISTORY.primary_key)
        attributes = F.struct(
            *(name for name in CUSTOMER_HISTORY.columns if name not in key_cols)
        )
        new_df = CUSTOMER.versions(log_df).select(*key_cols, attributes.alias("now"))
        old_df = stored_df.select(*key_cols, attributes.alias("before"))
        diff_df = (
            new_df.join(old_df, key_cols, "full_outer")
            .where("NOT (now <=> before)")
            .select(*key_cols, "now", "now.*")
        )
        self.versions.merge(diff_df, batch_no, delete_when=F.col("now").isNull())
