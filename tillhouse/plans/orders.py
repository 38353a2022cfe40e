"""Order validation rules, and jobs for quarantine, late-arriving dimensions, corrections and surrogate keys."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_of, first_matching_label
from tillhouse.functions.parsing import parse_date
from tillhouse.operators.data_contracts import quarantine
from tillhouse.operators.dimensions import get_rows_to_upsert
from tillhouse.operators.joins import (
    fits_broadcast,
    join_dimensions,
    prefilter_by_keys,
    anti_join_null_safe,
)
from tillhouse.operators.numbering import assign_surrogate_keys
from tillhouse.runtime import checkpointed, materialized
from tillhouse.sources.batch_inputs import BatchDigestStore, Fingerprint
from tillhouse.sources.retail import SRC_ORDERS, Sources
from tillhouse.sources.tables import AppendTable, UpsertTable
from tillhouse.specs import Field, TableSpec, fields, required

# Rejection reason for each foreign key column whose id is missing from the master data.
NOT_FOUND_REASONS = {
    "customer_id": "Customer not found",
    "product_id": "Product not found",
    "store_id": "Store not found",
}

# Source columns without their constraints, since rows in these tables may violate them.
_RAW_FIELDS = tuple(Field(field.name, field.data_type) for field in SRC_ORDERS.fields)

ACCEPTED_ORDERS = TableSpec(
    "accepted_orders",
    tuple(
        Field("order_date", "date") if field.name == "order_date" else field
        for field in _RAW_FIELDS
    ),
)
REJECTED_ORDERS = TableSpec(
    "rejected_orders",
    (
        *required(rejection_id="bigint"),
        *_RAW_FIELDS,
        *required(rejection_reason="string", rejected_at="timestamp_ntz"),
    ),
    primary_key=("rejection_id",),
)
ADMITTED_ORDERS = TableSpec(
    "admitted_orders",
    (*_RAW_FIELDS, *fields(rejection_reason="string", released_at="timestamp_ntz")),
)
PENDING_ORDERS = ADMITTED_ORDERS.extended(
    "waiting_orders", primary_key=tuple(SRC_ORDERS.columns)
)
CURRENT_ORDERS = TableSpec(
    "current_orders", _RAW_FIELDS, primary_key=("order_id",), ranged_by="order_id"
)
ORDER_KEYS = TableSpec(
    "order_keys",
    required(order_id="bigint", sales_key="bigint"),
    primary_key=("order_id",),
)


def filter_well_formed_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a valid ISO date, a positive quantity and a non-negative amount."""
    return orders.where("quantity > 0 AND amount >= 0").where(
        parse_date("order_date").isNotNull()
    )


def get_known_ids(masters: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the distinct ids of each master table, so that duplicates can't cause join fan-out."""
    return {key: table.select(key).distinct() for key, table in masters.items()}


def prepare_orders_for_validation(
    orders: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Prepare orders for ``split_orders`` by parsing dates and looking up foreign keys.

    ``dimensions`` maps each id column to a table with one row per known id. Its other columns are added to the orders.
    An id-only table that is too large to broadcast is first anti-joined with the orders' distinct ids. Only the
    unknown ids are then joined back, so the orders are shuffled only if those are also too large to broadcast.
    """
    lookups, match_flags = {}, {}
    for key, table in dimensions.items():
        lookups[key] = table.withColumn(f"_has_{key}", F.lit(True))
        if table.columns == [key] and not fits_broadcast(lookups[key]):
            unknown_ids = materialized(
                orders.select(key).distinct().join(table, key, "left_anti"),
                "unknown-ids",
            )
            lookups[key] = unknown_ids.withColumn(f"_lacks_{key}", F.lit(True))
            match_flags[f"_has_{key}"] = F.when(
                F.col(key).isNotNull() & F.col(f"_lacks_{key}").isNull(), True
            )
    prepared = join_dimensions(orders, lookups, "left").withColumns(
        {**match_flags, "_date": parse_date("order_date")}
    )
    prepared = prepared.drop(*(f"_lacks_{key}" for key in dimensions))
    # Both outputs of the split read this. Recomputing broadcast joins is cheaper than a checkpoint; shuffles are not.
    return (
        prepared
        if all(map(fits_broadcast, lookups.values()))
        else checkpointed(prepared)
    )


def _rejection_conditions() -> dict[str, Column]:
    return {
        "Invalid order date": F.col("_date").isNull(),
        "Invalid quantity": F.expr("(quantity > 0) IS NOT TRUE"),
        **{
            reason: F.col(f"_has_{key}").isNull()
            for key, reason in NOT_FOUND_REASONS.items()
        },
        "Invalid amount": F.expr("(amount >= 0) IS NOT TRUE"),
    }


def rejection_reason() -> Column:
    """Return the first rule violated by a row of ``prepare_orders_for_validation``, or null if it is valid."""
    return first_matching_label(_rejection_conditions())


def split_orders(
    prepared: DataFrame, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split orders into accepted rows with a typed date and raw rejected rows with their first violated rule.

    A null fails the corresponding rule. Zero amounts and all statuses are valid.
    """
    accepted, rejected = quarantine(prepared, _rejection_conditions(), run_time)
    temp_columns = ["_date", *(f"_has_{key}" for key in NOT_FOUND_REASONS)]
    return accepted.withColumn("order_date", F.col("_date")).drop(
        *temp_columns
    ), rejected.drop(*temp_columns)


def append_rejects(table: AppendTable, rejected: DataFrame, batch_no: int) -> None:
    """Assign the next rejection ids and append the rows to the quarantine table, unless the batch already exists."""
    if not table.has_batch(batch_no):
        table.append(
            assign_surrogate_keys(rejected, "rejection_id", after=table.newest_first()),
            batch_no,
        )


class OrderQuarantine:
    """Accepted and rejected order tables that together contain every input row exactly once."""

    def __init__(self, spark: SparkSession, target: str):
        self.accepted = AppendTable(spark, target, ACCEPTED_ORDERS)
        self.rejected = AppendTable(spark, target, REJECTED_ORDERS)
        self._inputs = BatchDigestStore(spark, target)

    def load(
        self,
        orders: DataFrame,
        masters: Mapping[str, DataFrame],
        run_time: datetime,
        batch_no: int,
    ) -> None:
        """Validate a batch of orders against ``Sources.masters`` and load it. A rerun resumes an incomplete batch.

        Rejected rows are written first and determine the split. A resumed batch accepts all remaining rows without
        revalidating them, so master data changes between runs can't drop or duplicate a row. Reusing the number
        of a started batch with different orders raises ``BatchInputChangedError``.
        """
        is_started = self.rejected.has_batch(batch_no)
        self._inputs.claim(
            batch_no,
            Fingerprint.of({SRC_ORDERS.name: SRC_ORDERS.conform(orders)}),
            is_started,
        )
        if is_started:
            remaining = anti_join_null_safe(
                orders, self.rejected.read_batch(batch_no), SRC_ORDERS.columns
            )
            self.accepted.append(
                remaining.withColumn("order_date", parse_date("order_date")), batch_no
            )
            return
        accepted, rejected = split_orders(
            prepare_orders_for_validation(orders, get_known_ids(masters)), run_time
        )
        append_rejects(self.rejected, rejected, batch_no)
        self.accepted.append(accepted, batch_no)


class PendingOrderBuffer:
    """Buffers well-formed orders until their late-arriving customer, product or store is available.

    An id's arrival time is its earliest ``updated_at``. A delayed order keeps its rejection reason, and its
    ``released_at`` is the latest arrival time of its three ids.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.admitted = AppendTable(spark, target, ADMITTED_ORDERS)
        self.waiting = UpsertTable(spark, target, PENDING_ORDERS)

    def replay(self, sources: Sources) -> None:
        """Validate new and pending orders against the full customer, product and store tables.

        Idempotent: each distinct order row is admitted once, regardless of redeliveries or reruns.
        """
        orders = SRC_ORDERS.conform(sources.orders)
        pending = self.waiting.read()
        candidates = orders.union(pending.select(*orders.columns))
        admitted = prefilter_by_keys(self.admitted.read(), candidates, "order_id")
        unprocessed = anti_join_null_safe(
            candidates.distinct(), admitted, orders.columns
        )

        arrival_columns = {key: f"_{key}_since" for key in NOT_FOUND_REASONS}
        arrivals = {
            key: df.groupBy(key).agg(F.min("updated_at").alias(arrival_columns[key]))
            for key, df in sources.masters.items()
        }
        joined = join_dimensions(
            filter_well_formed_orders(
                unprocessed.dropna(subset=list(NOT_FOUND_REASONS))
            ),
            arrivals,
            "left",
            candidates,
        )
        reason = first_matching_label(
            {
                NOT_FOUND_REASONS[key]: F.expr(
                    f"({arrival_columns[key]} <= updated_at) IS NOT TRUE"
                )
                for key in arrival_columns
            }
        )
        all_ids_known = all_of(
            F.col(name).isNotNull() for name in arrival_columns.values()
        )
        released_at = F.when(
            all_ids_known & reason.isNotNull(), F.greatest(*arrival_columns.values())
        )
        evaluated = checkpointed(joined).withColumns(
            {"rejection_reason": reason, "released_at": released_at}
        )

        # Write admitted orders first so that a failure between the two writes loses no orders.
        self.admitted.append(evaluated.where(all_ids_known))
        self.waiting.replace(evaluated.where(~all_ids_known))

    def ever_waited(self) -> DataFrame:
        """Return all delayed orders, whether released or still pending."""
        return (
            self.admitted.read()
            .dropna(subset="released_at")
            .unionByName(self.waiting.read())
        )


def merge_order_corrections(orders: DataFrame, target: str) -> DataFrame:
    """Upsert new, duplicate and corrected rows, keeping the latest row per order, and return the table.

    Batches may arrive out of order or more than once. Readers see the previous snapshot until the merge completes.
    """
    table = UpsertTable(orders.sparkSession, target, CURRENT_ORDERS)
    table.merge(
        get_rows_to_upsert(
            table.read_around(orders), CURRENT_ORDERS.conform(orders), "order_id"
        )
    )
    return table.read()


def assign_order_keys(orders: DataFrame, target: str) -> DataFrame:
    """Assign the next ``sales_key`` values to new order ids in id order, and return the key map with batch numbers."""
    table = AppendTable(orders.sparkSession, target, ORDER_KEYS)
    existing_keys = prefilter_by_keys(table.read(), orders, "order_id")
    new_ids = (
        orders.select("order_id")
        .distinct()
        .join(existing_keys, "order_id", "left_anti")
    )
    table.append(
        assign_surrogate_keys(
            new_ids, "sales_key", "order_id", after=table.newest_first()
        )
    )
    return table.read_numbered()
