"""Incrementally maintain totals over each order's latest state without reaggregating the history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedup import dedup_keep_latest
from tillhouse.operators.dimensions import get_rows_to_upsert
from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.tables import UpsertTable
from tillhouse.specs import TableSpec, fields

ContributionFn = Callable[[DataFrame, DataFrame], DataFrame]


def _get_measure_columns(totals: UpsertTable) -> list[str]:
    return [name for name in totals.spec.columns if name not in totals.spec.primary_key]


def add_to_totals(totals: UpsertTable, deltas: DataFrame, batch_no: int) -> None:
    """Idempotently add a batch's per-group deltas to a totals table.

    The table's primary key is the grouping key. The other columns are additive measures. The first measure is the
    row count, and a group is deleted when it reaches zero.
    """
    group_keys = totals.spec.primary_key
    measures = _get_measure_columns(totals)
    deltas = deltas.select(*group_keys, F.struct(*measures).alias("change"))
    adjusted = join_null_safe(
        deltas, totals.read_around(deltas), group_keys, "left"
    ).selectExpr(
        *group_keys,
        *(
            f"coalesce({name} + change.{name}, {name}, change.{name}) AS {name}"
            for name in measures
        ),
    )
    totals.merge(adjusted, batch_no, delete_when=F.col(measures[0]) == 0)


class RunningTotals:
    """An incrementally maintained totals table, stored under ``target`` with the latest state of each order.

    An order belongs to one group at a time, so even distinct order counts are additive: a newer row retracts the
    stored row's contribution and adds its own. Only the key ranges affected by a batch are written, and a
    group with no remaining orders is deleted.

    ``totals`` follows the schema described in ``add_to_totals``. ``contribution_fn`` takes the changed orders and their
    input batch, and adds an ``added`` struct with the columns of ``totals``, or null for excluded orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        orders: TableSpec,
        totals: TableSpec,
        contribution_fn: ContributionFn,
    ):
        contribution_type = (
            "struct<"
            + ", ".join(f"{field.name}: {field.data_type}" for field in totals.fields)
            + ">"
        )
        [self._key] = orders.primary_key
        state_spec = orders.extended(
            f"{totals.name}_orders",
            *fields(added=contribution_type, taken_back=contribution_type),
            ranged_by=self._key,
        )
        self.totals = UpsertTable(spark, target, totals)
        self.states = UpsertTable(spark, target, state_spec)
        self._orders = orders
        self._contribution = contribution_fn

    def apply(self, batch: DataFrame, batch_no: int | None = None) -> None:
        """Apply new, duplicate and corrected order rows, which may arrive out of order.

        Order states are written first, with their contributions and retractions, and the totals are derived from
        them. If a run fails between the two writes, the next run completes it.
        """
        if batch_no is None or not self.states.has_batch(batch_no):
            stored = self.states.read_around(batch).drop("taken_back")
            changed = get_rows_to_upsert(stored, self._orders.conform(batch), self._key)
            changed = changed.withColumn("taken_back", F.col("replaces.added")).drop(
                "replaces"
            )
            self.states.merge(self._contribution(changed, batch), batch_no)
        self._catch_up()

    def rebuild(self, orders: DataFrame) -> None:
        """Run a full refresh from all order rows, in a single batch that retracts all previous contributions."""
        latest = self._contribution(
            dedup_keep_latest(self._orders.conform(orders), self._key), orders
        )
        retractions = self.states.read().select(
            self._key, F.col("added").alias("taken_back")
        )
        joined = latest.withColumn("_is_given", F.lit(True)).join(
            retractions, self._key, "full_outer"
        )
        self.states.merge(joined, delete_when=F.col("_is_given").isNull())
        self._catch_up()

    def _catch_up(self) -> None:
        for batch_no in range(self.totals.next_batch(), self.states.next_batch()):
            self._adjust_totals(batch_no)

    def _adjust_totals(self, batch_no: int) -> None:
        group_keys = self.totals.spec.primary_key
        measures = _get_measure_columns(self.totals)
        changed = self.states.read_batch(batch_no, with_deleted=True).where(
            "NOT (added <=> taken_back)"
        )
        signed_contributions = changed.selectExpr(
            "stack(2, 1, added, -1, taken_back) AS (sign, share)"
        ).dropna()
        grouped = signed_contributions.select("sign", "share.*").groupBy(*group_keys)
        deltas = grouped.agg(
            *(
                F.expr(f"sum(if(sign > 0, {name}, -{name})) AS {name}")
                for name in measures
            )
        )
        add_to_totals(self.totals, deltas, batch_no)
