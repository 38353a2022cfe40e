"""Reconcile source order amounts with the revenue stored in the warehouse."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import stack_rows
from tillhouse.functions.dates import date_from_key, month_start
from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.parsing import parse_date
from tillhouse.operators.dedup import dedup_keep_latest
from tillhouse.operators.joins import hot_keys, join_dimensions
from tillhouse.operators.profiling import deduplicate_with_counts
from tillhouse.plans.orders import (
    prepare_orders_for_validation,
    get_known_ids,
    rejection_reason,
)
from tillhouse.plans.star import StarSchema
from tillhouse.plans.warehouse import Warehouse
from tillhouse.runtime import materialized
from tillhouse.sources.retail import SRC_ORDERS, Sources

LOADED = "Loaded"
LOST = "Lost"
REPEATED = "Repeated"
SUPERSEDED = "Superseded"
_COMPARED_COLUMNS = [*SRC_ORDERS.columns, "outcome"]


class Reconciliation(NamedTuple):
    """Source row counts and amounts by month and outcome, plus stored rows with no matching source row."""

    outcomes: DataFrame
    unexplained: DataFrame


def reconcile_revenue(warehouse: Warehouse, sources: Sources) -> Reconciliation:
    """Reconcile every order row against a warehouse that was loaded from ``sources`` in a single batch.

    A rejected row's outcome is its rejection reason. Among an order's accepted rows, duplicates are 'Repeated', the
    latest is 'Loaded' and the rest are 'Superseded'. A rejected or latest row that is missing from the warehouse, or
    stored with different values, is 'Lost'. Rows with an invalid date have a null ``sales_month``. Read-only.
    """
    classified = prepare_orders_for_validation(
        sources.orders, get_known_ids(sources.masters)
    ).withColumn("outcome", rejection_reason())
    classified = SRC_ORDERS.conform(classified, "outcome")
    star = warehouse.star()
    is_skewed = any(
        hot_keys(orders, "order_id") for orders in (sources.orders, star.sales)
    )
    accepted = _deduplicate_orders_with_counts(
        classified.where("outcome IS NULL").drop("outcome"), is_skewed
    )
    latest = dedup_keep_latest(accepted, ["_order", "order_id"])
    facts = _compare_facts(
        latest,
        _deduplicate_orders_with_counts(_read_stored_facts(star), is_skewed),
        is_skewed,
    )
    compared = facts.unionByName(
        _compare_rejects(
            classified.dropna(subset="outcome"), warehouse.rejected_orders.read()
        )
    )

    # Count every distinct accepted row as superseded, then offset that count for each latest row.
    matched_count = F.least("due", "stored")
    is_fact = F.col("outcome") == LOADED
    comparison_outcomes = [
        (F.col("outcome"), matched_count, None),
        (LOST, F.col("due") - matched_count, None),
        (SUPERSEDED, F.when(is_fact, -F.col("due")), None),
        (
            F.col("outcome"),
            F.col("stored") - matched_count,
            F.when(F.col("stored") > matched_count, F.struct(*_COMPARED_COLUMNS)),
        ),
    ]
    dedup_outcomes = [
        (REPEATED, F.col("_copies") - 1, None),
        (SUPERSEDED, F.lit(1).cast("bigint"), None),
    ]
    outcome_counts = (
        _unpivot_outcomes(compared, comparison_outcomes)
        .union(_unpivot_outcomes(accepted, dedup_outcomes))
        .where("rows <> 0")
    )
    totals = outcome_counts.groupBy(
        month_start(parse_date("order_date")).alias("sales_month"),
        "outcome",
        "unexplained",
    ).agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(F.col("amount") * F.col("rows")).alias("total_amount"),
    )
    # Both outputs read these totals, so materialize them to run the comparison only once.
    totals = materialized(totals.where("row_count > 0"), "reconciled-revenue")
    return Reconciliation(
        totals.where("unexplained IS NULL").drop("unexplained"),
        totals.where("unexplained IS NOT NULL").select("unexplained.*", "row_count"),
    )


def _deduplicate_orders_with_counts(orders: DataFrame, is_skewed: bool) -> DataFrame:
    """Run ``deduplicate_with_counts``, partitioned by ``_order`` (a non-null order id) to avoid later shuffles.

    That would send all rows of a hot key to one task, so skewed data is left for each step to aggregate and distribute.
    """
    keyed = orders.withColumn("_order", F.coalesce("order_id", F.lit(0)))
    return deduplicate_with_counts(keyed if is_skewed else keyed.repartition("_order"))


def _read_stored_facts(star: StarSchema) -> DataFrame:
    """Return the facts in the source schema, resolving dimension keys to natural keys and the order date."""
    # Facts already carry customer_id, so look up only the keys where the facts and the dimension disagree.
    customers = star.customers.select(
        "customer_key", F.col("customer_id").alias("_member")
    )
    key_pairs = (
        star.sales.select("customer_key", "customer_id")
        .distinct()
        .join(customers, "customer_key", "left")
    )
    key_checks = key_pairs.groupBy("customer_key").agg(
        F.expr("count(*) = 1 AND every(customer_id <=> _member) AS _agrees")
    )
    mismatched_keys = key_checks.where("NOT _agrees").join(
        customers, "customer_key", "left"
    )
    lookups = {
        "customer_key": materialized(mismatched_keys, "disputed-customers"),
        "product_key": star.products.select("product_key", "product_id"),
        "store_key": star.stores.select("store_key", "store_id"),
    }
    customer_id = F.expr(
        "if(customer_key IS NULL OR NOT _agrees, _member, customer_id)"
    )
    source_columns = {
        "customer_id": customer_id,
        "order_date": date_from_key("date_key"),
        "updated_at": F.lit(None),
    }
    return SRC_ORDERS.conform(
        join_dimensions(star.sales, lookups, "left").withColumns(source_columns)
    )


def _compare_facts(latest: DataFrame, facts: DataFrame, is_skewed: bool) -> DataFrame:
    """Return each distinct fact with its expected count from ``latest`` (``due``) and actual count (``stored``)."""

    def to_fact_struct(orders: DataFrame) -> DataFrame:
        # Facts don't retain the source row's timestamp.
        as_fact = orders.withColumns(
            {"updated_at": F.lit(None).cast("timestamp_ntz"), "outcome": F.lit(LOADED)}
        )
        return as_fact.select(
            "_order", F.struct(*_COMPARED_COLUMNS).alias("fact"), "_copies"
        )

    expected = F.col("due.fact")
    actual = F.col("stored.fact")
    # Both sides are already partitioned by order. Using == would make the struct a join key and force another shuffle.
    copartitioned_match = (
        F.col("due._order") == F.col("stored._order")
    ) & expected.between(actual, actual)
    join_condition = expected == actual if is_skewed else copartitioned_match
    joined = (
        to_fact_struct(latest)
        .alias("due")
        .join(to_fact_struct(facts).alias("stored"), join_condition, "full_outer")
    )
    return joined.select(
        F.coalesce(expected, actual).alias("fact"),
        expected.isNotNull().cast("bigint").alias("due"),
        F.coalesce("stored._copies", F.lit(0)).alias("stored"),
    ).select("fact.*", "due", "stored")


def _compare_rejects(rejected: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return each distinct rejected row with its expected source count (``due``) and actual count (``stored``)."""
    expected = rejected.selectExpr("*", "1 AS due", "0 AS stored")
    actual = SRC_ORDERS.conform(quarantined, "rejection_reason").selectExpr(
        "*", "0 AS due", "1 AS stored"
    )
    return (
        expected.union(actual)
        .groupBy(*_COMPARED_COLUMNS)
        .agg(F.sum("due").alias("due"), F.sum("stored").alias("stored"))
    )


def _unpivot_outcomes(orders: DataFrame, rows_by_outcome: list[tuple]) -> DataFrame:
    return orders.select(
        "order_date",
        "amount",
        stack_rows(["outcome", "rows", "unexplained"], rows_by_outcome),
    )
