"""Customer dimensions (SCD Types 1, 2 and 3) and duplicate customer detection.

Each ``load_`` function merges one batch of the customer extract into the dimension at ``target`` and returns the
stored dimension. Loads are idempotent and safe to retry after an interruption.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dimensions import (
    scd1,
    scd2,
    build_scd3_upserts,
    with_unknown_member,
)
from tillhouse.operators.joins import anti_join_null_safe
from tillhouse.operators.matching import group_linked_keys
from tillhouse.plans.star import CUSTOMER
from tillhouse.plans.warehouse import DIM_CUSTOMER
from tillhouse.sources.batch_inputs import BatchDigestStore, Fingerprint
from tillhouse.sources.retail import SRC_CUSTOMERS
from tillhouse.sources.tables import AppendTable, UpsertTable
from tillhouse.specs import TableSpec, fields, required

# Entered by the tills when a customer provides no email address.
PLACEHOLDER_EMAILS = ("none@till.example",)

CURRENT_CUSTOMERS = TableSpec(
    "dim_customer_current",
    (*required(customer_key="bigint"), *SRC_CUSTOMERS.fields),
    primary_key=("customer_key",),
    ranged_by="customer_id",
)
CUSTOMER_CITIES = TableSpec(
    "dim_customer_city",
    (
        *required(customer_id="bigint"),
        *fields(
            current_city="string", previous_city="string", moved_at="timestamp_ntz"
        ),
        *required(updated_at="timestamp_ntz"),
    ),
    primary_key=("customer_id",),
    ranged_by="customer_id",
)
STALE_CHANGES = SRC_CUSTOMERS.extended("stale_customer_changes", primary_key=())


def load_current_customers(
    changes: DataFrame, target: str, unknown_member: bool = False
) -> DataFrame:
    """Upsert customers (SCD Type 1). ``unknown_member`` also maintains an unknown member for unmatched sales."""
    table = UpsertTable(changes.sparkSession, target, CURRENT_CUSTOMERS)
    upserts = scd1(table.read_around(changes), changes, CUSTOMER, after=table.read())
    table.merge(
        with_unknown_member(upserts, "customer_key", "customer_name")
        if unknown_member
        else upserts
    )
    return table.read()


def load_customer_history(changes: DataFrame, target: str) -> DataFrame:
    """Expire the current version and insert a new one for each actual change (SCD Type 2).

    Rows no newer than their customer's current version are never applied. They are deduplicated and quarantined as
    raw rows in the ``STALE_CHANGES`` table. Replaying an earlier batch changes neither table.
    """
    spark = changes.sparkSession
    table = UpsertTable(spark, target, DIM_CUSTOMER)
    stale_table = AppendTable(spark, target, STALE_CHANGES)
    digest_store = BatchDigestStore(spark, table.path)
    batch_no = table.next_batch()

    def quarantine_stale(stale_df: DataFrame) -> None:
        if not stale_df.isEmpty():
            stale_table.append(
                anti_join_null_safe(
                    STALE_CHANGES.conform(stale_df).distinct(),
                    stale_table.read(),
                    STALE_CHANGES.columns,
                )
            )

    fingerprint = Fingerprint.of({SRC_CUSTOMERS.name: SRC_CUSTOMERS.conform(changes)})
    if not digest_store.is_loaded(fingerprint, before=batch_no):
        digest_store.claim(batch_no, fingerprint, is_begun=False)
        existing = table.read_around(changes)
        on_stale = quarantine_stale if batch_no > 1 else None
        table.merge(
            scd2(existing, changes, CUSTOMER, after=table.read(), set_aside=on_stale),
            batch_no,
        )
    return table.read()


def load_customer_cities(changes: DataFrame, target: str) -> DataFrame:
    """Track each customer's current city, previous city and the time of the move (SCD Type 3)."""
    table = UpsertTable(changes.sparkSession, target, CUSTOMER_CITIES)
    table.merge(
        build_scd3_upserts(table.read_around(changes), changes, CUSTOMER, "city")
    )
    return table.read()


def find_duplicate_customers(
    changes: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_EMAILS
) -> DataFrame:
    """Group customer ids that are transitively linked by shared current or historical email addresses."""
    email = F.lower(F.trim("email"))
    valid_email = F.when(email.contains("@") & ~email.isin(list(placeholders)), email)
    return group_linked_keys(
        changes.select("customer_id", valid_email.alias("email")),
        "customer_id",
        "email",
    )
