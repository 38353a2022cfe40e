"""Staging tables that enforce relational constraints by rejecting rows that violate their table spec."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_matching_label, quoted
from tillhouse.functions.parsing import ISO_DATE
from tillhouse.operators.cleaning import coerce_columns, stage_clean
from tillhouse.operators.constraints import get_row_constraints
from tillhouse.operators.dedup import dedup_keep_latest
from tillhouse.operators.dimensions import find_new_members
from tillhouse.operators.joins import join_dimensions
from tillhouse.plans.star import CUSTOMER, PRODUCT, STORE
from tillhouse.runtime import run_in_parallel, logged, materialized
from tillhouse.sources.batch_inputs import Fingerprint
from tillhouse.sources.catalog import (
    create_database,
    create_table,
    table_append,
    table_location,
    scan_table,
)
from tillhouse.sources.folders import exists, write_file
from tillhouse.sources.retail import WAREHOUSE_SOURCES, Sources
from tillhouse.specs import RUN_TIME, Field, TableSpec, fields


def _build_staging_spec(source: TableSpec) -> TableSpec:
    typed = (
        replace(field, data_type="date") if field.name == "order_date" else field
        for field in source.fields
    )
    return replace(
        source,
        name=source.name.replace("src_", "stg_"),
        fields=(
            *typed,
            Field("processed_at", "timestamp_ntz", required=True, default=RUN_TIME),
        ),
        foreign_keys={
            key: parent.replace("src_", "stg_")
            for key, parent in source.foreign_keys.items()
        },
    )


ORDERS, CUSTOMERS, PRODUCTS, STORES = map(_build_staging_spec, WAREHOUSE_SOURCES)


def enforced_insert(
    rows: DataFrame,
    database: str,
    spec: TableSpec,
    run_time: datetime,
    clean: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    recreate: bool = False,
) -> DataFrame:
    """Clean and cast the rows, insert those that satisfy the table's constraints, and return the table.

    The table is created if missing, or replaced with ``recreate``. Columns match by name; omitted ones use defaults.
    Foreign keys are checked against tables in the same database. The latest valid row for each new primary key is
    inserted. All other rows are appended raw to ``NAME_refused`` with the first constraint they violate.

    Loads are idempotent: each is identified by its rows and ``run_time``, and a marker file is added to each of the
    two table directories once that write completes. A rerun writes only to a table whose marker is missing.
    """
    spark, [key], rejects_name = (
        rows.sparkSession,
        spec.primary_key,
        f"{spec.name}_refused",
    )
    marker_name = (
        f"_load-{run_time:%Y%m%dT%H%M%S%f}-{Fingerprint.of({spec.name: rows}).digest}"
    )
    markers = {
        name: f"{table_location(spark, database, name)}/{marker_name}"
        for name in (rejects_name, spec.name)
    }
    pending_tables = [
        name
        for name, marker in markers.items()
        if recreate or not exists(spark, marker)
    ]
    if not pending_tables:
        return create_table(spark, database, spec)

    validated = _flag_constraint_violations(rows, database, spec, clean)
    validated = materialized(
        validated.withColumn("_row_id", F.monotonically_increasing_id()), "judged-rows"
    )
    existing = spec.empty(spark) if recreate else create_table(spark, database, spec)
    latest = dedup_keep_latest(
        validated.where("broken_constraint IS NULL").select("_raw.*", "_row_id"), key
    )
    accepted_ids = materialized(
        find_new_members(latest, existing, key, sample_from=validated).select(
            "_row_id"
        ),
        "chosen-rows",
    )

    audit_field = Field("refused_at", "timestamp_ntz", default=RUN_TIME)
    rejects_spec = TableSpec(
        rejects_name,
        (*fields(**dict(rows.dtypes), broken_constraint="string"), audit_field),
    )
    reason = F.coalesce("broken_constraint", F.lit(f"primary_key({key})")).alias(
        "broken_constraint"
    )
    rejected = validated.join(accepted_ids, "_row_id", "left_anti").select(
        "_raw.*", reason
    )
    accepted = validated.join(accepted_ids, "_row_id", "left_semi").select(
        *map(quoted, rows.columns)
    )
    # Write rejected rows first so that a failure between the two writes loses no rows.
    for df, table_spec in ((rejected, rejects_spec), (accepted, spec)):
        if table_spec.name in pending_tables:
            table_append(df, database, table_spec, run_time, recreate)
            write_file(spark, markers[table_spec.name], b"")
    return scan_table(spark, database, spec.name)


def load_enforced_staging(
    sources: Sources,
    database: str,
    run_time: datetime,
    location: str | None = None,
    recreate: bool = False,
) -> DataFrame:
    """Insert one batch of the four sources, trimming names and lowercasing emails, and return the stored orders.

    Orders are loaded last so they can reference customers, products and stores from the same batch.
    """
    spark = sources.orders.sparkSession
    with logged("Enforced staging load"):
        create_database(spark, database, location)
        insert = partial(
            enforced_insert, database=database, run_time=run_time, recreate=recreate
        )
        master_loads = []
        for dimension, spec in (
            (CUSTOMER, CUSTOMERS),
            (PRODUCT, PRODUCTS),
            (STORE, STORES),
        ):
            clean = partial(stage_clean, trim=dimension.trim, lower=dimension.lower)
            master_loads.append(
                partial(
                    insert,
                    sources.masters[dimension.natural_key],
                    spec=spec,
                    clean=clean,
                )
            )
        run_in_parallel(spark, *master_loads)
        return insert(sources.orders, spec=ORDERS)


def _flag_constraint_violations(
    rows: DataFrame, database: str, spec: TableSpec, clean: Callable
) -> DataFrame:
    """Clean and cast the rows, adding their ``_raw`` values and the first ``broken_constraint``, if any."""
    input_spec = replace(
        spec, fields=tuple(field for field in spec.fields if field.name in rows.columns)
    )
    types = {field.name: field.data_type for field in input_spec.fields}
    typed = coerce_columns(
        clean(rows.withColumn("_raw", F.struct("*"))), types, [ISO_DATE]
    )
    parents = {
        key: scan_table(rows.sparkSession, database, parent).select(
            key, F.lit(True).alias(f"_has_{key}")
        )
        for key, parent in spec.foreign_keys.items()
        if key in types
    }
    violations = {
        f"type({name})": F.col(name).isNull() & F.col("_raw")[name].isNotNull()
        for name in types
    }
    violations |= {
        f"{kind}({name})": F.expr(cond)
        for name, kind, cond in get_row_constraints(input_spec)
        if name in types
    }
    violations |= {
        f"foreign_key({key})": F.col(key).isNotNull() & F.col(f"_has_{key}").isNull()
        for key in parents
    }
    return join_dimensions(typed, parents, "left").select(
        *typed.columns, first_matching_label(violations).alias("broken_constraint")
    )
