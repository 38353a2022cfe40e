"""The retail warehouse: sources go through staging, quarantine and dimensions to an audited sales fact table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import stage_clean
from tillhouse.operators.constraints import integrity_report
from tillhouse.operators.dimensions import (
    DimensionSpec,
    load_fact,
    raw_column_name,
    scd1,
    scd2,
)
from tillhouse.operators.joins import join_dimensions, prefilter_by_keys
from tillhouse.operators.reconciliation import layer_counts
from tillhouse.operators.validation import require_columns
from tillhouse.plans.audit import PIPELINE_AUDIT, RunProgress, append_audit_log
from tillhouse.plans.orders import (
    REJECTED_ORDERS,
    append_rejects,
    prepare_orders_for_validation,
    split_orders,
)
from tillhouse.plans.star import (
    CUSTOMER,
    PRODUCT,
    STORE,
    StarSchema,
    build_order_date_dim,
    with_calendar_keys,
)
from tillhouse.plans.star_reports import publish_sales_detail
from tillhouse.runtime import run_in_parallel, logged
from tillhouse.sources.batch_inputs import BatchDigestStore, Fingerprint
from tillhouse.sources.retail import (
    SRC_CUSTOMERS,
    SRC_ORDERS,
    SRC_PRODUCTS,
    SRC_STORES,
    WAREHOUSE_SOURCES,
    Sources,
)
from tillhouse.sources.tables import AppendTable, UpsertTable
from tillhouse.specs import RUN_TIME, Field, TableSpec, fields, required

PIPELINE_NAME = "retail warehouse"
STEPS_PER_LAYER = {"Source": 1, "Staging": 4, "Rejected": 2, "Dimensions": 4, "Fact": 1}


def _staging(source: TableSpec, dim_spec: DimensionSpec | None = None) -> TableSpec:
    raw_fields = (
        Field(raw_column_name(name), "string")
        for name in (dim_spec.trim + dim_spec.lower if dim_spec else ())
    )
    processed_at = Field(
        "processed_at", "timestamp_ntz", required=True, default=RUN_TIME
    )
    return source.extended(
        source.name.replace("src_", "stg_"), *raw_fields, processed_at, foreign_keys={}
    )


def _dimension(
    name: str,
    source: TableSpec,
    dim_spec: DimensionSpec,
    *extra_fields: Field,
    **constraints: Any,
) -> TableSpec:
    keys = required(
        **{dim_spec.surrogate_key: "bigint", dim_spec.natural_key: "bigint"}
    )
    attributes = (field for field in source.fields if field.name in dim_spec.attributes)
    columns = (*keys, *attributes, *extra_fields)
    return TableSpec(
        name,
        columns,
        primary_key=(dim_spec.surrogate_key,),
        ranged_by=dim_spec.natural_key,
        **constraints,
    )


STG_ORDERS = _staging(SRC_ORDERS)
STG_CUSTOMERS = _staging(SRC_CUSTOMERS, CUSTOMER)
STG_PRODUCTS = _staging(SRC_PRODUCTS, PRODUCT)
STG_STORES = _staging(SRC_STORES, STORE)

_UPDATED_AT = Field("updated_at", "timestamp_ntz", required=True)
DIM_CUSTOMER = _dimension(
    "dim_customer",
    SRC_CUSTOMERS,
    CUSTOMER,
    Field("effective_from", "timestamp_ntz", required=True),
    Field("effective_to", "timestamp_ntz"),
    Field("is_current", "boolean", required=True, default="true"),
    unique=(("customer_id", "effective_to"),),
    checks={
        "effective_to": "effective_to > effective_from",
        "is_current": "is_current = (effective_to IS NULL)",
    },
)
DIM_PRODUCT = _dimension(
    "dim_product", SRC_PRODUCTS, PRODUCT, _UPDATED_AT, unique=(("product_id",),)
)
DIM_STORE = _dimension(
    "dim_store", SRC_STORES, STORE, _UPDATED_AT, unique=(("store_id",),)
)
DIM_DATE = TableSpec(
    "dim_date",
    required(
        date_key="int",
        full_date="date",
        year="int",
        quarter="int",
        month="int",
        day="int",
        month_name="string",
    ),
    primary_key=("date_key",),
    unique=(("full_date",),),
    checks={"month": "month BETWEEN 1 AND 12", "day": "day BETWEEN 1 AND 31"},
)
FCT_SALES = TableSpec(
    "fct_sales",
    (
        *required(sales_key="bigint", order_id="bigint"),
        *required(
            customer_key="bigint",
            product_key="bigint",
            store_key="bigint",
            date_key="int",
        ),
        *required(quantity="int", amount="decimal(14,2)"),
        Field("order_status", "string", required=True, max_length=50),
        *fields(customer_id="bigint", sales_month="date"),
    ),
    primary_key=("sales_key",),
    unique=(("order_id",),),
    checks=SRC_ORDERS.checks,
    foreign_keys={
        "customer_key": "dim_customer",
        "product_key": "dim_product",
        "store_key": "dim_store",
        "date_key": "dim_date",
    },
    partition_by=("sales_month",),
)


def extend_calendar(
    table: AppendTable, orders: DataFrame, batch_no: int | None = None
) -> None:
    """Append the dates in the string column ``order_date`` that are missing from the date dimension."""
    table.append(
        build_order_date_dim(orders).join(table.read(), "date_key", "left_anti"),
        batch_no,
    )


@dataclass
class _RunState:
    batch_no: int
    time: datetime
    progress: RunProgress
    orders_received: int = 0
    orders_admitted: int = 0


class Warehouse:
    """Retail warehouse stored under ``target``. Each table is created with its schema when its first batch is written.

    With ``keep_sources``, a raw copy of every batch of the four source tables is also stored.
    """

    def __init__(self, spark: SparkSession, target: str, keep_sources: bool = False):
        self.spark = spark
        self.sources = [
            AppendTable(spark, target, spec)
            for spec in WAREHOUSE_SOURCES
            if keep_sources
        ]
        self.stg_orders = AppendTable(spark, target, STG_ORDERS)
        self.stg_customers = AppendTable(spark, target, STG_CUSTOMERS)
        self.stg_products = AppendTable(spark, target, STG_PRODUCTS)
        self.stg_stores = AppendTable(spark, target, STG_STORES)
        self.rejected_orders = AppendTable(spark, target, REJECTED_ORDERS)
        self.dim_customer = UpsertTable(spark, target, DIM_CUSTOMER)
        self.dim_product = UpsertTable(spark, target, DIM_PRODUCT)
        self.dim_store = UpsertTable(spark, target, DIM_STORE)
        self.dim_date = AppendTable(spark, target, DIM_DATE)
        self.fct_sales = AppendTable(spark, target, FCT_SALES)
        self.audit = AppendTable(spark, target, PIPELINE_AUDIT)
        self._inputs = BatchDigestStore(spark, target)

    def load(self, sources: Sources, batch_no: int, run_time: datetime) -> None:
        """Load one batch of source data. Batches are numbered from 1 and applied in order.

        A customer's latest row in the batch creates a new version if any attribute changed (SCD Type 2); products and
        stores are upserted (SCD Type 1). An order row is accepted if it is well formed and the IDs it references arrived
        in this batch or an earlier one. The latest accepted row of each order not yet loaded is inserted as a fact that
        references the customer version current after the batch. Fact rows are immutable.

        Rerunning a batch is idempotent: only the tables missing that batch are written. Reusing the number of an already
        started batch with different input raises ``BatchInputChangedError``. Every run, whether or not it succeeds,
        appends per-layer results to the audit log, where a rerun of a completed batch is marked as a replay.
        """
        if not 1 <= batch_no <= self.next_batch():
            raise ValueError(
                f"Batch {self.next_batch()} is the next to load, not batch {batch_no}"
            )
        run = _RunState(
            batch_no,
            run_time,
            RunProgress(STEPS_PER_LAYER, is_replay=batch_no < self.next_batch()),
        )
        with logged(f"Warehouse batch {batch_no}"):
            try:
                with run.progress.step("Source"):
                    self._admit(sources, run)
                # Load dimensions first: orders need them for foreign key validation and surrogate key lookups.
                self._stage_and_load_dimensions(sources, run)
                self._load_orders(run)
            finally:
                results = run.progress.results(self._written_counts(run))
                append_audit_log(self.audit, PIPELINE_NAME, batch_no, results, run_time)

    def next_batch(self) -> int:
        """Return the number of the first batch that hasn't completed."""
        return min(self.fct_sales.next_batch(), self.rejected_orders.next_batch())

    def star(self) -> StarSchema:
        """Return the star schema as of the last completed batch, for reporting. In-progress loads aren't visible."""
        return _StoredStarSchema(self, through=self.next_batch() - 1)

    def tables(self) -> dict[str, AppendTable | UpsertTable]:
        """Return the tables of all layers, keyed by name."""
        tables = (
            attr
            for attr in vars(self).values()
            if isinstance(attr, (AppendTable, UpsertTable))
        )
        return {table.spec.name: table for table in (*self.sources, *tables)}

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name, plus ``vw_sales_detail``, for ``spark.sql``."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
        publish_sales_detail(self.star())

    def layer_counts(self, source_orders: DataFrame) -> DataFrame:
        """Count the order rows in the source and in the stored staging, quarantine and fact layers."""
        stored = {
            table.spec.name: table.read()
            for table in (self.stg_orders, self.rejected_orders, self.fct_sales)
        }
        return layer_counts({SRC_ORDERS.name: source_orders, **stored})

    def integrity_report(self) -> DataFrame:
        """Report violations of every constraint declared on the star schema's tables."""
        tables = (
            self.dim_customer,
            self.dim_product,
            self.dim_store,
            self.dim_date,
            self.fct_sales,
        )
        return integrity_report(
            [table.spec for table in tables],
            {table.spec.name: table.read() for table in tables},
        )

    @property
    def _staging(self) -> tuple[AppendTable, ...]:
        return self.stg_orders, self.stg_customers, self.stg_products, self.stg_stores

    def _admit(self, sources: Sources, run: _RunState) -> None:
        inputs = {
            spec.name: spec.conform(require_columns(df, spec.columns))
            for df, spec in zip(sources.tables, WAREHOUSE_SOURCES)
        }
        fingerprint = Fingerprint.of(inputs)
        run.orders_received = fingerprint.row_counts[SRC_ORDERS.name]
        batch_started = any(
            table.has_batch(run.batch_no) for table in (*self.sources, *self._staging)
        )
        self._inputs.claim(run.batch_no, fingerprint, batch_started)
        run_in_parallel(
            self.spark,
            *(
                partial(table.append, inputs[table.spec.name], run.batch_no)
                for table in self.sources
            ),
        )
        run.orders_admitted = run.orders_received

    def _stage_and_load_dimensions(self, sources: Sources, run: _RunState) -> None:
        def stage(df: DataFrame, staging: AppendTable) -> DataFrame:
            with run.progress.step("Staging"):
                return staging.read_batch(staging.append(df, run.batch_no))

        def load_scd(
            dim_spec: DimensionSpec,
            staging: AppendTable,
            table: UpsertTable,
            scd_fn: Callable,
        ) -> None:
            staged = stage(
                dim_spec.staged(sources.masters[dim_spec.natural_key], run.time),
                staging,
            )
            with run.progress.step("Dimensions"):
                if not table.has_batch(run.batch_no):
                    table.merge(
                        scd_fn(
                            table.read_around(staged),
                            staged,
                            dim_spec,
                            after=table.read(),
                        ),
                        run.batch_no,
                    )

        def stage_orders_and_load_dates() -> None:
            staged = stage(
                stage_clean(sources.orders, run_time=run.time), self.stg_orders
            )
            with run.progress.step("Dimensions"):
                extend_calendar(self.dim_date, staged, run.batch_no)

        run_in_parallel(
            self.spark,
            lambda: load_scd(
                CUSTOMER,
                self.stg_customers,
                self.dim_customer,
                partial(scd2, every_change=False),
            ),
            lambda: load_scd(PRODUCT, self.stg_products, self.dim_product, scd1),
            lambda: load_scd(STORE, self.stg_stores, self.dim_store, scd1),
            stage_orders_and_load_dates,
        )

    def _load_orders(self, run: _RunState) -> None:
        with run.progress.step("Rejected"):
            staged = self.stg_orders.read_batch(run.batch_no).select(
                *SRC_ORDERS.columns
            )
            star = _StoredStarSchema(self, through=run.batch_no)
            dimensions = {
                "customer_id": star.customers.where("is_current").select(
                    "customer_id", "customer_key"
                ),
                "product_id": star.products.select("product_id", "product_key"),
                "store_id": star.stores.select("store_id", "store_key"),
            }
            known_ids = {key: table.select(key) for key, table in dimensions.items()}
            accepted, rejected = split_orders(
                prepare_orders_for_validation(staged, known_ids), run.time
            )

        def write_rejects() -> None:
            with run.progress.step("Rejected"):
                append_rejects(self.rejected_orders, rejected, run.batch_no)

        def write_facts() -> None:
            with run.progress.step("Fact"):
                if not self.fct_sales.has_batch(run.batch_no):
                    loaded_ids = prefilter_by_keys(
                        self.fct_sales.read().select("order_id"), staged, "order_id"
                    )
                    with_dim_keys = join_dimensions(
                        accepted, dimensions, "left", staged
                    )
                    existing = self.fct_sales.newest_first()
                    new_facts = load_fact(
                        loaded_ids,
                        with_dim_keys,
                        "order_id",
                        "sales_key",
                        after=existing,
                        sample_from=staged,
                    )
                    self.fct_sales.append(with_calendar_keys(new_facts), run.batch_no)

        run_in_parallel(self.spark, write_rejects, write_facts)

    def _written_counts(self, run: _RunState) -> dict[str, tuple[int, int, int]]:
        """Return each layer's input, output and rejected row counts, based on what was actually written for the batch."""
        batch_no = run.batch_no
        written = {
            table.spec.name: table.read_batch(batch_no)
            for table in (
                *self._staging,
                self.rejected_orders,
                self.dim_product,
                self.dim_store,
                self.fct_sales,
            )
        }
        written["dim_customer"] = self.dim_customer.read_batch(batch_no).where(
            "is_current"
        )
        counts = dict(layer_counts(written).collect())

        staged_count = counts["stg_orders"]
        rejected_count = counts["rejected_orders"]
        accepted_count = (
            staged_count - rejected_count
            if self.rejected_orders.has_batch(batch_no)
            else 0
        )
        dim_input_count = (
            counts["stg_customers"] + counts["stg_products"] + counts["stg_stores"]
        )
        return {
            "Source": (run.orders_received, run.orders_admitted, 0),
            "Staging": (run.orders_admitted, staged_count, 0),
            "Rejected": (staged_count, accepted_count, rejected_count),
            "Dimensions": (
                dim_input_count,
                counts["dim_customer"] + counts["dim_product"] + counts["dim_store"],
                0,
            ),
            "Fact": (staged_count, counts["fct_sales"], rejected_count),
        }


class _StoredStarSchema(StarSchema):
    def __init__(self, warehouse: Warehouse, through: int):
        self._warehouse = warehouse
        self._through = through

    @cached_property
    def sales(self) -> DataFrame:
        facts = self._warehouse.fct_sales
        return facts.read_numbered(facts.batches(self._through))

    @cached_property
    def customers(self) -> DataFrame:
        return self._warehouse.dim_customer.read(self._through)

    @cached_property
    def products(self) -> DataFrame:
        return self._warehouse.dim_product.read(self._through)

    @cached_property
    def stores(self) -> DataFrame:
        return self._warehouse.dim_store.read(self._through)

    @cached_property
    def dates(self) -> DataFrame:
        return self._warehouse.dim_date.read(self._through)


def run_warehouse(sources: Sources, target: str, run_time: datetime) -> Warehouse:
    """Run or resume the initial load of the warehouse at ``target``. Use ``Warehouse.load`` for later batches."""
    warehouse = Warehouse(sources.orders.sparkSession, target)
    warehouse.load(sources, 1, run_time)
    return warehouse
