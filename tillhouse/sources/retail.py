"""Specs and readers for the raw retail tables, each stored in a data folder as a ``NAME.parquet`` file or folder.

The constraints describe the expected data. Raw rows may violate them; the data quality jobs count the violations.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.runtime import run_in_parallel
from tillhouse.specs import Field, TableSpec, fields, required

SRC_ORDERS = TableSpec(
    "src_orders",
    (
        *required(
            order_id="bigint",
            customer_id="bigint",
            product_id="bigint",
            store_id="bigint",
        ),
        *required(order_date="string", quantity="int", amount="decimal(14,2)"),
        Field("order_status", "string", required=True, max_length=50),
        Field("updated_at", "timestamp_ntz", required=True),
    ),
    primary_key=("order_id",),
    checks={"quantity": "quantity > 0", "amount": "amount >= 0"},
    foreign_keys={
        "customer_id": "src_customers",
        "product_id": "src_products",
        "store_id": "src_stores",
    },
)
SRC_CUSTOMERS = TableSpec(
    "src_customers",
    (
        Field("customer_id", "bigint", required=True),
        Field("customer_name", "string", required=True, max_length=150),
        Field("email", "string", required=True, max_length=255),
        Field("city", "string", max_length=100),
        Field("country", "string", max_length=100),
        Field("updated_at", "timestamp_ntz", required=True),
    ),
    primary_key=("customer_id",),
)
SRC_PRODUCTS = TableSpec(
    "src_products",
    (
        Field("product_id", "bigint", required=True),
        Field("product_name", "string", required=True, max_length=200),
        Field("category", "string", max_length=100),
        Field("price", "decimal(12,2)", required=True),
        Field("updated_at", "timestamp_ntz", required=True),
    ),
    primary_key=("product_id",),
)
SRC_STORES = TableSpec(
    "src_stores",
    (
        Field("store_id", "bigint", required=True),
        Field("store_name", "string", required=True, max_length=150),
        Field("region", "string", max_length=100),
        Field("city", "string", max_length=100),
        Field("updated_at", "timestamp_ntz", required=True),
    ),
    primary_key=("store_id",),
)
POS_LINES = TableSpec(
    "pos_lines",
    (
        *fields(
            order_id="string",
            order_date="string",
            customer_id="string",
            customer_name="string",
        ),
        *fields(
            product_id="string",
            product_name="string",
            category="string",
            brand="string",
        ),
        *fields(store_id="string", store_name="string", region="string"),
        *fields(
            quantity="string",
            unit_price="string",
            discount="string",
            unit_cost="string",
        ),
        Field("load_date", "timestamp_ntz", required=True),
    ),
)
SALES_FEED = TableSpec(
    "sales_feed",
    (
        *required(row_no="bigint", file_date="date"),
        *fields(
            order_id="bigint",
            customer_id="bigint",
            order_date="string",
            amount="string",
        ),
        *fields(
            city="string", payment_mode="string", channel="string", is_refund="boolean"
        ),
    ),
    primary_key=("row_no",),
)
LAKE_OBJECTS = TableSpec(
    "lake_objects",
    required(object_key="string", modified_at="timestamp_ntz", body="binary"),
    primary_key=("object_key",),
)
SHOP_CUSTOMERS = TableSpec(
    "shop_customers",
    (*required(customer_id="bigint"), *fields(customer_name="string", region="string")),
    primary_key=("customer_id",),
)
SHOP_ORDERS = TableSpec(
    "shop_orders",
    (
        Field("order_id", "bigint", required=True),
        *fields(customer_id="bigint", order_date="date", order_status="string"),
        Field("updated_at", "timestamp_ntz", required=True),
    ),
    primary_key=("order_id",),
    foreign_keys={"customer_id": "shop_customers"},
)
ORDER_ITEMS = TableSpec(
    "order_items",
    (
        *required(order_id="bigint"),
        *fields(product_id="bigint", quantity="int", unit_price="decimal(10,2)"),
    ),
    foreign_keys={"order_id": "shop_orders", "product_id": "src_products"},
)

WAREHOUSE_SOURCES = (SRC_ORDERS, SRC_CUSTOMERS, SRC_PRODUCTS, SRC_STORES)
SHOP_TABLES = (SHOP_ORDERS, SHOP_CUSTOMERS, ORDER_ITEMS)
ALL_TABLES = (*WAREHOUSE_SOURCES, POS_LINES, SALES_FEED, LAKE_OBJECTS, *SHOP_TABLES)
# The data columns of a sales file, excluding the row number and file date metadata.
FEED_DATA_COLUMNS = [
    name for name in SALES_FEED.columns if name not in ("row_no", "file_date")
]


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{spec.name}.parquet"


def read_stored(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with the schema stored in its files, for validation and profiling jobs."""
    return spark.read.parquet(table_path(data_dir, spec))


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job. Missing columns are read as null."""
    return spark.read.schema(spec.ddl).parquet(table_path(data_dir, spec))


def read_tables(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec]
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {spec.name: read_table(spark, data_dir, spec) for spec in specs}


@dataclass(frozen=True)
class Sources:
    """The four change extracts that feed the warehouse."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    stores: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Read the extracts from ``data_dir`` with their declared schemas."""
        return cls(*(read_table(spark, data_dir, spec) for spec in WAREHOUSE_SOURCES))

    @classmethod
    def as_stored(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Read the extracts with their stored schemas, so that a load can reject any with missing columns."""
        return cls(
            *run_in_parallel(
                spark,
                *(
                    partial(read_stored, spark, data_dir, spec)
                    for spec in WAREHOUSE_SOURCES
                ),
            )
        )

    @property
    def tables(self) -> tuple[DataFrame, ...]:
        """The extracts in the order of ``WAREHOUSE_SOURCES``."""
        return self.orders, self.customers, self.products, self.stores

    @property
    def masters(self) -> dict[str, DataFrame]:
        """The master data tables that orders reference, keyed by foreign key column."""
        return {
            "customer_id": self.customers,
            "product_id": self.products,
            "store_id": self.stores,
        }

    def where(self, condition: Column) -> "Sources":
        """Filter all four extracts by ``condition``, such as the ``updated_at`` range of one batch."""
        return Sources(*(table.where(condition) for table in self.tables))


@dataclass(frozen=True)
class Shop:
    """The order system's tables: order headers, customers and order lines."""

    orders: DataFrame
    customers: DataFrame
    items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Shop":
        """Read the order system's tables from ``data_dir``."""
        return cls(*(read_table(spark, data_dir, spec) for spec in SHOP_TABLES))
