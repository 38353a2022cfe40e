"""Sales star schema for reporting: a fact table and four dimensions, stored in a warehouse or derived on the fly."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, month_start
from tillhouse.functions.parsing import parse_date
from tillhouse.operators.dedup import dedup_keep_latest
from tillhouse.operators.dimensions import DimensionSpec, build_date_dim
from tillhouse.operators.joins import join_dimensions
from tillhouse.plans.orders import get_known_ids, filter_well_formed_orders
from tillhouse.sources.retail import Sources

CUSTOMER = DimensionSpec(
    "customer_id",
    "customer_key",
    ("customer_name", "email", "city", "country"),
    trim=("customer_name",),
    lower=("email",),
)
PRODUCT = DimensionSpec(
    "product_id",
    "product_key",
    ("product_name", "category", "price"),
    trim=("product_name",),
)
STORE = DimensionSpec(
    "store_id", "store_key", ("store_name", "region", "city"), trim=("store_name",)
)


def build_order_date_dim(orders: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Build the date dimension from all valid ISO ``order_date`` strings, including those of rejected orders."""
    date_strings = orders.select("order_date").distinct()
    return build_date_dim(
        date_strings.select(parse_date("order_date").alias("day")), "day", fill_gaps
    )


def with_calendar_keys(orders: DataFrame) -> DataFrame:
    """Add ``date_key`` and ``sales_month``, derived from a typed ``order_date``."""
    return orders.withColumns(
        {"date_key": date_key("order_date"), "sales_month": month_start("order_date")}
    )


class StarSchema:
    """A ``sales`` fact table with one row per order, and the dimensions it references.

    Besides the four dimension keys and the measures, each fact has ``customer_id``, which is stable across customer
    versions, and ``sales_month``, the partition column of the stored table.
    """

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    dates: DataFrame

    def described(self, attributes: Mapping[DimensionSpec, Sequence[str]]) -> DataFrame:
        """Enrich sales with each given dimension's natural key and requested attributes (SQL expressions)."""
        dimensions = {}
        for spec, expressions in attributes.items():
            id_columns = (
                [] if spec.natural_key in self.sales.columns else [spec.natural_key]
            )
            dimensions[spec.surrogate_key] = self._members(spec).selectExpr(
                spec.surrogate_key, *id_columns, *expressions
            )
        return join_dimensions(self.sales, dimensions)

    def _members(self, spec: DimensionSpec) -> DataFrame:
        return (
            self.customers
            if spec == CUSTOMER
            else self.products if spec == PRODUCT else self.stores
        )


class DerivedStarSchema(StarSchema):
    """The star schema an initial load would produce, computed on the fly. Natural keys serve as surrogate keys."""

    def __init__(self, sources: Sources):
        self._sources = sources

    @cached_property
    def sales(self) -> DataFrame:
        return self.described({})

    @cached_property
    def customers(self) -> DataFrame:
        return self._dimension(CUSTOMER).withColumn("is_current", F.lit(True))

    @cached_property
    def products(self) -> DataFrame:
        return self._dimension(PRODUCT)

    @cached_property
    def stores(self) -> DataFrame:
        return self._dimension(STORE)

    @cached_property
    def dates(self) -> DataFrame:
        return build_order_date_dim(self._sources.orders)

    def described(self, attributes: Mapping[DimensionSpec, Sequence[str]]) -> DataFrame:
        """Enrich sales with one join per master table, which both validates the id and adds the attributes."""
        dimensions = get_known_ids(self._sources.masters) | {
            spec.natural_key: self._members(spec).selectExpr(
                spec.natural_key, *expressions
            )
            for spec, expressions in attributes.items()
        }
        orders = filter_well_formed_orders(self._sources.orders).withColumn(
            "order_date", F.col("order_date").try_cast("date")
        )
        latest = dedup_keep_latest(
            join_dimensions(orders, dimensions, sample_from=self._sources.orders),
            "order_id",
        )
        keys = (
            f"{spec.natural_key} AS {spec.surrogate_key}"
            for spec in (CUSTOMER, PRODUCT, STORE)
        )
        return with_calendar_keys(
            latest.selectExpr("*", "order_id AS sales_key", *keys)
        )

    def _dimension(self, spec: DimensionSpec) -> DataFrame:
        latest = spec.latest(self._sources.masters[spec.natural_key])
        return latest.withColumn(spec.surrogate_key, F.col(spec.natural_key))


class CurrentVersionStarSchema(DerivedStarSchema):
    """A derived star schema excluding sales of expired customer versions (updated before the customer last changed)."""

    @cached_property
    def customers(self) -> DataFrame:
        versions = CUSTOMER.versions(self._sources.customers).groupBy("customer_id")
        current = F.max_by(
            F.struct(*CUSTOMER.attributes, "is_current"), "effective_from"
        ).alias("current")
        latest = versions.agg(current, F.max("effective_to").alias("changed_at"))
        return latest.selectExpr(
            "customer_id", "customer_id AS customer_key", "current.*", "changed_at"
        )

    def described(self, attributes: Mapping[DimensionSpec, Sequence[str]]) -> DataFrame:
        sales = super().described(
            {**attributes, CUSTOMER: [*attributes.get(CUSTOMER, ()), "changed_at"]}
        )
        return sales.where("(changed_at > updated_at) IS NOT TRUE").drop("changed_at")
