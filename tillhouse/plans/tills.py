"""Star schema, all-or-nothing type conversion and reports for the string-typed point-of-sale (POS) feed."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_of, timestamp_ntz_literal
from tillhouse.functions.dates import date_key, month_start, interval_since_epoch
from tillhouse.functions.money import (
    PRICE_TYPE,
    TAX_PERCENT,
    Number,
    calculate_tax,
    total,
)
from tillhouse.functions.parsing import ISO_DATE, parse_as
from tillhouse.operators.cleaning import (
    cast_columns,
    coerce_columns,
    to_staging,
    add_line_totals,
    filter_without_pushdown,
)
from tillhouse.operators.data_contracts import quarantine
from tillhouse.operators.dedup import dedup_keep_latest
from tillhouse.operators.dimensions import (
    DimensionSpec,
    load_dimension,
    resolve_surrogate_keys,
)
from tillhouse.operators.joins import (
    join_dimension,
    join_dimensions,
    anti_join_null_safe,
)
from tillhouse.operators.numbering import assign_surrogate_keys
from tillhouse.operators.ranking import sort_rows
from tillhouse.plans.audit import FAILED, SUCCESS
from tillhouse.plans.warehouse import DIM_DATE, extend_calendar
from tillhouse.runtime import run_in_parallel, logged, materialized
from tillhouse.sources.folders import overwrite_parquet
from tillhouse.sources.retail import POS_LINES
from tillhouse.sources.tables import AppendTable
from tillhouse.specs import TableSpec, fields, required

TILL_CUSTOMER = DimensionSpec("customer_id", "customer_key", ("customer_name",))
TILL_PRODUCT = DimensionSpec(
    "product_id", "product_key", ("product_name", "category", "brand")
)
TILL_STORE = DimensionSpec("store_id", "store_key", ("store_name", "region"))

# A line is valid if all three IDs are non-null and these columns parse as their target types.
LINE_ID_COLUMNS = ("customer_id", "product_id", "store_id")
LINE_TYPES = {"order_date": "date", "quantity": "int", "unit_price": PRICE_TYPE}
# A delivery is the set of lines sent by one store in one nightly load.
DELIVERY_KEY = ("store_id", "load_date")

TILL_SALES = TableSpec(
    "fact_sales",
    (
        *required(sales_key="bigint"),
        *fields(order_id="string"),
        *required(
            date_key="int",
            customer_key="bigint",
            product_key="bigint",
            store_key="bigint",
        ),
        *required(
            quantity="int",
            unit_price=PRICE_TYPE,
            sales_amount="decimal(21,2)",
            load_date="timestamp_ntz",
        ),
    ),
    primary_key=("sales_key",),
)


def get_dimension_table(
    spark: SparkSession, target: str, dim_spec: DimensionSpec
) -> AppendTable:
    """Return the append-only table for a POS dimension."""
    columns = (
        *required(**{dim_spec.surrogate_key: "bigint"}),
        *fields(
            **dict.fromkeys((dim_spec.natural_key, *dim_spec.attributes), "string")
        ),
        *required(is_active="boolean", created_date="timestamp_ntz"),
    )
    name = "dim_" + dim_spec.natural_key.removesuffix("_id")
    return AppendTable(
        spark, target, TableSpec(name, columns, primary_key=(dim_spec.surrogate_key,))
    )


def parse_lines(lines: DataFrame, *price_columns: str) -> DataFrame:
    """Parse the ``LINE_TYPES`` columns and ``price_columns``, and add ``sales_amount``. Invalid values become null."""
    parsed = coerce_columns(
        lines, {**LINE_TYPES, **dict.fromkeys(price_columns, PRICE_TYPE)}, [ISO_DATE]
    )
    return add_line_totals(parsed, name="sales_amount")


def _is_valid_line() -> Column:
    """Return the validity predicate for ``parse_lines`` output. Zeros, negatives and duplicate lines are valid."""
    return all_of(F.col(name).isNotNull() for name in (*LINE_ID_COLUMNS, *LINE_TYPES))


def get_valid_lines(lines: DataFrame, *price_columns: str) -> DataFrame:
    """Apply ``parse_lines`` and return only the valid lines."""
    return filter_without_pushdown(parse_lines(lines, *price_columns), _is_valid_line())


def append_new_products(lines: DataFrame, target: str, run_time: datetime) -> DataFrame:
    """Append every distinct attribute combination of each new product ID, and return the dimension."""
    table = get_dimension_table(lines.sparkSession, target, TILL_PRODUCT)
    table.append(load_dimension(table.read(), lines, TILL_PRODUCT, run_time))
    return table.read()


class TillStarSchema:
    """POS sales star schema stored under ``target``, with one fact row per line and one dimension row per ID."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.staging = AppendTable(
            spark, target, POS_LINES.extended("stg_sales_orders")
        )
        rejection_fields = required(
            rejection_reason="string", rejected_at="timestamp_ntz"
        )
        self.unconverted = AppendTable(
            spark, target, POS_LINES.extended("unconverted_lines", *rejection_fields)
        )
        dim_specs = TILL_CUSTOMER, TILL_PRODUCT, TILL_STORE
        self.members = {
            dim_spec: get_dimension_table(spark, target, dim_spec)
            for dim_spec in dim_specs
        }
        self.dates = AppendTable(spark, target, DIM_DATE)
        self.facts = AppendTable(spark, target, TILL_SALES)

    def load(self, lines: DataFrame, run_time: datetime) -> None:
        """Stage new lines and load them into the star schema, along with any batches left by an interrupted load."""
        with logged("Till star load"):
            last_batch_no = self.staging.append(
                self._unstaged(POS_LINES.conform(to_staging(lines, run_time)))
            )
            for batch_no in range(self.facts.next_batch(), last_batch_no + 1):
                batch = self.staging.read_batch(batch_no)
                run_in_parallel(
                    self.spark,
                    partial(self._list_unconverted, batch, batch_no, run_time),
                    partial(extend_calendar, self.dates, batch, batch_no),
                    *(
                        partial(self._add_members, dim_spec, batch, batch_no, run_time)
                        for dim_spec in self.members
                    ),
                )
                self._add_facts(batch, batch_no, run_time)

    def sales(self) -> DataFrame:
        """Return the fact rows with the order date, natural keys and category joined from the dimensions."""
        dimensions = {
            "store_key": self.members[TILL_STORE]
            .read()
            .select("store_key", "store_id"),
            "product_key": self.members[TILL_PRODUCT]
            .read()
            .select("product_key", "product_id", "category"),
            "customer_key": self.members[TILL_CUSTOMER]
            .read()
            .select("customer_key", "customer_id"),
            "date_key": self.dates.read().selectExpr(
                "date_key", "full_date AS order_date"
            ),
        }
        sales = join_dimensions(self.facts.read().drop("load_date"), dimensions)
        dim_columns = "order_date", "customer_id", "product_id", "category", "store_id"
        return sales.select(
            "sales_key",
            "order_id",
            *dim_columns,
            "quantity",
            "unit_price",
            "sales_amount",
        )

    def _unstaged(self, lines: DataFrame) -> DataFrame:
        """Return unstaged lines. Lines have no key and may repeat, so overlapping load dates use ``exceptAll``."""
        if not self.staging.batches():
            return lines
        staged = self.staging.read()
        common_dates = (
            staged.select("load_date")
            .distinct()
            .join(lines.select("load_date").distinct(), "load_date")
        )
        common_dates = materialized(common_dates, "repeated-nights")
        if common_dates.isEmpty():
            return lines
        incoming, existing = (
            POS_LINES.conform(
                join_dimension(df, common_dates, "load_date", "left_semi")
            )
            for df in (lines, staged)
        )
        return join_dimension(
            lines, common_dates, "load_date", "left_anti"
        ).unionByName(incoming.exceptAll(existing))

    def _list_unconverted(
        self, lines: DataFrame, batch_no: int, run_time: datetime
    ) -> None:
        reject_rules = {
            f"Missing {name}": F.col(name).isNull() for name in LINE_ID_COLUMNS
        }
        reject_rules |= {
            f"Invalid {name}": parse_as(name, data_type).isNull()
            for name, data_type in LINE_TYPES.items()
        }
        _, rejected = quarantine(lines, reject_rules, run_time)
        self.unconverted.append(rejected, batch_no)

    def _add_members(
        self,
        dim_spec: DimensionSpec,
        lines: DataFrame,
        batch_no: int,
        run_time: datetime,
    ) -> None:
        """Insert new dimension members with the attributes of their earliest line, even if that line is invalid."""
        table = self.members[dim_spec]
        key = dim_spec.natural_key
        if not table.has_batch(batch_no):
            candidates = lines.select(key, *dim_spec.attributes, "load_date").dropna(
                subset=key
            )
            earliest = dedup_keep_latest(
                candidates, key, -interval_since_epoch("load_date")
            )
            table.append(
                load_dimension(table.read(), earliest, dim_spec, run_time), batch_no
            )

    def _add_facts(self, lines: DataFrame, batch_no: int, run_time: datetime) -> None:
        valid_lines = get_valid_lines(
            lines.select("order_id", *LINE_ID_COLUMNS, *LINE_TYPES)
        )
        dimensions = {
            dim_spec: table.read() for dim_spec, table in self.members.items()
        }
        with_dim_keys = resolve_surrogate_keys(
            valid_lines, dimensions, sample_from=lines
        ).drop(*LINE_ID_COLUMNS)
        facts = assign_surrogate_keys(
            with_dim_keys, "sales_key", after=self.facts.newest_first()
        )
        date_columns = {
            "date_key": date_key("order_date"),
            "load_date": timestamp_ntz_literal(run_time),
        }
        self.facts.append(facts.withColumns(date_columns), batch_no)


def convert_deliveries(lines: DataFrame, target: str) -> DataFrame:
    """Cast each store's nightly delivery on an all-or-nothing basis, and return a per-delivery status report.

    A delivery fails if any of its non-null values can't be parsed. The report, which includes one invalid column and
    value per failure, is written to ``target/deliveries``. Typed lines of successful deliveries go to ``target/lines``.
    """
    parsed = parse_lines(lines.withColumn("raw", F.struct(*LINE_TYPES)))
    parse_errors = (
        F.when(
            F.col(name).isNull() & F.col("raw")[name].isNotNull(),
            F.struct(
                F.lit(name).alias("bad_column"), F.col("raw")[name].alias("bad_value")
            ),
        )
        for name in LINE_TYPES
    )
    # Pre-aggregate by parse error: the sums need no sort and leave few rows for the min over the error struct.
    per_error = parsed.groupBy(
        *DELIVERY_KEY, F.coalesce(*parse_errors).alias("offence")
    ).agg(F.count("*").alias("lines"), F.sum("sales_amount").alias("sales"))
    succeeded = F.count("offence") == 0
    report = per_error.groupBy(*DELIVERY_KEY).agg(
        F.sum("lines").alias("line_count"),
        F.expr("sum(if(offence IS NULL, 0, lines))").alias("bad_lines"),
        F.when(succeeded, SUCCESS).otherwise(FAILED).alias("load_status"),
        F.when(succeeded, total("sales")).alias("sales_amount"),
        F.min("offence").alias("offence"),
    )
    report = overwrite_parquet(
        report.select("*", "offence.*").drop("offence"), f"{target}/deliveries"
    )

    accepted = anti_join_null_safe(
        lines, report.where(F.col("load_status") == FAILED), DELIVERY_KEY
    )
    overwrite_parquet(cast_columns(accepted, LINE_TYPES), f"{target}/lines")
    return report


def sales_by_category(lines: DataFrame) -> DataFrame:
    """Sum valid sales by category, descending. As in the star schema, a product's earliest line sets its category."""
    # Pre-aggregate by product attributes: the sums need no sort and leave few rows to search for the earliest.
    per_attributes = (
        parse_lines(lines)
        .groupBy("product_id", "product_name", "category")
        .agg(
            F.min("load_date").alias("first_load"),
            F.sum(F.when(_is_valid_line(), F.col("sales_amount"))).alias("sales"),
        )
    )
    earliest = F.max(
        F.struct(
            (-interval_since_epoch("first_load")).alias("earliness"),
            "product_name",
            "category",
        )
    )
    per_product = per_attributes.groupBy("product_id").agg(
        earliest["category"].alias("category"), F.sum("sales").alias("sales")
    )
    per_category = (
        per_product.dropna(subset="sales")
        .groupBy("category")
        .agg(total("sales").alias("total_sales"))
    )
    return sort_rows(per_category, "total_sales", ascending=False)


def monthly_measures(lines: DataFrame, tax_percent: Number = TAX_PERCENT) -> DataFrame:
    """Return the monthly count of valid lines and the total and mean of their sales, quantity, discount and tax."""
    measures = {
        "sales": (F.col("sales_amount"), "decimal(38,2)"),
        "quantity": (F.col("quantity"), "bigint"),
        "discount": (F.col("discount"), "decimal(38,2)"),
        "tax": (calculate_tax("sales_amount", tax_percent), "decimal(38,4)"),
    }
    aggregations = [F.count("*").alias("line_count")]
    for name, (value, data_type) in measures.items():
        aggregations.append(F.sum(value).cast(data_type).alias(f"total_{name}"))
        aggregations.append(
            F.try_divide(F.sum(value).cast("double"), F.count(value)).alias(
                f"avg_{name}"
            )
        )
    valid_lines = get_valid_lines(lines, "discount")
    return valid_lines.groupBy(month_start("order_date").alias("sales_month")).agg(
        *aggregations
    )


def profit_by_region(lines: DataFrame, cost_column: str = "unit_cost") -> DataFrame:
    """Return sales, cost and profit per region for valid lines with a parseable unit cost in ``cost_column``."""
    has_cost = F.col(cost_column).isNotNull()
    sales = F.when(has_cost, F.col("sales_amount"))
    costs = F.col("quantity") * F.col(cost_column)
    per_region = get_valid_lines(lines, cost_column).groupBy("region")
    return per_region.agg(
        F.count_if(has_cost).alias("costed_lines"),
        F.count_if(~has_cost).alias("uncosted_lines"),
        total(sales).alias("total_sales"),
        total(costs).alias("total_cost"),
        total(sales - costs).alias("profit"),
    )
