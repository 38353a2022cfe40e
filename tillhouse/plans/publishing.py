"""Publish the warehouse to the catalog under stable names, and run standard reports using only the catalog."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.operators.reconciliation import layer_counts
from tillhouse.plans.star_reports import SALES_DETAIL_VIEW
from tillhouse.plans.warehouse import Warehouse
from tillhouse.runtime import run_in_parallel
from tillhouse.sources.catalog import (
    create_database,
    publish_table,
    publish_view,
    list_table_names,
    scan_table,
)
from tillhouse.sources.retail import Sources

_SALES_DETAIL_SQL = """
SELECT f.sales_key, f.order_id, f.order_status, d.full_date AS order_date, d.year, d.month_name,
       c.customer_id, c.customer_name, c.email, c.city AS customer_city, c.country,
       p.product_id, p.product_name, p.category, p.price AS unit_price,
       s.store_id, s.store_name, s.region, s.city AS store_city, f.quantity, f.amount
FROM {database}.fct_sales f
JOIN {database}.dim_date d USING (date_key)
JOIN {database}.dim_store s USING (store_key)
JOIN {database}.dim_product p USING (product_key)
JOIN {database}.dim_customer c USING (customer_key)
WHERE c.is_current
"""
_REPORT_GROUPINGS = {
    "region_category": ("region", "category"),
    "customer": ("customer_name", "customer_city"),
}


class PublishedWarehouse(Warehouse):
    """A warehouse that retains its sources and is queryable in ``database`` from any session sharing the catalog."""

    def __init__(self, spark: SparkSession, target: str, database: str):
        super().__init__(spark, target, keep_sources=True)
        self._target = target
        self.database = database

    def load(self, sources: Sources, batch_no: int, run_time: datetime) -> None:
        """Load a batch and publish the new state. If the load fails, only the audit log exposes new rows."""
        try:
            super().load(sources, batch_no, run_time)
        finally:
            self.publish()

    def publish(self) -> None:
        """Register all tables, as of the last completed batch, and ``vw_sales_detail`` in the catalog."""
        create_database(self.spark, self.database, self._target)
        batch_limits = dict.fromkeys(self.tables().values(), self.next_batch() - 1) | {
            self.audit: None
        }
        run_in_parallel(
            self.spark,
            *(
                partial(publish_table, table, self.database, last_batch)
                for table, last_batch in batch_limits.items()
            ),
        )
        publish_view(self.spark, self.database, SALES_DETAIL_VIEW, _SALES_DETAIL_SQL)


def run_published_reports(spark: SparkSession, database: str) -> DataFrame:
    """Return three reports in one DataFrame, identified by the ``report`` column.

    'tables' has the row count of every table and view in the database. 'region_category' and 'customer' aggregate the
    sales detail view by store region and product category, and by customer name and city, in a single pass.
    """
    counts = layer_counts(
        {
            name: scan_table(spark, database, name)
            for name in list_table_names(spark, database)
        }
    )
    grouping_sets = list(_REPORT_GROUPINGS.values())
    report_name = F.coalesce(
        *(
            F.when(F.grouping(first_column) == 0, name)
            for name, (first_column, _) in _REPORT_GROUPINGS.items()
        )
    )
    sales = (
        scan_table(spark, database, SALES_DETAIL_VIEW)
        .groupingSets(grouping_sets, *sum(grouping_sets, ()))
        .agg(
            report_name.alias("report"),
            F.count("*").alias("record_count"),
            total("amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    group_columns = (
        F.coalesce(*names).alias(f"group_{i}")
        for i, names in enumerate(zip(*grouping_sets), start=1)
    )
    return sales.select(
        "report", *group_columns, "record_count", "total_sales", "total_quantity"
    ).unionByName(
        counts.selectExpr(
            "'tables' AS report", "table_name AS group_1", "record_count"
        ),
        allowMissingColumns=True,
    )
