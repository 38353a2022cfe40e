"""Spark catalog tables and views for dashboards and SQL users.

Tables are created with explicit locations, so a session with an empty catalog can reuse an earlier session's files.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted, sql_string, timestamp_ntz_literal
from tillhouse.operators.validation import require_columns
from tillhouse.sources.folders import exists, qualified_uri, create_overwrite_writer
from tillhouse.sources.tables import AppendTable, UpsertTable
from tillhouse.specs import RUN_TIME, Field, TableSpec

# Table property that distinguishes a published table from an unrelated table with the same name.
_SOURCE_PROPERTY = "'tillhouse.source'"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database if it doesn't exist, and return its location URI.

    Without ``location``, the database is created in Spark's warehouse directory.
    """
    location_clause = (
        f" LOCATION {sql_string(qualified_uri(spark, location))}" if location else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{location_clause}")
    return spark.catalog.getDatabase(quoted(name)).locationUri


def scan_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read all rows of a catalog table."""
    return spark.table(qualified_table_name(database, name))


def list_table_names(spark: SparkSession, database: str) -> list[str]:
    """List the names of a database's tables and views, excluding temporary views."""
    return [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {quoted(database)}").collect()
        if not row.isTemporary
    ]


def create_table(spark: SparkSession, database: str, spec: TableSpec) -> DataFrame:
    """Create a table from ``spec`` if it doesn't exist, and return it."""
    table = qualified_table_name(database, spec.name)
    if not spark.catalog.tableExists(table):
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, spec.partition_by))})"
            if spec.partition_by
            else ""
        )
        location = table_location(spark, database, spec.name)
        spark.sql(
            f"CREATE TABLE {table} ({spec.ddl}) USING parquet {partition_clause} LOCATION {sql_string(location)}"
        )
        if spec.partition_by and exists(spark, location):
            spark.catalog.recoverPartitions(table)
    return spark.table(table)


def create_table_as(
    rows: DataFrame, database: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace a catalog table from ``rows``, and return the table."""
    path = table_location(rows.sparkSession, database, name)
    writer = create_overwrite_writer(rows, path).option("path", path)
    writer.saveAsTable(
        qualified_table_name(database, name),
        format="parquet",
        partitionBy=list(partition_by) or None,
    )
    return scan_table(rows.sparkSession, database, name)


def table_append(
    rows: DataFrame,
    database: str,
    spec: TableSpec,
    run_time: datetime,
    recreate: bool = False,
) -> DataFrame:
    """Append rows to the table defined by ``spec``, and return the table.

    The table is created if it doesn't exist, or replaced if ``recreate`` is set. Columns missing from ``rows`` are
    filled with their defaults; a missing required column with no default raises ``DataQualityError``.
    """
    require_columns(
        rows,
        [
            field.name
            for field in spec.fields
            if field.required and field.default is None
        ],
    )
    defaults = {
        field.name: _default_value(field, run_time)
        for field in spec.fields
        if field.name not in rows.columns
    }
    typed_df = spec.conform(rows.withColumns(defaults))
    if recreate:
        return create_table_as(typed_df, database, spec.name, spec.partition_by)
    columns = create_table(rows.sparkSession, database, spec).columns
    typed_df.select(*map(quoted, columns)).write.insertInto(
        qualified_table_name(database, spec.name)
    )
    return scan_table(rows.sparkSession, database, spec.name)


def publish_table(
    table: AppendTable | UpsertTable, database: str, through: int | None = None
) -> None:
    """Register a stored table as of batch ``through``, making it visible to all sessions that share the catalog.

    No data is copied: the table's committed directories become the partitions of an external table that can be
    queried with plain SQL. Call this again after a load to sync the partitions.
    """
    spark = table.spark
    layout = table.layout
    name = qualified_table_name(database, table.spec.name)
    partition_columns = list(map(quoted, layout.partition_by))
    location = qualified_uri(spark, table.path)
    storage_clause = f"USING parquet PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {sql_string(location)}"
    properties_clause = f"TBLPROPERTIES ({_SOURCE_PROPERTY} = {sql_string(location)})"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({layout.ddl}) {storage_clause} {properties_clause}"
    )
    if (
        spark.sql(f"SHOW TBLPROPERTIES {name} ({_SOURCE_PROPERTY})").first().value
        != location
    ):
        raise ValueError(f"{name} is another table than the one at {location}")

    def format_partition_spec(values: tuple[str, ...]) -> str:
        return f"PARTITION ({', '.join(f'{column} = {sql_string(value)}' for column, value in zip(partition_columns, values))})"

    expected = table.partitions(through)
    partition_specs = (
        row.partition.split("/")
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    )
    registered = {
        tuple(part.partition("=")[2] for part in parts) for parts in partition_specs
    }
    if stale := registered - expected.keys():
        spark.sql(
            f"ALTER TABLE {name} DROP {', '.join(map(format_partition_spec, stale))}"
        )
    if add_clauses := [
        f"{format_partition_spec(key)} LOCATION {sql_string(path)}"
        for key, path in expected.items()
        if key not in registered
    ]:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")


def publish_view(
    spark: SparkSession, database: str, name: str, query: str
) -> DataFrame:
    """Create or replace a view, and return it. Use the ``{database}`` placeholder in ``query`` for the database."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_table_name(database, name)} AS {query.format(database=quoted(database))}"
    )
    return scan_table(spark, database, name)


def qualified_table_name(database: str, name: str) -> str:
    """Return the quoted, database-qualified table name for use in SQL."""
    return f"{quoted(database)}.{quoted(name)}"


def table_location(spark: SparkSession, database: str, name: str) -> str:
    """Return the storage path for a table under its database's location."""
    return f"{spark.catalog.getDatabase(quoted(database)).locationUri}/{name}"


def _default_value(field: Field, run_time: datetime) -> Column:
    return (
        timestamp_ntz_literal(run_time)
        if field.default == RUN_TIME
        else F.expr(field.default or "NULL")
    )
