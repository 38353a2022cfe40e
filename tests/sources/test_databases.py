"""Tests for JDBC extracts from a database embedded in the test JVM, and for Spark catalog tables."""

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import NOW, table, values
from tillhouse.operators.validation import DataQualityError
from tillhouse.sources.catalog import (
    create_database,
    create_table_as,
    table_append,
    scan_table,
)
from tillhouse.specs import RUN_TIME, Field, TableSpec

JDBC_URL = "jdbc:derby:memory:extract_tests;create=true"


def test_catalog_tables_apply_schema_and_defaults(spark, target):
    columns = (
        Field("id", "bigint", required=True),
        Field("is_active", "boolean", required=True, default="true"),
        Field("created", "timestamp_ntz", default=RUN_TIME),
        Field("note", "string"),
    )
    spec = TableSpec("members", columns)
    source_df = table(spark, "id int", [(1,)])
    for _ in range(2):
        create_database(spark, "catalog_tests", f"{target}/it's here")
        result_df = table_append(source_df, "catalog_tests", spec, NOW)
    assert_rows_equal(result_df, [(1, True, NOW, None)] * 2)
    assert (
        table_append(source_df, "catalog_tests", spec, NOW, recreate=True).count() == 1
    )
    with pytest.raises(DataQualityError, match="id"):
        table_append(source_df.toDF("other"), "catalog_tests", spec, NOW)

    create_table_as(source_df.selectExpr("id + 1 AS next"), "catalog_tests", "members")
    assert_rows_equal(scan_table(spark, "catalog_tests", "members"), [(2,)])


def test_append_preserves_existing_rows_of_unregistered_table(spark, target):
    spec = TableSpec(
        "visits", (Field("month", "int"), Field("id", "int")), partition_by=("month",)
    )
    for month, database in enumerate(["first_session", "second_session"]):
        create_database(spark, database, target)
        result_df = table_append(table(spark, spec, [(month, 7)]), database, spec, NOW)
    assert_rows_equal(result_df.select("month", "id"), [(0, 7), (1, 7)])
