"""Test every built-in query against its reference SQL on typical, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql, get_physical_plan
from tillhouse.cli import all_queries
from tillhouse.queries.plain_sql import has_plain_sql, load_plain_sql

QUERIES = all_queries()
SQL = {name: load_plain_sql(name) for name in QUERIES if has_plain_sql(name)}
UNNUMBERED_SQL = {
    name: load_plain_sql(f"unnumbered/{name}")
    for name in QUERIES
    if has_plain_sql(f"unnumbered/{name}")
}
# These have no reference SQL; other tests check them against a brute-force implementation or their error bounds.
CHECKED_ELSEWHERE = {
    "approx_amount_quantiles",
    "approx_distinct_profile",
    "approx_hot_keys",
    "customer_churn_scores",
    "data_contract_draft",
    "json_files_landing",
    "random_sales_sample",
    "sales_trend_anomalies",
    "warehouse_integrity_report",
}


def check(spark, data_dir: str, name: str) -> None:
    result = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", get_physical_plan(result)
    )
    if name in SQL:
        assert_matches_sql(result, data_dir, SQL[name])
    elif name in UNNUMBERED_SQL:
        row_numbers = sorted(row[0] for row in result.collect())
        assert row_numbers == list(range(1, len(row_numbers) + 1))
        assert_matches_sql(
            result.drop(result.columns[0]), data_dir, UNNUMBERED_SQL[name]
        )
    else:
        result.collect()


@pytest.fixture(scope="session")
def outcomes(request, spark, typical_tables, awkward_tables, empty_tables):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    # The edge-case tables also run with auto-broadcast disabled, like large tables, and in a time zone with DST.
    default_spark = spark.newSession()
    large_spark = spark.newSession()
    large_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    setups = {
        "typical": (default_spark, typical_tables),
        "awkward": (large_spark, awkward_tables),
        "empty": (default_spark, empty_tables),
    }
    selected = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    cases = [(case["tables"], case["name"]) for case in selected]
    yield {
        (tables, name): pool.submit(check, *setups[tables], name)
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_query_returns_expected_result(outcomes, tables, name):
    outcomes[tables, name].result()


@pytest.mark.parametrize(
    "name",
    [
        "sales_by_region_category",
        "customer_sales",
        "sales_by_category",
        "sales_by_city_payment",
    ],
)
def test_report_is_sorted_by_total_sales_descending(spark, awkward_tables, name):
    totals = [row.total_sales for row in QUERIES[name](spark, awkward_tables).collect()]
    assert len(totals) > 1 and totals == sorted(totals, reverse=True)


@pytest.mark.parametrize("name", ["monthly_sales_by_region", "monthly_summary_build"])
def test_monthly_report_is_sorted_by_month_and_region_with_nulls_last(
    spark, awkward_tables, name
):
    groups = [row[:2] for row in QUERIES[name](spark, awkward_tables).collect()]
    assert groups == sorted(
        groups, key=lambda group: [(value is None, str(value)) for value in group]
    )


def test_value_distribution_is_sorted_by_column_then_count_descending(
    spark, awkward_tables
):
    distribution = QUERIES["value_distribution"](spark, awkward_tables)
    sort_keys = [(row.column_name, -row.row_count) for row in distribution.collect()]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("name", "in_plan"),
    [
        ("daily_sales", "ReadSchema: struct<order_date:string,amount:string>"),
        (
            "feed_arrival_check",
            "ReadSchema: struct<object_key:string,modified_at:timestamp_ntz>",
        ),
        ("file_schema_inference", "StringStartsWith(object_key,raw/sales/)"),
        ("monthly_sales_by_region", "EqualTo(order_status,Completed)"),
        ("sales_by_region_category", "GreaterThan(quantity,0)"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, typical_tables, name, in_plan
):
    assert in_plan in get_physical_plan(QUERIES[name](spark, typical_tables))


@pytest.mark.parametrize("name", ["sales_detail_view", "sales_by_region_category"])
def test_star_schema_report_scans_each_source_and_joins_each_dimension_once(
    spark, typical_tables, as_if_large, name
):
    plan = get_physical_plan(QUERIES[name](spark, typical_tables))
    assert sorted(re.findall(r"Location: .*/src_(\w+)\.parquet", plan)) == [
        "customers",
        "orders",
        "products",
        "stores",
    ]
    assert len(re.findall(r"^\(\d+\) \w+Join", plan, re.MULTILINE)) == 3
