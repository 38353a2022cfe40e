"""Tests for source assessment, rule recommendations and data contract drafting."""

import json
from datetime import date, datetime, timedelta

from tests.support.compare import assert_rows_equal
from tests.support.rows import read_csv_rows, table
from tillhouse.operators.data_contracts import apply_contract
from tillhouse.plans.assessment import assess_source, recommend_rules
from tillhouse.plans.contract_drafting import (
    adopt_draft,
    draft_column_clauses,
    draft_contract,
)
from tillhouse.queries.profiling import data_contract_draft

SALES_SCHEMA = (
    "order_id bigint, customer_id bigint, order_date string, amount string, city string"
)


def test_assess_source_writes_all_reports(spark, target):
    rows = [
        (n, n, "2025-01-01", str(n), "Avon" if n < 4 else "Brée") for n in range(12)
    ]
    assess_source(table(spark, SALES_SCHEMA, rows), target)
    assert [
        tuple(row.values()) for row in read_csv_rows(f"{target}/sales_by_city")
    ] == [("Brée", "60.00"), ("Avon", "6.00")]
    assert [
        int(row["customer_id"]) for row in read_csv_rows(f"{target}/top_customers")
    ] == list(range(11, 1, -1))
    assert [row["data_type"] for row in read_csv_rows(f"{target}/columns")] == [
        "bigint"
    ] * 2 + ["string"] * 3
    assert len(read_csv_rows(f"{target}/findings")) == 12


def test_recommends_rules_for_skew_and_schema_drift(spark):
    sales_df = table(
        spark,
        SALES_SCHEMA,
        [(n, n, "2025-01-01", "1", "Avon" if n else None) for n in range(5)],
    )
    skew_rule = ("city_skew", 4, 80.0, "review_partitioning", "Medium")
    assert_rows_equal(recommend_rules(sales_df, sales_df.columns), [skew_rule])
    drift_rule = ("schema_drift", 5, 100.0, "log_and_alert", "High")
    assert_rows_equal(
        recommend_rules(sales_df.drop("amount"), sales_df.columns),
        [skew_rule, drift_rule],
    )


def test_drafted_contract_infers_rules_and_detects_injected_violations(spark):
    source_df = spark.range(200).selectExpr(
        "id AS row_no",
        "if(id = 1, 0, id) AS code",
        "if(id = 2, '-1.50', concat(id % 7, '.25')) AS price",
        "if(id % 2 = 0, '2025-01-31', '01/31/2025') AS day",
        "if(id = 3, 'Pigeon', if(id % 2 = 0, 'Web', \"O'Neil\")) AS channel",
        "if(id % 2 = 0, concat('note ', id % 60), NULL) AS note",
    )
    delay_minutes = [10, 20, 30, 30, 40, 50, 55, 55, 58, 400]
    business_date = date(2025, 1, 1)
    midnight = datetime(2025, 1, 2)
    arrivals = [
        (f"till{i}", business_date, midnight + timedelta(minutes=delay))
        for i, delay in enumerate(delay_minutes)
    ]
    deliveries_df = table(
        spark, "feed string, business_date date, arrived_at timestamp_ntz", arrivals
    )

    draft_df = draft_contract(source_df.drop("row_no"), deliveries_df)
    assert {
        row[:2]: row.proposal
        for row in draft_df.where("clause <> 'required'").collect()
    } == {
        ("code", "type"): "bigint",
        ("code", "unique"): "true",
        ("price", "type"): "decimal(14,2)",
        ("price", "minimum"): "0",
        ("day", "type"): "date",
        ("day", "date_formats"): '["yyyy-MM-dd","MM/dd/yyyy"]',
        ("channel", "type"): "string",
        ("channel", "allowed_values"): '["O\'Neil","Web"]',
        ("channel", "rare_value"): "Pigeon",
        ("note", "type"): "string",
        ("note", "allowed_values"): json.dumps(
            sorted(f"note {n}" for n in range(0, 60, 2)), separators=",:"
        ),
        ("*", "usual_arrival"): "00:45 on day +1",
        ("*", "deadline"): "01:00 on day +1",
    }
    assert (
        apply_contract(source_df, adopt_draft(draft_df))
        .where("row_no = 3")
        .first()
        .broken_rules
        is None
    )
    contract = adopt_draft(draft_df.where("proposal <> 'Pigeon'"))
    assert contract.deadline == timedelta(hours=25)
    violations_df = (
        apply_contract(source_df, contract).select("row_no", "broken_rules").dropna()
    )
    assert_rows_equal(
        violations_df, [(1, "duplicate_code"), (2, "low_price"), (3, "unknown_channel")]
    )


def test_draft_supports_many_allowed_values_and_exempts_flagged_refunds(spark):
    source_df = spark.range(130).selectExpr(
        *(
            "id AS row_no",
            "concat('kind ', id % 13) AS kind",
            "id % 2 = 0 AS is_even",
            "id % 10 = 0 AS is_refund",
        ),
        "if(id % 10 = 0 OR id = 1, '-1.50', '2.25') AS amount",
    )
    draft_df = draft_column_clauses(source_df.drop("row_no"))
    assert (
        len(json.loads(draft_df.where("clause = 'allowed_values'").first().proposal))
        == 13
    )
    assert_rows_equal(
        draft_df.where("clause = 'minimum_unless'"),
        [("amount", "minimum_unless", "is_refund", 13, 13)],
    )
    assert_rows_equal(
        apply_contract(source_df, adopt_draft(draft_df))
        .select("row_no", "broken_rules")
        .dropna(),
        [(1, "low_amount")],
    )


def test_sales_feed_draft_contains_expected_clauses(spark, typical_tables):
    proposals = {
        row[:2]: row.proposal
        for row in data_contract_draft(spark, typical_tables).collect()
    }
    assert {
        ("order_id", "unique"),
        ("order_id", "required"),
        ("amount", "minimum"),
    } <= set(proposals)
    assert ("customer_id", "required") not in proposals and proposals[
        "amount", "minimum_unless"
    ] == "is_refund"
    assert (proposals["order_date", "type"], proposals["*", "deadline"]) == (
        "date",
        "01:00 on day +1",
    )
    assert json.loads(proposals["channel", "allowed_values"]) == [
        "Online",
        "Phone",
        "Store",
    ]
