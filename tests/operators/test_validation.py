"""Tests for data quality checks, constraints and data contracts."""

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import table
from tillhouse.operators.constraints import integrity_report
from tillhouse.operators.data_contracts import (
    DataContract,
    Rule,
    UniqueRule,
    apply_contract,
    enforce_contract,
)
from tillhouse.operators.validation import (
    Check,
    DataQualityError,
    check_not_null,
    check_positive,
    require_columns,
    schema_drift,
    validate,
)
from tillhouse.specs import Field, TableSpec, fields


@pytest.fixture
def sales(spark):
    rows = [
        (1, 7, "5", "a"),
        (2, 7, "0", "b"),
        (3, None, "x", "b"),
        (4, None, None, "long"),
    ]
    return table(spark, "row_no int, id int, amount string, code string", rows)


def test_require_columns_reports_all_missing_columns(sales):
    assert require_columns(sales, ["id"]) is sales
    with pytest.raises(ValueError, match="Missing required columns: ID, city"):
        require_columns(sales, ["ID", "amount", "city"])


def test_validate_reports_all_failures_in_check_order(sales):
    checks = [
        Check("short", "code", "length(code) > 1", "long"),
        check_positive("row_no"),
        check_not_null("id"),
    ]
    with pytest.raises(DataQualityError) as exc_info:
        validate(sales, checks)
    assert exc_info.value.problems == ["code has 1 long values", "id has 2 null values"]


def test_validate_returns_input_when_checks_pass(sales):
    assert validate(sales, [check_positive("id")]) is validate(sales, []) is sales


def test_detects_schema_drift(sales):
    drift_df = schema_drift(
        sales, {"row_no": "int", "id": "int", "amount": "int", "city": "string"}
    )
    assert_rows_equal(
        drift_df,
        [
            ("missing", "city", None),
            ("extra", "code", None),
            ("wrong_type", "amount", 1),
        ],
    )
    assert_rows_equal(schema_drift(sales.select("id"), {}), [("extra", "id", None)])
    assert schema_drift(sales, dict(sales.dtypes)).isEmpty()


def test_integrity_report_counts_violations_for_each_constraint_type(spark, sales):
    spec = TableSpec(
        "sales",
        (Field("id", "int", required=True), Field("code", "string", max_length=3)),
        primary_key=("id",),
        unique=(("id", "code"), ("code",)),
        checks={"id": "id < 5"},
        foreign_keys={"code": "codes"},
    )
    codes_df = table(spark, "code string", [("a",), ("a",)])
    report_df = integrity_report(
        [spec, TableSpec("codes", fields(code="string"))],
        {"sales": sales, "codes": codes_df},
    )
    assert {row[1:3]: row.violations for row in report_df.collect()} == {
        ("id", "not_null"): 2,
        ("code", "max_length"): 1,
        ("id", "check"): 2,
        ("id", "primary_key"): 3,
        ("id,code", "unique"): 0,
        ("code", "unique"): 1,
        ("code", "foreign_key"): 3,
    }


def test_contract_casts_accepted_rows_and_preserves_raw_exceptions(sales):
    rules = (
        UniqueRule("same_id", "id"),
        Rule("no_amount", "amount IS NULL"),
        UniqueRule("same_code", "code"),
    )
    contract = DataContract({"amount": "int"}, rules)
    accepted_df, exceptions_df = enforce_contract(
        apply_contract(sales, contract), contract
    )
    assert_rows_equal(accepted_df, [(1, 7, 5, "a")])
    assert_rows_equal(
        exceptions_df,
        [
            (2, 7, "0", "b", "same_id"),
            (3, None, "x", "b", "no_amount,same_code"),
            (4, None, None, "long", "no_amount"),
        ],
    )


def test_enforce_contract_raises_only_on_critical_violations(sales):
    rules = (
        Rule("no_amount", "amount IS NULL", critical=True),
        Rule("free", "amount = 0"),
    )
    contract = DataContract({"amount": "int"}, rules)
    enforce_contract(apply_contract(sales.where("id = 7"), contract), contract)
    with pytest.raises(
        DataQualityError, match="2 rows break the critical rule no_amount"
    ):
        enforce_contract(apply_contract(sales, contract), contract)
