"""Schema and data quality checks that run before a load and can abort it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted, stack_rows
from tillhouse.functions.parsing import ISO_DATE
from tillhouse.operators.cleaning import fails_to_convert


class DataQualityError(ValueError):
    """Raised when data fails validation and must not be loaded. ``problems`` lists every failure, not just the first."""

    def __init__(self, *problems: str):
        super().__init__(*problems)
        self.problems = list(problems)

    def __str__(self) -> str:
        return "; ".join(self.problems)


def require_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``DataQualityError`` listing every missing column. Reads no data."""
    missing_cols = [col_name for col_name in col_names if col_name not in df.columns]
    if missing_cols:
        raise DataQualityError(f"Missing required columns: {', '.join(missing_cols)}")
    return df


def schema_drift(
    df: DataFrame,
    expected_types: Mapping[str, str],
    date_formats: Sequence[str] = (ISO_DATE,),
) -> DataFrame:
    """Compare the schema to ``expected_types`` by column name, reporting 'missing', 'extra' and 'wrong_type' columns.

    For a type mismatch, ``bad_values`` counts the values that cannot be converted to the expected type.
    """
    actual_types = dict(df.dtypes)
    null_bigint = F.lit(None).cast("bigint")
    findings = [
        ("missing", col_name, null_bigint)
        for col_name in expected_types
        if col_name not in actual_types
    ]
    for col_name, data_type in actual_types.items():
        if col_name not in expected_types:
            findings.append(("extra", col_name, null_bigint))
        elif data_type != expected_types[col_name]:
            is_invalid = fails_to_convert(
                col_name, expected_types[col_name], date_formats
            )
            findings.append(("wrong_type", col_name, F.count_if(is_invalid)))
    output_cols = ["issue", "column_name", "bad_values"]
    if not findings:
        return df.limit(0).select(stack_rows(output_cols, [("", "", null_bigint)]))
    return df.agg(stack_rows(output_cols, findings))


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column. ``violated_when`` is a SQL predicate; rows pass if it is false or null."""

    name: str
    column: str
    violated_when: str
    fault: str = "invalid"


def check_not_null(col_name: str) -> Check:
    """Build a check that the column contains no nulls."""
    return Check("not_null", col_name, f"{quoted(col_name)} IS NULL", fault="null")


def check_positive(col_name: str) -> Check:
    """Build a check that the column's values are greater than zero. Nulls pass."""
    return Check("positive", col_name, f"{quoted(col_name)} <= 0")


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in a single scan.

    Returns one row per check, numbered from 1, with its violation count and a message if it failed.
    """
    results = [
        (check_no, check.name, check.column, F.count_if(F.expr(check.violated_when)))
        for check_no, check in enumerate(checks, start=1)
    ]
    results_df = df.agg(
        stack_rows(["check_no", "check_name", "column_name", "violations"], results)
    )
    violation_label = F.element_at(
        F.lit([check.fault for check in checks]), F.col("check_no")
    )
    message = F.format_string(
        "%s has %d %s values", "column_name", "violations", violation_label
    )
    passed = F.col("violations") == 0
    return results_df.withColumns(
        {"passed": passed, "message": F.when(~passed, message)}
    )


def validate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``df`` if all checks pass, or raise one ``DataQualityError`` with the failure messages in check order."""
    failures = (
        [result for result in run_checks(df, checks).collect() if not result.passed]
        if checks
        else []
    )
    if failures:
        raise DataQualityError(*(failure.message for failure in sorted(failures)))
    return df
