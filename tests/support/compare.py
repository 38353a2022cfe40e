"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from tillhouse.sources.retail import ALL_TABLES


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so floating-point error can't misalign the compared rows."""
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_row_sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and _value_type(left) is _value_type(right)


def _value_type(value) -> type | None:
    """Return the numeric type, if any. True, 1, 1.0 and Decimal(1) are equal in Python but have different column types."""
    return next(
        (
            numeric_type
            for numeric_type in (bool, int, float, Decimal)
            if isinstance(value, numeric_type)
        ),
        None,
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, in any order."""
    actual, expected = sorted_rows(actual), sorted_rows(expected)
    if len(actual) != len(expected) or not all(
        len(left) == len(right) and all(map(_values_equal, left, right))
        for left, right in zip(actual, expected)
    ):
        extra = set(actual) - set(expected)
        missing = set(expected) - set(actual)
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)}\nsurplus: {sorted_rows(extra)[:3]}\nlacking: {sorted_rows(missing)[:3]}"
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for spec in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM read_parquet('{data_dir}/{spec.name}.parquet')"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, statement: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, statement)
    assert actual_df.columns == expected_columns
    assert_rows_equal(actual_df, expected_rows)
