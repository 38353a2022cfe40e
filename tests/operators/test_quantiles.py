"""Test exact quantiles against a sort-based reference."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import table
from tillhouse.operators.quantiles import (
    filter_above_quantile,
    describe_numeric,
    exact_quantiles,
    find_iqr_outliers,
)

PROBABILITIES = [0, 0.25, 0.5, 0.95, 0.999, 1]
rng = random.Random(3)
EXACT_COLUMNS = {
    "spread cents": (
        "decimal(14,2)",
        [Decimal(rng.randrange(-(10**13), 10**13)) / 100 for _ in range(500)],
    ),
    "huge and close": (
        "decimal(14,2)",
        [
            Decimal(10**14 - 1 - rng.randrange(10**7) ** 2 // 10**5) / 100
            for _ in range(999)
        ],
    ),
    "one hot value": (
        "decimal(14,2)",
        [Decimal("19.99")] * 300 + [Decimal(n) / 100 for n in range(1990, 2010)],
    ),
    "beyond doubles": ("bigint", [-(2**63), *range(2**63 - 50, 2**63)]),
    "single": ("int", [4]),
}


def make_numeric_df(spark, data_type, numbers):
    return table(spark, f"x {data_type}", [(number,) for number in numbers])


@pytest.mark.parametrize(
    ("data_type", "numbers"), EXACT_COLUMNS.values(), ids=EXACT_COLUMNS
)
def test_quantiles_are_exact(spark, data_type, numbers):
    sorted_values = sorted(map(Fraction, numbers))
    positions = [
        (len(sorted_values) - 1) * Fraction(str(probability))
        for probability in PROBABILITIES
    ]
    expected = [
        sorted_values[math.floor(pos)] * (1 - pos % 1)
        + sorted_values[math.ceil(pos)] * (pos % 1)
        for pos in positions
    ]
    assert (
        exact_quantiles(
            make_numeric_df(spark, data_type, [*numbers, None]), "x", PROBABILITIES
        )
        == expected
    )


def test_double_quantiles_match_numpy_and_ignore_non_finite_values(spark):
    numbers = [rng.gauss(0, 1) * 10 ** rng.randrange(-12, 12) for _ in range(400)]
    actual = exact_quantiles(
        make_numeric_df(spark, "double", [*numbers, math.nan, math.inf]),
        "x",
        PROBABILITIES,
    )
    assert actual == pytest.approx(
        np.quantile(numbers, PROBABILITIES).tolist(), rel=1e-9, abs=0
    )


def test_describe_interpolates_between_values(spark):
    summary_df = describe_numeric(
        make_numeric_df(spark, "int", [1, 2, 3, 10]).selectExpr("x", "'text' AS label")
    )
    assert_rows_equal(
        summary_df,
        [("x", 4, 4.0, float(np.std([1, 2, 3, 10], ddof=1)), 1, 1.75, 2.5, 4.75, 10)],
    )


def test_boundary_values_are_not_outliers(spark):
    assert filter_above_quantile(make_numeric_df(spark, "int", [5] * 30), "x").isEmpty()
    outliers_df = find_iqr_outliers(
        make_numeric_df(spark, "int", [-2, -1, 2, 2, 3, 4, 4, 7, 8]), "x"
    )
    assert_rows_equal(outliers_df, [(-2, "low", -1.0, 7.0), (8, "high", -1.0, 7.0)])


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(make_numeric_df(spark, "int", [1]), "x", [95])
