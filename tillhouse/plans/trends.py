"""Per-city sales anomaly detection using a linear trend with weekly and yearly seasonality.

The model is a least-squares fit with twenty terms: time, seven weekdays and twelve months. All cities share one
calendar, so the normal matrix is inverted once and each city's coefficients are computed from twenty sums. Sales are
aggregated by day first, so each city has one row per day regardless of its sales volume.
"""

from datetime import date, timedelta
from operator import add, mul

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import collection_literal
from tillhouse.functions.money import AMOUNT_TYPE, total
from tillhouse.operators.cleaning import coerce_columns

# Start index of each group of regression terms, followed by the total number of terms.
_TIME, _MONDAY, _JANUARY, _TERMS = 0, 1, 8, 20
# A residual must exceed the threshold by a cent, so that floating-point error on a perfect fit isn't flagged.
_MARGIN = 0.01


def sales_trend_anomalies(
    sales: DataFrame,
    first_day: date,
    last_day: date,
    key: str = "city",
    num_stddevs: float = 3,
) -> DataFrame:
    """Return total positive sales, expected sales and an anomaly flag for each ``key`` and day in the period.

    Days without sales count as zero. A day is anomalous if its absolute residual exceeds ``num_stddevs`` times
    the key's root mean square residual.
    """
    calendar = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    models = _fit_trend_model(
        _aggregate_daily_sales(sales, key, first_day, last_day), key, calendar
    )

    zeros = F.map_from_arrays(
        F.sequence(F.lit(first_day), F.lit(last_day)),
        F.array_repeat(F.lit(0), len(calendar)),
    )
    zero_filled_sales = F.map_zip_with(
        "sales_by_day", zeros, lambda _, amount, zero: F.coalesce(amount, zero)
    )
    daily_sales = models.select(
        key, "effects", F.explode(zero_filled_sales).alias("sales_date", "total_sales")
    )
    expected = F.expr(
        f"effects[{_TIME}] * time + effects[weekday_term] + effects[month_term] AS expected_sales"
    )
    fitted = daily_sales.withColumns(_regression_terms(calendar)).select(
        key, "sales_date", "total_sales", expected
    )

    residual = F.col("total_sales").cast("double") - F.col("expected_sales")
    rmse = F.sqrt(F.avg(residual * residual).over(Window.partitionBy(key)))
    return fitted.withColumn(
        "is_unusual", F.abs(residual) > num_stddevs * rmse + _MARGIN
    )


def _aggregate_daily_sales(
    sales: DataFrame, key: str, first_day: date, last_day: date
) -> DataFrame:
    parsed = coerce_columns(
        sales.dropna(subset=key), {"amount": AMOUNT_TYPE, "order_date": "date"}
    )
    valid_amount = F.when(
        (F.col("amount") > 0) & F.col("order_date").between(first_day, last_day),
        F.col("amount"),
    )
    daily_sales = parsed.groupBy(key, F.col("order_date").alias("sales_date")).agg(
        total(valid_amount).alias("total_sales")
    )
    return daily_sales.dropna(subset="total_sales")


def _regression_terms(calendar: list[date]) -> dict[str, Column]:
    """Encode ``sales_date`` as the elapsed fraction of the period and the indices of its weekday and month terms."""
    return {
        "time": F.datediff("sales_date", F.lit(calendar[0])) / len(calendar),
        "weekday_term": _MONDAY + F.weekday("sales_date"),
        "month_term": _JANUARY + F.month("sales_date") - 1,
    }


def _inverse_normal_matrix(calendar: list[date]) -> Column:
    """Return the pseudo-inverse of X'X, where X holds each day's ``_regression_terms``. Weekdays absorb the intercept."""
    design = np.zeros((len(calendar), _TERMS))
    for offset, day in enumerate(calendar):
        design[offset, [_TIME, _MONDAY + day.weekday(), _JANUARY + day.month - 1]] = (
            offset / len(calendar),
            1,
            1,
        )
    return collection_literal(
        np.linalg.pinv(design.T @ design, rcond=1e-12, hermitian=True).tolist(),
        "array<array<double>>",
    )


def _fit_trend_model(
    daily_sales: DataFrame, key: str, calendar: list[date]
) -> DataFrame:
    """Fit the regression and return one row per key with its coefficients (``effects``) and ``sales_by_day``."""
    features = [
        "time",
        *(
            f"int({term} IN (weekday_term, month_term))"
            for term in range(_MONDAY, _TERMS)
        ),
    ]
    per_key = daily_sales.withColumns(_regression_terms(calendar)).groupBy(key)
    per_key = per_key.agg(
        F.array(
            *(F.expr(f"sum(double(total_sales) * {feature})") for feature in features)
        ).alias("sums"),
        F.map_from_entries(F.collect_list(F.struct("sales_date", "total_sales"))).alias(
            "sales_by_day"
        ),
    )

    def dot_with_sums(row: Column) -> Column:
        return F.aggregate(F.zip_with(row, "sums", mul), F.lit(0.0), add)

    return per_key.withColumn(
        "effects", F.transform(_inverse_normal_matrix(calendar), dot_with_sums)
    )
