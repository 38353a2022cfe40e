"""Tests comparing the trend model with a NumPy least-squares fit, and churn scores with holdout outcomes."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.support.compare import sorted_rows
from tests.support.miniature import order
from tests.support.rows import table
from tillhouse.plans.churn import MODEL_QUALITY, run_churn_scoring
from tillhouse.queries.quality import standardize_sales_values
from tillhouse.queries.reports import sales_trend_anomalies
from tillhouse.sources.retail import SRC_ORDERS, read_table
from tillhouse.sources.tables import AppendTable

SCORING_DATE = date(2025, 7, 1)


@pytest.mark.parametrize("tables", ["typical_tables", "awkward_tables"])
def test_trend_matches_least_squares_fit_per_city(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    days = pd.date_range("2024-01-01", "2025-12-31")
    sales_df = standardize_sales_values(spark, data_dir).where(
        "amount > 0 AND year(order_date) IN (2024, 2025)"
    )
    daily_totals = (
        sales_df.where("city <> 'Unknown'")
        .toPandas()
        .groupby(["city", "order_date"])
        .amount.sum()
    )
    seasonal_dummies = [
        pd.get_dummies(date_part, drop_first=True)
        for date_part in (days.weekday, days.month)
    ]
    design_matrix = np.column_stack(
        [np.ones(len(days)), np.arange(len(days)) / len(days), *seasonal_dummies]
    ).astype(float)

    fitted_pdf = (
        sales_trend_anomalies(spark, data_dir).toPandas().sort_values("sales_date")
    )
    assert (
        set(fitted_pdf.city) == set(daily_totals.index.levels[0])
        and fitted_pdf.is_unusual.any()
    )
    for city, city_pdf in fitted_pdf.groupby("city"):
        observed = daily_totals[city].reindex(days.date, fill_value=0)
        assert list(zip(city_pdf.sales_date, city_pdf.total_sales)) == list(
            observed.items()
        )
        expected = (
            design_matrix @ np.linalg.lstsq(design_matrix, observed.to_numpy(float))[0]
        )
        np.testing.assert_allclose(
            city_pdf.expected_sales, expected, rtol=1e-9, atol=0.001
        )
        residuals = observed.to_numpy(float) - expected
        assert list(city_pdf.is_unusual) == list(
            np.abs(residuals) > 3 * np.sqrt(np.mean(residuals**2)) + 0.01
        )


def area_under_roc(scores: pd.Series, churned: pd.Series) -> float:
    num_churned = churned.sum()
    return (scores.rank()[churned].sum() - num_churned * (num_churned + 1) / 2) / (
        num_churned * (~churned).sum()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_scores_predict_churn_in_six_month_holdout(spark, sample_data, target, scale):
    orders_df = read_table(spark, str(sample_data / scale), SRC_ORDERS)
    purchases_pdf = (
        orders_df.where("order_status = 'Completed'")
        .select("customer_id", "order_date")
        .dropna()
        .toPandas()
    )
    purchases_pdf["day"] = pd.to_datetime(
        purchases_pdf.pop("order_date"), format="%Y-%m-%d", errors="coerce"
    )
    history_pdf = (
        purchases_pdf[purchases_pdf.day < "2025-07-01"]
        .groupby("customer_id")
        .day.agg(["nunique", "max"])
    )

    scored_pdf = (
        run_churn_scoring(orders_df, SCORING_DATE, target)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert list(zip(scored_pdf.index, scored_pdf.purchase_days)) == list(
        history_pdf["nunique"].items()
    )
    assert list(scored_pdf.last_purchase) == list(history_pdf["max"].dt.date)

    retained_ids = purchases_pdf.customer_id[
        purchases_pdf.day.between("2025-07-01", "2025-12-31")
    ]
    churned = ~scored_pdf.index.to_series().isin(retained_ids)
    model_auc = area_under_roc(scored_pdf.churn_score, churned)
    recency_auc = area_under_roc(
        pd.Timestamp(SCORING_DATE) - history_pdf["max"], churned
    )
    brier_score = ((scored_pdf.churn_score - churned) ** 2).mean()
    assert model_auc >= recency_auc - 0.03 and brier_score < churned.var(ddof=0)

    metrics = {
        row.ranking: row
        for row in AppendTable(spark, target, MODEL_QUALITY).read().collect()
    }
    assert metrics["model"][-2:] == pytest.approx((model_auc, brier_score))
    assert metrics["idle_days"].area_under_roc == pytest.approx(recency_auc)
    assert LogisticRegressionModel.load(f"{target}/churn_models/1").coefficients[0] > 0


def test_scores_are_unaffected_by_future_orders_duplicates_and_row_order(
    spark, typical_tables, target
):
    orders_df = read_table(spark, typical_tables, SRC_ORDERS)
    history_df = orders_df.where("order_date < '2025-07-01'")
    shuffled_df = history_df.union(history_df).repartition(5)
    assert sorted_rows(
        run_churn_scoring(shuffled_df, SCORING_DATE, target)
    ) == sorted_rows(run_churn_scoring(orders_df, SCORING_DATE, target))


def test_churn_score_is_one_half_without_training_data(spark, target):
    scored_df = run_churn_scoring(
        table(spark, SRC_ORDERS, [order(1, day="2025-06-01")]), SCORING_DATE, target
    )
    assert scored_df.first().churn_score == pytest.approx(0.5)
