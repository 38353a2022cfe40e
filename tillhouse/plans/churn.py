"""Customer churn prediction.

The model is trained on historical data only. Features are computed as of one horizon before the scoring date and
labeled by whether the customer purchased again before that date. Scoring uses features as of the scoring date.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import stack_rows
from tillhouse.functions.parsing import parse_date
from tillhouse.operators.cleaning import filter_status
from tillhouse.runtime import checkpointed, run_in_parallel, logged, materialized
from tillhouse.sources.folders import list_matching_paths
from tillhouse.sources.tables import AppendTable
from tillhouse.specs import TableSpec, fields

HALF_YEAR = timedelta(days=184)
MODEL_QUALITY = TableSpec(
    "churn_model_quality",
    fields(
        ranking="string",
        customers="bigint",
        churn_rate="double",
        area_under_roc="double",
        squared_error="double",
    ),
)

# Features are binned so that any number of customers reduces to a few thousand distinct feature vectors.
# These two candidates performed best on the half year before the holdout period of evaluate_churn_model.
_FEATURES = ("floor(sqrt(idle_days))", "floor(4 * log1p(recent_days))")
_REGULARIZATION = 0.001


def get_purchase_days(orders: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id`` and ``day`` pairs of completed orders. Malformed dates give a null day."""
    completed = (
        filter_status(orders).select("customer_id", "order_date").dropna().distinct()
    )
    return completed.select("customer_id", parse_date("order_date").alias("day"))


def _history_and_churn_label(as_of: date, horizon: timedelta) -> Column:
    """Aggregate a customer's purchases into their history before ``as_of`` and a churn label for the next horizon."""
    day = F.col("day")
    last_purchase = F.max(F.when(day < as_of, day))
    return F.struct(
        F.count_if(day < as_of).alias("purchase_days"),
        F.count_if((day >= as_of - horizon) & (day < as_of)).alias("recent_days"),
        last_purchase.alias("last_purchase"),
        F.datediff(F.lit(as_of), last_purchase).alias("idle_days"),
        (F.count_if((day >= as_of) & (day < as_of + horizon)) == 0)
        .cast("double")
        .alias("churned"),
    )


def _feature_array() -> Column:
    return F.expr(f"array({', '.join(_FEATURES)})").cast("array<double>")


def train_churn_model(snapshots: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression weighted by counts per feature vector and label, so iterations don't scan customers."""
    bins = snapshots.groupBy(_feature_array().alias("kind"), "churned").agg(
        F.count("*").alias("customers")
    )
    # One pseudo-observation per class keeps the fit defined when history is short or has only one class.
    prior = snapshots.sparkSession.range(2, numPartitions=1).select(
        F.lit([0.0] * len(_FEATURES)), "id", F.lit(1)
    )
    # The binned data is small, and a single sorted partition makes training deterministic.
    training_df = checkpointed(
        bins.union(prior)
        .repartition(1)
        .sortWithinPartitions("kind", "churned", "customers")
    )
    regression = LogisticRegression(
        labelCol="churned", weightCol="customers", regParam=_REGULARIZATION
    )
    return regression.fit(
        training_df.withColumn("features", array_to_vector(F.col("kind")))
    )


def score_customers(snapshots: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add each customer's ``churn_score``, the probability of no purchase within the horizon."""
    predictions = model.transform(
        snapshots.withColumn("features", array_to_vector(_feature_array()))
    )
    return predictions.select(
        *snapshots.columns,
        vector_to_array(F.col("probability"))[1].alias("churn_score"),
    )


def evaluate_churn_model(scored: DataFrame) -> DataFrame:
    """Compute quality metrics for the model and an idle-days baseline. Customers are pre-aggregated by score."""
    rankings = [
        ("model", F.col("churn_score")),
        ("idle_days", F.col("idle_days").cast("double")),
    ]
    score_counts = (
        scored.select("churned", stack_rows(["ranking", "score"], rankings))
        .groupBy("ranking", "score")
        .agg(F.expr("sum(churned) AS lost"), F.expr("sum(1 - churned) AS kept"))
    )
    ranked = score_counts.withColumn(
        "kept_so_far",
        F.sum("kept").over(Window.partitionBy("ranking").orderBy("score")),
    )
    squared_error = F.expr(
        "sum(lost * pow(1 - score, 2) + kept * pow(score, 2)) / sum(lost + kept)"
    )
    return ranked.groupBy("ranking").agg(
        F.expr("sum(lost + kept) AS customers"),
        F.expr("sum(lost) / sum(lost + kept) AS churn_rate"),
        F.expr(
            "try_divide(sum(lost * (kept_so_far - kept / 2)), sum(lost) * sum(kept)) AS area_under_roc"
        ),
        F.when(F.col("ranking") == "model", squared_error).alias("squared_error"),
    )


def run_churn_scoring(
    orders: DataFrame, as_of: date, target: str, horizon: timedelta = HALF_YEAR
) -> DataFrame:
    """Score every customer with a purchase before ``as_of``. Orders on or after that date don't affect the scores.

    Each run saves its model to ``target/churn_models/N`` and appends its metrics for the horizon starting at ``as_of``
    as batch N of the ``MODEL_QUALITY`` table. The metrics are only meaningful once the orders cover the whole horizon.
    """
    spark = orders.sparkSession
    with logged("Churn scoring"):
        snapshots = (
            get_purchase_days(orders)
            .groupBy("customer_id")
            .agg(
                _history_and_churn_label(as_of - horizon, horizon).alias("then"),
                _history_and_churn_label(as_of, horizon).alias("now"),
            )
        )
        snapshots = materialized(snapshots, "customer-standings")
        model = train_churn_model(snapshots.select("then.*").where("purchase_days > 0"))
        scored = score_customers(
            snapshots.select("customer_id", "now.*").where("purchase_days > 0"), model
        )

        model_paths = list_matching_paths(spark, f"{target}/churn_models", "[0-9]*")
        version = (
            max((int(path.rsplit("/", 1)[1]) for path in model_paths), default=0) + 1
        )
        run_in_parallel(
            spark,
            lambda: model.save(f"{target}/churn_models/{version}"),
            lambda: AppendTable(spark, target, MODEL_QUALITY).append(
                evaluate_churn_model(scored), version
            ),
        )
    return scored.select("customer_id", "purchase_days", "last_purchase", "churn_score")
