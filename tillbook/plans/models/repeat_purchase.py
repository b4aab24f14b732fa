"""Predict the probability that a customer orders again within 180 days."""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    date_diff,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tillbook.operators.ordered import Ordered
from tillbook.plans.facts import get_customer_orders
from tillbook.plans.models.lifecycle import (
    HOLDOUT_PERIOD,
    ModelStore,
    QualityCheck,
    ScoringResult,
    get_latest_order_date,
)
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop

_MIN_AUC = 0.85
_NUM_FEATURES = 8


def customers_as_of(orders: DataFrame, day: date) -> DataFrame:
    """Return `features` as of `day` and the `ordered_again` label for each customer with an order by then."""
    order_age = date_diff(lit(day), "date_placed")
    past_order_age = when(order_age >= 0, order_age)
    customers = orders.groupBy("customer_id").agg(
        count(past_order_age).alias("past_orders"),
        bool_or(order_age.between(-HOLDOUT_PERIOD.days, -1)).alias("ordered_again"),
        F.min(past_order_age).alias("idle_days"),
        F.max(past_order_age).alias("known_days"),
        array(
            *(log1p(count_if(past_order_age < days)) for days in (90, 180, 365))
        ).alias("recent"),
    )
    # Inactivity is a stronger signal for frequent buyers, so estimate the orders missed at their usual rate.
    daily_rate = col("past_orders") / (col("known_days") - col("idle_days") + 90)
    missed_orders = daily_rate * col("idle_days")
    history_features = array(
        *map(log1p, ("past_orders", "idle_days", "known_days", missed_orders)),
        log(daily_rate)
    )
    features_df = customers.where(col("past_orders") > 0).select(
        "customer_id",
        "past_orders",
        "ordered_again",
        concat(history_features, "recent").alias("features"),
    )
    return materialize(features_df).withColumn("features", array_to_vector("features"))


def area_under_curve(
    predictions: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Compute exact ROC AUC: the probability that a positive outscores a negative, with ties counting half."""
    counts = predictions.groupBy(score_col).agg(
        count_if(label_col).alias("yes"), count_if(~col(label_col)).alias("no")
    )
    cumulative_counts = Ordered.of(counts, [score_col]).sum_before("beaten", "no").rows
    u_statistic = F.sum(col("yes") * (col("beaten") + col("no") / 2))
    return cumulative_counts.agg(
        try_divide(try_divide(u_statistic, F.sum("yes")), F.sum("no"))
    ).first()[0]


def predict_repeat_purchases(shop: Shop, folder: ModelStore) -> ScoringResult:
    """Score customers as of 180 days before the latest order.

    The model is trained on a snapshot from 180 days before that cutoff, so its labels were known by the cutoff.
    """
    orders = get_customer_orders(shop)
    cutoff = get_latest_order_date(shop.orders) - HOLDOUT_PERIOD
    snapshot_jobs = (
        partial(customers_as_of, orders, day)
        for day in (cutoff - HOLDOUT_PERIOD, cutoff)
    )
    train_snapshot, holdout_snapshot = run_concurrently(
        orders.sparkSession, snapshot_jobs
    )

    train_df = train_snapshot.withColumn("label", col("ordered_again").cast("double"))
    prior_rows = [
        {"features": array_to_vector(lit([0.0] * _NUM_FEATURES)), "label": label}
        for label in (0.0, 1.0)
    ]
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=30, tol=1e-4
    )
    model = folder.keep(regression.fit(folder.or_prior(train_df, "label", prior_rows)))
    predictions = _score_customers(model, holdout_snapshot)
    auc = area_under_curve(predictions, "probability", "ordered_again")
    return folder.report(
        predictions, QualityCheck("area under the ROC curve", auc, ">=", _MIN_AUC)
    )


def score_customers_now(shop: Shop, folder: ModelStore) -> DataFrame:
    """Apply a saved model to every customer, as of the latest order."""
    customers = customers_as_of(
        get_customer_orders(shop), get_latest_order_date(shop.orders)
    )
    return _score_customers(
        LogisticRegressionModel.load(folder.model_path), customers
    ).drop("ordered_again")


def _score_customers(model: LogisticRegressionModel, customers: DataFrame) -> DataFrame:
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(customers).select(
        "customer_id", "past_orders", "ordered_again", probability
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each customer's repeat purchase probability, to identify churn risk.

    One row per customer with an order by the cutoff, 180 days before the latest order. `ordered_again` is
    the observed outcome in the holdout period.
    """
    return predict_repeat_purchases(
        Shop.from_folder(spark, data_dir), ModelStore(spark, model_dir)
    ).rows
