"""Predict the number of days to ship at the time an order is placed."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    date_diff,
    dayname,
    greatest,
    isnull,
    lit,
    monthname,
    percentile,
)

from tillbook.functions.money import coalesce_zero
from tillbook.plans.facts import get_dated_orders, with_destination
from tillbook.plans.models.lifecycle import (
    HOLDOUT_PERIOD,
    ModelStore,
    QualityCheck,
    ScoringResult,
    get_latest_order_date,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop

_MAX_ERROR_RATIO = 0.75


def predict_shipping_times(shop: Shop, folder: ModelStore) -> ScoringResult:
    """Train on orders shipped by 180 days before the latest order, and predict those placed afterwards.

    The model is additive in state, weekday and month. It is fitted to the median shipping time of each
    combination of the three, which is robust to outliers and can be computed in one pass.
    """
    cutoff = get_latest_order_date(shop.orders) - HOLDOUT_PERIOD
    shipping_times = shop.orders.withColumn(
        "actual_days", date_diff("date_shipped", "date_placed")
    )
    orders = _with_features(shipping_times.where("actual_days >= 0"), shop)

    train_orders = orders.where(col("date_shipped") <= cutoff)
    histogram = materialize(train_orders.groupBy("traits", "actual_days").count())
    median = percentile("actual_days", 0.5, col("count"))
    median_days = histogram.agg(coalesce_zero(median)).first()[0]
    train_df = histogram.groupBy("traits").agg(
        median.alias("label"), F.sum("count").alias("orders")
    )
    prior_rows = [{"traits": ["any order"], "label": median_days, "orders": 1}]
    stages = [
        CountVectorizer(inputCol="traits", outputCol="features"),
        LinearRegression(weightCol="orders", regParam=1e-3, solver="normal"),
    ]
    train_df = folder.or_prior(materialize(train_df), "label", prior_rows)
    model = folder.keep(Pipeline(stages=stages).fit(train_df))

    predictions = _predict_shipping_days(
        model, orders.where(col("date_placed") > cutoff), "actual_days"
    )
    model_error, baseline_error = (
        F.abs(col("actual_days") - estimate)
        for estimate in (col("predicted_days"), median_days)
    )
    mae, threshold = predictions.agg(
        avg(model_error), avg(baseline_error) * _MAX_ERROR_RATIO
    ).first()
    return folder.report(
        predictions, QualityCheck("mean absolute error in days", mae, "<=", threshold)
    )


def predict_open_orders(shop: Shop, folder: ModelStore) -> DataFrame:
    """Apply a saved model to the dated orders that have not shipped yet."""
    open_orders = _with_features(
        get_dated_orders(shop).where(isnull("date_shipped")), shop
    )
    return _predict_shipping_days(
        PipelineModel.load(folder.model_path), open_orders, "date_placed"
    )


def _with_features(orders: DataFrame, shop: Shop) -> DataFrame:
    state = concat_ws(" ", lit("state"), "state")
    categorical_features = array(
        state, dayname("date_placed"), monthname("date_placed")
    )
    return with_destination(orders, shop).withColumn("traits", categorical_features)


def _predict_shipping_days(
    model: PipelineModel, orders: DataFrame, *extra_cols: str
) -> DataFrame:
    predicted_days = greatest("prediction", lit(0.0)).alias("predicted_days")
    return model.transform(orders).select("order_id", *extra_cols, predicted_days)


def shipping_time_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return predicted and actual days to ship for orders placed in the last 180 days."""
    return predict_shipping_times(
        Shop.from_folder(spark, data_dir), ModelStore(spark, model_dir)
    ).rows
