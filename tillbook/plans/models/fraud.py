"""Rank orders by how anomalous they are for their customer.

The features are the log-transformed order total, unit count and line count. Each is compared with the mean of
the customer's other orders, smoothed towards the global mean for customers with few orders. The score is the
Mahalanobis norm of the residuals, so a high unit count is anomalous on one line but not across many lines.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from tillbook.functions.labels import customer_name
from tillbook.functions.money import coalesce_zero
from tillbook.operators.joins import salted_join
from tillbook.operators.ordered import Ordered
from tillbook.plans.facts import get_order_totals, join_customers
from tillbook.plans.models.lifecycle import ModelStore
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop

_MEASURES = ("order_total", "units", "n_lines")
# Smoothing pseudo-count: the global mean is weighted as this many extra orders per customer.
_PRIOR_WEIGHT = 5


def _log_magnitude(measure: str) -> Column:
    return log1p(F.abs(measure))


def score_orders(shop: Shop, folder: ModelStore) -> DataFrame:
    """Return every order with its anomaly `score`, descending rank (`place`) and most anomalous measure.

    Walk-in orders are compared with the global mean. Orders without lines are excluded from fitting and score 0.
    """
    orders = materialize(
        get_order_totals(shop).select("order_id", "customer_id", *_MEASURES)
    )
    non_empty_orders = orders.where(col("n_lines") > 0)
    log_sums = (F.sum(_log_magnitude(name)).alias(f"sum_{name}") for name in _MEASURES)
    customer_stats = non_empty_orders.groupBy("customer_id").agg(
        count("*").alias("n_orders"), *log_sums
    )
    residuals_df = _with_deviations(orders, folder.keep_table("habits", customer_stats))

    residuals = [col(f"gap_{name}") for name in _MEASURES]
    moments = array(
        *(array(*(coalesce_zero(avg(a * b)) for b in residuals)) for a in residuals)
    ).alias("covariance")
    covariance_df = folder.keep_table("spread", residuals_df.agg(moments))
    covariance = np.array(covariance_df.first()[0]) + 1e-6 * np.eye(len(residuals))
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    distance = sqrt(
        sum(
            sum(weight * residual for weight, residual in zip(row, residuals)) ** 2
            for row in whitening
        )
    )
    abs_z_scores = (
        struct(
            (F.abs(residual) / float(np.sqrt(variance))).alias("size"),
            lit(name).alias("measure"),
        )
        for name, residual, variance in zip(_MEASURES, residuals, covariance.diagonal())
    )
    scored_orders = join_customers(residuals_df, shop, "left").select(
        "order_id",
        "customer_id",
        customer_name(),
        *_MEASURES,
        coalesce_zero(F.round(distance, 6)).alias("score"),
        when(col("n_lines") > 0, greatest(*abs_z_scores)["measure"]).alias(
            "stands_out"
        ),
    )
    return Ordered.of(scored_orders, [desc("score"), "order_id"]).number("place").rows


def _with_deviations(orders: DataFrame, customer_stats: DataFrame) -> DataFrame:
    """Add each measure's residual from the customer's smoothed leave-one-out mean."""
    mean_exprs = (
        coalesce_zero(F.sum(f"sum_{name}") / F.sum("n_orders")) for name in _MEASURES
    )
    global_means = customer_stats.agg(*mean_exprs).first()

    def compute_residual(name: str, global_mean: float) -> Column:
        other_orders_sum = coalesce_zero(col(f"sum_{name}") - _log_magnitude(name))
        expected = (other_orders_sum + _PRIOR_WEIGHT * global_mean) / (
            coalesce_zero(col("n_orders") - 1) + _PRIOR_WEIGHT
        )
        return when(col("n_lines") > 0, _log_magnitude(name) - expected)

    residuals = {
        f"gap_{name}": compute_residual(name, mean)
        for name, mean in zip(_MEASURES, global_means)
    }
    return salted_join(
        orders, customer_stats, ["customer_id"], "left", salt=["order_id"]
    ).withColumns(residuals)


def order_fraud_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank all orders by how anomalous they are for their customer. `place` 1 is the most anomalous."""
    return score_orders(Shop.from_folder(spark, data_dir), ModelStore(spark, model_dir))
