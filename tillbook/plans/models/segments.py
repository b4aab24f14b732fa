"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    date_diff,
    greatest,
    lit,
    log1p,
    var_pop,
)

from tillbook.plans.models.lifecycle import (
    ModelStore,
    QualityCheck,
    ScoringResult,
    get_latest_order_date,
)
from tillbook.plans.reports.customers import aggregate_customer_activity
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop

_MEASURES = ("recency_days", "n_orders", "total_spent")
_MAX_UNEXPLAINED_VARIANCE = 0.35


def segment_customers(
    shop: Shop, folder: ModelStore, k: int = 5, seed: int = 1
) -> ScoringResult:
    """Run k-means on log-transformed, standardized RFM features. Segment 1 spends least, `k` most."""
    recency = date_diff(lit(get_latest_order_date(shop.orders)), "last_order")
    activity = materialize(
        aggregate_customer_activity(shop).withColumn("recency_days", recency)
    )
    log_features = array(*(log1p(greatest(name, lit(0))) for name in _MEASURES))
    customers = activity.withColumns(
        {"point": log_features, "logarithms": array_to_vector(log_features)}
    )
    prior_rows = [{"logarithms": array_to_vector(lit([0.0] * len(_MEASURES)))}]
    train_df = folder.or_prior(customers, "point", prior_rows)

    scaler = StandardScaler(
        inputCol="logarithms", outputCol="features", withMean=True
    ).fit(train_df)
    # The row solver also handles having fewer distinct points than clusters.
    kmeans_model = KMeans(k=k, seed=seed, maxIter=50, tol=5e-3, solver="row").fit(
        scaler.transform(train_df)
    )
    model = folder.keep(PipelineModel([scaler, kmeans_model]))

    centroid_spend = [centroid[-1] for centroid in model.stages[-1].clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    assignments = model.transform(customers).withColumn("segment", segment)
    quality = QualityCheck(
        "share of the spread left within segments",
        _unexplained_variance_ratio(assignments),
        "<=",
        _MAX_UNEXPLAINED_VARIANCE,
    )
    return folder.report(
        assignments.select("customer_id", *_MEASURES, "segment"), quality
    )


def _unexplained_variance_ratio(assignments: DataFrame) -> float:
    features = vector_to_array("features")
    sum_of_squares = count("*") * sum(
        var_pop(features[axis]) for axis in range(len(_MEASURES))
    )
    sse_by_segment = dict(assignments.rollup("segment").agg(sum_of_squares).collect())
    total_sum_of_squares = sse_by_segment.pop(None, 0)
    return (
        sum(sse_by_segment.values()) / total_sum_of_squares
        if total_sum_of_squares
        else 0.0
    )


def customer_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each customer with a dated order to one of five segments for campaign targeting."""
    return segment_customers(
        Shop.from_folder(spark, data_dir), ModelStore(spark, model_dir)
    ).rows
