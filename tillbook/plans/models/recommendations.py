"""Recommend new products to customers based on co-occurrence with their past purchases."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    sequence,
    size,
    struct,
)

from tillbook.operators.batches import Batch
from tillbook.operators.cooccurrence import Cooccurrence
from tillbook.operators.frames import (
    estimate_partitions,
    limit_task_size,
    repartition_by_key,
    union_all,
)
from tillbook.operators.joins import skew_join
from tillbook.operators.ordered import Ordered
from tillbook.operators.ranking import top_k_per_group
from tillbook.plans.facts import get_customer_orders, get_distinct_purchases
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

NUM_NEIGHBOURS = 20
# Multiples of a power of two sum exactly in floating point, so scores do not depend on summation order.
_WEIGHT_STEP = 2**-20
# Best-seller candidates are generated in blocks of this size to spread high-volume customers across tasks.
_BLOCK_SIZE = 4096
_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


class Recommender(NamedTuple):
    """Each product's nearest `neighbours`, with weights that sum to 1, and a `popularity` ranking of products."""

    neighbours: DataFrame
    popularity: DataFrame

    def recommend(self, purchases: DataFrame, k: int) -> DataFrame:
        """Return the top `k` new products per customer by summed neighbour weight, falling back to best sellers."""
        # Give each purchased product a weight of -inf to exclude it from that customer's recommendations.
        exclusion = array(
            struct(col("product_id").alias("other_id"), lit(-math.inf).alias("weight"))
        )
        neighbour = struct("other_id", "weight")
        neighbour_lists = self.neighbours.groupBy("product_id").agg(
            collect_list(neighbour).alias("votes")
        )
        max_neighbours = neighbour_lists.agg(F.max(size("votes"))).first()[0] or 0
        purchase_neighbours = skew_join(
            purchases, neighbour_lists, ["product_id"], "left"
        ).select(
            "customer_id", concat(exclusion, coalesce("votes", array())).alias("votes")
        )
        scores = _aggregate_scores(
            purchase_neighbours,
            purchases,
            estimate_partitions(purchases, max_neighbours + 1),
        )
        personalized = materialize(_select_top_k(scores.where("score > 0"), k))
        fallback_purchases = skew_join(
            purchases,
            personalized.where(col("place") == k),
            ["customer_id"],
            "left_anti",
        )
        candidates = personalized.drop("place").unionByName(
            self.best_sellers(fallback_purchases, k).drop("place")
        )
        return _select_top_k(
            candidates.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(
                F.max("score").alias("score")
            ),
            k,
        )

    def best_sellers(self, purchases: DataFrame, k: int) -> DataFrame:
        """Return each customer's `k` most popular unpurchased products, scored below any personalized result.

        For a customer who has bought n products, only the top n + k need to be considered.
        """
        rank_limits = purchases.groupBy("customer_id").agg(
            (count("*") + k).alias("last")
        )
        blocks = rank_limits.withColumn(
            "first", explode(sequence(lit(1), "last", lit(_BLOCK_SIZE)))
        )
        ranks = sequence("first", least("last", col("first") + _BLOCK_SIZE - 1))
        candidates = repartition_by_key(blocks, "customer_id", "first").withColumn(
            "popularity", explode(ranks)
        )
        unpurchased = skew_join(candidates, self.popularity, ["popularity"]).join(
            purchases, _CUSTOMER_PRODUCT_KEYS, "left_anti"
        )
        return _select_top_k(
            unpurchased.select(
                *_CUSTOMER_PRODUCT_KEYS, (1 / col("popularity") - 1).alias("score")
            ),
            k,
        )


def _aggregate_scores(
    purchase_neighbours: DataFrame, purchases: DataFrame, n_partitions: int
) -> DataFrame:
    """Sum the neighbour weights in `votes` into a `score` per customer and product.

    Neighbour arrays are shuffled by customer and exploded afterwards, which keeps task sizes predictable.
    To avoid skew, those of high-volume customers are exploded first and also partitioned by candidate product.
    """
    is_skewed = (count("*") > _BLOCK_SIZE).alias("is_trade")
    skewed_customers = Batch.of(
        materialize(purchases.groupBy("customer_id").agg(is_skewed).where("is_trade"))
    )
    chunks = expr("if(is_trade, transform(votes, vote -> array(vote)), array(votes))")
    salt = expr("if(is_trade, votes[0].other_id, 0)").alias("lane")
    return (
        skewed_customers.join_to(purchase_neighbours, ["customer_id"], "left")
        .withColumn("votes", explode(chunks))
        .select("customer_id", salt, "votes.other_id", "votes.weight")
        .repartition(n_partitions, "customer_id", "lane")
        .select("customer_id", "lane", inline(arrays_zip("other_id", "weight")))
        .groupBy("customer_id", "lane", col("other_id").alias("product_id"))
        .agg(F.sum("weight").alias("score"))
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_candidates = top_k_per_group(
        candidates, ["customer_id"], [desc("score"), "product_id"], k
    )
    return top_candidates.select("customer_id", "place", "product_id", "score")


def fit_recommender(
    order_lines: DataFrame,
    purchases: DataFrame,
    folder: ModelStore,
    n_neighbours: int = NUM_NEIGHBOURS,
) -> Recommender:
    """Fit and save a recommender from order lines and their distinct purchases, and return the reloaded copy.

    This is an item-based nearest-neighbour model that keeps each product's top `n_neighbours` by co-occurrence.
    """

    def build_neighbours() -> DataFrame:
        share = col("together") / F.sum("together").over(
            Window.partitionBy("product_id")
        )
        weight = (ceil(share / _WEIGHT_STEP) * _WEIGHT_STEP).alias("weight")
        top_neighbours = Cooccurrence.of(order_lines).top_partners(n_neighbours)
        return folder.keep_table(
            "neighbours", top_neighbours.select("product_id", "other_id", weight)
        )

    def build_popularity() -> DataFrame:
        buyer_counts = Ordered.of(
            purchases.groupBy("product_id").count(), [desc("count"), "product_id"]
        )
        return folder.keep_table(
            "popularity", buyer_counts.number("popularity").rows.drop("count")
        )

    return Recommender(
        *run_concurrently(
            order_lines.sparkSession, [build_neighbours, build_popularity]
        )
    )


def recommend_at_cutoff(
    shop: Shop, folder: ModelStore, k: int = 10, n_neighbours: int = NUM_NEIGHBOURS
) -> ScoringResult:
    """Recommend as of 180 days before the latest order, and compare holdout hits with a best-seller baseline."""
    orders = get_customer_orders(shop)
    is_train = col("date_placed") <= get_latest_order_date(shop.orders) - HOLDOUT_PERIOD
    train, holdout = (
        shop.with_tables(orders=orders.where(condition))
        for condition in (is_train, ~is_train)
    )
    order_lines = train.orderline.join(train.orders, "order_id", "left_semi")
    with limit_task_size(shop.orderline):
        purchases = materialize(get_distinct_purchases(train))
        model = fit_recommender(order_lines, purchases, folder, n_neighbours)

        recommendations = materialize(model.recommend(purchases, k))
        with_baseline = union_all(
            [
                recommendations.withColumn("is_learned", lit(True)),
                model.best_sellers(purchases, k),
            ]
        )
        hits = with_baseline.join(
            get_distinct_purchases(holdout), _CUSTOMER_PRODUCT_KEYS, "left_semi"
        )
        model_hits, baseline_hits = hits.agg(
            count("is_learned"), count_if(isnull("is_learned"))
        ).first()
    return folder.report(
        recommendations,
        QualityCheck("offers bought after the cutoff", model_hits, ">", baseline_hits),
    )


def recommend_now(shop: Shop, folder: ModelStore, k: int = 10) -> DataFrame:
    """Apply a saved model to each customer's full purchase history."""
    model = Recommender(*map(folder.table, Recommender._fields))
    return model.recommend(materialize(get_distinct_purchases(shop)), k)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    n_neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Recommend ten products to each customer with a purchase on or before the cutoff.

    One row per customer and rank (`place`). The cutoff is 180 days before the latest order. Each purchased
    product adds to the scores of the `n_neighbours` products most often ordered with it.
    """
    shop = Shop.from_folder(spark, data_dir)
    folder = ModelStore(spark, model_dir)
    return recommend_at_cutoff(shop, folder, n_neighbours=n_neighbours).rows
