"""Market basket analysis. Quantities are ignored, and orders of any size are included."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    size,
    sort_array,
)

from tillbook.operators.cooccurrence import MAX_SMALL_BASKET_SIZE, Cooccurrence
from tillbook.operators.frames import repartition_by_key
from tillbook.operators.joins import skew_join
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop


def find_copurchased_products(
    lines: DataFrame,
    k: int = 5,
    min_cooccurrences: int = 3,
    max_short: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return the top `k` co-purchased products for each product, with confidence and lift."""
    order_counts = lines.groupBy("product_id").agg(count("*").alias("held"))
    n_orders = lines.agg(count_distinct("order_id")).scalar()
    confidence = col("together") / col("held")
    lift = confidence * n_orders / col("other_held")
    top_pairs = (
        Cooccurrence.of(lines, max_short)
        .top_partners(k, min_cooccurrences)
        .join(order_counts, "product_id")
    )
    return skew_join(
        top_pairs, order_counts.toDF("other_id", "other_held"), ["other_id"]
    ).select(
        "product_id",
        "place",
        "other_id",
        "together",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find itemsets contained in at least `min_orders` orders and a `min_support` fraction of all orders.

    Infrequent products cannot be part of a frequent itemset and are pruned before baskets are built. The number
    of remaining products is at most the mean order size divided by `min_support`, which bounds basket size.
    """
    n_orders = lines.select("order_id").distinct().count()
    threshold = max(min_orders, ceil(n_orders * min_support))
    frequent_products = materialize(
        lines.groupBy("product_id").count().where(col("count") >= threshold)
    )
    if frequent_products.isEmpty():
        itemsets = frequent_products.select(
            array("product_id").alias("items"), col("count").alias("freq")
        )
    else:
        filtered_lines = repartition_by_key(
            lines.join(frequent_products, "product_id", "left_semi"), "order_id"
        )
        baskets = materialize(
            filtered_lines.groupBy("order_id").agg(
                collect_list("product_id").alias("items")
            )
        )
        # FP-growth rounds minSupport * basket count up; subtracting 0.5 guards against floating-point error.
        itemsets = (
            FPGrowth(minSupport=(threshold - 0.5) / baskets.count())
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("n_orders"),
        (col("freq") / n_orders).alias("support"),
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top `k` co-purchased products for each product, requiring at least three shared orders.

    `confidence` is the fraction of the product's orders that also contain the other product, and `lift` is
    confidence divided by the other product's support.
    """
    return find_copurchased_products(Shop.from_folder(spark, data_dir).orderline, k)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size as candidates for product bundles."""
    return find_frequent_itemsets(Shop.from_folder(spark, data_dir).orderline)
