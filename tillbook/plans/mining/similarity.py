"""Find products that are bought by largely the same customers.

MinHash LSH generates candidate pairs, and exact Jaccard similarity is computed only for those. There are no
false positives, and the false negative rate at a similarity of 0.3 is about 1 in 500.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    count,
    expr,
    greatest,
    least,
    posexplode,
    xxhash64,
)

from tillbook.operators.frames import repartition_by_range
from tillbook.operators.joins import tiled_self_join
from tillbook.plans.facts import get_distinct_purchases
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop

_NUM_HASHES = 96
# A pair is verified only if its estimated similarity is at least this fraction of the threshold.
_SAFETY_FACTOR = 0.6
# The low bits of each hash identify the customer; the high bits determine the minimum.
_CUSTOMER_MASK = 0xFFFF


def find_similar_products(
    purchases: DataFrame, min_similarity: float = 0.25, min_buyers: int = 10
) -> DataFrame:
    """Return product pairs with Jaccard similarity of at least `min_similarity`, given distinct purchases."""
    # Co-locate each product's buyers so that tasks shuffle one signature per product, not one per purchase.
    purchases = materialize(
        repartition_by_range(purchases, "product_id", "customer_id")
    )
    signatures = materialize(
        compute_minhash_signatures(purchases).where(col("n_buyers") >= min_buyers)
    )
    buyer_counts = col("n_buyers"), col("other_buyers")
    n_matching_hashes = array_size(array_intersect("signature", "other_signature"))
    candidates = materialize(
        find_candidate_pairs(signatures)
        .join(signatures, "product_id")
        .join(
            signatures.toDF("other_id", "other_buyers", "other_signature"), "other_id"
        )
        .where(least(*buyer_counts) / greatest(*buyer_counts) >= min_similarity)
        .where(n_matching_hashes >= _NUM_HASHES * min_similarity * _SAFETY_FACTOR)
        .select("product_id", "other_id", *buyer_counts)
    )
    overlap_counts = (
        purchases.join(candidates, "product_id")
        .join(
            purchases.withColumnRenamed("product_id", "other_id"),
            ["other_id", "customer_id"],
        )
        .groupBy(*candidates.columns)
        .count()
    )
    similarity = (col("count") / (sum(buyer_counts) - col("count"))).alias("similarity")
    return overlap_counts.select("product_id", "other_id", similarity).where(
        col("similarity") >= min_similarity
    )


def compute_minhash_signatures(purchases: DataFrame) -> DataFrame:
    """Return `n_buyers` and the MinHash signature of each product's buyers."""
    tagged = purchases.withColumn(
        "tag", xxhash64("customer_id").bitwiseAND(_CUSTOMER_MASK)
    )
    min_hashes_sql = ", ".join(
        f"min(xxhash64({seed}, customer_id) & ~{_CUSTOMER_MASK} | tag)"
        for seed in range(_NUM_HASHES)
    )
    return tagged.groupBy("product_id").agg(
        count("*").alias("n_buyers"),
        expr(f"array({min_hashes_sql})").alias("signature"),
    )


def find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return product pairs whose signatures match on an LSH band of two adjacent hashes.

    The two hashes must come from different customers. Otherwise one high-volume customer who buys everything
    would put the whole catalogue into one bucket, although a single shared buyer never implies similarity.
    """
    hashes = signatures.select(
        "product_id", "signature", posexplode("signature").alias("position", "first")
    )
    next_hash = col("signature")[(col("position") + 1) % _NUM_HASHES]
    customers_differ = (
        col("first").bitwiseXOR(next_hash).bitwiseAND(_CUSTOMER_MASK) != 0
    )
    buckets = hashes.where(customers_differ).select(
        xxhash64("first", next_hash).alias("bucket"), "product_id"
    )
    pairs = tiled_self_join(buckets, ["bucket"], "product_id")
    return pairs.select(
        col("low").alias("product_id"), col("high").alias("other_id")
    ).distinct()


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with Jaccard similarity of at least 0.25, among products with ten or more buyers."""
    return find_similar_products(
        get_distinct_purchases(Shop.from_folder(spark, data_dir))
    )
