"""Product centrality: weighted PageRank on the co-purchase graph."""

from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillbook.operators.cooccurrence import MAX_SMALL_BASKET_SIZE, Cooccurrence
from tillbook.operators.frames import get_shuffle_partitions, limit_task_size
from tillbook.operators.joins import skew_join
from tillbook.operators.nesting import collect_sorted_list
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop

EDGES_PER_SALT = 65_536
PRODUCTS_PER_BLOCK = 524_288
_STEPS_PER_CHECKPOINT = 5


def compute_copurchase_rank(
    lines: DataFrame,
    n_iterations: int = 20,
    damping: float = 0.85,
    max_short: int = MAX_SMALL_BASKET_SIZE,
    edges_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Compute PageRank scores (summing to 1) and `n_partners` for products that share an order with another.

    Edges are partitioned once into tiles, by source product block and destination product salt. Each iteration
    sends a block's rank shares to its tiles as a single array, in which each edge looks up its share by index.
    A tile has few destination products, so it emits few partial sums.
    """
    graph = Cooccurrence.of(lines, max_short)
    with limit_task_size(lines):
        nodes = materialize(graph.degrees())
    n_nodes, max_degree = (
        value or 1 for value in nodes.agg(count("*"), F.max("n_partners")).first()
    )
    n_blocks = max(
        isqrt(4 * lines.sparkSession.sparkContext.defaultParallelism),
        ceil(n_nodes / PRODUCTS_PER_BLOCK),
    )
    n_salts = max(
        n_blocks,
        min(ceil(max_degree / edges_per_salt), isqrt(get_shuffle_partitions(lines))),
    )
    edges = _build_tiled_edges(graph.short_pairs, nodes, n_blocks, n_salts)
    try:
        with limit_task_size(lines):
            # Spark uses a cached table's partitioning only after the cache is materialized.
            edges.persist().count()
        scores = nodes.withColumn("score", lit(1 / n_nodes))
        for iteration in range(1, n_iterations + 1):
            shares = scores.select(
                "product_id", (col("score") / col("weight")).alias("share")
            )
            contributions = _aggregate_contributions(
                graph, edges, shares, n_blocks, n_salts
            )
            scores = contributions.withColumn(
                "score", (1 - damping) / n_nodes + damping * col("received")
            )
            if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == n_iterations:
                scores = materialize(scores)
    finally:
        edges.unpersist()
    return nodes.join(scores, "product_id").select("product_id", "n_partners", "score")


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("product_id"), lit(n_buckets))


def _assign_blocks(products: DataFrame, n_blocks: int) -> DataFrame:
    return products.dropna(subset="product_id").withColumn(
        "block", _hash_bucket(n_blocks)
    )


def _build_tiled_edges(
    pairs: DataFrame, nodes: DataFrame, n_blocks: int, n_salts: int
) -> DataFrame:
    """Partition edges by `tile` and add `slot`, the source product's index within its block, ordered by id."""
    slot = row_number().over(Window.partitionBy("block").orderBy("product_id")) - 1
    slots = (
        _assign_blocks(nodes, n_blocks)
        .select("product_id", "block", slot)
        .toDF("other_id", "block", "slot")
    )
    tile = (col("block") * n_salts + _hash_bucket(n_salts)).alias("tile")
    edges = skew_join(pairs, slots, ["other_id"]).select(
        tile, "product_id", "slot", "together"
    )
    return edges.repartition(n_blocks * n_salts, "tile")


def _aggregate_contributions(
    graph: Cooccurrence,
    edges: DataFrame,
    shares: DataFrame,
    n_blocks: int,
    n_salts: int,
) -> DataFrame:
    """Sum each product's edge `weight` and the rank contributions `received` from its neighbours.

    Large orders are not expanded into edges. Each product receives the order's total share minus its own.
    """
    if graph.long:
        shares = materialize(shares)
    sorted_shares = collect_sorted_list(struct("product_id", "share"))["share"].alias(
        "shares"
    )
    block_tiles = explode(
        sequence(col("block") * n_salts, (col("block") + 1) * n_salts - 1)
    ).alias("tile")
    share_vectors = (
        _assign_blocks(shares, n_blocks)
        .repartition(2 * n_blocks, "block")
        .groupBy("block")
        .agg(sorted_shares)
    )
    share_vectors = share_vectors.select(block_tiles, "shares").repartition(
        n_blocks * n_salts, "tile"
    )
    contributions = edges.join(share_vectors.hint("shuffle_hash"), "tile").select(
        "product_id",
        col("together").alias("weight"),
        (col("together") * get("shares", "slot")).alias("received"),
    )
    if graph.long:
        large_order_lines = graph.long.lines.join(shares, "product_id")
        share_totals = large_order_lines.groupBy("order_id").agg(
            F.sum("share").alias("pool")
        )
        lines_with_totals = skew_join(large_order_lines, share_totals, ["order_id"])
        contributions = contributions.union(
            lines_with_totals.select(
                "product_id", col("order_size") - 1, col("pool") - col("share")
            )
        )
    return contributions.groupBy("product_id").agg(
        F.sum("weight").alias("weight"), F.sum("received").alias("received")
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, using 20 iterations."""
    return compute_copurchase_rank(Shop.from_folder(spark, data_dir).orderline)
