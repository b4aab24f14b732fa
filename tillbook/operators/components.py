"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its neighbour with the lowest hash. This shrinks the graph by a constant
factor regardless of topology, so a chain of n nodes takes about log n iterations, each on a smaller graph.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillbook.operators.joins import salted_join
from tillbook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected (node, neighbour) edges with its `component`, a member's id."""
    edges = materialize(_clean_edges(edges))
    mappings = []
    for seed in count():
        mappings.append(materialize(_find_merge_targets(edges, seed)))
        edges = materialize(
            _clean_edges(_relabel_nodes(edges, mappings[-1], "node", "neighbour"))
        )
        if edges.isEmpty():
            break
    components = mappings.pop()
    while mappings:
        components = materialize(
            _relabel_nodes(mappings.pop(), components, "component")
        )
    return components


def _clean_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "neighbour").alias("node"), greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return edges.where(col("node") != col("neighbour")).select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by id, so any star centred on a group's lowest id collapses in one step.
    """

    def with_rank(endpoint: str) -> Column:
        rank = xxhash64(endpoint, lit(seed)) if seed else col(endpoint)
        return struct(rank.alias("rank"), col(endpoint).alias("id"))

    min_endpoint = least(with_rank("node"), with_rank("neighbour"))
    candidates = edges.select(
        explode(array("node", "neighbour")).alias("node"), min_endpoint.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target.id", "target.rank").alias("component")
    )


def _relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in `columns` using `mapping`, leaving unmapped nodes unchanged."""
    joined = df
    for column in columns:
        column_mapping = mapping.toDF(column, f"new_{column}")
        joined = salted_join(
            joined, column_mapping, [column], "left", salt=df.columns, source=df
        )
    new_labels = {column: coalesce(f"new_{column}", column) for column in columns}
    return joined.withColumns(new_labels).select(*df.columns)
