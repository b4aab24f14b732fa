"""Connected components by iterative union-find on bounded slices of the edge list.

Each slice is reduced to one root per node. A node that occurs in several slices connects its roots, and those
connections become the edges of the next pass. Roots are chosen by a hash reseeded on every pass, so even chains
shrink by a constant factor. Duplicate clusters are mostly star graphs, which the first pass almost fully resolves.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode, min_by

from tillbook.llm.arrays import mix64
from tillbook.llm.steps import finish_step
from tillbook.operators.joins import skew_join

EDGES_PER_SLICE = 1 << 20


def components(edges: DataFrame, slice_links: int = EDGES_PER_SLICE) -> DataFrame:
    """Label each `node` in the undirected (node, neighbour) edges with its `component`, the id of one member."""
    passes = []
    for seed in count():
        reduce_fn = partial(_reduce_slices, size=slice_links, seed=seed)
        roots_by_node = edges.mapInArrow(
            reduce_fn, "node bigint, root bigint, rank bigint"
        ).groupBy("node")
        # A node has at most one root per slice, which bounds the size of the collected set.
        agg_exprs = min_by("root", "rank").alias("component"), collect_set(
            "root"
        ).alias("roots")
        passes.append(finish_step(roots_by_node.agg(*agg_exprs)))
        root_edges = passes[-1].select(
            explode("roots").alias("node"), col("component").alias("neighbour")
        )
        edges = root_edges.where(col("node") != col("neighbour"))
        n_slices = -(-edges.count() // slice_links)
        if not n_slices:
            break
        edges = (
            edges.repartitionByRange(n_slices, *edges.columns)
            if n_slices > 1
            else edges.repartition(1)
        )

    labels_df = passes.pop().select("node", "component")
    while passes:
        joined_df = skew_join(
            passes.pop(), labels_df.toDF("component", "later"), ["component"], "left"
        )
        labels_df = finish_step(
            joined_df.select("node", coalesce("later", "component").alias("component"))
        )
    return labels_df


def _reduce_slices(
    batches: Iterator[pa.RecordBatch], size: int, seed: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.column_stack([batch["node"], batch["neighbour"]]))
        if sum(map(len, buffer)) >= size:
            yield _find_roots(np.concatenate(buffer), seed)
            buffer = []
    if buffer:
        yield _find_roots(np.concatenate(buffer), seed)


def _find_roots(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Find each node's root by repeatedly attaching trees to adjacent lower-ranked ones and compressing paths."""
    nodes = edges.ravel()
    hashes = mix64(mix64(nodes.view(np.uint64)) + np.uint64(seed)).view(np.int64)
    ranks, first_idx, endpoints = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    parent = np.arange(len(ranks))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
    return pa.record_batch(
        {
            "node": nodes[first_idx],
            "root": nodes[first_idx][parent],
            "rank": ranks[parent],
        }
    )
