"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

1. An extra coordinate maps all vectors onto a unit sphere, where a higher inner product means a shorter
   distance (Bachrach et al., 2014), so that the triangle inequality applies.
2. Queries and data are assigned to the cell of their nearest pivot, and statistics are computed per cell.
3. The statistics bound the distance from a cell's pivot to the neighbours of its queries.
4. Nearby query cells form a group, and a data row is replicated only to the groups whose bounds it satisfies.
5. Each group is scored by matrix multiplication in tiles of bounded size, and the per-tile top k are merged.

The bounds prune clustered data well. Unclustered data is replicated to every group, which no exact method
can avoid. Only the pivots, and k + 1 distances for each, are collected to the driver.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    sqrt,
)
from pyspark.sql.types import IntegralType

from tillbook.llm import arrays
from tillbook.llm.columns import with_computed_columns
from tillbook.llm.sampling import collect_sample, uniform
from tillbook.operators.frames import get_shuffle_partitions, repartition_by_key
from tillbook.operators.ranking import top_k_per_group
from tillbook.sources.scratch import materialize

# Bounds are widened by far more than the rounding error of a distance on the unit sphere.
BOUND_TOLERANCE = 1e-5
MAX_SCORES_PER_BATCH = 1 << 21
MIN_SLICE_SIZE = 256
MAX_SCORE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Voronoi:
    """Pivots on the unit sphere. `scale` is the largest norm of any data vector."""

    pivots: np.ndarray
    scale: float

    def distances(self, points: np.ndarray) -> np.ndarray:
        n_dims = min(points.shape[1], self.pivots.shape[1])
        products = points[:, :n_dims] @ self.pivots[:, :n_dims].T
        return np.sqrt(
            np.maximum((points**2).sum(axis=1, keepdims=True) + 1 - 2 * products, 0)
        )


@dataclass(frozen=True)
class Routing:
    """The cells of each query group, and its number of query splits (`parts`) and data splits (`slices`).

    For each cell, `radii` bounds a query's distance to the pivot and `bounds` its distance to its neighbours.
    """

    voronoi: Voronoi
    radii: np.ndarray
    bounds: np.ndarray
    groups: list[list[int]]
    parts: list[int]
    slices: list[int]

    def groups_needing(self, vectors: pa.Array) -> list[pa.Array]:
        """Return the query groups that each vector must be replicated to.

        The distance to a cell is at least the distance to its bounding ball or to the separating hyperplane.
        """
        distances = self.voronoi.distances(_to_unit_sphere(vectors, self.voronoi.scale))
        lower_bounds = np.maximum(
            distances - self.radii,
            (distances - distances.min(axis=1, keepdims=True)) / 2,
        )
        in_range = lower_bounds <= self.bounds
        group_mask = np.column_stack(
            [in_range[:, cells].any(axis=1) for cells in self.groups]
        )
        return [
            arrays.to_list_array(
                np.nonzero(group_mask)[1],
                arrays.counts_to_offsets(group_mask.sum(axis=1)),
            )
        ]


def nearest_neighbours(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    pivots: int = 1024,
    tile_size: int = 32768,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, 1-based `rank`, `neighbour_id` and `score`.

    Ties are broken by lowest id, and a query never matches the row with its own integer id. If both sides have
    integer vectors, scores are exact 64-bit integers that saturate on overflow; otherwise they are doubles.
    For cosine similarity, pass unit vectors. A tile has at most about `tile_size` rows from each side,
    even if a third of the vectors are identical.

    Rows with a null id or vector, or with a null or non-finite component, are skipped. For duplicate ids, the
    lexicographically smallest vector is used. Shorter vectors are zero-padded. A query gets fewer than `k`
    rows if there are too few candidates, and none if `data` is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    input_types = (
        side.schema[vector_column].dataType.elementType for side in (queries, data)
    )
    element_type = (
        "bigint"
        if all(isinstance(input_type, IntegralType) for input_type in input_types)
        else "double"
    )
    queries, data = (
        _select_valid_vectors(side, id_column, vector_column, element_type)
        for side in (queries, data)
    )
    data = materialize(data)
    voronoi = _choose_pivots(data, pivots)
    queries = _assign_cells(voronoi, queries, are_queries=True)
    routing = _build_routing(
        voronoi, queries, _assign_cells(voronoi, data, are_queries=False), k, tile_size
    )

    cell_to_group = {
        cell: group for group, cells in enumerate(routing.groups) for cell in cells
    }
    group = lit([cell_to_group.get(cell, 0) for cell in range(len(voronoi.pivots))])[
        col("cell")
    ]
    routed_data = with_computed_columns(
        data, col("vector"), routing.groups_needing, "groups array<int>"
    )
    split_counts = {
        "part": lit(routing.parts)[col("group")],
        "slice": lit(routing.slices)[col("group")],
    }

    def group_by_tile(df: DataFrame, own_axis: str, other_axis: str) -> GroupedData:
        bucketed = df.withColumn(own_axis, pmod(F.hash("id"), split_counts[own_axis]))
        replicated = bucketed.withColumn(
            other_axis, explode(sequence(lit(0), split_counts[other_axis] - 1))
        )
        tile_key = "group", "part", "slice"
        return repartition_by_key(
            replicated.select(*tile_key, "id", "vector"), *tile_key
        ).groupBy(*tile_key)

    query_tiles = group_by_tile(queries.withColumn("group", group), "part", "slice")
    data_tiles = group_by_tile(
        routed_data.withColumn("group", explode("groups")), "slice", "part"
    )
    ddl = f"query_id bigint, neighbour_id bigint, score {element_type}"
    candidates = query_tiles.cogroup(data_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k), ddl
    )
    top_k = top_k_per_group(
        candidates, ["query_id"], [desc("score"), "neighbour_id"], k
    )
    return top_k.select("query_id", col("place").alias("rank"), "neighbour_id", "score")


def is_finite(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    vector = col(vector_column).cast(f"array<{element_type}>").alias("vector")
    vectors = df.select(col(id_column).cast("bigint").alias("id"), vector)
    valid_vectors = vectors.where(col("id").isNotNull() & is_finite(col("vector")))
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values, offsets = arrays.flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _to_unit_sphere(vectors: pa.Array, scale: float | None) -> np.ndarray:
    """Divide data by `scale` and prepend a coordinate that gives unit norm. Normalize queries (no `scale`)."""
    matrix = _to_matrix(vectors).astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    if scale is None:
        return np.hstack([np.zeros_like(norms), matrix / np.where(norms > 0, norms, 1)])
    return np.hstack([np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0)), matrix / scale])


def _choose_pivots(data: DataFrame, max_pivots: int) -> Voronoi:
    """Sample random data rows as pivots, on the order of the square root of the row count."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    n_rows, scale = data.agg(F.count("*"), sqrt(F.max(squared_norm))).first()
    sample = collect_sample(
        data,
        uniform("pivot", "id") * n_rows,
        min(max_pivots, 2 * math.isqrt(n_rows)),
        "vector",
    )
    vectors = pa.array([row.vector for row in sample if row.vector] or [[0.0]])
    return Voronoi(
        np.unique(_to_unit_sphere(vectors, scale or 1.0), axis=0), scale or 1.0
    )


def _assign_cells(voronoi: Voronoi, df: DataFrame, are_queries: bool) -> DataFrame:
    def find_nearest_pivot(vectors: pa.Array) -> list[np.ndarray]:
        distances = voronoi.distances(
            _to_unit_sphere(vectors, None if are_queries else voronoi.scale)
        )
        return [distances.argmin(axis=1), distances.min(axis=1)]

    assignments = with_computed_columns(
        df, col("vector"), find_nearest_pivot, "cell bigint, distance double"
    )
    return materialize(
        assignments if are_queries else assignments.select("cell", "distance")
    )


def _compute_cell_stats(
    assignments: DataFrame, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and radius of each cell."""
    counts = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    for cell, count, radius in (
        assignments.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _build_routing(
    voronoi: Voronoi, queries: DataFrame, data: DataFrame, k: int, tile_size: int
) -> Routing:
    pivot_distances = voronoi.distances(voronoi.pivots)
    query_counts, radii = _compute_cell_stats(queries, len(pivot_distances))
    data_counts, data_radii = _compute_cell_stats(data, len(pivot_distances))
    # The path via two pivots bounds a query's distance to these rows. Take k + 1, as one may be the query itself.
    closest = top_k_per_group(
        data.select("cell", "distance"), ["cell"], ["distance"], k + 1
    ).collect()
    path_lengths = pivot_distances[:, [row.cell for row in closest]] + [
        row.distance for row in closest
    ]
    bounds = (
        radii
        + (np.partition(path_lengths, k, axis=1)[:, k] if len(closest) > k else np.inf)
        + BOUND_TOLERANCE
    )

    groups = _group_cells(pivot_distances, query_counts, tile_size)
    in_range = pivot_distances - radii[:, None] - data_radii <= bounds[:, None]
    parts = [math.ceil(query_counts[cells].sum() / tile_size) or 1 for cells in groups]
    tasks_per_part = math.ceil(get_shuffle_partitions(data) / sum(parts))
    rows_per_group = (
        int(data_counts[in_range[cells].any(axis=0)].sum()) for cells in groups
    )
    slices = [
        max(math.ceil(n / tile_size), min(tasks_per_part, n // MIN_SLICE_SIZE), 1)
        for n in rows_per_group
    ]
    return Routing(voronoi, radii, bounds, groups, parts, slices)


def _group_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, group_size: int
) -> list[list[int]]:
    """Greedily group an outlying cell with its nearest cells, as long as their queries fit in `group_size`."""
    groups, remaining = [], np.flatnonzero(counts)
    while len(remaining):
        outlier = remaining[pivot_distances[remaining[0], remaining].argmax()]
        remaining = remaining[
            np.argsort(pivot_distances[outlier, remaining], kind="stable")
        ]
        n_cells = max(
            np.searchsorted(np.cumsum(counts[remaining]), group_size, "right"), 1
        )
        groups.append(remaining[:n_cells].tolist())
        remaining = remaining[n_cells:]
    return groups or [[]]


def _search_tile(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Find the top k + 1 rows for each query in a tile, then drop self-matches."""
    data = data.sort_by("id")
    left, right = (
        _to_matrix(side["vector"].combine_chunks()) for side in (queries, data)
    )
    n_dims = min(left.shape[1], right.shape[1])
    top_n = min(k + 1, len(right))
    columns = right[:, :n_dims].T.astype(_choose_exact_dtype(left, right))
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, left.dtype))]
    batch_size = MAX_SCORES_PER_BATCH // max(len(right), 1) + 1
    for start in range(0, len(left) if top_n else 0, batch_size):
        scores = _inner_products(left[start : start + batch_size, :n_dims], columns)
        cutoff = np.partition(scores, -top_n, axis=1)[:, [-top_n]]
        above, tied = scores > cutoff, scores == cutoff
        max_ties = top_n - above.sum(axis=1, keepdims=True)
        query_idx, data_idx = np.nonzero(
            above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_ties))
        )
        matches.append((start + query_idx, data_idx, scores[query_idx, data_idx]))
    query_idx, data_idx, score = map(np.concatenate, zip(*matches))
    query_ids = queries["id"].to_numpy()[query_idx]
    data_ids = data["id"].to_numpy()[data_idx]
    return pa.table(
        {"query_id": query_ids, "neighbour_id": data_ids, "score": score}
    ).filter(query_ids != data_ids)


def _choose_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that computes integer inner products without losing precision."""
    max_magnitudes = (
        np.abs(side.astype(float)).max(initial=0) for side in (left, right)
    )
    score_bound = (
        math.prod(max_magnitudes) * left.shape[1] if left.dtype.kind == "i" else 0
    )
    return (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )


def _inner_products(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    scores = rows.astype(columns.dtype) @ columns
    if scores.dtype == object:
        scores = scores.clip(-MAX_SCORE - 1, MAX_SCORE)
    return scores.astype(rows.dtype)
