"""Near-duplicate detection: banded DartMinHash LSH finds candidates, and exact similarity verifies them.

Candidate pairs are never materialized, since one group of duplicates may make up a third of the corpus:

1. Identical texts are deduplicated.
2. The lowest id in a bucket is its leader, and buckets with the same leader form a *candidate group* (the
   `circles` column). A text is sent to a group once, however many buckets it shares with the leader.
3. Each group is split into blocks of bounded size, with the leader replicated to each. Each block is
   clustered by exact similarity and emits one edge per document. Most groups fit in one block and end here.
4. In multi-block groups, members of the leader's cluster are already connected. Only the *unmatched* members
   are compared with the other blocks, in tiles of bounded size, so no edge within a bucket is lost. Texts
   that only share boilerplate are pruned beforehand, based on the weight of their unique shingles.
5. The connected components of all edges are the final clusters.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillbook.llm import arrays, darts
from tillbook.llm.columns import unpack, sanitized_text, with_computed_columns
from tillbook.llm.steps import finish_step
from tillbook.llm.union_find import components
from tillbook.operators.frames import repartition_by_key, union_all
from tillbook.operators.joins import skew_join
from tillbook.operators.ranking import top_k_per_group

BLOCK_BYTES = 1 << 21
ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingles is at least `threshold`. `weigh` maps
    a shingle's count in a text to its weight: `np.sign` would give unweighted sets. With the default bands,
    the false negative rate is 1 in 4,800 at a similarity of 0.8, and 1 in a million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weigh: Callable[[np.ndarray], np.ndarray] = np.sqrt
    bands: int = 36
    band_size: int = 7

    def sets(self, texts: pa.Array) -> darts.WeightedSets:
        shingle_counts = darts.shingle_sets(texts, self.shingle_words)
        return shingle_counts._replace(weights=self.weigh(shingle_counts.weights))

    def buckets(self, texts: pa.Array) -> list[pa.Array]:
        sets = self.sets(texts)
        keys = darts.hash_bands(
            darts.compute_signatures(sets, self.bands * self.band_size), self.bands
        )
        has_words = np.diff(sets.offsets) > 0
        return [
            arrays.to_list_array(
                keys[has_words].ravel(),
                arrays.counts_to_offsets(has_words * self.bands),
            )
        ]

    def unite(
        self, texts: pa.Array, labels: np.ndarray, probes: np.ndarray, leader: int
    ) -> np.ndarray:
        """Merge each probe's cluster with the clusters of all similar texts, keeping the lowest label.

        Later probes already in the leader's cluster are skipped; the others are still compared with them.
        """
        sets, labels = self.sets(texts), labels.copy()
        shingles, shingle_ids = np.unique(sets.elements, return_inverse=True)
        totals = arrays.row_sums(sets.weights, sets.offsets)
        probe_weights = np.zeros(len(shingles))
        for i, probe in enumerate(probes):
            if i and labels[probe] == leader:
                continue
            probe_slice = slice(sets.offsets[probe], sets.offsets[probe + 1])
            probe_weights[shingle_ids[probe_slice]] = sets.weights[probe_slice]
            overlap = arrays.row_sums(
                np.minimum(probe_weights[shingle_ids], sets.weights), sets.offsets
            )
            probe_weights[shingle_ids[probe_slice]] = 0
            matched_labels = labels[
                overlap / (totals + totals[probe] - overlap)
                >= self.threshold - ROUNDING_TOLERANCE
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 128,
) -> DataFrame:
    """Return one row per integer `doc_id` with its `class_id`, the lowest id in its near-duplicate cluster.

    Clusters are transitive, and `class_size` is their document count. Whole texts are compared. A text without
    words matches only identical texts, and a null text matches nothing. Rows that share an id are treated as
    one document, which can match through any of their texts. Rows with a null id are dropped. Empty input
    returns no rows. Other columns are ignored.
    """
    ids = docs.select("doc_id").dropna().distinct()
    return ids.join(
        _find_duplicate_documents(docs, similarity, block_size), "doc_id", "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 128,
) -> DataFrame:
    """Keep one row with the lowest id per `cluster_near_duplicates` cluster, and all rows with a null id."""
    clusters = _find_duplicate_documents(docs, similarity, block_size)
    keyed_docs = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    unique_docs = top_k_per_group(keyed_docs, ["doc_id"], [desc("row.text")], 1)
    deduplicated = unique_docs.join(
        clusters.where(col("doc_id") != col("class_id")), "doc_id", "left_anti"
    )
    return unpack(deduplicated).union(docs.where(col("doc_id").isNull()))


def _find_duplicate_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return (doc_id, class_id, class_size) for the documents that have a duplicate."""
    texts = docs.select("doc_id", "text").dropna()
    texts = texts.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    hashed = finish_step(
        with_computed_columns(
            texts, col("text"), similarity.buckets, "buckets array<bigint>"
        ).select(
            "doc_id", "buckets", unhex(sha2("text", 256)).alias("digest"), _text_bytes()
        )
    )
    text_aggs = (any_value(name).alias(name) for name in ("bytes", "buckets"))
    distinct_docs = hashed.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n"), *text_aggs
    )
    duplicate_digests = distinct_docs.where(col("n") > 1).select(
        "digest", col("doc_id").alias("original")
    )
    exact_duplicates = skew_join(hashed, duplicate_digests, ["digest"])

    assignments = _assign_lsh_buckets(distinct_docs, block_size)
    blocks = finish_step(
        _cluster_within_blocks(texts.join(assignments, "doc_id").distinct(), similarity)
    )
    cross_block_candidates = finish_step(
        _prune_unmatchable_members(blocks.where(col("blocks") > 1), similarity)
    )
    edges = [
        exact_duplicates.select("doc_id", "original"),
        blocks.select("doc_id", "class"),
        _link_across_blocks(cross_block_candidates, similarity, block_size),
    ]
    edges = union_all(df.toDF("node", "neighbour") for df in edges)
    node_components = components(edges.where(col("node") != col("neighbour")))
    cluster_aggs = F.min("node").alias("class_id"), count("*").alias("class_size")
    clusters = skew_join(
        node_components,
        node_components.groupBy("component").agg(*cluster_aggs),
        ["component"],
    )
    return clusters.select(col("node").alias("doc_id"), "class_id", "class_size")


def _assign_lsh_buckets(distinct_docs: DataFrame, block_size: int) -> DataFrame:
    """Return each document's candidate groups (`circles`) as (leader, block count), at most one per band."""
    entries = distinct_docs.select(
        "doc_id", "bytes", explode("buckets").alias("bucket")
    )
    # Both sides of the join use all three columns, so they reuse the shuffle that deduplicates identical texts.
    is_shared = (count("bytes") > 1).alias("is_shared")
    leaders = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), is_shared)
        .where("is_shared")
    )
    shared_entries = skew_join(entries, leaders, ["bucket"])
    members = finish_step(shared_entries.select("leader", "doc_id", "bytes").distinct())
    block_counts = members.groupBy("leader").agg(
        _required_block_count(block_size).alias("blocks")
    )
    assignments = skew_join(members, block_counts, ["leader"])
    return assignments.groupBy("doc_id").agg(
        collect_set(struct("leader", "blocks")).alias("circles")
    )


def _cluster_within_blocks(
    assigned_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Label each member with its cluster (`class`) within its block. Only multi-block groups keep their texts."""

    def cluster_block(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        texts = block["text"].combine_chunks()
        labels = similarity.unite(
            texts, ids, np.argsort(ids), block["leader"][0].as_py()
        )
        texts = (
            texts
            if block["blocks"][0].as_py() > 1
            else pa.nulls(len(texts), texts.type)
        )
        return (
            block.drop_columns("text")
            .append_column("text", texts)
            .append_column("class", [labels])
        )

    is_leader = col("doc_id") == col("leader")
    block_id = explode(
        when(is_leader, _all_buckets("blocks")).otherwise(array(_hash_bucket("blocks")))
    )
    members = assigned_docs.select("doc_id", "text", inline("circles")).withColumn(
        "block", block_id
    )
    ddl = "doc_id bigint, leader bigint, blocks bigint, block bigint, text string, class bigint"
    blocks = repartition_by_key(members, "leader", "block").groupBy("leader", "block")
    return blocks.applyInArrow(cluster_block, ddl)


def _prune_unmatchable_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members with too much weight in unique shingles to match any other member."""

    def compute_weight_shares(texts: pa.Array) -> list[pa.Array]:
        sets = similarity.sets(texts)
        shares = (
            sets.weights
            / arrays.row_sums(sets.weights, sets.offsets)[
                arrays.offsets_to_row_indices(sets.offsets)
            ]
        )
        # A shingle that occurs in several texts of a chunk is emitted once, with a share of zero.
        _, first_indices, doc_counts = np.unique(
            sets.elements, return_index=True, return_counts=True
        )
        shares[first_indices[doc_counts > 1]] = 0
        first_indices.sort()
        ids = sets.elements[first_indices].view(np.int64)
        shingles = pa.StructArray.from_arrays(
            [ids, shares[first_indices]], ["id", "share"]
        )
        return [
            arrays.to_list_array(shingles, np.searchsorted(first_indices, sets.offsets))
        ]

    members = members.withColumn("version", xxhash64("text"))
    texts = members.select("doc_id", "version", "text").distinct()
    unmatchable = (
        with_computed_columns(
            texts,
            col("text"),
            compute_weight_shares,
            "shingles array<struct<id: bigint, share: double>>",
        )
        .select("doc_id", "version", inline("shingles"))
        .groupBy("id")
        .agg(
            count("*").alias("n"),
            *(F.max(name).alias(name) for name in ("doc_id", "version", "share"))
        )
        .where(col("n") == 1)
        .groupBy("doc_id", "version")
        .agg(F.sum("share").alias("own"))
        .where(col("own") > 1 - similarity.threshold + ROUNDING_TOLERANCE)
    )
    return skew_join(members, unmatchable, ["doc_id", "version"], "left_anti")


def _link_across_blocks(
    members: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return edges between clusters across blocks. A tile pairs a block with a `batch` of unmatched members."""

    def link_clusters(tile: pa.Table) -> pa.Table:
        old_labels = tile["class"].to_numpy()
        probes = np.flatnonzero(tile["probes"].to_numpy())
        new_labels = similarity.unite(
            tile["text"].combine_chunks(), old_labels, probes, tile["leader"][0].as_py()
        )
        return pa.table({"before": old_labels, "after": new_labels}).filter(
            old_labels != new_labels
        )

    unmatched = members.where(col("class") != col("leader")).select("*", _text_bytes())
    batch_counts = unmatched.groupBy("leader").agg(
        _required_block_count(block_size).alias("batches")
    )
    index_side = skew_join(members, batch_counts, ["leader"]).withColumn(
        "batch", explode(_all_buckets("batches"))
    )
    probe_side = skew_join(unmatched, batch_counts, ["leader"]).withColumn(
        "block", explode(_all_buckets("blocks"))
    )
    probe_side = probe_side.withColumns(
        {"batch": _hash_bucket("batches"), "probes": lit(True)}
    )
    tile_key = "leader", "block", "batch"
    tiles = union_all([index_side.withColumn("probes", lit(False)), probe_side])
    tiles = repartition_by_key(
        tiles.select(*tile_key, "class", "text", "probes"), *tile_key
    )
    return (
        tiles.groupBy(*tile_key)
        .applyInArrow(link_clusters, "before bigint, after bigint")
        .distinct()
    )


def _text_bytes() -> Column:
    return octet_length("text").alias("bytes")


def _required_block_count(block_size: int) -> Column:
    n_blocks = greatest(
        ceil(count("*") / block_size), ceil(F.sum("bytes") / BLOCK_BYTES)
    )
    return least(n_blocks, count("*"))


def _hash_bucket(count_column: str) -> Column:
    return pmod(xxhash64(lit(count_column), "doc_id"), col(count_column))


def _all_buckets(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)
