"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020).

Each element has a unit-rate Poisson process of points, called darts, in the (weight, rank) plane. Darts are
generated by hashing, so they are the same for all sets. A dart hits a set if its weight coordinate is below the
element's weight in that set. Each dart is assigned to one signature bucket, which stores its lowest-ranked hit.
The probability that two sets match in a bucket equals their weighted Jaccard similarity.

Only low-rank darts are generated, so k buckets over n elements cost about n + k log k instead of n * k.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm import arrays
from tillbook.llm.arrays import GOLDEN_GAMMA, expand_counts, mix64

# Poisson(1) inverse CDF lookup table: maps 16 bits of a unit-area cell's hash to its number of darts.
DARTS_IN_CELL = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class WeightedSets(NamedTuple):
    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def shingle_sets(texts: pa.Array, size: int) -> WeightedSets:
    """Return the hashes of each text's lowercased shingles of `size` words, weighted by occurrence count.

    A text with fewer than `size` words produces one shingle, and a text with no words produces none.
    """
    words = arrays.split_words(texts)
    distinct = (
        pc.utf8_lower(words.distinct)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
        words.ids
    ]
    counts = np.diff(words.offsets)
    padding = np.where(counts > 0, np.maximum(size - counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(words.offsets[1:], padding), 0)
    hashes = word_hashes
    for step in range(1, size):
        hashes = hashes[:-1] * GOLDEN_GAMMA + word_hashes[step:]
    starts, counts = arrays.counts_to_offsets(counts + padding), np.maximum(
        counts + padding - size + 1, 0
    )
    hashes = np.concatenate(
        [np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)]
    )
    offsets = arrays.counts_to_offsets(counts)
    is_run_start = np.append(arrays.run_starts(hashes), True)
    is_run_start[offsets] = True
    bounds = np.flatnonzero(is_run_start)
    return WeightedSets(
        hashes[bounds[:-1]], np.diff(bounds), np.searchsorted(bounds, offsets)
    )


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return the minimum dart rank for each set and signature bucket. The rank also identifies the dart.

    Weights can be any positive numbers. An empty set has infinite ranks.
    """
    total_weights = arrays.row_sums(sets.weights, sets.offsets)
    min_ranks = np.full((len(total_weights), size), np.inf)
    # Split each element's weight axis into regions of doubling width: 0 to 1, 1 to 3, 3 to 7 and so on.
    element, level = expand_counts(np.ceil(np.log2(sets.weights + 1)).astype(np.int64))
    set_index = arrays.offsets_to_row_indices(sets.offsets)[element]
    width = np.exp2(level)
    region_hash = mix64(sets.elements[element] + level.astype(np.uint64))
    coverage = (sets.weights[element] + 1 - width) / width

    # This many hits usually fill every bucket. Sets with empty buckets are retried with twice as many.
    target_hits = size * (math.log(size) + 2)
    regions = np.arange(len(element))
    while len(regions):
        rank_limit = target_hits / total_weights[set_index[regions]]
        region, cell_position = expand_counts(
            np.ceil(rank_limit * width[regions]).astype(np.int64)
        )
        cell_hash = mix64(
            region_hash[regions][region] + cell_position.view(np.uint64) * GOLDEN_GAMMA
        )
        cell, dart_index = expand_counts(DARTS_IN_CELL[cell_hash.astype(np.uint16)])
        dart_hash = mix64(cell_hash[cell] + dart_index.view(np.uint64))
        region = region[cell]
        rank = (
            cell_position[cell] + (dart_hash >> 11).view(np.int64) / 2.0**53
        ) / width[regions][region]
        weight_hash, bucket_hash = mix64(dart_hash).view(np.uint32).reshape(-1, 2).T
        is_hit = (rank < rank_limit[region]) & (
            weight_hash < 2.0**32 * coverage[regions][region]
        )
        flat_index = set_index[regions][region] * size + bucket_hash % size
        np.minimum.at(min_ranks.ravel(), flat_index, np.where(is_hit, rank, np.inf))
        target_hits = 2 * target_hits
        regions = np.flatnonzero(np.isinf(min_ranks).any(axis=1)[set_index])
    return min_ranks


def hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band. Signatures that match on a whole band share its key."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for band_values in np.split(
        signatures.view(np.uint64), signatures.shape[1] // n_bands, axis=1
    ):
        keys = mix64(keys * GOLDEN_GAMMA + band_values)
    return keys.view(np.int64)
