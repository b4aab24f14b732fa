"""Test DartMinHash against exact weighted Jaccard similarity, and clustering against a pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import rows
from tillbook.llm import darts
from tillbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillbook.llm.queries import duplicate_classes, read_documents


def brute_force_clusters(docs):
    shingle_weights = {}
    for doc_id, text in docs:
        words = text.lower().split()
        counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        shingle_weights[doc_id] = {
            shingle: count**0.5 for shingle, count in counts.items()
        }
    cluster_labels = {doc_id: doc_id for doc_id in shingle_weights}
    for (left_id, left), (right_id, right) in combinations(shingle_weights.items(), 2):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if 5 * intersection >= 4 * (
            sum(left.values()) + sum(right.values()) - intersection
        ):
            low, high = sorted([cluster_labels[left_id], cluster_labels[right_id]])
            cluster_labels = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_labels.items()
            }
    cluster_sizes = Counter(cluster_labels.values())
    return sorted(
        (doc_id, label, cluster_sizes[label])
        for doc_id, label in cluster_labels.items()
    )


def apply_random_edits(text, edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), edits):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size, scale", [(1, 1), (40, 0.2), (40, 30), (5000, 2)])
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    weights = scale * rng.uniform(0.1, 2, (2, size))
    elements = np.tile(rng.integers(0, 2**63, size, np.uint64), 2)
    left, right = darts.compute_signatures(
        darts.WeightedSets(elements, weights.ravel(), np.arange(3) * size), 4096
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(left == right) == pytest.approx(similarity, abs=0.03)


def test_buckets_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    unbatched = [
        SimilarityConfig().buckets(pa.array([text]))[0][0].as_py() for text in texts
    ]
    assert SimilarityConfig().buckets(pa.array(texts))[0].to_pylist() == unbatched


def test_splitting_large_buckets_preserves_clusters(spark):
    rng, original = Random(1), generate_text(0, 150)
    texts = [
        apply_random_edits(original, rng.randint(1, 6), rng) for _ in range(90)
    ] + [original] * 70
    texts += [apply_random_edits(text, 1, rng) for text in texts[:40]]
    texts += [
        f"{generate_text(1, 80)} {generate_text(seed, rng.randint(5, 30))}"
        for seed in range(2, 40)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert rows(
        cluster_near_duplicates(documents(spark, docs), block_size=8)
    ) == brute_force_clusters(docs)


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(104)]
    for length, expected in ((84, [0, 0]), (83, [0, 1])):
        texts = pa.array([" ".join(words), " ".join(words[:length]).upper()])
        assert (
            SimilarityConfig().unite(texts, np.arange(2), np.arange(2), 0).tolist()
            == expected
        )


def test_handles_edge_cases(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, None),
            (21, ""),
            (22, "ONE"),
            (23, EDGE_CASE_TEXTS[9] + " more"),
        ],
    )
    duplicate_of = {8: 7, 21: 1, 22: 4, 23: 9}
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 20, 21, 22, 23]
    assert rows(cluster_near_duplicates(docs_df), "doc_id", "class_id") == [
        (i, duplicate_of.get(i, i)) for i in doc_ids
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert [i for (i,) in rows(deduped_df, "doc_id")] == [
        None,
        None,
        *(i for i in doc_ids if i not in duplicate_of),
    ]
    assert_columns_preserved(deduped_df)


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_clusters(
        rows(read_documents(spark, small_dir), "doc_id", "text")
    )
    assert rows(duplicate_classes(spark, small_dir)) == [
        (*row, row[0] == row[1]) for row in expected
    ]
