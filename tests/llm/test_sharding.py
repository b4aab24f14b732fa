"""Test jump consistent hashing and slot assignment within shards."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, assert_columns_preserved, documents
from tests.support import sort_rows, rows
from tillbook.llm.queries import document_shards, read_documents
from tillbook.llm.sharding import assign_shards, jump_hash, write_shards

KEYS = np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64)


def scalar_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    slots = rows(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 2, 40, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar(shards):
    keys = KEYS[:500]
    assert jump_hash(keys, shards).tolist() == [
        scalar_jump_hash(int(key), shards) for key in keys
    ]


def test_adding_shard_rebalances_keys_only_to_new_shard():
    before = jump_hash(KEYS, 40)
    after = jump_hash(KEYS, 41)
    assert set(after[before != after]) == {40}
    assert np.bincount(after) == pytest.approx(len(KEYS) / 41, rel=0.12)


def test_slots_are_stable_under_key_skew_and_repartitioning(spark, configure):
    docs_df = spark.range(900).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, null, id % 50) AS source"
    )
    sharded_df = assign_shards(docs_df, 5, key="source")
    assert_contiguous_slots(sharded_df)
    assert sharded_df.select("source", "shard").distinct().count() == 51
    expected = rows(sharded_df)
    configure({"spark.sql.shuffle.partitions": "23"})
    assert rows(assign_shards(docs_df.repartition(5), 5, key="source")) == expected


@pytest.mark.parametrize("docs", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_assigns_slot_to_every_row(spark, docs):
    sharded_df = assign_shards(documents(spark, docs), 3)
    assert rows(sharded_df, "doc_id", "text") == sort_rows(docs)
    assert_contiguous_slots(sharded_df)


def test_write_shards_preserves_rows_and_columns(spark, tmp_path):
    write_shards(documents(spark, EDGE_CASE_ROWS), str(tmp_path / "shards"), 2)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert rows(written_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert_columns_preserved(written_df, "shard", "slot")


def test_query_returns_sizes_checksums_and_valid_shards(spark, small_dir):
    sharded_df = document_shards(spark, small_dir)
    docs = [
        (doc_id, text.encode())
        for doc_id, text in rows(read_documents(spark, small_dir), "doc_id", "text")
    ]
    assert rows(sharded_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in docs
    ]
    assert sharded_df.where(
        "grown_shard NOT IN (shard, 40) OR shard NOT BETWEEN 0 AND 39"
    ).isEmpty()
    assert_contiguous_slots(sharded_df)
