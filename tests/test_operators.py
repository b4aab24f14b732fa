"""Tests for the generic operators, compared against naive reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    desc,
    expr,
    first,
    greatest,
    isnotnull,
    last,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import assert_same_rows, get_formatted_plan, rows
from tillbook.operators import batches
from tillbook.operators.batches import Batch
from tillbook.operators.components import connected_components
from tillbook.operators.cooccurrence import Cooccurrence
from tillbook.operators.frames import with_unique_ids
from tillbook.operators.joins import (
    has_small_input,
    tiled_join,
    tiled_self_join,
    salted_join,
    skew_join,
)
from tillbook.operators.nesting import Paginator
from tillbook.operators.ordered import Ordered
from tillbook.operators.ranking import latest_per_key
from tillbook.sources.scratch import materialize


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("within", [["key"], []])
def test_ordered_operations_match_window_functions(spark, many_partitions, within):
    rng = random.Random(2)
    values = [
        (
            rng.choice([1, 1, 1, 2, None, rng.randrange(40)]),
            n,
            rng.choice([None] * 9 + [n - 99]),
        )
        for n in range(400)
    ]
    df = spark.createDataFrame(values, "key long, n long, value long")
    ordered = Ordered.of(df, [desc("n")], within)
    result = (
        ordered.sum_before("a", "value")
        .number("b", start=5)
        .previous("c", "value")
        .next("d", "value")
    )

    window = Window.partitionBy(*within).orderBy(desc("n"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        row_number().over(window) + 4,
        last("value", True).over(preceding_window),
        first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(result.rows, expected_df.collect())


def test_previous_forward_fills_across_all_null_partitions(spark, many_partitions):
    df = spark.range(700).select(
        "id", lit(1).alias("key"), when(col("id") == 0, "first").alias("value")
    )
    result_df = Ordered.of(df, ["id"], ["key"]).previous("held", "value").rows
    assert rows(result_df.groupBy("held").count()) == [(None, 1), ("first", 699)]
    assert max_partition_rows(result_df.where(isnotnull("held"))) < 400


def test_skew_join_splits_hot_key_when_joining_to_aggregate(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    fact_df = spark.range(0, 60_000, numPartitions=12).withColumn("key", key)
    max_ids_df = fact_df.groupBy("key").agg(F.max("id").alias("last"))
    joined_df = skew_join(fact_df, max_ids_df, ["key"]).where("id <= last")
    assert joined_df.count() == 60_000
    assert max_partition_rows(joined_df) < 10_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_and_null_keys_without_aqe(spark, configure, how):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    fact_df = spark.range(900_000).selectExpr("id", key)
    dim_df = spark.range(900).selectExpr("id AS key", "-id AS v")
    salted_df = salted_join(fact_df, dim_df, ["key"], how, salt=["id"])
    checksum = F.count("*"), bit_xor(xxhash64("id", "key", "v"))
    assert (
        salted_df.agg(*checksum).first()
        == fact_df.join(dim_df, "key", how).agg(*checksum).first()
    )
    assert max_partition_rows(salted_df) < 100_000


def test_tiled_join_returns_each_match_once(spark, many_partitions):
    left_df = spark.range(90).select(
        (col("id") % 40 % 7 * (col("id") % 2)).alias("key"), col("id").alias("a")
    )
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_size=5)
    assert_same_rows(joined_df, left_df.join(right_df, "key").collect())
    assert max_partition_rows(joined_df) < joined_df.count() / 3


@pytest.mark.parametrize("tile_size", [4, 1000])
def test_tiled_self_join_returns_each_pair_once(spark, many_partitions, tile_size):
    members = [(0, n) for n in range(40)] + [
        (0, 7),
        (1, 3),
        (1, 2),
        (2, 9),
        (3, 5),
        (3, 5),
    ]
    df = spark.createDataFrame(
        [*members, (None, 1), (None, 2), (0, None)], "key long, id long"
    )
    expected = [
        (key, a, b)
        for (key, a), (other, b) in permutations(members, 2)
        if key == other and a < b
    ]
    assert_same_rows(tiled_self_join(df, ["key"], "id", tile_size), expected)


def test_has_small_input_requires_files_within_broadcast_threshold(
    spark, configure, tmp_path
):
    path = str(tmp_path / "100% of a table")
    spark.range(1000).write.parquet(path)
    for threshold, is_small in (
        ("1MB", True),
        ("1k", False),
        ("-1", False),
        ("10485760b", True),
    ):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        assert has_small_input(spark.read.parquet(path)) == is_small
    assert not has_small_input(spark.range(10**12))


def test_latest_per_key_prunes_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).select(
        (col("id") % 2).alias("key"), col("id").alias("seq")
    )
    latest_df = latest_per_key(df, ["key"])
    assert "Partial" in get_formatted_plan(latest_df)
    assert rows(latest_df) == [(0, 98), (1, 99)]


def test_unseen_deduplicates_and_pushes_down_seq_filter(spark):
    seen_df = materialize(spark.range(10).toDF("seq"))
    batch_df = spark.createDataFrame([(8,), (12,), (12,)], "seq long")
    assert rows(Batch.of(batch_df).unseen(seen_df)) == [(12,)]
    assert rows(Batch.of(batch_df.limit(0)).unseen(seen_df)) == []
    assert "GreaterThanOrEqual(seq,8)" in get_formatted_plan(
        Batch.of(batch_df).unseen(seen_df)
    )


@pytest.mark.parametrize("limit", [3, 4], ids=["shuffled", "broadcast"])
def test_batch_is_broadcast_only_within_row_limit(spark, configure, monkeypatch, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(batches, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(5).selectExpr("id", "id * 10 AS value")
    batch = Batch.of(spark.createDataFrame([(1,), (1,), (7,), (None,)], "id long"))
    results = (
        batch.find_in(df, ["id"]),
        batch.join_to(df, ["id"]),
        batch.look_up((df, ["id"])),
    )
    assert all(
        ("SortMergeJoin" in get_formatted_plan(result)) == (limit == 3)
        for result in results
    )
    assert all(
        ("Broadcast" in get_formatted_plan(result)) == (limit == 4)
        for result in results
    )
    assert list(map(rows, results)) == [
        [(1, 10)],
        [(1, 10)] * 2,
        [(None, None), (1, 10), (1, 10), (7, None)],
    ]


def test_unique_ids_start_after_offset_with_few_gaps(spark):
    ids = [
        key
        for (key,) in rows(
            with_unique_ids(spark.range(5000), "key", ["id"], after=70), "key"
        )
    ]
    assert len(set(ids)) == 5000 and 70 < ids[0] and ids[-1] < 6000


def test_paginator_bounds_page_size_and_preserves_child_rows(spark):
    parent_df = spark.range(4).toDF("parent")
    child_df = spark.range(1003).select(
        greatest(col("id") - 1000, lit(0)).alias("parent"), "id"
    )
    paginator = Paginator(child_df.groupBy("parent").count(), ["parent"], page_size=50)
    pages = paginator.nest(
        parent_df, paginator.spread(child_df, salt="id"), "ids", col("id")
    ).collect()
    assert sorted(child_id for page in pages for child_id in page.ids) == list(
        range(1003)
    )
    assert max(len(page.ids) for page in pages) < 100
    unpaginated = sorted((page.parent, page.ids) for page in pages if not page._paged)
    assert unpaginated == [(1, [1001]), (2, [1002]), (3, [])]


@pytest.mark.parametrize("max_short", [0, 3, 8, 100])
def test_cooccurrence_is_exact_for_any_order_size_threshold(spark, max_short):
    rng = random.Random(max_short)
    baskets = [
        rng.sample(range(30), rng.choice([1, 2, 3, 4, 7, 12])) for _ in range(60)
    ]
    baskets += [range(20, 60)] * 3 + [range(80), range(50, 70), [99]]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    partners = defaultdict(list)
    for (product, other), count in pair_counts.items():
        partners[product].append((-count, other))

    lines = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    result = Cooccurrence.of(
        spark.createDataFrame(lines, "order_id long, product_id long"), max_short
    )
    expected_top = [
        (product, rank, other, -count)
        for product, others in partners.items()
        for rank, (count, other) in enumerate(sorted(others)[:3], 1)
        if -count >= 2
    ]
    assert_same_rows(
        result.top_partners(3).select("product_id", "place", "other_id", "together"),
        expected_top,
    )
    expected_degrees = [
        (product, len(others), -sum(count for count, _ in others))
        for product, others in partners.items()
    ]
    assert_same_rows(result.degrees(), expected_degrees)


def test_cooccurrence_avoids_pair_explosion_for_identical_large_orders(spark):
    lines_df = spark.range(300_000).select(
        (col("id") % 3).alias("order_id"), expr("id DIV 3").alias("product_id")
    )
    result = Cooccurrence.of(lines_df)
    assert rows(result.degrees().groupBy("n_partners").count()) == [(99_999, 100_000)]
    assert rows(result.top_partners(1).groupBy("other_id", "together").count()) == [
        (0, 3, 99_999),
        (1, 3, 1),
    ]


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1100)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (-1, -2), (-2, -1), (-7, -7)], "node long, neighbour long"
    )
    members = defaultdict(list)
    for node, component in rows(connected_components(edges_df)):
        members[component].append(node)
    assert sorted(members.values()) == [
        [-2, -1],
        list(range(301)),
        list(range(1000, 1100)),
    ]


def test_batch_is_broadcast_only_within_byte_limit(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tillbook.operators.batches.MAX_BROADCAST_BYTES", 1000)
    for length, is_broadcast in ((10, True), (500, False)):
        batch = Batch.of(
            spark.range(3).selectExpr("id", f"repeat('x', {length} + int(id)) AS note")
        )
        assert (
            "BroadcastExchange"
            in get_formatted_plan(batch.join_to(spark.range(9), ["id"]))
        ) == is_broadcast


def test_large_batch_prefilters_shuffle_input_without_changing_results(
    spark, large_batches
):
    df = materialize(
        spark.range(20_000).selectExpr("nullif(id, 1) AS id", "id AS value")
    )
    batch = Batch.of(spark.range(0, 20_000, 50).selectExpr("int(nullif(id, 0)) AS id"))
    matched_ids = set(range(50, 20_000, 50))
    candidate_ids = {row.value for row in batch.narrow(df, ["id"]).collect()}
    assert matched_ids < candidate_ids and len(candidate_ids) < 2 * len(matched_ids)
    assert rows(batch.find_in(df, ["id"])) == [(n, n) for n in sorted(matched_ids)]
    assert rows(batch.look_up((df, ["id"]))) == [
        (None, None),
        *((n, n) for n in sorted(matched_ids)),
    ]
    assert rows(batch.drop_from(df, ["id"]), "value") == [
        (n,) for n in range(20_000) if n not in matched_ids
    ]
