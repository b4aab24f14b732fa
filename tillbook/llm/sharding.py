"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no lookup table is needed. Going from n to
n + 1 shards moves 1 / (n + 1) of the rows, all to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillbook.llm.columns import unpack
from tillbook.operators.frames import get_shuffle_partitions

# The multiplier of the published algorithm's 64-bit linear congruential generator.
MULTIPLIER = np.uint64(2862933555777941757)
BUCKETS_PER_PARTITION = 16


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key. Each key jumps forward until its next target is out of range."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        keys = keys * MULTIPLIER + np.uint64(1)
        target = (
            (shard_ids[active] + 1.0) * (2.0**31 / ((keys >> 33) + 1.0))
        ).astype(np.int64)
        in_range = target < n_shards
        active, keys = active[in_range], keys[in_range]
        shard_ids[active] = target[in_range]
    return shard_ids


def shard_of(key: str, n_shards: int) -> Column:
    """Return the zero-based shard for a key column. Keys are hashed as strings, so type widening moves no rows."""
    if not 0 < n_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(xxhash64(col(key).cast("string")))


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based index within the shard, ordered by a hash of `row_id`.

    No task has to hold an entire shard or key: each shard is bucketed by ranges of the `row_id` hash, and rows are
    numbered within their bucket, then offset by the total size of the preceding buckets. Slots do not depend on
    the number of buckets.

    Null is treated as a regular key. Duplicate rows each get their own slot, and empty input gives empty output.
    """
    bucket_bits = max(
        1, BUCKETS_PER_PARTITION * get_shuffle_partitions(df) // max(n_shards, 1)
    ).bit_length()
    row_hash = xxhash64(lit("slot"), col(row_id).cast("string"))
    bucketed_df = df.select(
        struct("*").alias("row"),
        col(row_id).alias("id"),
        shard_of(key, n_shards).alias("shard"),
        shiftrightunsigned(row_hash, 64 - bucket_bits).alias("lane"),
        row_hash.alias("turn"),
    )
    shard_window = Window.partitionBy("shard").orderBy("lane")
    offsets_df = bucketed_df.groupBy("shard", "lane").count()
    offsets_df = offsets_df.select(
        "shard",
        "lane",
        (F.sum("count").over(shard_window) - col("count")).alias("first"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("turn", "id")
    )
    numbered_df = bucketed_df.withColumn("within", row_number).join(
        offsets_df, ["shard", "lane"]
    )
    return unpack(
        numbered_df, shard=col("shard"), slot=col("first") + col("within") - 1
    )


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write `df` as Parquet to a new directory, partitioned into one `shard=N` subdirectory per shard."""
    sorted_df = assign_shards(df, n_shards, key).sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(path, partitionBy="shard")
