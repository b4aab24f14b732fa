"""Helpers for creating, combining and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tillbook.session import get_setting_as_bytes, scoped_settings

ROWS_PER_TASK = 1_000_000
_TASK_BYTES = 8 * 2**20
_TASK_SIZE_CONFS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by `key` before expensive work. The explicit count stops AQE from coalescing partitions."""
    return df.repartition(get_shuffle_partitions(df), *key)


def repartition_by_range(df: DataFrame, *key: str) -> DataFrame:
    """Like `repartition_by_key`, but by range: rows sharing the first column stay together if they fit."""
    return df.repartitionByRange(get_shuffle_partitions(df), *key)


def with_unique_ids(
    df: DataFrame, name: str, key: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign unique ids greater than `after`, with few gaps and no global sort. `key` must be unique.

    Rows are hashed into n buckets, and each bucket assigns every n-th id.
    """
    num_buckets = get_shuffle_partitions(df)
    bucket = pmod(xxhash64(*key), lit(num_buckets))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint")
    )
    return df.withColumn(name, after + row_number * num_buckets - bucket)


def literal_rows(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small report DataFrame from literals, without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    structs = [struct(*map(lit, row)).cast(schema) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame, fanout: int = 1) -> int:
    """Estimate the partitions needed if each row of a materialized `df` expands to `fanout` rows.

    The result is at least the session's shuffle partition count.
    """
    return max(get_shuffle_partitions(df), df.count() * fanout // ROWS_PER_TASK)


def limit_task_size(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales task count, rather than task size, with a materialized `df`.

    Spark sizes tasks by compressed bytes, but rows of ids take at least ten times that in a sort or hash table.
    """
    spark = df.sparkSession
    size_confs = {
        key: str(_TASK_BYTES)
        for key in _TASK_SIZE_CONFS
        if get_setting_as_bytes(spark, key) > _TASK_BYTES
    }
    num_partitions = spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or str(
        estimate_partitions(df)
    )
    return scoped_settings(
        spark, {**size_confs, _INITIAL_PARTITIONS_CONF: num_partitions}
    )
