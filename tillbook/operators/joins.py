"""Join strategies for skewed keys.

    salted_join      fact-to-dimension join; detects hot keys first and salts them
    skew_join        for input too expensive to read twice; adaptive query execution (AQE) splits hot keys
    tiled_join       for keys with many rows on both sides
    tiled_self_join  tiled join of a table with itself, returning each pair once

Spark broadcasts a side that is under its size threshold, in which case skew is not a concern.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillbook.functions.columns import any_of
from tillbook.operators.frames import get_shuffle_partitions, repartition_by_key
from tillbook.session import get_setting_as_bytes
from tillbook.sources.files import Location
from tillbook.sources.scratch import materialize

MAX_SMALL_INPUT_FILES = 64
TILE_SIZE = 1024
ROWS_PER_SALT = 4096
# Hot key counts are estimated by sampling one in this many rows.
COUNTING_STEP = 128


def has_small_input(rows: DataFrame) -> bool:
    """Return whether `rows` is read from a few files whose total size is within Spark's broadcast threshold.

    This only determines whether hot key detection is worthwhile. Spark still decides what to broadcast.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    threshold = get_setting_as_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    sizes = (Location(spark, unquote(uri)).size() for uri in files)
    return 0 < len(files) <= MAX_SMALL_INPUT_FILES and sum(sizes) <= threshold


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a dimension that is unique on `on`, salting hot keys with a hash of the `salt` columns.

    Only dimension rows with hot keys are replicated. Detecting hot keys takes a second scan of `rows`, or of
    the underlying materialized table if it is passed as `source`.
    """
    if has_small_input(dimension):
        return rows.join(dimension, list(on), how)
    hot_keys = broadcast(_find_hot_keys(source or rows, on, salt))
    num_salts = coalesce("_salts", lit(1))
    # Null keys never match, so they can be distributed across all partitions.
    num_buckets = when(any_of(map(isnull, on)), get_shuffle_partitions(rows)).otherwise(
        num_salts
    )
    row_salt = pmod(xxhash64(*salt), num_buckets)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = rows.join(hot_keys, list(on), "left").withColumn("_salt", row_salt)
    replicated = dimension.join(hot_keys, list(on), "left").withColumn(
        "_salt", all_salts
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt", "_salts")


def skew_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can split hot keys in `rows` across tasks.

    AQE only splits skewed partitions if neither of the join's shuffles is shared. With an adjacent aggregation
    or join on the same key, Spark reuses the shuffle and the hot key stays in one task. An extra join column
    derived from the key prevents this reuse.
    """
    derived_key = (
        F.hash(*(col(name).cast(rows.schema[name].dataType) for name in on)) > 0
    )
    left, right = (
        side.withColumn("_own_shuffle", derived_key) for side in (rows, other)
    )
    return left.join(right, [*on, "_own_shuffle"], how).drop("_own_shuffle")


def semi_join(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of `table` whose `on` columns match a row in `keys`. Either side may be skewed."""
    return skew_join(table, keys.select(*on).distinct(), on, "left_semi")


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], *, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Inner-join with both sides salted, limiting each tile to roughly `tile_size` rows of `right`.

    AQE detects skew by input size, so it misses keys that are only large in the join output.
    """
    tile_counts = _count_tiles_per_side(right, on, tile_size)

    def assign_tiles(
        rows: DataFrame, salt_axis: str, replication_axis: str
    ) -> DataFrame:
        salted = skew_join(rows, tile_counts, on).withColumn(
            salt_axis, pmod(xxhash64(*rows.columns), "_tiles")
        )
        replicated = salted.withColumn(
            replication_axis, explode(sequence(lit(0), col("_tiles") - 1))
        )
        return repartition_by_key(replicated.drop("_tiles"), *on, "_row", "_column")

    left_tiled = assign_tiles(left, "_row", "_column")
    right_tiled = assign_tiles(right, "_column", "_row")
    return left_tiled.join(right_tiled, [*on, "_row", "_column"]).drop(
        "_row", "_column"
    )


def tiled_self_join(
    rows: DataFrame, on: Sequence[str], id_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each unordered pair of rows with equal `on` columns and different `id_col` values once.

    The result has the `on` columns and the two ids as `low` and `high`. Only tiles on or above the diagonal
    are generated, which halves both replication and comparisons.
    """
    joined = skew_join(
        rows.select(*on, id_col),
        _count_tiles_per_side(rows, on, tile_size, min_rows=2),
        on,
    )
    salt = pmod(xxhash64(id_col), "_tiles")
    tile_cols = explode(sequence(salt, col("_tiles") - 1))
    tile_rows = explode(sequence(lit(0), salt))
    tile_key = [*on, "_row", "_column"]
    left_tiled = repartition_by_key(
        joined.select(*on, salt, tile_cols, id_col).toDF(*tile_key, "_one"), *tile_key
    )
    right_tiled = repartition_by_key(
        joined.select(*on, tile_rows, salt, id_col).toDF(*tile_key, "_other"), *tile_key
    )
    pairs = left_tiled.join(right_tiled, tile_key).where(
        "_one < _other OR _one > _other AND _row < _column"
    )
    return pairs.select(
        *on,
        least("_one", "_other").alias("low"),
        greatest("_one", "_other").alias("high"),
    )


def _count_tiles_per_side(
    rows: DataFrame, on: Sequence[str], tile_size: int, min_rows: int = 1
) -> DataFrame:
    key_counts = rows.groupBy(*on).count().where(col("count") >= min_rows)
    return materialize(
        key_counts.select(*on, ceil(col("count") / tile_size).alias("_tiles"))
    )


def _find_hot_keys(
    rows: DataFrame, on: Sequence[str], salt: Sequence[str]
) -> DataFrame:
    """Estimate the most frequent keys and the number of salts (`_salts`) each needs.

    A poor estimate affects load balance, never correctness. The number of keys is capped at the partition
    count, since no more keys than that can each exceed one partition's share of the rows.
    """
    num_partitions = get_shuffle_partitions(rows)
    num_salts = ceil(col("count") * COUNTING_STEP / ROWS_PER_SALT)
    return (
        rows.dropna(subset=list(on))
        .where(F.hash(*on, *salt) % COUNTING_STEP == 0)
        .groupBy(*on)
        .count()
        .orderBy(desc("count"), *on)
        .limit(num_partitions)
        .select(*on, least(num_salts, lit(num_partitions)).alias("_salts"))
    )
