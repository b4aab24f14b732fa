"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import scoped_settings
from tillbook.sources.files import Location, ManagedFolder

PARQUET_CODEC = "zstd"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the SQL warehouse folder in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return spark.conf.get("spark.sql.warehouse.dir")


@lru_cache(maxsize=8)
def _get_application_folder(spark: SparkSession, shared_folder: str) -> ManagedFolder:
    folder = ManagedFolder(Location(spark, shared_folder), "tillbook")
    folder.remove_on_exit()
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` (or, if none, the application) exits."""
    folder = _scope.get() or _get_application_folder(spark, _get_shared_folder(spark))
    return f"{folder}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit, even if the block fails.

    Unless disabled in the session config, Spark also deletes the shuffle files of each action in the block
    as soon as it finishes. Otherwise they would stay on disk until a later garbage collection.
    """
    folder = ManagedFolder(Location(spark, _get_shared_folder(spark)), "tillbook")
    token = _scope.set(folder)
    try:
        with scoped_settings(
            spark, {_SHUFFLE_CLEANUP_KEY: spark.conf.get(_SHUFFLE_CLEANUP_KEY, "true")}
        ):
            yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to scratch space as Parquet and read it back, using `spark` if given.

    This truncates the lineage and gives the optimizer accurate size statistics, so Spark broadcasts the
    result when it is below the broadcast threshold and shuffles it otherwise.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)
