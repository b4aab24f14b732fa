"""Configure Spark sessions and run independent Spark actions concurrently."""

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Adaptive query execution handles skew from hot keys that are not salted.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.nonEmptyPartitionRatioForBroadcastJoin": "0",
    # Beyond 2,000 partitions Spark reports only the mean size of shuffle blocks, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A micro-batch compiles more classes than the default cache size of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders recompile generated code for each session, and every stream has its own session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SINGLE_MACHINE_SETTINGS = {
    # Local files open quickly. At the default of 4 MB, a smaller CSV file would be parsed by one core.
    "spark.sql.files.openCostInBytes": "512k",
    # Parallel GC favors throughput over short pauses, which suits batch jobs. Use vfork because, without its
    # native library, Hadoop spawns a process for every file and directory it creates.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC"
    + (" -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""),
    # A distributed directory listing job has no benefit on a single machine.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, `spark-submit` sets it."""
    local_settings = (
        SINGLE_MACHINE_SETTINGS
        if master and master.partition("[")[0] == "local"
        else {}
    )
    builder = SparkSession.builder.appName("tillbook").config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting_as_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as `10m`, `10MB` or `-1` into a byte count."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. Other threads see the overrides, so use them only for tuning."""
    originals = {
        key: old
        for key, value in settings.items()
        if (old := spark.conf.get(key, None)) != value
    }
    try:
        for key in originals:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, old in originals.items():
            if old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that straggler tasks do not leave executors idle.

    Results are returned in input order. An exception is raised only after every action has finished.
    """
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
