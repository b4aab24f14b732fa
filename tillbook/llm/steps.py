"""Split a long job into checkpointed steps whose results survive executor loss."""

from pyspark.sql import DataFrame

from tillbook.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def finish_step(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory and clean up the upstream shuffle files.

    Those files are never read again, but Spark would otherwise keep them until garbage collection runs. Cleaning
    them up bounds disk usage by the largest step instead of the sum of all steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
