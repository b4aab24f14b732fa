"""Tests for disk usage during a refresh."""

import gzip
import json

from pyspark.sql.functions import expr
from tillbook.sources.scratch import materialize, scratch_scope

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_scratch_scope_compresses_data_and_enables_shuffle_cleanup(spark):
    with scratch_scope(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
        materialized_df = materialize(
            spark.range(9).groupBy(expr("id % 2 AS odd")).count()
        )
        assert all(
            file.endswith(".zstd.parquet") for file in materialized_df.inputFiles()
        )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
