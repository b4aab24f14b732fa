"""Compare each query with its reference SQL, where it has one, under three configurations.

samples   the sample tables
awkward   synthetic tables with many nulls, ties and hot keys, in a non-UTC time zone
as_large  the same tables, forced onto the large-data code paths: salting, bucketing, no broadcasts
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_sql, get_formatted_plan
from tillbook.operators import batches, joins
from tillbook.queries import discover_queries, get_query_sql
from tillbook.sources import warehouse

EXACT_QUERIES = {
    name: query for name, query in discover_queries().items() if get_query_sql(query)
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
SETTINGS = {
    "samples": {"spark.sql.codegen.wholeStage": "true"},
    "awkward": {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
    "as_large": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    },
}


def assert_no_slow_operators(df):
    plan = get_formatted_plan(df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


def checked_write(writer, *arguments, write=DataFrameWriter.parquet, **options):
    """Check the plan for slow operators before writing, since most jobs do their work in writes."""
    assert_no_slow_operators(writer._df)
    write(writer, *arguments, **options)


def check(query, session, data_dir):
    result_df = query(session, data_dir)
    assert_no_slow_operators(result_df)
    assert_matches_sql(result_df, data_dir, get_query_sql(query))


@pytest.fixture(scope="module", params=SETTINGS)
def checks(request, spark):
    """Run a configuration's selected checks concurrently, since one small query leaves most cores idle."""
    session = spark.newSession()
    for key, value in SETTINGS[request.param].items():
        session.conf.set(key, value)
    data_dir = request.getfixturevalue(
        "small_dir" if request.param == "samples" else "awkward_dir"
    )
    selected = [
        test.callspec.params
        for test in request.session.items
        if "checks" in test.fixturenames
    ]
    query_names = [
        params["name"] for params in selected if params["checks"] == request.param
    ]

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        if request.param == "as_large":
            patch.setattr(batches, "MAX_BROADCAST_ROWS", 0)
            patch.setattr(joins, "ROWS_PER_SALT", 8)
            patch.setattr(joins, "COUNTING_STEP", 2)
            patch.setattr(warehouse.Transaction, "_buckets_needed", lambda *_: 3)
            patch.setattr(DataFrameWriter, "parquet", checked_write)
        yield {
            name: pool.submit(check, EXACT_QUERIES[name], session, data_dir)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()


def test_query_discovery_skips_helpers_with_extra_required_arguments():
    assert "replay_feed" not in discover_queries()
