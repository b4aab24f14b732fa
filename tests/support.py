"""Helpers for comparing results."""

import json
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest


def run_sql(data_dir, sql):
    """Return a DuckDB relation for `sql`, with each Parquet file in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection.sql(sql)


def rows(frame, *columns):
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sort_rows(
        map(tuple, (frame.select(*columns) if columns else frame).collect())
    )


def sort_rows(tuples):
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(frame, expected):
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual = [tuple(row) for row in frame.collect()]
    if "double" in dict(frame.dtypes).values():
        assert sort_rows(actual) == [
            tuple(map(_approx_if_float, row)) for row in sort_rows(expected)
        ]
    else:
        assert Counter(actual) == Counter(map(tuple, expected))


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def assert_matches_sql(frame, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert frame.columns == expected.columns
    assert_same_rows(frame, expected.fetchall())


def local_path(uri):
    return Path(urlparse(str(uri)).path)


def read_exported_documents(export_dir):
    """Parse all documents in a JSON Lines export without using Spark."""
    files = local_path(export_dir).rglob("part-*")
    lines = [
        line
        for file in files
        for line in file.read_bytes().split(b"\n")
        if line.strip()
    ]
    return [json.loads(line, parse_float=str) for line in lines]


def get_formatted_plan(frame):
    """Return the `explain("formatted")` output without capturing stdout, which is unsafe in concurrent tests."""
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )


def count_shuffles_with_column(column, *plans):
    """Count the shuffle exchanges in `plans` whose input includes `column`."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\s*\nInput \[\d+\]: (.*)", "\n".join(plans)
    )
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in exchange_inputs)
