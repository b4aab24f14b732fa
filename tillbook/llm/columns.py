"""Helpers for adding result columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillbook.llm.arrays import counts_to_offsets

# Target chunk size and per-row overhead, in bytes or list elements. A single large row can exceed the target.
CHUNK_SIZE, ROW_SIZE = 1 << 20, 1024
# Operations that run once per distinct word benefit from larger chunks.
LARGE_CHUNK_SIZE = 1 << 22
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ComputeFn = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def sanitized_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: ComputeFn,
    ddl: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns defined by `ddl` by applying `compute` to the string or array column `source`.

    `compute` runs in an Arrow UDF on one bounded chunk of rows at a time. Only `source` is sent to Python, so
    column pruning still applies to the other columns, regardless of type. If the session has no Arrow batch
    byte limit, it is set to `LARGE_CHUNK_SIZE`, since the JVM and Python each hold several copies of a batch.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF, str(LARGE_CHUNK_SIZE))
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_chunks(batch, chunk_size):
                columns = [
                    _to_arrow_array(values, field.type)
                    for values, field in zip(compute(chunk), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        pa.default_memory_pool().release_unused()

    # The inline generator blocks predicate pushdown, which would otherwise evaluate the UDF twice.
    passthrough_columns = df.drop(*schema.names).columns
    return df.select(
        *map(_quoted_col, passthrough_columns), inline(array(compute_udf(source)))
    )


def unpack(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct into top-level columns, adding or overwriting those given in `results`.

    Operators that join nest the input columns in this struct to avoid name collisions with internal columns.
    """
    return packed_df.select(
        reduce(_with_field, results.items(), col("row")).alias("row")
    ).select("row.*")


def _with_field(row: Column, field: tuple[str, Column]) -> Column:
    return row.withField(*field)


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _iter_chunks(batch: pa.Array, size: int) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
    )
    offsets = counts_to_offsets(length_fn(batch).fill_null(0).to_numpy() + ROW_SIZE)
    bounds = np.searchsorted(
        offsets, np.linspace(0, offsets[-1], max(round(offsets[-1] / size), 1) + 1)
    )
    return (batch[start:end] for start, end in pairwise(np.unique(bounds)))
