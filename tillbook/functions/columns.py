"""Helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test null-safe inequality: null differs from any non-null value, but not from another null."""
    return ~as_column(left).eqNullSafe(as_column(right))


def null_safe_key(exprs: Iterable[str]) -> Column:
    """Combine SQL expressions into a struct key, so that nulls in matching fields compare as equal."""
    return struct(*(F.expr(expr).alias(f"part{n}") for n, expr in enumerate(exprs)))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))
