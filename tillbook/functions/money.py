"""Exact monetary arithmetic. Sums ignore nulls and return 0 when there are no non-null values."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit

from tillbook.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"


def to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return (as_column(cents) * lit(Decimal("0.01"))).cast(MONEY)


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def line_total(
    price: ColumnOrName = "current_price", quantity: ColumnOrName = "quantity"
) -> Column:
    """Return price times quantity, or null if either is null."""
    return (as_column(price) * as_column(quantity)).cast(MONEY)


def sum_units(quantity: ColumnOrName = "quantity") -> Column:
    return coalesce_zero(F.sum(quantity))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts as integer cents, so the aggregation buffer is a bigint instead of a wide decimal."""
    return from_cents(sum_units(to_cents(amount)))


def array_money_sum(amounts: Column) -> Column:
    """Sum an array of amounts, returning 0 for an empty or null array."""
    cents = aggregate(
        amounts,
        lit(0).cast("bigint"),
        lambda acc, amount: acc + coalesce_zero(to_cents(amount)),
    )
    return from_cents(coalesce_zero(cents))
