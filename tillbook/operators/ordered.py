"""Running sums, row numbers and lag/lead values over groups of any size.

A standard window processes each group in a single task. Here, rows are range-partitioned by group and sort
order into evenly sized partitions (`_slice`), so a large group spans many of them. Windows run within each
partition, and one summary row per partition carries the result forward to the next.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.functions.money import coalesce_zero
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class Ordered:
    """Rows in a fixed order within groups. Each window operation adds a column; `rows` returns the result."""

    _sliced: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[ColumnOrName], within: Sequence[str] = ()
    ) -> "Ordered":
        """Sort `df` by `order_by` in each `within` group, or globally if `within` is empty.

        The result is materialized because range boundaries are sampled and must be the same in later steps.
        """
        sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
            *within, *order_by
        )
        position_columns = {
            "_group": struct(*within) if within else lit(0),
            "_slice": spark_partition_id(),
            "_position": monotonically_increasing_id(),
        }
        return cls(materialize(sorted_df.withColumns(position_columns)))

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop("_group", "_slice", "_position")

    def where(self, condition: Column) -> "Ordered":
        """Filter rows, preserving order. The result is materialized to avoid recomputing earlier steps."""
        return Ordered(materialize(self._sliced.where(condition)))

    def sum_before(self, name: str, value: ColumnOrName) -> "Ordered":
        """Add the running sum of `value` over the group's preceding rows, or 0 for its first row."""
        return self._scan(
            name,
            value,
            F.sum,
            F.sum("_value"),
            lambda local, carry: coalesce_zero(local) + coalesce_zero(carry),
        )

    def number(self, name: str, start: int = 1) -> "Ordered":
        """Add consecutive row numbers within each group, beginning at `start`."""
        numbered = self.sum_before(name, lit(1))._sliced
        return Ordered(numbered.withColumn(name, col(name) + start))

    def previous(self, name: str, value: ColumnOrName) -> "Ordered":
        """Add the nearest preceding non-null `value`. Wrap the value in a struct to include nulls."""
        last_value = max_by("_value", when(col("_value").isNotNull(), col("_position")))
        return self._scan(
            name,
            value,
            lambda column: last(column, ignorenulls=True),
            last_value,
            coalesce,
        )

    def next(self, name: str, value: ColumnOrName) -> "Ordered":
        """Add the nearest following non-null `value`."""
        return self._reversed().previous(name, value)._reversed()

    def _reversed(self) -> "Ordered":
        return Ordered(
            self._sliced.withColumns(
                {"_slice": -col("_slice"), "_position": -col("_position")}
            )
        )

    def _scan(
        self,
        name: str,
        value: ColumnOrName,
        window_agg: Callable[[str], Column],
        partition_agg: Column,
        combine: Callable[[str, str], Column],
    ) -> "Ordered":
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        df = self._sliced.withColumn("_value", as_column(value))
        # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
        carryover = (
            df.groupBy("_group", "_slice")
            .agg(partition_agg.alias("_far"))
            .withColumn(
                "_far",
                window_agg("_far").over(
                    preceding.partitionBy("_group").orderBy("_slice")
                ),
            )
            .where(col("_far").isNotNull())
        )
        local_agg = window_agg("_value").over(
            preceding.partitionBy("_group", "_slice").orderBy("_position")
        )
        joined = df.withColumn("_near", local_agg).join(
            broadcast(carryover), ["_group", "_slice"], "left"
        )
        return Ordered(
            joined.withColumn(name, combine("_near", "_far")).drop(
                "_value", "_near", "_far"
            )
        )
