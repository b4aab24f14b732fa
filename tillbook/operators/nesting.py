"""Nest child rows into arrays of bounded length.

Child counts are used to identify parents that exceed the page size. Their children are salted across as many
pages as needed, and each page is aggregated separately. Every other parent produces exactly one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from tillbook.operators.batches import Batch, size_aware_join
from tillbook.operators.frames import repartition_by_key
from tillbook.schemas import PAGED_COLUMN
from tillbook.sources.scratch import materialize

_PAGE = "_page"


def collect_sorted_list(element: Column) -> Column:
    """Collect a group's non-null values into a sorted array. Structs are compared field by field."""
    return sort_array(collect_list(element))


def with_child_arrays(
    parents: DataFrame, arrays: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Left-join child arrays to their parents, defaulting column `name` to an empty array.

    Spark's size estimates assume one element per array, so a merge hint keeps it from broadcasting them.
    """
    joined = parents.join(arrays.hint("merge"), list(key), "left")
    return joined.withColumn(name, coalesce(name, array()))


class Paginator:
    """Paginates child rows, given each parent's `key` and `count`, an upper bound on its child count."""

    def __init__(self, counts: DataFrame, key: Sequence[str], page_size: int):
        self._key = list(key)
        page_counts = counts.dropna(subset=key).select(
            *key, ceil(col("count") / page_size).alias("_pages")
        )
        self._oversized = Batch.of(materialize(page_counts.where("_pages > 1")))

    @property
    def page_key(self) -> list[str]:
        """The columns that identify a page."""
        return [*self._key, _PAGE] if self._oversized.size else self._key

    def spread(
        self, children: DataFrame, salt: str, num_partitions: int | None = None
    ) -> DataFrame:
        """Assign each child to a page by hashing `salt`, then repartition by page key."""
        paged = self._with_page(children, pmod(xxhash64(salt), "_pages"))
        key = self.page_key
        return (
            paged.repartition(num_partitions, *key)
            if num_partitions
            else repartition_by_key(paged, *key)
        )

    def nest(
        self, parents: DataFrame, children: DataFrame, name: str, element: Column
    ) -> DataFrame:
        """Return one row per parent and page, with that page's children in the array column `name`.

        `children` must come from `spread`. Only a parent's first page may be empty.
        """
        has_children = lit(True).alias("_filled")
        arrays = children.groupBy(*self.page_key).agg(
            collect_sorted_list(element).alias(name), has_children
        )
        pages = self._with_page(parents, explode(sequence(lit(0), col("_pages") - 1)))
        pages = with_child_arrays(pages, arrays, self.page_key, name)
        if self._oversized.size:
            pages = pages.where(f"_filled OR {_PAGE} = 0")
        return pages.drop(_PAGE, "_filled")

    def _with_page(self, df: DataFrame, page: Column) -> DataFrame:
        if not self._oversized.size:
            return df.withColumn(PAGED_COLUMN, lit(False))
        joined = self._oversized.join_to(df, self._key, "left").fillna({"_pages": 1})
        return (
            joined.withColumn(_PAGE, page)
            .withColumn(PAGED_COLUMN, col("_pages") > 1)
            .drop("_pages")
        )


def sum_over_pages(
    pages: DataFrame, key: Sequence[str], **subtotals: Column
) -> DataFrame:
    """Add columns that sum `subtotals` across all pages with the same key. Only paged rows are aggregated."""
    pages = pages.withColumns(subtotals)
    paged = pages.where(PAGED_COLUMN)
    sums = (
        F.sum(name).cast(pages.schema[name].dataType).alias(name) for name in subtotals
    )
    with_totals = size_aware_join(
        paged.drop(*subtotals), paged.groupBy(*key).agg(*sums), key
    )
    return pages.where(~col(PAGED_COLUMN)).unionByName(with_totals)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate document-level fields that repeat on every page. Only paged rows are shuffled."""
    return (
        pages.where(~col(PAGED_COLUMN))
        .union(pages.where(PAGED_COLUMN).distinct())
        .drop(PAGED_COLUMN)
    )
