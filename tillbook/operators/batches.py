"""Look up a batch of changes in much larger tables.

Batch statistics are computed once. A batch within the row and byte limits is broadcast, so the tables are
scanned but never shuffled. For a larger batch, a Bloom filter of its keys is broadcast instead, and only rows
that pass the filter enter a shuffle join. In both cases scans are restricted to the batch's id ranges, which
lets Parquet skip files and row groups outside them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from tillbook.functions.columns import all_of
from tillbook.operators.joins import has_small_input, semi_join, skew_join
from tillbook.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
# Fixed-width types and an upper bound on their size in bytes.
_FIXED_TYPES = (BooleanType, DatetimeType, NumericType)
_FIXED_BYTES = 16
# Blocked Bloom filter sizing: each key sets its bits in one 64-bit word, shared with a few other keys.
_BITS_PER_KEY, _KEYS_PER_WORD = 3, 4
_LIKELY = "_likely"


@dataclass(frozen=True)
class Batch:
    """A batch of at most `size` rows, with the min and max of each bigint column in `spans`."""

    rows: DataFrame
    size: int
    spans: Mapping[str, Sequence[int | None]]

    @classmethod
    def of(cls, rows: DataFrame) -> "Batch":
        """Create a batch and compute its statistics. `rows` is read repeatedly, so materialize it first."""
        id_columns = [name for name, dtype in rows.dtypes if dtype == "bigint"]
        size, *bounds = rows.selectExpr(
            "count(*)", *(f"array(min({c}), max({c}))" for c in id_columns)
        ).first()
        return cls(rows, size, dict(zip(id_columns, bounds)))

    def derive(self, rows: DataFrame, fanout: int = 1) -> "Batch":
        """Reuse the statistics for `rows`, which must have the same ids and at most `fanout` rows per batch row."""
        return replace(self, rows=rows, size=self.size * fanout)

    def is_small(self) -> bool:
        """Return whether the batch can be broadcast with all its columns."""
        return self._can_broadcast(self.rows)

    def find_in(self, table: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the rows of `table` whose `on` columns match a batch row (a semi join)."""
        table = self._within_spans(table, on)
        if self._can_broadcast(keys := self.rows.select(*on)):
            return table.join(broadcast(keys), list(on), "left_semi")
        return semi_join(self._likely(table, on), self.rows, on)

    def narrow(self, table: DataFrame, on: Sequence[str]) -> DataFrame:
        """Prefilter `table` to a superset of the `find_in` result without shuffling it."""
        table = self._within_spans(table, on)
        if self._can_broadcast(keys := self.rows.select(*on)):
            return table.join(broadcast(keys), list(on), "left_semi")
        return self._likely(table, on)

    def drop_from(self, table: DataFrame, on: Sequence[str]) -> DataFrame:
        """Anti-join a materialized `table` with the batch. For matching rows, only the keys are shuffled."""
        if self._can_broadcast(keys := self.rows.select(*on)):
            return table.join(broadcast(keys), list(on), "left_anti").select(
                *table.columns
            )
        flagged = self._mark_likely(table, on)
        candidates, unmatched = (
            flagged.where(col(_LIKELY) == flag).drop(_LIKELY) for flag in (True, False)
        )
        false_positives = Batch.of(
            materialize(
                skew_join(candidates.select(*on), keys.distinct(), on, "left_anti")
            )
        )
        return unmatched.unionByName(false_positives.find_in(candidates, on))

    def join_to(
        self, table: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `table` with the batch, which must be unique on `on`."""
        if self.is_small():
            return table.join(broadcast(self.rows), list(on), how)
        return skew_join(table, self.rows, on, how)

    def look_up(self, *lookups: tuple[DataFrame, Sequence[str]]) -> DataFrame:
        """Left-join the batch with each (table, key) lookup. Each key must be unique in its table."""
        enriched = self.rows
        for table, key in lookups:
            if self._can_broadcast(matches := self.find_in(table, key)):
                enriched = enriched.join(broadcast(matches), list(key), "left")
            else:
                enriched = skew_join(enriched, self.narrow(table, key), key, "left")
        return enriched

    def unseen(self, processed: DataFrame) -> DataFrame:
        """Return distinct feed rows whose `seq` is not in `processed`. Rows sharing a `seq` must be identical."""
        flagged = self.look_up((processed.selectExpr("seq", "true AS _seen"), ["seq"]))
        return flagged.where("_seen IS NULL").drop("_seen").distinct()

    def _can_broadcast(self, rows: DataFrame) -> bool:
        """Return whether `rows` fits the broadcast limits, assuming it has no more rows than the batch.

        Variable-width columns, such as strings and arrays, are scanned to measure their size.
        """
        if self.size > MAX_BROADCAST_ROWS:
            return False
        varlen_cols = [
            field.name
            for field in rows.schema
            if not isinstance(field.dataType, _FIXED_TYPES)
        ]
        varlen_bytes = (
            varlen_cols
            and rows.agg(F.sum(octet_length(to_json(struct(*varlen_cols))))).first()[0]
        )
        return (
            self.size * len(rows.columns) * _FIXED_BYTES + (varlen_bytes or 0)
            <= MAX_BROADCAST_BYTES
        )

    def _likely(self, table: DataFrame, on: Sequence[str]) -> DataFrame:
        if not table.inputFiles() or has_small_input(table):
            return table
        return self._mark_likely(table, on).where(_LIKELY).drop(_LIKELY)

    def _mark_likely(self, table: DataFrame, on: Sequence[str]) -> DataFrame:
        """Flag every row whose key is in the batch, plus a few false positives, using a Bloom filter."""
        num_words = (
            min(self.size // _KEYS_PER_WORD, MAX_BROADCAST_BYTES // (2 * _FIXED_BYTES))
            or 1
        )
        key_hash = xxhash64(
            *(col(name).cast(table.schema[name].dataType) for name in on)
        )
        word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_words))
        bit_offsets = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bit_masks = (
            call_function("shiftleft", lit(1).cast("bigint"), offset)
            for offset in bit_offsets
        )
        key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
        bloom_filter = self.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(key_mask).alias("_bits")
        )
        might_contain = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask) & all_of(
            map(isnotnull, on)
        )
        joined = table.withColumn("_word", word_index).join(
            broadcast(bloom_filter), "_word", "left"
        )
        return joined.withColumn(_LIKELY, might_contain).drop("_word", "_bits")

    def _within_spans(self, table: DataFrame, on: Sequence[str]) -> DataFrame:
        return table.where(
            all_of(col(c).between(*self.spans[c]) for c in on if c in self.spans)
        )


def size_aware_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` with a typically small DataFrame, measuring its size first if it comes from large files."""
    if not other.inputFiles() or has_small_input(other):
        return rows.join(other, list(on), how)
    return Batch.of(materialize(other)).join_to(rows, on, how)
