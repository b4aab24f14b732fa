"""Removing lines that repeat an earlier line of the corpus up to a few edits, with built-in functions only.

This is a segment-partition edit join (Li, Deng, Wang and Feng, 2011). A line is split into one segment more
than there may be edits, so a line close to it holds one of them unchanged and barely shifted. Segments are
indexed by their number and the line's length class. Every line probes the classes within its reach with the
few substrings that could be such a segment, and a banded bit-parallel edit distance verifies what it finds.

Only hashes are shuffled until a bucket is known to hold two different lines. Equal lines are merged map-side,
however many they are. Full buckets are split into tiles, and a semi-join stops at a line's first match, so
pairs are never emitted.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.columns import unpack
from tillbook.llm.edit_distance import bigram_parity, may_be_within_edits, within_edits
from tillbook.llm.steps import finish_step
from tillbook.operators.frames import get_shuffle_partitions, repartition_by_key
from tillbook.operators.joins import skew_join

# A row is known by its id and the hash of its text, since ids may be null or repeated.
DOCUMENT_KEY = ["doc", "version"]
LINE_KEY = [*DOCUMENT_KEY, "number"]
MAX_ID = 2**63 - 1
SMALL_TILE_SIZE = 128
CONTENT_PATTERN = r"[^\p{IsWhite_Space}\p{Punct}\p{P}]"


@dataclass(frozen=True)
class SegmentScheme:
    """How lines are split for `edits` edits. Lengths in one class share the width of their segments.

    The first half of the segments is counted from the start of a line and the rest from its end. Some segment
    that no edit touches has at most as many edits on that side as segments, which bounds its shift.
    Lines too short for a second edit are a class of their own, with two segments.
    """

    edits: int
    chars_per_edit: int

    @property
    def long_length(self) -> int:
        return 2 * self.chars_per_edit

    def keys(self, line: Column, length: Column) -> Column:
        """The hashes of a line's own segments, then of the other substrings that it probes with."""
        own, low, high = (
            self._class(length + step) for step in (0, -self.edits, self.edits)
        )
        other = when(low < own, low).otherwise(high)
        near, far = (
            self._probes(line, length, start, self.edits) for start in (own, other)
        )
        short = self._probes(line, length, lit(self.chars_per_edit), 1)
        keys = concat(
            _array_or_empty(length < self.long_length, short),
            _array_or_empty(length >= self.long_length - 1, near),
            _array_or_empty(other != own, far),
            _array_or_empty(length == self.long_length, short),
        )
        return when(length >= self.chars_per_edit, keys)

    def _class(self, length: Column) -> Column:
        """The lowest length in the class of `length`. A line's partners lie in two classes at most."""
        above = greatest(length - self.long_length, lit(0))
        return self.long_length + above - above % max(8 * self.edits, 1)

    @staticmethod
    def _probes(
        line: Column, length: Column, length_class: Column, edits: int
    ) -> Column:
        width = (length_class / (edits + 1)).cast("int")
        probes = []
        for shift in sorted(range(-edits, edits + 1), key=abs):
            for before in range(abs(shift), edits + 1 - abs(shift)):
                after = edits - before
                start = (
                    before * width if before <= after else length - (after + 1) * width
                )
                substring = F.substring(line, start + shift + 1, width)
                probes.append(xxhash64(length_class, lit(before), substring))
        return array(*probes)


def drop_duplicate_lines(
    docs: DataFrame, edits: int = 2, chars_per_edit: int = 10, tile_size: int = 4096
) -> DataFrame:
    """Remove from `text` every line that an earlier line repeats, and add `n_lines` and `n_removed`.

    Lines end at line feeds and are ordered by integer `doc_id`, then by position. A line goes if an earlier
    one equals it or is near it, whether or not that earlier line stays. Near lines differ by one edit per
    `chars_per_edit` characters of the shorter one, and by `edits` at most, since an edit turns a short word
    into another. Lines of nothing but white space and punctuation are compared with none and always stay, as
    blank lines and closing brackets repeat by nature. Lines and texts may have any length.

    A null text stays null with no lines, and a text that loses all its lines becomes empty. Every row comes
    back once. Rows without an id come last, rows with equal ids in an order that their texts fix, and rows
    equal in both are one document with one result.
    """
    if chars_per_edit < 2 or 2 * chars_per_edit <= edits:
        raise ValueError("chars_per_edit must leave every segment a character.")
    rows = docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(MAX_ID)).alias("doc"),
        xxhash64("text").alias("version"),
        struct("*").alias("row"),
    )
    texts = rows.select(*DOCUMENT_KEY, make_valid_utf8("row.text").alias("text"))
    firsts = finish_step(
        _first_occurrences(texts, SegmentScheme(edits, chars_per_edit))
    )
    candidates = finish_step(
        _with_line_text(_find_candidate_entries(firsts, edits, tile_size), texts)
    )
    kept = _collect_line_numbers(firsts, "firsts").join(
        _collect_line_numbers(
            _find_near_duplicate_lines(candidates, edits, chars_per_edit), "repeats"
        ),
        DOCUMENT_KEY,
        "left",
    )
    kept = kept.select(
        *DOCUMENT_KEY,
        coalesce(array_except("firsts", "repeats"), "firsts").alias("kept"),
    )

    split = skew_join(rows, kept, DOCUMENT_KEY, "left").withColumn(
        "lines", F.split("row.text", "\n")
    )
    exempt = array_compact(
        transform("lines", lambda line, at: when(~has_content(line), at))
    )
    split = split.withColumn(
        "kept", sort_array(concat(exempt, coalesce("kept", array())))
    )
    return unpack(
        split,
        text=array_join(transform("kept", lambda at: get("lines", at)), "\n"),
        n_lines=coalesce(array_size("lines"), lit(0)),
        n_removed=coalesce(array_size("lines") - array_size("kept"), lit(0)),
    )


def has_content(text: Column) -> Column:
    """Whether `text` holds more than white space and punctuation, in any script."""
    # The first character mostly settles it, which saves decoding the rest.
    return F.substring(text, 1, 1).rlike(CONTENT_PATTERN) | text.rlike(CONTENT_PATTERN)


def _array_or_empty(condition: Column, values: Column) -> Column:
    return when(condition, values).otherwise(array())


def _first_occurrences(texts: DataFrame, segments: SegmentScheme) -> DataFrame:
    """The place and the `keys` of the first of each set of equal lines. Lines are told apart by 96 bits."""
    line = col("line")
    lines = texts.select(
        *DOCUMENT_KEY, posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.where(has_content(line)).withColumn("length", F.length(line))
    occurrence = struct(
        *LINE_KEY, segments.keys(line, col("length")).alias("keys")
    ).alias("first")
    hashed = lines.select(
        xxhash64(line).alias("high"), F.hash(line).alias("low"), occurrence
    )
    return (
        hashed.groupBy("high", "low")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )


def _find_candidate_entries(firsts: DataFrame, edits: int, tile_size: int) -> DataFrame:
    """The entries of the buckets in which a line's segment meets another probe, with its `tiles` a side."""
    entries = firsts.select(*LINE_KEY, posexplode("keys").alias("turn", "key"))
    entries = entries.select(*LINE_KEY, "key", (col("turn") <= edits).alias("indexed"))
    buckets = entries.groupBy("key").agg(
        count("*").alias("size"), bool_or("indexed").alias("filled")
    )
    shared = buckets.where(col("filled") & (col("size") > 1))
    # Small tiles spread a bucket over the partitions. Once it reaches them all, larger ones save copies.
    spreading = least(
        ceil(col("size") / SMALL_TILE_SIZE),
        lit(math.isqrt(get_shuffle_partitions(firsts))),
    )
    tiles = greatest(ceil(col("size") / tile_size), spreading)
    return skew_join(entries, shared.select("key", tiles.alias("tiles")), ["key"])


def _with_line_text(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per line that has `entries`, with its text and its sketch."""
    lines = entries.groupBy(*LINE_KEY).agg(
        collect_list(struct("key", "indexed", "tiles")).alias("entries")
    )
    wanted = lines.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("number", "entries")).alias("wanted")
    )

    def pick(split: Column) -> Column:
        return transform(
            "wanted", lambda line: line.withField("line", get(split, line.number))
        )

    picked = inline(transform(array(F.split("text", "\n")), pick)[0])
    found = skew_join(texts, wanted, DOCUMENT_KEY).select(*DOCUMENT_KEY, picked)
    return found.withColumns(
        {"length": F.length("line"), "parity": bigram_parity(col("line"))}
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, edits: int, chars_per_edit: int
) -> DataFrame:
    """The places of the lines that are near an earlier line, once per tile that shows it."""
    line = struct(struct(*LINE_KEY).alias("place"), "length", "parity", "line")
    entries = candidates.dropDuplicates(LINE_KEY).select(
        line.alias("entry"), inline("entries")
    )
    tile = ["key", "probe_tile", "index_tile"]

    def lay_out(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        own = pmod(xxhash64("entry.place"), "tiles").alias(f"{side}_tile")
        across = explode(sequence(lit(0), col("tiles") - 1)).alias(f"{other_side}_tile")
        return repartition_by_key(
            rows.select("key", own, across, "entry.*"), *tile
        ).alias(side)

    limit = floor(least("probe.length", "index.length") / chars_per_edit)
    repeats = [
        *(col(f"probe.{name}") == col(f"index.{name}") for name in tile),
        F.abs(col("probe.length") - col("index.length")) <= edits,
        may_be_within_edits(col("probe.parity"), col("index.parity"), edits),
        col("index.place") < col("probe.place"),
        within_edits(col("probe.line"), col("index.line"), edits, limit),
    ]
    index = lay_out(entries.where("indexed"), "index", "probe")
    return (
        lay_out(entries, "probe", "index")
        .join(index, repeats, "left_semi")
        .select("place.*")
    )


def _collect_line_numbers(places: DataFrame, name: str) -> DataFrame:
    return places.groupBy(*DOCUMENT_KEY).agg(collect_set("number").alias(name))
