"""Bounded Levenshtein distance over code points, implemented with Spark built-in functions.

Uses Myers's bit-vector algorithm on a diagonal band (Hyyrö, 2003). Each column's band of the distance matrix
is encoded in 64-bit words as deltas between adjacent cells, so each character costs a few bit operations
regardless of string length.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    call_function,
    concat,
    encode,
    least,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

MAX_EDITS = 30
CHAR_BYTES = 4


def within_edits(
    left: Column, right: Column, edits: int, limit: Column | None = None
) -> Column:
    """Return whether two strings differ by at most `edits` insertions, deletions and substitutions.

    `limit` optionally lowers this threshold per row.
    """
    if not 0 <= edits <= MAX_EDITS:
        raise ValueError(
            f"The band of more than {MAX_EDITS} edits does not fit a machine word."
        )
    length_diff = length(left) - length(right)
    threshold = lit(edits) if limit is None else least(limit, lit(edits))
    distance = _let(
        partial(_banded_edit_distance, edits=edits),
        _encode_fixed_width(left),
        _encode_fixed_width(right),
    )
    return (F.abs(length_diff) <= threshold) & (distance <= threshold)


def bigram_parity(text: Column) -> Column:
    """Return a 64-bit sketch in which each character bigram flips one bit. Requires at least two characters."""

    def build_sketch(chars: Column) -> Column:
        def flip_bit(acc: Column, pos: Column) -> Column:
            return acc.bitwiseXOR(
                _bit_mask(F.hash(substring(chars, pos, 2 * CHAR_BYTES)))
            )

        starts = sequence(lit(1), length(chars) - 2 * CHAR_BYTES + 1, lit(CHAR_BYTES))
        return aggregate(starts, _word(0), flip_bit)

    return _let(build_sketch, _encode_fixed_width(text))


def may_be_within_edits(
    left_parity: Column, right_parity: Column, edits: int
) -> Column:
    """Prefilter pairs with no false negatives: each edit removes at most two bigrams and adds at most two."""
    return bit_count(left_parity.bitwiseXOR(right_parity)) <= 4 * edits


def _banded_edit_distance(rows: Column, columns: Column, edits: int) -> Column:
    """Return the edit distance if it is at most `edits`, otherwise some value greater than `edits`.

    The distance is tracked along the diagonal that ends in the last cell, whose values are non-decreasing.
    Bit b represents the cell b - `edits` rows below the main diagonal. The `up` and `down` bit vectors (VP and
    VN in the paper) flag vertical deltas of +1 and -1. Padding rows above the first row increase by one per
    row going up.
    """
    band = range(2 * edits + 1)
    length_diff = ((length(rows) - length(columns)) / CHAR_BYTES).cast("int")

    def make_state(up: Column, down: Column, distance: Column) -> Column:
        return struct(up.alias("up"), down.alias("down"), distance.alias("distance"))

    def scan(padded: Column, last_diagonal: Column) -> Column:
        def update_state(state: Column, pos: Column) -> Column:
            char = substring(columns, pos, CHAR_BYTES)
            comparisons = (
                substring(padded, pos + CHAR_BYTES * b, CHAR_BYTES) == char
                for b in band
            )
            matches = _bitwise_or_all(
                *(
                    when(eq, _word(1 << b)).otherwise(_word(0))
                    for b, eq in zip(band, comparisons)
                )
            )

            def compute_diagonal_zero(match_mask: Column) -> Column:
                carry_bits = (match_mask.bitwiseAND(state.up) + state.up).bitwiseXOR(
                    state.up
                )
                return _bitwise_or_all(carry_bits, match_mask, state.down).bitwiseAND(
                    (1 << len(band)) - 1
                )

            def compute_next_column(diagonal_zero: Column) -> Column:
                h_positive = _bitwise_or_all(
                    state.down, bitwise_not(_bitwise_or_all(diagonal_zero, state.up))
                )
                h_negative = diagonal_zero.bitwiseAND(state.up)
                shifted = shiftright(diagonal_zero, 1)
                up = _bitwise_or_all(
                    h_negative, bitwise_not(_bitwise_or_all(shifted, h_positive))
                ).bitwiseAND((1 << len(band)) - 1)
                distance_delta = (diagonal_zero.bitwiseAND(last_diagonal) == 0).cast(
                    "int"
                )
                return make_state(
                    up, shifted.bitwiseAND(h_positive), state.distance + distance_delta
                )

            finished = (state.distance > edits) | (pos > length(columns))
            return when(finished, state).otherwise(
                _let(compute_next_column, _let(compute_diagonal_zero, matches))
            )

        padding_mask = (1 << edits) - 1
        initial_state = make_state(
            _word((1 << len(band)) - 1 - padding_mask),
            _word(padding_mask),
            F.abs(length_diff),
        )
        starts = sequence(lit(1), length(columns) + 1, lit(CHAR_BYTES))
        return aggregate(starts, initial_state, update_state).distance

    padding = lit(b"\xff" * CHAR_BYTES * edits)
    return _let(scan, concat(padding, rows), _bit_mask(length_diff + edits))


def _encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32, four bytes per code point, for constant-time character access."""
    return encode(text, "UTF-32")


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Apply `body` to `values`, evaluating each once. Inside a lambda, Spark would re-evaluate every reference."""
    if not values:
        return body()
    return transform(
        array(values[0]), lambda first: _let(partial(body, first), *values[1:])
    )[0]


def _word(bits: int) -> Column:
    return lit(bits).cast("bigint")


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", _word(1), position)


def _bitwise_or_all(*words: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), words)
