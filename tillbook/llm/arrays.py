"""Ragged arrays stored as flat values and offsets. Row i of a batch is `values[offsets[i] : offsets[i + 1]]`."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment of the SplitMix64 generator. It is odd, so it also serves as the base of polynomial hashes.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class EncodedPieces(NamedTuple):
    """Dictionary-encoded text pieces. `ids` index into `distinct`, so each unique piece is processed once."""

    ids: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with `j < counts[i]`, in order, as two arrays."""
    offsets = counts_to_offsets(counts)
    row_indices = offsets_to_row_indices(offsets)
    return row_indices, np.arange(len(row_indices)) - offsets[row_indices]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values independently of the other rows. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distance_since_mark(mask: np.ndarray) -> np.ndarray:
    """Return each position's distance from the most recent true value in `mask`."""
    positions = np.arange(len(mask))
    return positions - np.maximum.accumulate(np.where(mask, positions, 0))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and its row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one binary value per row."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened list elements and their row offsets. Null lists are treated as empty."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), counts_to_offsets(
        counts
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points of `texts` and their row offsets."""
    points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return points, counts_to_offsets(pc.utf8_length(texts).to_numpy())


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    left, right, separator = (
        pa.scalar(text, texts.type) for text in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(left, texts, right, separator)


def split_words(texts: pa.Array) -> EncodedPieces:
    """Split texts into non-empty words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(parts.flatten()).to_numpy() > 0
    encoded = parts.flatten().filter(non_empty).dictionary_encode()
    offsets = counts_to_offsets(non_empty)[parts.offsets.to_numpy()]
    return EncodedPieces(encoded.indices.to_numpy(), encoded.dictionary, offsets)


def split_before(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> EncodedPieces:
    """Split UTF-8 texts before each byte where `mask` is true. Concatenating the pieces restores the texts."""
    is_boundary = np.append(mask, True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, bounds).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_string())
    return EncodedPieces(
        encoded.indices.to_numpy(), distinct, np.searchsorted(bounds, offsets)
    )


def join_pieces(
    values: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each id's binary value and return the concatenated bytes and their row offsets."""
    data, bounds = flatten_bytes(values.take(ids))
    return data, bounds[offsets]
