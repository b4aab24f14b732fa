"""Tokenization and feature extraction for the secret tagger: token shape, context words and file type."""

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm import arrays
from tillbook.llm.arrays import row_sums


def _build_byte_table(*classes: bytes) -> np.ndarray:
    """Build a lookup table from each byte to the index of the first character class that matches it."""
    indices = (
        next(n for n, pattern in enumerate(classes) if re.match(pattern, bytes([b])))
        for b in range(256)
    )
    return np.fromiter(indices, np.uint8)


# Byte roles for tokenization. Wide characters (three or more bytes, such as CJK) do not extend a word.
BLANK, WORD, WIDE, MARK = range(4)
BYTE_ROLES = _build_byte_table(
    rb"[ \t\v\f\r]", rb"[0-9A-Za-z\x80-\xdf]", rb"[\xe0-\xff]", rb"(?s)."
)
# Byte class bit flags for word shapes. The first two classes distinguish hex digits from other letters.
HEX_LOWER, HEX_UPPER, LOWER, UPPER, DIGIT, FOREIGN, OTHER = (
    1 << bit for bit in range(7)
)
BYTE_CLASSES = 1 << _build_byte_table(
    rb"[a-f]", rb"[A-F]", rb"[g-z]", rb"[G-Z]", rb"[0-9]", rb"[\x80-\xff]", rb"(?s)."
)

LENGTH_BINS = (2, 3, 5, 8, 12, 16, 20, 24, 32)
CHANGE_BINS = (1, 2, 3, 5, 8)
RUN_BINS = (8, 16, 24, 40)
N_ALPHABETS, N_FILE_KINDS = 32, 8
N_WORD_SHAPES = N_ALPHABETS * (len(LENGTH_BINS) + 1) * (len(CHANGE_BINS) + 1)
N_SHAPES = 2 * (N_WORD_SHAPES + 256)
WORD_REACH = (-4, -3, -2, -1, 0, 1)
SHAPE_REACH = (-2, -1, 0, 1, 2)
# Pad each text with newlines so that context windows never include tokens from adjacent texts.
PADDING = "\n" * 5


class FeatureTemplate(NamedTuple):
    size: int
    values: np.ndarray


class Tokens:
    """Texts tokenized into words and single punctuation marks, each with its leading whitespace.

    Newlines and runs of wide characters are sequence `breaks`, which a secret cannot span.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = arrays.flatten_bytes(arrays.wrap_texts(texts, "", PADDING))
        role = BYTE_ROLES[data]
        is_continuation = (data & 0xC0) == 0x80
        role[is_continuation & np.roll(is_continuation, 1)] = WIDE
        prev_role = np.roll(role, 1)
        is_start = (
            ~is_continuation
            & (prev_role != BLANK)
            & ((role != prev_role) | (role == MARK))
        )
        ids, raw_tokens, self.offsets = arrays.split_before(data, offsets, is_start)
        self._ids = ids.astype(np.intp)
        self._bare = pc.ascii_ltrim(raw_tokens, " \t\v\f\r")
        self._widths, self._lengths = (
            pc.utf8_length(tokens).to_numpy() for tokens in (raw_tokens, self._bare)
        )
        data, offsets = arrays.flatten_bytes(self._bare)
        first_bytes = data[offsets[:-1]]
        self.breaks = ((first_bytes == ord("\n")) | (BYTE_ROLES[first_bytes] == WIDE))[
            self._ids
        ]

    def places(
        self, token_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each given token's text index and its start and end offsets in that text, in code points."""
        char_offsets = arrays.counts_to_offsets(self._widths[self._ids])
        text_idx = np.searchsorted(self.offsets, token_idx, "right") - 1
        ends = char_offsets[token_idx + 1] - char_offsets[self.offsets[text_idx]]
        return text_idx, ends - self._lengths[self._ids[token_idx]], ends

    def frequent_words(self, min_count: int) -> pa.Array:
        counts = Counter(pc.ascii_lower(self._bare).take(self._ids).to_pylist())
        return pa.array(
            sorted(word for word, count in counts.items() if count >= min_count),
            self._bare.type,
        )

    def templates(self, vocabulary: pa.Array) -> Iterator[FeatureTemplate]:
        vocab_ids = pc.index_in(pc.ascii_lower(self._bare), vocabulary).fill_null(
            len(vocabulary)
        )
        word_ids = vocab_ids.to_numpy().astype(np.intp)[self._ids]
        for offset in WORD_REACH:
            yield FeatureTemplate(len(vocabulary) + 1, np.roll(word_ids, -offset))
        shapes, alphabets, last_bytes = (values[self._ids] for values in self._shapes())
        for offset in SHAPE_REACH:
            yield FeatureTemplate(N_SHAPES, np.roll(shapes, -offset))
        yield FeatureTemplate(
            (len(RUN_BINS) + 1) * N_ALPHABETS, self._runs(shapes % 2 == 1, alphabets)
        )
        yield FeatureTemplate(
            N_FILE_KINDS * N_ALPHABETS,
            self._file_kinds(alphabets, last_bytes) + alphabets,
        )

    def _shapes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shape id, alphabet and last byte of each distinct token.

        The alphabet is a bitmask of the classes in a word: digits, uppercase, lowercase, non-hex letters, non-ASCII.
        The shape id combines it with the binned length and number of class transitions, or identifies the character
        for punctuation. It is odd if the token has leading whitespace.
        """
        data, offsets = arrays.flatten_bytes(self._bare)
        groups = DIGIT, HEX_UPPER | UPPER, HEX_LOWER | LOWER, LOWER | UPPER, FOREIGN
        flags = sum(
            ((BYTE_CLASSES & group) > 0) << bit for bit, group in enumerate(groups)
        ).astype(np.uint8)[data]
        alphabets = np.bitwise_or.reduceat(flags, offsets[:-1])
        last_bytes = data[offsets[1:] - 1]
        transitions = arrays.run_starts(flags & 3)
        transitions[offsets[:-1]] = False
        length_bin = np.searchsorted(LENGTH_BINS, self._lengths, "right")
        transition_bin = np.searchsorted(
            CHANGE_BINS, row_sums(transitions, offsets), "right"
        )
        word_shapes = (
            length_bin * (len(CHANGE_BINS) + 1) + transition_bin
        ) * N_ALPHABETS + alphabets
        shapes = np.where(
            alphabets > 0, word_shapes, last_bytes.astype(np.intp) + N_WORD_SHAPES
        )
        return 2 * shapes + (self._widths > self._lengths), alphabets, last_bytes

    def _runs(self, has_leading_space: np.ndarray, alphabets: np.ndarray) -> np.ndarray:
        """Encode the binned length and alphabet of the non-whitespace run that contains each token."""
        starts = np.flatnonzero(
            has_leading_space | self.breaks | np.roll(self.breaks, 1)
        )
        length_bin = np.searchsorted(
            RUN_BINS, np.add.reduceat(self._lengths[self._ids], starts), "right"
        )
        run_features = length_bin * N_ALPHABETS + np.bitwise_or.reduceat(
            alphabets, starts
        )
        return np.repeat(run_features, np.diff(starts, append=len(has_leading_space)))

    def _file_kinds(self, alphabets: np.ndarray, last_bytes: np.ndarray) -> np.ndarray:
        """Encode whether each token's file is config-like, punctuation-heavy and digit-heavy, one bit each."""
        is_assignment = (last_bytes == ord("=")) | (last_bytes == ord(":"))
        masks = last_bytes == ord("\n"), is_assignment, alphabets == 0, alphabets & 1
        n_newlines, n_assignments, n_punct, n_numeric = (
            row_sums(mask, self.offsets) for mask in masks
        )
        n_tokens = np.diff(self.offsets) - n_newlines
        n_lines = n_newlines - len(PADDING) + 1
        is_config = (n_lines > 2) & (2 * n_assignments > n_lines)
        kinds = (
            is_config
            + 2 * (2 * (n_punct - n_newlines) > n_tokens)
            + 4 * (4 * n_numeric > n_tokens)
        )
        return np.repeat(kinds * N_ALPHABETS, np.diff(self.offsets))
