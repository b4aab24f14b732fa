"""Vectorized SentencePiece encoding and decoding that matches the output of the sentencepiece library.

The distinct words of a batch are stored in one flat symbol array. Each pass finds every word's best-ranked pair
with a segmented minimum, merges its leftmost occurrences in all words at once and compacts the array, until no
mergeable pairs remain. The library is only used to load the model file; executors do not need it.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tillbook.llm import arrays
from tillbook.llm.arrays import (
    expand_counts,
    counts_to_offsets,
    run_starts,
    distance_since_mark,
)
from tillbook.llm.columns import LARGE_CHUNK_SIZE, sanitized_text, with_computed_columns

IDS_DDL = "ids array<int>"
SPACE_MARK = "▁"
SPACE = ord(" ")
NO_RANK = np.iinfo(np.int32).max
# Python escapes each invalid UTF-8 byte as a surrogate. Map each one to U+FFFD when decoding.
BROKEN_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)
# Detects unsupported models: those that normalize text or are not BPE with byte fallback encode it differently.
PROBE_TEXT = (
    "  Unbelievably ﬁne\ttokenization of 12.5 straße\n\U000e0041" + " " * 200 + "end "
)


def encode_texts(docs: DataFrame, model: "PieceModel") -> DataFrame:
    """Add an `ids` column with the piece ids of the full `text` plus the EOS id. Null or empty text gets only EOS.

    Rows are encoded independently, in memory proportional to their length, with no shuffle.
    """
    return with_computed_columns(
        docs,
        sanitized_text(),
        lambda texts: [model.encode(texts)],
        IDS_DDL,
        LARGE_CHUNK_SIZE,
    )


def decode_ids(df: DataFrame, model: "PieceModel") -> DataFrame:
    """Decode `ids` into a `decoded` column. Null lists are treated as empty, null or out-of-range ids as unknown."""
    ids = col("ids").cast("array<bigint>")
    return with_computed_columns(
        df, ids, lambda id_lists: [model.decode(id_lists)], "decoded string"
    )


def round_trip(docs: DataFrame, model: "PieceModel") -> DataFrame:
    """Apply the equivalent of `encode_texts` followed by `decode_ids` in one pass through the Python worker."""

    def encode_decode(texts: pa.Array) -> list:
        ids = model.encode(texts)
        return [ids, model.decode(ids)]

    return with_computed_columns(
        docs,
        sanitized_text(),
        encode_decode,
        f"{IDS_DDL}, decoded string",
        LARGE_CHUNK_SIZE,
    )


def load_piece_model(path: str) -> "PieceModel":
    """Load a BPE model with byte fallback and no normalization. Raise ValueError for other model types."""
    sp = SentencePieceProcessor(model_file=path)
    surfaces = []
    vocab = {}
    byte_ids = np.zeros(256, np.int32)
    for piece_id, piece in enumerate(sp.id_to_piece(list(range(len(sp))))):
        if sp.is_byte(piece_id):
            surfaces.append(bytes([int(piece[1:-1], 16)]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif sp.is_control(piece_id) or sp.is_unknown(piece_id):
            surfaces.append(sp.decode([piece_id]).encode())
        else:
            surfaces.append(piece.replace(SPACE_MARK, " ").encode())
            vocab[surfaces[-1].decode()] = piece_id
    merges = {
        vocab[piece[:split]] << 32 | vocab[piece[split:]]: piece_id
        for piece, piece_id in vocab.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    }
    ranks = np.unique(
        np.negative(sp.get_score(list(range(len(sp))))), return_inverse=True
    )[1]
    model = PieceModel(
        surfaces=pa.array([*surfaces, b""], pa.large_binary()),
        characters=np.array(
            sorted((ord(piece), n) for piece, n in vocab.items() if len(piece) == 1)
        ).T,
        joinable=pd.Index(
            [ord(a) << 32 | ord(b) for piece in vocab for a, b in pairwise(piece)]
        ).unique(),
        pairs=pd.Index(list(merges)),
        merged=np.array([*merges.values(), len(surfaces)], np.int32),
        ranks=np.append(ranks, NO_RANK).astype(np.int32),
        byte_ids=byte_ids,
        longest_blank=max(
            (len(piece) for piece in vocab if not piece.strip(" ")), default=1
        ),
        unknown_id=sp.unk_id(),
        end_id=sp.eos_id(),
    )
    spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
    if spans_words or model.encode(pa.array([PROBE_TEXT])).to_pylist() != [
        sp.encode(PROBE_TEXT, add_eos=True)
    ]:
        raise ValueError(
            f"{path} is not a word-bound BPE model with byte fallback and no normalization."
        )
    return model


@dataclass(frozen=True)
class PieceModel:
    """An array-backed BPE vocabulary. The id after the last piece is a "no piece" sentinel with the worst rank.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point offset past the sentinel.
    Pairs of symbols or code points are packed into one 64-bit lookup key.
    """

    surfaces: pa.Array
    characters: np.ndarray
    joinable: pd.Index
    pairs: pd.Index
    merged: np.ndarray
    ranks: np.ndarray
    byte_ids: np.ndarray
    longest_blank: int
    unknown_id: int
    end_id: int

    def encode(self, texts: pa.Array) -> pa.Array:
        prefixed = arrays.wrap_texts(
            pc.replace_substring(texts, SPACE_MARK, " "), " ", ""
        )
        data, offsets = arrays.flatten_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_space = data == SPACE
        words = arrays.split_before(data, offsets, is_space & run_starts(is_space))
        data, offsets = arrays.join_pieces(
            self._encode_words(words.distinct), words.ids, words.offsets
        )
        ids, offsets = data.view(np.int32), offsets // 4
        return arrays.to_list_array(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        ids, offsets = arrays.flatten_lists(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces) - 1), ids, self.unknown_id
        ).astype(np.int32)
        data, bounds = arrays.flatten_bytes(self.surfaces.take(ids))
        starts = bounds[offsets[:-1]]
        ends = bounds[offsets[1:]]
        # Strip the dummy prefix space added during encoding, but only if it comes from a normal piece.
        non_empty = np.flatnonzero(starts < ends)
        first_ids = ids[np.searchsorted(bounds, starts[non_empty], "right") - 1]
        is_normal = ~np.isin(first_ids, [self.unknown_id, self.byte_ids[SPACE]])
        starts[non_empty] += is_normal & (data[starts[non_empty]] == SPACE)
        # Control ids decode to nothing, but the bytes on either side must not combine into one character.
        controls = bounds[:-1][np.diff(bounds) == 0]
        control_ranges = zip(
            np.searchsorted(controls, starts, "right"), np.searchsorted(controls, ends)
        )
        rows = (
            [start, *controls[low:high], end]
            for start, end, (low, high) in zip(starts, ends, control_ranges)
        )
        return [
            "".join(_decode_utf8(data[a:b].tobytes()) for a, b in pairwise(splits))
            for splits in rows
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word and pack its piece ids into one binary value."""
        code_points, offsets = arrays.code_points(words)
        code_points = code_points.astype(np.int64)
        vocab_chars, piece_ids = self.characters
        lookup = np.arange(
            max(code_points.max(initial=0), vocab_chars[-1]) + 1, dtype=np.int32
        ) + len(self.surfaces)
        lookup[vocab_chars] = piece_ids
        symbols = self._merge(
            lookup[code_points],
            np.cumsum(self._boundaries(code_points, offsets), dtype=np.int32),
        )
        positions = np.flatnonzero(symbols >= 0)
        ids, counts = self._spell_out(symbols[positions])
        return arrays.to_binary_array(
            ids, counts_to_offsets(counts)[np.searchsorted(positions, offsets)]
        )

    def _boundaries(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the characters guaranteed to start a piece, used to split long words.

        Space-only pieces share one rank, so a run of spaces merges only one step per pass. Away from its end, a run
        always merges into the longest such piece, so it is pre-split at multiples of that length.
        """
        is_start = (
            self.joinable.get_indexer(np.roll(code_points, 1) << 32 | code_points) < 0
        )
        is_start[offsets[:-1]] = True
        n_spaces = arrays.row_sums(code_points == SPACE, offsets)
        word_idx, chunk_idx = expand_counts(
            np.maximum(n_spaces // self.longest_blank - 2, 0)
        )
        is_start[offsets[word_idx] + chunk_idx * self.longest_blank] = True
        return is_start

    def _merge(self, symbols: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Apply BPE merges. Return each final symbol at the position of its first character, and -1 elsewhere."""
        result = np.full_like(symbols, -1)
        positions = np.arange(len(symbols), dtype=np.int32)
        candidates = self._offer(
            symbols, np.roll(symbols, -1), ~np.roll(run_starts(word_idx), -1)
        )
        while len(symbols):
            bounds = np.append(np.flatnonzero(run_starts(word_idx)), len(word_idx))
            rank = self.ranks[candidates]
            best_rank = np.repeat(
                np.minimum.reduceat(rank, bounds[:-1]), np.diff(bounds)
            )
            is_active = best_rank != NO_RANK
            done = np.flatnonzero(~is_active)
            result[positions[done]] = symbols[done]
            merge_idx = self._leftmost(
                np.flatnonzero(is_active & (rank == best_rank)),
                symbols,
                word_idx,
                candidates,
            )
            symbols[merge_idx], candidates[merge_idx], is_active[merge_idx + 1] = (
                candidates[merge_idx],
                -1,
                False,
            )
            keep = np.flatnonzero(is_active)
            symbols = symbols[keep]
            word_idx = word_idx[keep]
            positions = positions[keep]
            candidates = candidates[keep]
            changed = np.flatnonzero((candidates < 0) | np.roll(candidates < 0, -1))
            next_idx = np.minimum(changed + 1, len(word_idx) - 1)
            same_word = (word_idx[changed] == word_idx[next_idx]) & (changed < next_idx)
            candidates[changed] = self._offer(
                symbols[changed], symbols[next_idx], same_word
            )
        return result

    def _leftmost(
        self,
        merge_idx: np.ndarray,
        symbols: np.ndarray,
        word_idx: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Select the best-ranked pairs that sequential left-to-right BPE would merge before any other pair.

        Takes every other pair where they overlap, and stops after the first merge in a word that creates a
        candidate of equal or better rank.
        """
        merge_idx = merge_idx[
            distance_since_mark(np.diff(merge_idx, prepend=-2) > 1) % 2 == 0
        ]
        is_first_in_word = run_starts(word_idx[merge_idx])
        non_last = np.flatnonzero(~np.roll(is_first_in_word, -1))
        curr = merge_idx[non_last]
        prev = merge_idx[non_last - 1]
        left = np.where(prev == curr - 2, candidates[prev], symbols[curr - 1])
        left_merge = self._offer(
            left, candidates[curr], (word_idx[curr - 1] == word_idx[curr]) & (curr > 0)
        )
        right_merge = self._offer(candidates[curr], symbols[curr + 2], True)
        is_cutoff = np.zeros(len(merge_idx), bool)
        is_cutoff[non_last + 1] = (
            self.ranks[[left_merge, right_merge]].min(axis=0)
            <= self.ranks[candidates[curr]]
        )
        return merge_idx[
            distance_since_mark(is_cutoff | is_first_in_word)
            == distance_since_mark(is_first_in_word)
        ]

    def _offer(
        self, left: np.ndarray, right: np.ndarray, same_word: np.ndarray | bool
    ) -> np.ndarray:
        """Look up the merged piece id for each symbol pair, or the sentinel if the pair cannot merge."""
        pair_idx = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return self.merged[np.where(same_word, pair_idx, -1)]

    def _spell_out(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply UTF-8 byte fallback to out-of-vocabulary characters. Return the ids and the id count per symbol."""
        code_points = symbols - len(self.surfaces)
        counts = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        fallback_bytes = (
            code_points[code_points >= 0]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids = np.repeat(symbols, counts).astype(np.int32)
        ids[ids >= len(self.surfaces)] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return ids, counts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(BROKEN_BYTES)
