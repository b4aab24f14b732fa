"""Repetition quality filters: measure the fraction of a text covered by duplicate lines and word n-grams.

N-gram hashes are rolling hashes, each extended from the hash of its (n-1)-gram prefix. An n-gram can only repeat
if its prefix does, so each length checks fewer positions than the previous one.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.columns import any_of
from tillbook.llm import arrays
from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    EncodedPieces,
    mix64,
    offsets_to_row_indices,
    row_sums,
    run_starts,
)
from tillbook.llm.columns import sanitized_text, with_computed_columns

# Maximum fraction of a text that each type of repetition may cover (Rae et al., 2021, table A1).
LIMITS = {
    "dup_line_share": 0.20,
    "top_2gram_share": 0.20,
    "top_3gram_share": 0.18,
    "top_4gram_share": 0.16,
    "dup_5gram_share": 0.15,
    "dup_6gram_share": 0.14,
    "dup_7gram_share": 0.13,
    "dup_8gram_share": 0.12,
    "dup_9gram_share": 0.11,
    "dup_10gram_share": 0.10,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW, LONGEST_NGRAM = 5, 10
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# True for the leading byte of every non-whitespace character.
STARTS_WORD_CHAR = ~np.isin(np.arange(256), [*b" \t\n\v\f\r", *range(0x80, 0xC0)])


def measure_repetition(docs: DataFrame) -> DataFrame:
    """Add repetition metrics computed over the full `text`. Words are split on ASCII whitespace.

        n_words, word_chars   number of words and their total length in code points
        n_symbols             number of characters in the set #*$%&|<>
        n_dup_lines           number of non-blank lines that duplicate an earlier line
        n_repeat_words        number of words in repeated five-word windows, including the first occurrence
        dup_line_share        fraction of `word_chars` in lines that duplicate an earlier line
        dup_Ngram_share       fraction in n-grams that duplicate an earlier one, for 5 to 10 words
        top_Ngram_share       largest fraction in the repeats of a single n-gram, for 2 to 4 words

    Fractions exclude first occurrences, so they measure how much of the text is redundant. All metrics are 0 for
    null or empty text. Rows are processed independently, in memory proportional to their length, with no shuffle.
    """
    ddl = ", ".join(
        [
            *(f"{name} bigint" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in LIMITS),
        ]
    )
    return with_computed_columns(docs, sanitized_text(), _compute_metrics, ddl)


def flag_repetition(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    limits: Mapping[str, float] = LIMITS,
) -> DataFrame:
    """Add the `measure_repetition` columns and two boolean flags.

    `base_failed` is true for texts with too few words (including null and empty texts) or too many words in
    repeated windows. `kept` is true for all other texts, unless a fraction exceeds its limit. Limits are inclusive.
    """
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    exceeded = (col(metric) > limit for metric, limit in limits.items())
    return measure_repetition(docs).withColumns(
        {"base_failed": failed, "kept": ~any_of([failed, *exceeded])}
    )


def _compute_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = arrays.split_words(texts)
    doc_idx = offsets_to_row_indices(words.offsets)
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.ids]
    char_offsets = arrays.counts_to_offsets(lengths)
    data, byte_offsets = arrays.flatten_bytes(texts)
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(char_offsets[words.offsets]),
        "n_symbols": row_sums(IS_SYMBOL[data], byte_offsets),
    }
    metrics["n_dup_lines"], metrics["dup_line_share"] = _count_duplicate_lines(texts)

    def compute_coverage(
        starts: np.ndarray, n: int, prefix_sums: np.ndarray
    ) -> np.ndarray:
        starts = np.sort(starts)
        ends = np.minimum(starts + n, np.append(starts[1:], len(doc_idx)))
        return row_sums(
            prefix_sums[ends] - prefix_sums[starts],
            np.searchsorted(starts, words.offsets),
        )

    for n, starts, is_first in _find_repeated_ngrams(words, doc_idx):
        if n == WINDOW:
            metrics["n_repeat_words"] = compute_coverage(
                starts, n, np.arange(len(doc_idx) + 1)
            )
        if n >= WINDOW:
            metrics[f"dup_{n}gram_share"] = compute_coverage(
                starts[~is_first], n, char_offsets
            )
        else:
            # Skip words that overlap the previous repeat to avoid double counting.
            clipped_starts = np.where(
                np.roll(is_first, 1), starts, np.maximum(starts, np.roll(starts, 1) + n)
            )
            added_chars = (
                char_offsets[starts + n] - char_offsets[clipped_starts]
            ) * ~is_first
            max_chars = metrics[f"top_{n}gram_share"] = np.zeros(len(texts), np.int64)
            np.maximum.at(
                max_chars,
                doc_idx[starts[is_first]],
                np.add.reduceat(added_chars, np.flatnonzero(is_first)),
            )
    total_chars = np.maximum(metrics["word_chars"], 1)
    return [
        *(metrics[name] for name in COUNT_COLUMNS),
        *(metrics[name] / total_chars for name in LIMITS),
    ]


def _find_repeated_ngrams(
    words: EncodedPieces, doc_idx: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start positions, first-occurrence mask) for the n-grams repeated within a text, for each n from 2.

    Occurrences of the same n-gram are contiguous and sorted by position.
    """
    word_hashes = mix64(words.ids.astype(np.uint64) + GOLDEN_GAMMA)
    starts = np.arange(len(doc_idx))
    text_ends = words.offsets[1:][doc_idx]
    hashes = mix64(doc_idx.astype(np.uint64)) * GOLDEN_GAMMA + word_hashes
    for n in range(2, LONGEST_NGRAM + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + n - 1]
        order = np.argsort(hashes)
        is_first = run_starts(hashes[order])
        order = order[~(is_first & np.roll(is_first, -1))]
        is_first = run_starts(hashes[order])
        order = order[np.argsort(np.cumsum(is_first) * len(doc_idx) + starts[order])]
        starts, hashes = starts[order], hashes[order]
        yield n, starts, is_first


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that duplicate an earlier line and the word characters they contain."""
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    encoded = lines.flatten().dictionary_encode()
    data, byte_offsets = arrays.flatten_bytes(encoded.dictionary)
    ids = encoded.indices.to_numpy()
    repeated_chars = row_sums(STARTS_WORD_CHAR[data], byte_offsets)[ids]
    repeated_chars[
        np.unique(offsets_to_row_indices(offsets) * len(ids) + ids, return_index=True)[
            1
        ]
    ] = 0
    return row_sums(repeated_chars > 0, offsets), row_sums(repeated_chars, offsets)
