"""Tokenize text using a Hugging Face `tokenizers` file, encoding each distinct word once per batch."""

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tillbook.llm import arrays

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in byte-level vocabularies. The rest map to code points starting at U+0100.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Possible leading bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"
SHORT_WORD_BYTES = 128


class TokenEncoder:
    """Batch encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`.

    Plain byte-level BPE never merges across a space that precedes a non-whitespace character, so each distinct
    word only needs to be encoded once. Short words use tiktoken, which applies the same merges several times
    faster. Other tokenizer types fall back to encoding whole texts. Output is never truncated or padded.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self._special = [token["content"] for token in definition["added_tokens"]]
        self._by_words = _is_plain_byte_level(definition)
        self.vocabulary_size = Tokenizer.from_str(self._definition).get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `texts` and their row offsets."""
        data, offsets = arrays.flatten_bytes(texts)
        can_start_word = ~np.isin(
            np.arange(256),
            [*WHITESPACE_LEAD_BYTES, *(text.encode()[0] for text in self._special)],
        )
        starts_word = np.append(
            False,
            can_start_word[np.roll(data, -1)] & (data == ord(" ")) & self._by_words,
        )
        starts_word[offsets] = False
        words = arrays.split_before(data, offsets, starts_word[1:])
        data, offsets = arrays.join_pieces(
            self._encode_words(words.distinct), words.ids, words.offsets
        )
        return data.view(np.uint32), offsets // 4

    def _encode_words(self, words: pa.Array) -> pa.Array:
        fast_path = pc.and_(
            pc.less_equal(pc.binary_length(words), SHORT_WORD_BYTES), self._by_words
        )
        for special_token in self._special:
            fast_path = pc.and_not(fast_path, pc.match_substring(words, special_token))
        token_ids = [
            (
                self._merger.encode_ordinary(word)
                if use_tiktoken
                else self._encode_whole(word)
            )
            for word, use_tiktoken in zip(
                *(
                    values.to_numpy(zero_copy_only=False)
                    for values in (words, fast_path)
                )
            )
        ]
        offsets = arrays.counts_to_offsets(np.fromiter(map(len, token_ids), np.int64))
        return arrays.to_binary_array(
            np.fromiter(chain.from_iterable(token_ids), np.uint32), offsets
        )

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)), 0x100)
        )
        vocabulary = json.loads(self._definition)["model"]["vocab"]
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        return tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with no extra options and token ids in merge order."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        *(
            " " in token["content"] or not token["content"].isascii()
            for token in added_tokens
        ),
    ]
    if (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE") or any(
        unsupported_options
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))
