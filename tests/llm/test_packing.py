"""Test tokenization against `tokenizers`, first-fit bin packing against a linear search, and packing round trips."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows
from tillbook.llm.byte_pairs import TokenEncoder
from tillbook.llm.packing import FirstFitPacker, assemble_sequences, pack_documents
from tillbook.llm.queries import (
    PACKING_TOKENIZER,
    packed_pieces,
    read_documents,
    get_tokenizer_path,
)

FRAGMENTS = [*"  \n\t\u00a0\u3000\x1ca.é", "'s", "12", "<|endoftext|>", "x" * 70]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def validate_sequence_lengths(pieces):
    """Assert that the pieces of each sequence are contiguous and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


def expected_pieces(docs, length):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), length):
            yield doc_id, start, len(ids), ids[start : start + length].tobytes()


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def coders(request):
    return TokenEncoder(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_reference_tokenizer(coders, texts):
    encoder, reference_tokenizer = coders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_packer_selects_first_bin_with_capacity(sizes):
    packer = FirstFitPacker(20)
    bin_usage = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, used in enumerate(bin_usage) if used + size <= 20)
        assert packer.place(size) == (expected_bin, bin_usage[expected_bin])
        bin_usage[expected_bin] += size


@pytest.mark.parametrize("docs", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_token_is_packed_exactly_once(spark, docs):
    pieces = pack_documents(
        documents(spark, docs), get_tokenizer_path(PACKING_TOKENIZER), 1, 128, 200
    ).collect()
    actual = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids) for piece in pieces
    )
    assert actual == Counter(expected_pieces(docs, 128))
    assert all(4 * piece.length == len(piece.ids) for piece in pieces)
    assert max(validate_sequence_lengths(pieces), default=0) <= 128


def test_packing_distributes_duplicates_and_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, ((i, generate_text(i % 3 and i, i % 3 and i % 40)) for i in range(600))
    )
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    baseline_df, repartitioned_df = (
        pack_documents(df, tokenizer_path, 1, 64, 400)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert rows(baseline_df) == rows(repartitioned_df)
    assert (
        len(
            {
                piece.sequence_id >> 32
                for piece in baseline_df.where("doc_id % 3 = 0").collect()
            }
        )
        > 2
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces = [(0, 1, 8, [6, 1]), (0, 0, 9, [1]), (1, 0, 7, [5, 1])]
    pieces_df = spark.createDataFrame(
        [
            (*metadata, len(ids), np.array(ids, "<u4").tobytes())
            for *metadata, ids in pieces
        ],
        "sequence_id long, offset long, doc_id long, length long, ids binary",
    )
    sequences_df = assemble_sequences(pieces_df, 300, sequence_length=6)
    actual = [(unpack_token_ids(ids), *rest) for _, ids, *rest in rows(sequences_df)]
    assert actual == [
        ([1, 6, 1, 300, 300, 300], 3, [9, 8], [0, 1]),
        ([5, 1], 2, [7], [0]),
    ]


def test_query_packs_with_under_one_percent_padding(spark, medium_dir):
    pieces = packed_pieces(spark, medium_dir).collect()
    expected = expected_pieces(
        rows(read_documents(spark, medium_dir), "doc_id", "text"), 2048
    )
    actual = sorted(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids_crc32)
        for piece in pieces
    )
    assert actual == [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]
    assert (
        0.99 * 2048
        < np.mean(validate_sequence_lengths(pieces))
        <= max(validate_sequence_lengths(pieces))
        == 2048
    )
