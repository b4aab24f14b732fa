"""Test encoding and decoding against the sentencepiece library."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import get_formatted_plan, rows
from tillbook.llm.queries import (
    PIECE_MODEL,
    piece_round_trip,
    read_documents,
    get_tokenizer_path,
)
from tillbook.llm.sentence_pieces import decode_ids, encode_texts, load_piece_model

FRAGMENTS = [
    " ",
    " " * 7,
    " " * 30,
    "a",
    "aa",
    "the",
    "in",
    "-",
    "--",
    "=",
    ".",
    "\n",
    "\r",
    "▁",
    "<s>",
    "😀",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
IDS = (
    st.sampled_from([0, 1, 2, 35, 259, 28705])
    | st.integers(131, 258)
    | st.integers(0, 31_999)
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == [
        library.encode(text, add_eos=True) for text in texts
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(IDS, min_size=1, max_size=8), min_size=1, max_size=6))
def test_decode_matches_sentencepiece(model, library, id_lists):
    assert model.decode(pa.array(id_lists)) == [library.decode(ids) for ids in id_lists]


@pytest.mark.parametrize(
    "unit", ["a", " ", "-", "abc", generate_text(1, 4000).replace(" ", "")], ids=len
)
def test_encodes_very_long_word(model, library, unit):
    text = unit * (200_001 // len(unit)) + "the"
    assert model.encode(pa.array([text])).to_pylist() == [
        library.encode(text, add_eos=True)
    ]


def test_encodes_consecutive_spaces(model, library):
    texts = [
        " " * length + suffix
        for length in range(150)
        for suffix in ("", "the", "\r", "梦")
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_eos=True
    )


def test_edge_cases_round_trip_without_shuffle(spark, model, library):
    result_df = decode_ids(encode_texts(documents(spark, EDGE_CASE_ROWS), model), model)
    actual = result_df.select("doc_id", "text", "ids", "decoded").collect()
    assert [row[:2] for row in actual] == EDGE_CASE_ROWS
    for _, text, ids, decoded in actual:
        assert (ids, decoded) == (
            library.encode(text or "", add_eos=True),
            (text or "").replace("▁", " "),
        )
    assert_columns_preserved(result_df, "ids", "decoded")
    assert "Exchange" not in get_formatted_plan(result_df)
    assert encode_texts(documents(spark, []), model).collect() == []


def test_handles_invalid_token_ids_and_malformed_utf8(spark, model):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 10**12],)], "ids array<bigint>"
    )
    assert [row.decoded for row in decode_ids(ids_df, model).collect()] == [
        "",
        "",
        " ⁇ " * 3,
    ]
    malformed_df = spark.sql("SELECT cast(x'61ff62' AS string) AS text")
    assert decode_ids(encode_texts(malformed_df, model), model).first().decoded == "a�b"


def test_query_matches_sentencepiece(spark, small_dir, library):
    def build_expected_row(text):
        ids = library.encode(text, add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        return len(ids), *(sha256(value.encode()).hexdigest() for value in hash_inputs)

    docs = rows(read_documents(spark, small_dir), "doc_id", "text")
    assert rows(piece_round_trip(spark, small_dir)) == [
        (doc_id, *build_expected_row(text)) for doc_id, text in docs
    ]
