"""Test the secret detection rules, the CRF tagger and its Viterbi decoder. All credentials here are fake."""

import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import sort_rows, rows
from tillbook.llm.crf import forward_backward, viterbi
from tillbook.llm.queries import read_documents, secret_spans
from tillbook.llm.secret_examples import generate_training_examples
from tillbook.llm.secret_scan import (
    fit_secret_tagger,
    redact_secrets,
    find_rule_spans,
    scan_secrets,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "Token",
    "API_KEY",
    "to\u212aen",
    "ſecret",
    *'= :"',
    "AKIA",
    "0123456789ab",
    "Z9",
    "é😀",
]


def expected_rule_spans(text, group=2):
    matches = [
        (m.span(group), 0, "assign")
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.span(), 1, "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.span(), 2, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return [
        (kind, *span)
        for span, _, kind in sorted(matches, key=lambda match: (match[0][0], match[1]))
    ]


def path_score(path, emissions, transitions):
    return emissions[range(len(path)), path].sum() + sum(
        transitions[tag_pair] for tag_pair in pairwise(path)
    )


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return fit_secret_tagger(read_documents(spark, small_dir))


@pytest.mark.parametrize("length", range(9))
def test_viterbi_finds_highest_scoring_path(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=(length + 2, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    paths = product(range(3), repeat=length)
    best_path = max(
        paths, key=lambda path: path_score((0, *path, 0), emissions, transitions)
    )
    assert tuple(viterbi(emissions[1:-1], transitions)) == best_path


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    paths = list(product(range(3), repeat=4))
    weights = np.exp([path_score(path, emissions, transitions) for path in paths])
    tags = np.eye(3)[np.array(paths)]
    marginals, transition_counts = forward_backward(emissions[:, None], transitions)
    assert marginals[:, 0] == pytest.approx(np.average(tags, axis=0, weights=weights))
    assert transition_counts == pytest.approx(
        np.einsum("p,pta,ptb->ab", weights / weights.sum(), tags[:, :-1], tags[:, 1:])
    )


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "token=", "AKIA0123456789ABCDE"]), max_size=14
    ).map("".join)
)
def test_rule_spans_match_reference_regexes(text):
    assert sorted(find_rule_spans(pa.array([text]))[0]) == sorted(
        expected_rule_spans(text)
    )


def test_tagger_finds_exact_spans_of_held_out_secrets(tagger):
    examples = generate_training_examples(
        [generate_text(seed, 50) for seed in range(100)], 1000, seed=99
    )
    predictions = tagger.tag(pa.array([text for text, _ in examples]))
    true_spans = {(i, *span) for i, (_, spans) in enumerate(examples) for span in spans}
    predicted_spans = {
        (i, span.start, span.end)
        for i, spans in enumerate(predictions)
        for span in spans
    }
    assert len(true_spans & predicted_spans) > 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


@pytest.mark.parametrize(
    "before, secret, after",
    [
        ("é😀 clone with ", "ghp_" + "x7Kq2LmZ9pRt4VbN8sWd1YhC5fJg3AeU6oIk", " today"),
        ("db = postgres://admin:", "Tr0ub4dor93x", "@db.internal.test/app"),
        ("Authorization: Bearer ", "q8Zr2LmX9pKt4VbN7sWd", "\nAccept: all"),
        ("密码是", "q8Zr2LmX9pKt4VbN7sWd1YhC5fJg3AeU", "。"),
    ],
)
def test_tagger_detects_secrets_missed_by_rules(tagger, before, secret, after):
    actual = tagger.find(pa.array([before + secret + after]))
    assert actual == [[("tagged", len(before), len(before + secret))]]


def test_no_false_positives_on_ordinary_text(tagger):
    texts = [
        "The key is under the mat, and the password is required on weekdays from 9:30.",
        "Call +1 (555) 555-0100 or mail ann@mail3.example.com about order 4111222233334444 from 10.0.0.7.",
        "def readFileContents(path):\n    token = None\n    return parse_header_value(path, timeout=30)",
        "Licensed under the Apache License, Version 2.0. See https://www.example.org/licenses/LICENSE-2.0",
    ]
    assert tagger.find(pa.array(texts)) == [[]] * len(texts)


def test_redacts_secrets_and_leaves_edge_case_rows_unchanged(spark, tagger):
    secret_row = (50, f'a token = "{"0a1b" * 8}" and AKIA{"Q7" * 8}.')
    docs_df = documents(spark, [*EDGE_CASE_ROWS, secret_row])
    scanned_df = scan_secrets(docs_df, tagger)
    redacted_df = redact_secrets(docs_df, tagger)
    assert [row.spans for row in scanned_df.collect()] == [[]] * len(EDGE_CASE_ROWS) + [
        expected_rule_spans(secret_row[1])
    ]
    expected = [
        *((*row, 0) for row in EDGE_CASE_ROWS),
        (50, 'a token = "[REDACTED]" and [REDACTED].', 2),
    ]
    assert rows(redacted_df, "doc_id", "text", "n_secrets") == sort_rows(expected)
    assert redact_secrets(redacted_df, tagger).where("n_secrets > 0").isEmpty()
    assert_columns_preserved(scanned_df, "spans")
    assert_columns_preserved(redacted_df)


def test_fits_tagger_on_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        scan_secrets(empty_df, fit_secret_tagger(empty_df, sample_size=200)).collect()
        == []
    )


def test_query_matches_reference_regexes(spark, medium_dir):
    def build_expected_row(text):
        spans = expected_rule_spans(text, group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return *counts, sha256(serialized_spans.encode()).hexdigest(), serialized_spans

    docs = rows(read_documents(spark, medium_dir), "doc_id", "text")
    assert rows(secret_spans(spark, medium_dir)) == [
        (doc_id, *build_expected_row(text)) for doc_id, text in docs
    ]


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    docs_df = documents(spark, [(1, f'é😀 Token = "{"0a1b" * 6}"')])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = rows(
        secret_spans(spark, str(tmp_path)),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert actual == [(1, 0, 1, sha256(b"assign:3:36,hex:12:36").hexdigest())]
