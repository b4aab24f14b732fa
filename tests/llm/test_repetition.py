"""Test the repetition metrics against a set-based brute-force implementation."""

import re
from collections import defaultdict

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
from tests.support import get_formatted_plan, rows
from tillbook.llm import repetition
from tillbook.llm.queries import read_documents, repetition_verdicts
from tillbook.llm.repetition import COUNT_COLUMNS, LIMITS, flag_repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FRAGMENTS = [
    "a ",
    "a ",
    "bé ",
    "a b c d e ",
    "\n",
    "\r",
    "\u00a0",
    "\x1c",
    "#|",
    "\t",
    "😀",
]


def brute_force(text):
    words = WORD.findall(text)
    lines = text.split("\n")
    total_chars = sum(map(len, words))
    repeated_lines = [
        line
        for i, line in enumerate(lines)
        if WORD.search(line) and lines.index(line) < i
    ]
    repeated_char_counts = [
        sum(len(word) for line in repeated_lines for word in WORD.findall(line))
    ]
    for n in range(2, 11):
        spans_by_ngram = defaultdict(list)
        for pos in range(len(words) - n + 1):
            spans_by_ngram[tuple(words[pos : pos + n])].append(range(pos, pos + n))
        repeated_spans = [spans for spans in spans_by_ngram.values() if len(spans) > 1]
        if n == 5:
            n_repeated_5gram_words = len(
                {pos for spans in repeated_spans for span in spans for pos in span}
            )
        repeat_positions = [set().union(*spans[1:]) for spans in repeated_spans]
        groups = repeat_positions if n < 5 else [set().union(*repeat_positions)]
        repeated_char_counts.append(
            max((sum(len(words[pos]) for pos in group) for group in groups), default=0)
        )
    counts = (
        len(words),
        total_chars,
        len(re.findall("[#*$%&|<>]", text)),
        len(repeated_lines),
        n_repeated_5gram_words,
    )
    return *counts, *(n_chars / max(total_chars, 1) for n_chars in repeated_char_counts)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_metrics_match_brute_force(texts):
    assert list(zip(*repetition._compute_metrics(pa.array(texts)))) == list(
        map(brute_force, texts)
    )


def test_handles_edge_cases_without_shuffle(spark):
    flagged_df = flag_repetition(documents(spark, EDGE_CASE_ROWS))
    assert flagged_df.select(*COUNT_COLUMNS, *LIMITS).collect() == [
        brute_force(text or "") for _, text in EDGE_CASE_ROWS
    ]
    assert rows(flagged_df.where("kept"), "doc_id") == [(5,), (7,), (7,), (8,), (9,)]
    assert_columns_preserved(flagged_df, "kept", "n_words")
    assert "Exchange" not in get_formatted_plan(flagged_df)
    assert get_formatted_plan(flagged_df.where("kept")).count(") ArrowEvalPython") == 1
    assert flag_repetition(documents(spark, [])).collect() == []


def test_flags_at_threshold_boundaries(spark):
    def make_text_with_repeated_5gram(n_words):
        return " ".join(
            ["a b c d e", *(f"word{i}" for i in range(n_words - 10)), "a b c d e"]
        )

    cases = {
        generate_text(1, 9): (True, False),
        generate_text(1, 10): (False, True),
        make_text_with_repeated_5gram(49): (True, False),
        make_text_with_repeated_5gram(50): (False, True),
        " ".join(f"buy now {i}" for i in range(20)): (False, False),
        "\n".join(f"Advertisement\n{generate_text(seed, 5)}" for seed in range(9)): (
            False,
            False,
        ),
    }
    flagged_df = flag_repetition(documents(spark, enumerate(cases)))
    assert flagged_df.select("base_failed", "kept").collect() == list(cases.values())


def test_query_matches_brute_force(spark, small_dir):
    docs = rows(read_documents(spark, small_dir), "doc_id", "text")
    actual = rows(
        repetition_verdicts(spark, small_dir), "doc_id", *COUNT_COLUMNS, *LIMITS
    )
    assert actual == [
        pytest.approx((doc_id, *brute_force(text))) for doc_id, text in docs
    ]
