"""Test the bit-parallel edit distance and the edit-distance join against a brute-force pairwise comparison."""

import string
import unicodedata
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, levenshtein, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import sort_rows, get_formatted_plan, rows
from tillbook.llm import line_dedup
from tillbook.llm.edit_distance import bigram_parity, may_be_within_edits, within_edits
from tillbook.llm.line_dedup import drop_duplicate_lines
from tillbook.llm.queries import deduplicated_lines, read_documents


def is_within_edit_distance(left, right, edits):
    if abs(len(left) - len(right)) > edits:
        return False
    pos = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    steps = (1, 1), (1, 0), (0, 1)
    return pos is None or any(
        is_within_edit_distance(left[pos + a :], right[pos + b :], edits - 1)
        for a, b in steps
    )


def is_exempt(line):
    return all(
        c.isspace() or c in string.punctuation or unicodedata.category(c)[0] == "P"
        for c in line
    )


def brute_force_dedup(docs, edits=2):
    seen = set()
    for doc_id, text in sorted(docs):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            is_near_duplicate = any(
                is_within_edit_distance(
                    line, prev, min(edits, len(line) // 10, len(prev) // 10)
                )
                for prev in seen
            )
            if is_exempt(line) or not (line in seen or is_near_duplicate):
                retained_lines.append(line)
            if not is_exempt(line):
                seen.add(line)
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def apply_random_edits(text, edits, rng):
    for _ in range(edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein(spark, edits):
    rng = Random(edits)
    texts = ("".join(rng.choices("ab😀", k=rng.randint(0, 90))) for _ in range(2000))
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, 2 * edits + 2), rng))
        for text in [*texts, *[""] * 20]
    ]
    left, right = F.col("a"), F.col("b")
    sketches = (bigram_parity(concat(col, lit(".."))) for col in (left, right))
    expected = levenshtein(left, right) <= edits
    predicates = (
        expected,
        within_edits(left, right, edits),
        may_be_within_edits(*sketches, edits),
    )
    outcomes = set(
        spark.createDataFrame(pairs, "a string, b string").select(*predicates).collect()
    )
    assert {outcome[:2] for outcome in outcomes} == {(True, True), (False, False)}
    assert (True, True, False) not in outcomes


@pytest.mark.parametrize("edits, tile_size", [(1, 512), (2, 8), (3, 512)])
def test_removes_near_duplicates_across_line_lengths_and_tile_sizes(
    spark, edits, tile_size
):
    rng = Random(edits)
    originals = [
        generate_text(length, 40)[:length]
        for length in (9, 30, 32, 33, 39, 40, 47, 48, 55, 56, 64, 80)
    ]
    lines = [
        apply_random_edits(rng.choice(originals), rng.randint(1, 2 * edits + 2), rng)
        for _ in range(700)
    ]
    docs = [
        (50 - i, "\n".join([*lines[i::100], "", "a footer on every page"]))
        for i in range(100)
    ]
    deduped_df = drop_duplicate_lines(
        documents(spark, docs), edits, tile_size=tile_size
    )
    assert rows(deduped_df, "doc_id", "text", "n_lines", "n_removed") == list(
        brute_force_dedup(docs, edits)
    )


def test_edit_threshold_scales_with_shorter_line_length(spark):
    rng = Random(0)
    originals = [generate_text(seed, 40)[: 8 + seed % 32] for seed in range(800)]
    pairs = [
        rng.sample([line, apply_random_edits(line, rng.randint(1, 3), rng)], 2)
        for line in originals
    ]
    # The typos are intentional test data.
    manual_cases = [
        ("Chapter 1", "Chapter 2", 0),
        ("Read more.", "Read more!", 1),
        ("Share this article", "Share that article", 0),
        ("All rights reserved", "All rights reserved.", 1),
        ("Skip to the content.", "Skip to the content", 1),
        ("Sign up for our news", "Sign-up for our new5", 1),
    ]
    docs = list(enumerate("\n".join(pair[:2]) for pair in [*manual_cases, *pairs]))
    actual = rows(
        drop_duplicate_lines(documents(spark, docs)),
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
    )
    assert [row[-1] for row in actual[: len(manual_cases)]] == [
        case[-1] for case in manual_cases
    ]
    assert actual == list(brute_force_dedup(docs))


def test_keeps_short_footer_only_in_first_document(spark):
    footer = ["Top", "Read on.", "7", "梦", "😀", "  (é)"]
    exempt_lines = ["", " \t\u00a0\r", "}", "});", "…»", "|------|------|"]
    bodies = {
        doc_id: [generate_text(doc_id, 20), *exempt_lines] for doc_id in range(40)
    }
    docs = [(doc_id, "\n".join([*body, *footer])) for doc_id, body in bodies.items()]
    expected = [
        (*docs[0], 0),
        *(
            (doc_id, "\n".join(body), len(footer))
            for doc_id, body in bodies.items()
            if doc_id
        ),
    ]
    assert (
        rows(
            drop_duplicate_lines(documents(spark, docs)), "doc_id", "text", "n_removed"
        )
        == expected
    )


def test_handles_edge_cases_without_udfs_or_cross_joins(spark, monkeypatch):
    plans, finish_step = [], line_dedup.finish_step
    monkeypatch.setattr(
        line_dedup,
        "finish_step",
        lambda df: plans.append(get_formatted_plan(df)) or finish_step(df),
    )
    deduped_df = drop_duplicate_lines(
        documents(spark, [*EDGE_CASE_ROWS, (None, "y" + "x" * 99_999 + "z\nend")])
    )
    expected = [
        *(
            (doc_id, "" if doc_id == 8 else text, int(doc_id == 8))
            for doc_id, text in EDGE_CASE_ROWS
        ),
        (None, "end", 1),
    ]
    assert rows(deduped_df, "doc_id", "text", "n_removed") == sort_rows(expected)
    assert_columns_preserved(deduped_df, "n_removed")
    for slow_op in ("Python", "Arrow", "Cartesian", "NestedLoop"):
        assert slow_op not in "".join([*plans, get_formatted_plan(deduped_df)]).replace(
            "applySchemaToPythonRDD", ""
        )


def test_empty_input(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_dedup(
        rows(read_documents(spark, small_dir), "doc_id", "text")
    )
    assert rows(deduplicated_lines(spark, small_dir)) == list(expected)
