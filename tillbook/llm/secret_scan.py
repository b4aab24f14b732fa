"""Credential detection and redaction.

Three regex rules detect the most common kinds. A conditional random field (CRF) then assigns every token a BIO
tag (begin, inside, outside) to catch what the rules miss: vendor tokens, passwords in URLs or prose, and values
that extend beyond a rule's allowed character set.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    struct,
    substring,
)

from tillbook.llm.columns import unpack, sanitized_text, with_computed_columns
from tillbook.llm.crf import Chain
from tillbook.llm.sampling import collect_sample, uniform
from tillbook.llm.secret_examples import Example, generate_training_examples
from tillbook.llm.secret_features import Tokens

# Maps each kind to (regex whose capture group is the secret, minimum length of that group).
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"
OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
MIN_WORD_COUNT = 20
SPANS_DDL = "spans array<struct<kind: string, start: bigint, end: bigint>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretTagger:
    vocabulary: pa.Array
    chain: Chain

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "SecretTagger":
        """Train a tagger on texts labelled with the (start, end) spans of their secrets."""
        tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))
        _, starts, ends = tokens.places(np.arange(len(tokens.breaks)))
        tags = np.full(len(starts), OUTSIDE)
        for (_, spans), first, stop in zip(
            examples, tokens.offsets, tokens.offsets[1:]
        ):
            for start, end in spans:
                span_tokens = first + np.flatnonzero(
                    (starts[first:stop] < end) & (ends[first:stop] > start)
                )
                tags[span_tokens], tags[span_tokens[:1]] = INSIDE, BEGIN
        tags[tokens.breaks] = OUTSIDE
        vocabulary = tokens.frequent_words(MIN_WORD_COUNT)
        sizes, values = zip(*tokens.templates(vocabulary))
        return cls(vocabulary, Chain.fit(values, sizes, tokens.breaks, tags, len(TAGS)))

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        tokens = Tokens(texts)
        tags = self.chain.decode(
            (values for _, values in tokens.templates(self.vocabulary)), tokens.breaks
        )
        is_span_start = (tags == BEGIN) | (
            (tags == INSIDE) & (np.roll(tags, 1) == OUTSIDE)
        )
        is_span_end = (tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)
        rows, starts, ends = tokens.places(
            np.stack([np.flatnonzero(is_span_start), np.flatnonzero(is_span_end)])
        )
        spans_by_row = [[] for _ in range(len(texts))]
        for row, start, end in zip(
            rows[0].tolist(), starts[0].tolist(), ends[1].tolist()
        ):
            spans_by_row[row].append(Span(TAGGED, start, end))
        return spans_by_row

    def find(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        return list(
            map(_merge_spans, find_rule_spans(texts, whole_matches), self.tag(texts))
        )


def fit_secret_tagger(
    docs: DataFrame, sample_size: int = 4000, excerpt_length: int = 80
) -> SecretTagger:
    """Fit a tagger for this corpus on the driver, using `sample_size` examples with synthetic secrets.

    Each example uses at most `excerpt_length` characters from a random offset in a `text`. Sampling is hash-based,
    so the same input gives the same model. Null texts are treated as empty, and empty input still gives a tagger.
    """
    texts_df = docs.select("doc_id", sanitized_text().alias("text"))
    key_cols = ("doc_id", "text")
    start = (
        uniform("start", *key_cols) * greatest(length("text") - excerpt_length, lit(0))
    ).cast("int")
    random_rank = uniform("turn", *key_cols) * docs.count()
    excerpt = substring("text", start + 1, excerpt_length)
    excerpts = [
        row.excerpt
        for row in collect_sample(
            texts_df, random_rank, sample_size, excerpt.alias("excerpt")
        )
    ]
    clean = [
        text
        for text, spans in zip(
            excerpts, find_rule_spans(pa.array(excerpts, pa.string()))
        )
        if not spans
    ]
    return SecretTagger.fit(generate_training_examples(clean, sample_size))


def scan_secrets(
    docs: DataFrame, tagger: SecretTagger, whole_matches: bool = False
) -> DataFrame:
    """Add a `spans` column with the secrets in the full `text`: kind, start and exclusive end in code points.

    Spans are sorted by start, then by kind: assign, access, hex, tagged. All rule spans are kept, even where kinds
    overlap; a tagged span is added unless a rule span contains it. Null or empty text has no spans. Rows are
    scanned independently, in memory proportional to their length, with no shuffle.

    An assignment's span covers only its value. With `whole_matches`, it starts at the preceding key name.
    """
    return with_computed_columns(
        docs,
        sanitized_text(),
        lambda texts: [tagger.find(texts, whole_matches)],
        SPANS_DDL,
    )


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans that `scan_secrets` detects with `marker`, and add the replacement count as `n_secrets`.

    Adjacent or overlapping spans share one marker. Texts without secrets, including nulls, are left unchanged.
    """

    def redact(texts: pa.Array) -> list[list]:
        redacted = [None] * len(texts)
        counts = [0] * len(texts)
        for row, spans in enumerate(tagger.find(texts)):
            if spans:
                segments = _split_around_spans(texts[row].as_py(), spans)
                redacted[row], counts[row] = marker.join(segments), len(segments) - 1
        return [redacted, counts]

    packed_df = docs.select(struct("*").alias("row"), "text")
    scanned_df = with_computed_columns(
        packed_df, sanitized_text(), redact, "redacted string, n_secrets bigint"
    )
    return unpack(
        scanned_df, text=coalesce("redacted", "row.text"), n_secrets=col("n_secrets")
    )


def find_rule_spans(texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
    """Return each rule's leftmost non-overlapping matches, excluding those below its minimum length."""
    spans_by_row = [[] for _ in range(len(texts))]
    group = 0 if whole_matches else 1
    for kind, (pattern, min_length) in RULES.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans_by_row[row] += (
                Span(kind, *match.span(group))
                for match in matches
                if len(match[1]) >= min_length
            )
    return spans_by_row


def _merge_spans(by_rule: list[Span], tagged: list[Span]) -> list[Span]:
    spans, max_end = [], 0
    for span in sorted(by_rule + tagged, key=lambda span: span.start):
        if span.kind != TAGGED or span.end > max_end:
            spans.append(span)
        max_end = max(max_end, span.end)
    return spans


def _split_around_spans(text: str, spans: Sequence[Span]) -> list[str]:
    """Return the text segments before, between and after the spans."""
    segments, max_end = [], 0
    for span in spans:
        if span.start > max_end or not segments:
            segments.append(text[max_end : span.start])
        max_end = max(max_end, span.end)
    return [*segments, text[max_end:]]
