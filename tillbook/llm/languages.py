"""Hierarchical language identification: predict the language family, then the language within it.

Each stage is a one-vs-one classifier of linear support vector machines (SVMs) over hashed character n-grams.
The SVM for two related languages is trained on only those two, so its weights focus on the features that
distinguish them.

Because the models are linear, each distinct word is scored once per batch and the scores are summed per text.
The sum is divided by the square root of the text length, so the margin grows with the amount of evidence.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, greatest, lit, sqrt, substring

from tillbook.llm import arrays
from tillbook.llm.columns import sanitized_text, with_computed_columns
from tillbook.llm.sampling import collect_sample, uniform

# ISO 639-1 codes grouped by language family. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
UNDETERMINED = "und"
LONGEST_NGRAM, FEATURE_BITS = 4, 16
NO_FEATURE = 1 << FEATURE_BITS
MIN_EXCERPT_LENGTH = 16
EPOCHS, COST = 8, 0.5
# Maps a margin of 1, the hinge loss target for every training example, to a confidence of 95%.
CONFIDENCE_SLOPE = 3.0

Example = tuple[np.ndarray, np.ndarray]


class NGrams:
    """Hashed character n-grams for a batch of texts, lowercased and with non-letters replaced by spaces."""

    def __init__(self, texts: pa.Array):
        self._words = arrays.split_words(texts)
        words = pc.utf8_lower(self._words.distinct)
        has_non_alpha = pc.invert(pc.utf8_is_alpha(words))
        cleaned = pc.replace_substring_regex(
            words.filter(has_non_alpha), r"[^\pL\pM]+", " "
        )
        words = pc.replace_with_mask(
            words, has_non_alpha, pc.ascii_trim_whitespace(cleaned)
        )
        padded = pc.if_else(
            pc.match_substring_regex(words, r"\pL"),
            arrays.wrap_texts(words, " ", " "),
            "",
        )
        code_points, self._offsets = arrays.code_points(padded)
        remaining_chars = np.repeat(
            self._offsets[1:], np.diff(self._offsets)
        ) - np.arange(len(code_points))
        self._features = np.empty((LONGEST_NGRAM, len(code_points)), np.intp)
        hashes = np.zeros_like(code_points)
        for n in range(LONGEST_NGRAM):
            hashes = ((hashes ^ (hashes >> 15)) + np.roll(code_points, -n)) * np.uint32(
                arrays.GOLDEN_GAMMA >> 32
            )
            self._features[n] = np.where(
                remaining_chars > n, hashes >> (32 - FEATURE_BITS), NO_FEATURE
            )
        self._features[0, code_points == ord(" ")] = NO_FEATURE
        self.lengths = self._per_text(np.diff(self._offsets))
        self._scales = np.maximum(LONGEST_NGRAM * self.lengths, 1) ** -0.5

    def margins(self, weights: np.ndarray) -> np.ndarray:
        word_scores = arrays.row_sums(
            weights[self._features].sum(axis=0), self._offsets
        )
        return self._per_text(word_scores) * self._scales

    def example(self, row: int) -> Example:
        """Return a text's sparse feature vector as (indices, values)."""
        word_ids = self._words.ids[
            self._words.offsets[row] : self._words.offsets[row + 1]
        ]
        word_index, char_index = arrays.expand_counts(
            self._offsets[word_ids + 1] - self._offsets[word_ids]
        )
        features = self._features[:, self._offsets[word_ids][word_index] + char_index]
        features, counts = np.unique(
            features[features != NO_FEATURE], return_counts=True
        )
        return features, (counts * self._scales[row]).astype(np.float32)

    def _per_text(self, word_values: np.ndarray) -> np.ndarray:
        return arrays.row_sums(word_values[self._words.ids], self._words.offsets)


@dataclass(frozen=True)
class Contest:
    """One-vs-one classifier with an SVM for each pair of class labels in `rivals`, in `combinations` order."""

    rivals: list[str]
    machines: list[np.ndarray]

    @classmethod
    def fit(cls, examples: Mapping[str, Sequence[Example]]) -> "Contest":
        labels = sorted(examples)
        return cls(
            labels,
            [
                _fit_linear_svm(examples[a], examples[b])
                for a, b in combinations(labels, 2)
            ],
        )

    def decide(self, ngrams: NGrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the label with the most votes for each text, and its minimum pairwise confidence.

        Ties are broken by the highest minimum confidence.
        """
        votes = np.zeros((len(self.rivals), len(ngrams.lengths)))
        min_confidence = np.ones_like(votes)
        for pair, weights in zip(
            combinations(range(len(self.rivals)), 2), self.machines
        ):
            signed_score = np.tanh(CONFIDENCE_SLOPE / 2 * ngrams.margins(weights))
            for label_index, confidence in zip(
                pair, ((1 + signed_score) / 2, (1 - signed_score) / 2)
            ):
                votes[label_index] += confidence > 0.5
                min_confidence[label_index] = np.minimum(
                    min_confidence[label_index], confidence
                )
        predicted = (votes + min_confidence / 2).argmax(axis=0)
        return (
            np.array(self.rivals, object)[predicted],
            min_confidence[predicted, np.arange(len(predicted))],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: Contest
    languages: dict[str, Contest]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            ngrams = NGrams(texts)
            family, family_score = self.families.decide(ngrams)
            for name in set(family):
                mask = (family == name) & (ngrams.lengths > 0)
                language, language_score = self.languages[name].decide(ngrams)
                predictions[mask], scores[mask] = (
                    language[mask],
                    (family_score * language_score)[mask],
                )
        return [predictions, scores]


def fit_languages(
    training_df: DataFrame,
    families: Mapping[str, Collection[str]] = FAMILIES,
    sample_size: int = 8000,
    excerpt_length: int = 1024,
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, ignoring rows where either is null or the text has no letters.

    The SVMs are fitted on the driver from at most `sample_size` rows, balanced across languages, using a random
    excerpt of at most `excerpt_length` characters from each. Excerpt lengths vary so the model also handles
    short texts. Rows and excerpts are selected by hashing `doc_id` and `text`, so training is deterministic.
    """
    labeled_df = training_df.select(
        "doc_id", sanitized_text().alias("text"), "lang"
    ).dropna(subset=["lang"])
    sample = _balanced_sample(labeled_df, sample_size, excerpt_length)
    ngrams = NGrams(pa.array([row.excerpt for row in sample], pa.string()))
    language_to_family = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    examples: dict[str, dict[str, list[Example]]] = {}
    for row in np.flatnonzero(ngrams.lengths):
        language = sample[row].lang
        family = examples.setdefault(language_to_family.get(language, language), {})
        family.setdefault(language, []).append(ngrams.example(row))
    family_examples = {
        name: [x for group in family.values() for x in group]
        for name, family in examples.items()
    }
    language_classifiers = {
        name: Contest.fit(family) for name, family in examples.items()
    }
    return LanguageModel(Contest.fit(family_examples), language_classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, based only on each row's full `text`, with no shuffle.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model had no training
    examples. Ties are broken alphabetically by label.
    """
    return with_computed_columns(
        docs, sanitized_text(), model.predict, "lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Run `identify_languages` and keep rows in one of `languages` with a score of at least `min_score`.

    By default, any language other than `und` is allowed.
    """
    language = col("lang_pred")
    is_allowed = (
        language != UNDETERMINED if languages is None else language.isin(*languages)
    )
    return identify_languages(docs, model).where(
        is_allowed & (col("score") >= min_score)
    )


def _balanced_sample(df: DataFrame, size: int, excerpt_length: int) -> list[Row]:
    """Collect a random sample of excerpts, approximately balanced across languages.

    Only the `size` most frequent languages are considered, since a sample cannot have more languages than rows.
    """
    hash_key = "doc_id", "text"
    counts_df = df.groupBy("lang").count().orderBy(desc("count"), "lang").limit(size)
    length_scale = F.pow(
        excerpt_length / MIN_EXCERPT_LENGTH, sqrt(uniform("length", *hash_key))
    )
    length = (MIN_EXCERPT_LENGTH * length_scale).cast("int")
    start = (
        uniform("start", *hash_key) * greatest(F.length("text") - length, lit(0))
    ).cast("int")
    sort_key = uniform("turn", *hash_key) * col("count")
    excerpt = substring("text", start + 1, length)
    joined_df = df.join(broadcast(counts_df), "lang")
    return collect_sample(joined_df, sort_key, size, "lang", excerpt.alias("excerpt"))


def _fit_linear_svm(
    positives: Sequence[Example], negatives: Sequence[Example]
) -> np.ndarray:
    """Fit a linear SVM with hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    examples = [*positives, *((features, -values) for features, values in negatives)]
    squared_norms = [float(values @ values) for _, values in examples]
    weights = np.zeros(NO_FEATURE + 1, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in rng.permutation(len(examples)):
            features, values = examples[row]
            dual = min(
                max(
                    duals[row]
                    + (1 - float(weights[features] @ values)) / squared_norms[row],
                    0.0,
                ),
                COST,
            )
            if dual != duals[row]:
                weights[features] += (dual - duals[row]) * values
                duals[row] = dual
    return weights
