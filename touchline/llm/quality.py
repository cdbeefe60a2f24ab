"""Document quality scoring by ordinal regression with a cumulative logit link.

A linear model over hashed text features gives each document a latent score, and ordered thresholds
map that score to grades: ``P(grade >= g) = sigmoid(weights . features - threshold[g])``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm.batches import (
    counts_to_segment_ids,
    iter_text_batches,
    with_batch_results,
)
from touchline.llm.fitting import SparseRows, minimize, sigmoid
from touchline.llm.training_sample import (
    SampleLimits,
    TrainingSample,
    draw_balanced_sample,
)
from touchline.llm.words import mixed, split_words, hash_strings

SCORE_SCHEMA = "expected_grade double, tail_probability double, keep boolean"


@dataclass(frozen=True)
class QualitySettings:
    """Feature space size, ridge penalty, optimizer steps and training sample limits."""

    buckets: int = 1 << 18
    penalty: float = 1e-4
    steps: int = 80
    sample: SampleLimits = SampleLimits(max_rows=6_000)


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model over the sorted observed ``grades``; each but the lowest has a threshold."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= g)`` for each text and each grade ``g``."""
        scores = extract_text_features(texts, len(self.weights)).times(self.weights)
        return sigmoid(scores[:, None] - np.concatenate([[-np.inf], self.thresholds]))


def extract_text_features(texts: pa.Array, num_buckets: int) -> SparseRows:
    """Return hashed features for each text, weighted as ``sqrt(feature count / word count)``.

    Each word produces three features: the word itself, its last character combined with its shape
    (case and character class), and a shape bigram with the previous word that also records whether
    the two words are equal.
    """
    words = split_words(texts)
    vocabulary = words.vocabulary
    codes = words.codes
    rows = counts_to_segment_ids(words.counts)
    predicates = (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_alnum,
    )
    shapes = sum(
        predicate(vocabulary).cast(pa.uint64()).to_numpy() << bit
        for bit, predicate in enumerate(predicates)
    )
    suffixes = pc.utf8_slice_codeunits(vocabulary, -1).dictionary_encode()
    suffix_hashes = (
        hash_strings(suffixes.dictionary)[1][suffixes.indices.to_numpy()] + shapes
    )

    word_shapes = shapes[codes]
    has_prev = np.diff(rows, prepend=-1) == 0
    is_repeat = (np.diff(codes, prepend=-1) == 0).astype(np.uint64)
    transitions = word_shapes | np.where(
        has_prev, 1 << 4 | is_repeat << 5 | np.roll(word_shapes, 1) << 6, 0
    )

    hashes = [
        hash_strings(vocabulary)[0][codes],
        mixed(suffix_hashes)[codes],
        mixed(transitions),
    ]
    columns = (np.concatenate(hashes) % num_buckets).astype(np.int64)
    count_matrix = SparseRows.counting(np.tile(rows, len(hashes)), columns, len(texts))
    frequencies = count_matrix.values / np.repeat(words.counts, count_matrix.counts)
    return count_matrix._replace(values=np.sqrt(frequencies))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit the model to the integer column ``grade_col`` of ``ratings``, joined on ``doc_id``.

    Training uses a sample limited by ``settings.sample``; see ``draw_balanced_sample`` for null and
    duplicate handling. If only one grade is observed, the model predicts it for every text. If none
    is observed, the model has no grades.
    """
    sample = draw_balanced_sample(docs, ratings, grade_col, settings.sample)
    grades = np.unique(sample.labels)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.zeros(1))
    return QualityModel(grades, *_maximize_likelihood(sample, grades, settings))


def _maximize_likelihood(
    sample: TrainingSample, grades: np.ndarray, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the thresholds and weights. Gaps are fitted in log space to keep thresholds ordered."""
    features = SparseRows.stacked(
        [
            extract_text_features(texts, settings.buckets)
            for (texts,) in iter_text_batches(sample.texts)
        ]
    )
    levels = np.searchsorted(grades, sample.labels)
    num_thresholds = len(grades) - 1

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum([params[0], *np.exp(params[1:num_thresholds])]),
            params[num_thresholds:],
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack(params)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.times(weights)
        p_at_least = sigmoid(scores - edges[levels])
        p_above = sigmoid(scores - edges[levels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-15)
        loss = settings.penalty / 2 * weights @ weights - sample.weights @ np.log(
            likelihood
        )

        lower, upper = (
            sample.weights * p * (1 - p) / likelihood for p in (p_at_least, p_above)
        )
        threshold_grad = (
            np.bincount(levels, lower)[1:] - np.bincount(levels, upper)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [1, *np.diff(thresholds)]
        weight_grad = features.transposed_times(upper - lower, len(weights))
        return loss, np.concatenate(
            [gap_grad, weight_grad + settings.penalty * weights]
        )

    return unpack(
        minimize(objective, np.zeros(num_thresholds + settings.buckets), settings.steps)
    )


def with_quality_scores(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``keep``, computed from the full text.

    ``tail_probability`` is ``P(grade >= min_grade)``, and ``keep`` is true when it is at least
    ``min_probability``. Rows are scored independently, regardless of id. A null or empty text has
    no features, so its score depends only on the thresholds and ``keep`` is always false. A model
    without grades returns null scores and, having no basis to filter, keeps every text with words.
    Empty input gives empty output, and existing columns with the output names are replaced.
    """

    def score_batch(texts: pa.Array) -> tuple:
        has_words = pc.binary_length(pc.ascii_ltrim_whitespace(texts)).to_numpy() > 0
        if not len(model.grades):
            return [None] * len(texts), [None] * len(texts), has_words
        tail_probs = np.pad(model.tail_probabilities(texts), ((0, 0), (0, 1)))
        tail_prob = tail_probs[:, np.searchsorted(model.grades, min_grade)]
        expected_grade = (-np.diff(tail_probs) * model.grades).sum(axis=1)
        return expected_grade, tail_prob, has_words & (tail_prob >= min_probability)

    return with_batch_results(docs, ["text"], SCORE_SCHEMA, lambda: score_batch)
