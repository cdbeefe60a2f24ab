"""Bag-of-subwords toxicity classifier.

Each character n-gram has an embedding. A text is represented by the mean embedding of its words'
n-grams, which a linear softmax layer classifies as clean or toxic. Both are trained jointly. This
generalizes to unseen misspellings, which share most of their n-grams with the original word.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm.batches import (
    counts_to_offsets,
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
from touchline.llm.words import SequenceHasher, mixed, split_words

NGRAM_LENGTHS = (3, 4, 5)
_WORD_BATCH_SIZE = 8192

# Training only: the number of subwords in a typical text, the frequency below which subwords count
# as equally rare, and the radius within which the embedding norm penalty is smoothed.
_TYPICAL_BAG_SIZE = 2500
_RARE_FREQUENCY = 1e-4
_SMOOTHING = 1e-3


@dataclass(frozen=True)
class ToxicitySettings:
    """Embedding table shape, training hyperparameters and sample limits.

    A subword gets an embedding if it occurs at least ``min_uses`` times in the sample. ``sparsity``
    penalizes each embedding's L2 norm to prevent overfitting on rare words.
    """

    buckets: int = 1 << 20
    dimensions: int = 8
    min_uses: int = 3
    steps: int = 70
    sparsity: float = 0.08
    seed: int = 42
    sample: SampleLimits = SampleLimits(max_rows=10_000)


@dataclass(frozen=True)
class SubwordBags:
    """Sparse word-subword and text-word matrices, so each distinct word is split only once."""

    subwords: SparseRows
    shares: SparseRows

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int) -> "SubwordBags":
        """Build bags for one or more texts, lowercasing words and trimming their punctuation."""
        batch_counts = []
        vocabularies = []
        vocab_offset = 0
        for (batch,) in iter_text_batches(texts):
            words = split_words(batch)
            batch_counts.append(
                SparseRows.counting(
                    counts_to_segment_ids(words.counts),
                    words.codes + vocab_offset,
                    len(batch),
                )
            )
            vocabularies.append(
                pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
            )
            vocab_offset += len(words.vocabulary)
        merged_vocab = pa.concat_arrays(vocabularies).dictionary_encode()
        batch_starts = range(0, len(merged_vocab.dictionary) + 1, _WORD_BATCH_SIZE)
        word_batches = (
            merged_vocab.dictionary.slice(start, _WORD_BATCH_SIZE)
            for start in batch_starts
        )
        subwords = SparseRows.stacked(
            [_subword_buckets(words, num_buckets) for words in word_batches]
        )
        word_counts = SparseRows.stacked(batch_counts)
        word_counts = word_counts._replace(
            columns=merged_vocab.indices.to_numpy()[word_counts.columns]
        )
        bag_sizes = np.maximum(word_counts.times(subwords.counts), 1)
        return cls(
            subwords,
            word_counts._replace(
                values=word_counts.values / np.repeat(bag_sizes, word_counts.counts)
            ),
        )

    def trainable(
        self, num_buckets: int, min_uses: int
    ) -> tuple["SubwordBags", np.ndarray]:
        """Drop rare subwords and return the reindexed bags and the retained bucket ids."""
        word_counts = np.bincount(
            self.shares.columns, minlength=len(self.subwords.counts)
        )
        is_frequent = (
            self.subwords.transposed_times(word_counts, num_buckets) >= min_uses
        )
        keep_mask = is_frequent[self.subwords.columns]
        counts = self.subwords.times(is_frequent).astype(np.int64)
        column_idx = (np.cumsum(is_frequent, dtype=np.int32) - 1)[
            self.subwords.columns[keep_mask]
        ]
        subwords = SparseRows(counts, column_idx, self.subwords.values[keep_mask])
        return SubwordBags(subwords, self.shares), np.flatnonzero(is_frequent)

    def average(self, subword_values: np.ndarray) -> np.ndarray:
        """Return the mean of the per-subword values for each text."""
        return self.shares.times(self.subwords.times(subword_values))

    def spread(self, text_values: np.ndarray, num_subwords: int) -> np.ndarray:
        """Apply the transpose of ``average``, which backpropagates gradients to the subwords."""
        word_values = self.shares.transposed_times(
            text_values, len(self.subwords.counts)
        )
        return self.subwords.transposed_times(word_values, num_subwords)


def _subword_buckets(words: pa.Array, num_buckets: int) -> SparseRows:
    """Return the hash buckets of ``<word>`` and its character n-grams, one row per word."""
    delimited_words = "".join(
        f"<{word}>" for word in words.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(delimited_words.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    word_lengths = pc.utf8_length(words).to_numpy() + 2
    offsets = counts_to_offsets(word_lengths)
    remaining_chars = np.repeat(offsets[1:], word_lengths) - np.arange(len(code_points))

    lengths = np.zeros((len(code_points), len(NGRAM_LENGTHS) + 1), np.int32)
    lengths[:, 1:] = np.where(
        remaining_chars[:, None] >= NGRAM_LENGTHS, NGRAM_LENGTHS, 0
    )
    lengths[offsets[:-1], 0] = word_lengths
    starts, length_idx = np.nonzero(lengths)
    hashes = SequenceHasher(mixed(code_points + 1))(starts, lengths[starts, length_idx])
    counts = np.diff(np.searchsorted(starts, offsets))
    return SparseRows(
        counts, (hashes % num_buckets).astype(np.int32), np.ones(len(hashes), np.int8)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Embedding ``vectors`` for the ``known`` buckets (zero elsewhere) and the softmax layer."""

    buckets: int
    known: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the softmax probability of the toxic class for each text.

        Averaging and the output layer are both linear, so the layer is applied once to the
        embedding table instead of per text. With two classes, only the logit difference matters.
        """
        subword_logits = np.zeros(self.buckets)
        subword_logits[self.known] = self.vectors @ (self.output[1] - self.output[0])
        mean_logits = SubwordBags.of(texts, self.buckets).average(subword_logits)
        return sigmoid(mean_logits + self.bias[1] - self.bias[0])


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the model to ``labels_df[label_col]`` (1 for toxic), joined on ``doc_id``.

    Trains on a sample bounded by ``settings.sample``; see ``draw_balanced_sample`` for null and
    duplicate handling. If either class is missing, every text gets the smoothed toxic class prior.
    """
    sample = draw_balanced_sample(docs_df, labels_df, label_col, settings.sample)
    class_counts = np.bincount(sample.labels == 1, minlength=2)
    if class_counts.all():
        return train_toxicity_model(sample, settings)
    zero_weights = np.zeros((2, settings.dimensions))
    return ToxicityModel(
        1,
        np.empty(0, np.int64),
        zero_weights[:0],
        zero_weights,
        np.log(class_counts + [1, 0.1]),
    )


def train_toxicity_model(
    sample: TrainingSample, settings: ToxicitySettings
) -> ToxicityModel:
    """Minimize the regularized cross-entropy jointly over embeddings, output layer and bias.

    Subword frequencies are centered and scaled by their expected standard deviation. Otherwise
    the most frequent n-grams would force a step size too small for rare ones to learn.
    """
    bags = SubwordBags.of(sample.texts, settings.buckets)
    bags, known_buckets = bags.trainable(settings.buckets, settings.min_uses)
    is_toxic = sample.labels == 1
    dimensions = settings.dimensions
    mean_freqs = bags.spread(sample.weights, len(known_buckets))
    scales = 1 / np.sqrt((mean_freqs + _RARE_FREQUENCY) / _TYPICAL_BAG_SIZE)
    penalty = settings.sparsity / len(is_toxic) ** 0.5

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = params[2:].reshape(-1, dimensions)
        return params[:2], rows[:2], rows[2:]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, output_weights, embeddings = unpack_params(params)
        weight_diff = output_weights[1] - output_weights[0]
        subword_logits = embeddings @ weight_diff * scales
        logits = (
            bags.average(subword_logits)
            - mean_freqs @ subword_logits
            + bias[1]
            - bias[0]
        )
        norms = np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings) + _SMOOTHING**2)
        loss = sample.weights @ np.logaddexp(0, np.where(is_toxic, -logits, logits))
        # Keep the output layer near unit norm, or it would grow to offset the embedding penalty.
        norm_deviation = float(weight_diff @ weight_diff) - 1
        loss += penalty * norms.sum(dtype=float) + norm_deviation**2 / 16

        errors = sample.weights * (sigmoid(logits) - is_toxic)
        subword_grad = (
            (bags.spread(errors, len(known_buckets)) - mean_freqs * errors.sum())
            * scales
        ).astype("f4")
        gradient = np.empty_like(params)
        bias_grad, output_grad, embedding_grad = unpack_params(gradient)
        bias_grad[:] = -errors.sum(), errors.sum()
        output_grad[:] = np.outer(
            [-1, 1], subword_grad @ embeddings + norm_deviation * weight_diff / 4
        )
        embedding_grad[:] = (
            np.outer(subword_grad, weight_diff)
            + embeddings * (penalty / norms)[:, None]
        )
        return loss, gradient

    initial_params = np.zeros(2 + (2 + len(known_buckets)) * dimensions, np.float32)
    rng = np.random.default_rng(settings.seed)
    unpack_params(initial_params)[1][:] = rng.normal(
        0, (2 * dimensions) ** -0.5, (2, dimensions)
    )
    bias, output_weights, embeddings = unpack_params(
        minimize(objective, initial_params, settings.steps)
    )
    embeddings = (embeddings * scales[:, None]).astype(np.float32)
    bias = bias - output_weights @ (mean_freqs @ embeddings)
    return ToxicityModel(
        settings.buckets, known_buckets, embeddings, output_weights, bias
    )


def with_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add each full text's ``score``, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Scores depend only on the text, so duplicate rows and null ids need no special handling. A null
    or empty text has an empty bag and is scored by the bias alone. Empty input gives empty output.
    Existing output columns are overwritten.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = model.probabilities(texts)
        return scores, (scores >= threshold).astype(np.int32)

    return with_batch_results(
        docs_df, ["text"], "score double, predicted int", lambda: score_batch
    )
