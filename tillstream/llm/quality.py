"""Text quality classifier: a support vector machine over naive Bayes features (NBSVM).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is
scaled by its log-count ratio between high- and low-quality texts, the vector is L2-normalised, and
a linear model with hinge loss is fitted to it (Wang and Manning, "Baselines and Bigrams", 2012) by
dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillstream.llm import arrays
from tillstream.llm.characters import Words, ngrams, split_words
from tillstream.llm.frames import score_texts
from tillstream.llm.supervision import NUM_FOLDS, Calibration, sample_labelled_documents

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_WORD_ORDERS, _SHAPE_ORDERS = (1, 2), (1, 2, 3)
# Minimum document frequency. Rarer n-grams would only let the model memorise training examples.
_MIN_EXAMPLES = 3
_TOLERANCE, _MAX_EPOCHS = 0.05, 200


def _word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Encode each word's first and last byte class, length bucket, and whether it is a repeat."""
    byte_classes = np.minimum(np.arange(256), 128)
    for first, last in (b"az", b"AZ", b"09"):
        byte_classes[first : last + 1] = first
    is_run_start = np.append(arrays.run_start_mask(hashes), True)
    is_run_start[words.bounds] = True
    _, length_buckets = np.frexp(words.ends - words.starts)
    edge_classes = (
        byte_classes[words.data[words.starts]] << 8
        | byte_classes[words.data[words.ends - 1]]
    )
    return (edge_classes << 8 | length_buckets << 1 | is_run_start[:-1]).view(np.uint64)


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array with per-text bounds."""
    words = split_words(texts)
    hashes, keys = words.hashes(), []
    for symbols, orders in (
        (hashes, _WORD_ORDERS),
        (_word_shapes(words, hashes), _SHAPE_ORDERS),
    ):
        for order in orders:
            ngram_hashes, bounds = ngrams(symbols, words.bounds, order)
            features = (ngram_hashes >> 64 - _FEATURE_BITS).view(np.int64)
            keys.append(
                arrays.bounds_to_row_indices(bounds) << _FEATURE_BITS | features
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[arrays.run_start_mask(keys)]
    bounds = keys.searchsorted(np.arange(len(texts) + 1) << _FEATURE_BITS)
    return (keys & _NUM_FEATURES - 1).astype(np.int32), bounds


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in class 1 versus class 0."""
    counts = np.zeros((2, _NUM_FEATURES))
    for row, label in zip(rows, labels):
        counts[label, row] += 1
    is_frequent = counts.sum(axis=0) >= _MIN_EXAMPLES
    neg_freqs, pos_freqs = (
        smoothed / smoothed.sum() for smoothed in counts[:, is_frequent] + 1
    )
    ratios = np.zeros(_NUM_FEATURES)
    ratios[is_frequent] = np.log(pos_freqs / neg_freqs)
    return ratios


@dataclass(frozen=True)
class Hyperplane:
    """A linear SVM's weights and bias, with the log-count ratios used to scale its features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, rows: list[np.ndarray], labels: np.ndarray, cost: float
    ) -> "Hyperplane":
        """Minimise ``cost`` times the total hinge loss plus half the squared weights and bias.

        Each step solves the dual problem exactly for one example's multiplier, within [0, cost].
        """
        ratios = log_count_ratios(rows, labels).astype(np.float32)
        vectors = [ratios[row] / (np.linalg.norm(ratios[row]) or 1) for row in rows]
        hessian_diag = [1 + float(vector @ vector) for vector in vectors]
        signs = (2.0 * labels - 1).tolist()
        alphas = [0.0] * len(rows)
        weights = np.zeros(_NUM_FEATURES, np.float32)
        bias = 0.0
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EPOCHS):
            max_violation = 0.0
            for i in rng.permutation(len(rows)).tolist():
                gradient = (
                    signs[i] * (float(weights.take(rows[i]) @ vectors[i]) + bias) - 1
                )
                new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
                if new_alpha != alphas[i]:
                    step, alphas[i] = signs[i] * (new_alpha - alphas[i]), new_alpha
                    weights[rows[i]] += step * vectors[i]
                    bias = bias + step
                    max_violation = max(max_violation, abs(gradient))
            if max_violation < _TOLERANCE:
                break
        return cls(ratios, weights, bias)

    def margins(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the signed margin of each feature row, as a column vector."""
        scaled = self.ratios.take(features)
        norms = np.sqrt(arrays.row_sums(scaled * scaled, bounds))
        dot_products = arrays.row_sums(scaled * self.weights.take(features), bounds)
        return (dot_products / np.where(norms > 0, norms, 1) + self.bias)[:, None]


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier with a fixed size of 8 MB."""

    plane: Hyperplane
    calibration: Calibration

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text in a batch is high quality."""
        return self.calibration.probabilities(
            self.plane.margins(*extract_binary_features(texts))
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, without truncating it.

        The score depends only on the text, so identical texts tie. NULL is scored as an empty
        string, which has no features and is scored from the bias alone.
        """
        return score_texts(self.probabilities, text)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    cost: float = 4.0,
    max_rows: int = 8_000,
    max_bytes: int = 1 << 24,
) -> QualityModel:
    """Train on a sample capped at ``max_rows`` and ``max_bytes``. Label 1 means high quality.

    See :func:`sample_labelled_documents` for how invalid and duplicate rows are handled.
    Probabilities are calibrated on out-of-fold margins. With no training examples, every text is
    classified as high quality.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            features = arrays.list_array(*extract_binary_features(batch["text"]))
            yield batch.drop_columns("text").append_column("features", features)

    sample = sample_labelled_documents(documents, labels, max_rows, max_bytes)
    schema = f"{sample.drop('text').schema.toDDL()}, features array<int>"
    examples = sample.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    targets, weights, folds = (
        examples[name].to_numpy() for name in ("label", "weight", "fold")
    )
    feature_lists = examples["features"].combine_chunks()
    rows = feature_lists.to_numpy(zero_copy_only=False)

    margins = np.zeros((len(rows), 1))
    for fold in range(NUM_FOLDS):
        is_held_out = folds == fold
        plane = Hyperplane.fit(list(rows[~is_held_out]), targets[~is_held_out], cost)
        margins[is_held_out] = plane.margins(
            *arrays.flatten_lists(feature_lists.filter(is_held_out))
        )
    calibration = Calibration.fit(margins, targets, weights, default=1)
    return QualityModel(Hyperplane.fit(list(rows), targets, cost), calibration)
