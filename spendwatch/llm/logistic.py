"""Logistic regression on hashed word and character n-grams, with calibrated probabilities."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendwatch.llm import ragged
from spendwatch.llm.words import Words

WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (2, 3)
BUCKET_BITS = 16
N_FEATURES = 2 << BUCKET_BITS
FOLDS = 3

# 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
_STRETCH = 1 << 19


class Features(NamedTuple):
    """A CSR matrix with one row per text; ``bounds`` are offsets into ``columns``/``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


Example = tuple[np.ndarray, np.ndarray]
# The hash bucket and text index of each n-gram.
_Grams = tuple[np.ndarray, np.ndarray]


def extract_hashed_ngrams(texts: pa.Array, words: Words) -> tuple[Features, Features]:
    """Return word and character n-gram features of full texts, as sqrt of relative frequency."""
    windows = [words.windows(width) for width in WORD_GRAMS]
    word_ngrams = [
        (w.hashes >> 64 - BUCKET_BITS, ragged.segment_ids(w.bounds)) for w in windows
    ]

    return (
        _build_sparse_features([word_ngrams], len(texts), 0),
        _build_sparse_features(
            _iter_character_ngrams(texts), len(texts), 1 << BUCKET_BITS
        ),
    )


def _iter_character_ngrams(texts: pa.Array) -> Iterator[list[_Grams]]:
    """Yield hashed character n-grams in chunks of bounded size, regardless of text length."""
    utf8, _ = ragged.to_flat_bytes(texts)
    code_points = np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(texts).to_numpy()
    )
    for start in range(0, len(code_points) + 1, _STRETCH):
        hashes = code_points[start : start + _STRETCH] * _MULTIPLIER
        ngrams = []
        for width in range(2, max(CHARACTER_GRAMS) + 1):
            ends = slice(start + width - 1, start + width - 1 + _STRETCH)
            hashes = (
                hashes[: len(code_points[ends])] ^ code_points[ends]
            ) * _MULTIPLIER
            if width in CHARACTER_GRAMS:
                same_text = text_ids[start : start + len(hashes)] == text_ids[ends]
                ngrams.append(
                    ((hashes >> 32 - BUCKET_BITS)[same_text], text_ids[ends][same_text])
                )
        yield ngrams


def _build_sparse_features(
    chunks: Iterable[list[_Grams]], n_texts: int, first: int
) -> Features:
    dtype = np.min_scalar_type(max(n_texts, 1) << BUCKET_BITS)
    keys = counts = None
    for ngrams in chunks:
        packed = [
            ids.astype(dtype) << BUCKET_BITS | bucket.astype(dtype)
            for bucket, ids in ngrams
        ]
        new_keys, new_counts = np.unique(np.concatenate(packed), return_counts=True)
        if keys is None:
            keys, counts = new_keys, new_counts
        else:
            keys, inverse = np.unique(np.append(keys, new_keys), return_inverse=True)
            counts = np.bincount(inverse, np.append(counts, new_counts)).astype(
                np.int64
            )
    bounds = np.searchsorted(keys, np.arange(n_texts + 1, dtype=dtype) << BUCKET_BITS)
    frequencies = counts / np.repeat(
        ragged.segment_sums(counts, bounds), np.diff(bounds)
    )
    columns = (keys & (1 << BUCKET_BITS) - 1).astype(np.int32) + first
    return Features(columns, np.sqrt(frequencies, dtype=np.float32), bounds)


def get_example(feature_sets: tuple[Features, ...], row: int) -> Example:
    """Return the feature indices and values of one text across all feature sets."""
    row_slices = [
        (features, slice(*features.bounds[row : row + 2])) for features in feature_sets
    ]
    return (
        np.concatenate(
            [features.columns[row_slice] for features, row_slice in row_slices]
        ),
        np.concatenate(
            [features.values[row_slice] for features, row_slice in row_slices]
        ),
    )


@dataclass(frozen=True)
class Classifier:
    """A linear classifier whose weights and intercept produce calibrated log-odds."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, examples: list[Example], labels: np.ndarray, n_updates: int
    ) -> "Classifier":
        """Fit one model per fold, average them and calibrate on the out-of-fold margins.

        If either class is missing, the model predicts a constant probability (0.5 with no data).
        """
        weights = np.zeros(N_FEATURES, np.float32)
        intercept = 0.0
        if len(set(labels.tolist())) < 2:
            return cls(weights, math.log((labels.sum() + 1) / ((~labels).sum() + 1)))
        folds = np.argsort(np.argsort(labels, kind="stable")) % FOLDS
        margins = np.zeros(len(labels))
        for fold in range(FOLDS):
            coef, bias = _fit_sgd(
                examples, labels, np.flatnonzero(folds != fold), n_updates
            )
            for row in np.flatnonzero(folds == fold):
                columns, values = examples[row]
                margins[row] = coef[columns] @ values + bias
            weights += coef / FOLDS
            intercept += bias / FOLDS
        slope, shift = platt_scaling(margins, labels)
        return cls(weights * slope, intercept * slope + shift)

    def probabilities(self, feature_sets: tuple[Features, ...]) -> np.ndarray:
        margins = self.intercept
        for columns, values, bounds in feature_sets:
            terms = self.weights.take(columns) * values
            margins = margins + np.bincount(
                ragged.segment_ids(bounds), terms, len(bounds) - 1
            )
        return _sigmoid(margins)


def _fit_sgd(
    examples: list[Example], labels: np.ndarray, rows: np.ndarray, n_updates: int
) -> tuple[np.ndarray, float]:
    """Run SGD with a linearly decaying learning rate. Early stopping regularizes the weights."""
    rng = np.random.default_rng(0)
    order = np.concatenate(
        [rng.permutation(rows) for _ in range(-(-n_updates // len(rows)))]
    )
    weights = np.zeros(N_FEATURES, np.float32)
    intercept = 0.0
    for row, learning_rate in zip(
        order.tolist(), np.linspace(1, 0, len(order)).tolist()
    ):
        columns, values = examples[row]
        active_weights = weights.take(columns)
        step = float(
            learning_rate
            * (labels[row] - _sigmoid(active_weights @ values + intercept))
        )
        weights.put(columns, active_weights + step * values)
        intercept += 0.1 * step
    return weights, intercept


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and shift that map margins to log-odds, using the targets of Platt (1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coef = np.zeros(2)
    # Use an upper bound on the Hessian so that no step overshoots.
    step = np.linalg.pinv(design.T @ design / 4) @ design.T
    for _ in range(500):
        coef += step @ (targets - _sigmoid(design @ coef))
    return float(coef[0]), float(coef[1])


def _sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
