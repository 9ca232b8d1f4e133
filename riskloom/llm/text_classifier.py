"""Language-agnostic logistic regression on text shape statistics and hashed word features."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p
from string import ascii_uppercase, digits, punctuation, whitespace
from zlib import crc32

import numpy as np
import pyarrow as pa

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(sorted(set(punctuation) - set(_PROSE_PUNCTUATION)))
_CHARACTER_CLASSES = [
    chars.encode()
    for chars in (ascii_uppercase, digits, whitespace, _PROSE_PUNCTUATION, _SYMBOLS)
]
_SHAPE_FEATURE_COUNT = len(_CHARACTER_CLASSES) + 7
_WORD_BUCKETS = 256
FEATURE_COUNT = _SHAPE_FEATURE_COUNT + _WORD_BUCKETS

# Each shape feature is modeled as a piecewise linear spline with knots at these quantiles.
_KNOT_QUANTILES = (0, 0.05, 0.5, 0.95, 1)
_RIDGE_PENALTY = 0.1
_MAX_ITERATIONS = 50
_HESSIAN_CHUNKS = 16

_STRETCH_BYTES = 1 << 18
_WORD_END = re.compile(rb"\s|\Z")
_LINE_END = re.compile(rb"\r\n?|\n|\Z")


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, given as UTF-8 bytes. Nulls are treated as empty.

    Long texts are processed in full, chunk by chunk, retaining only their word and line hashes.
    """
    features = np.zeros((len(texts), FEATURE_COUNT), np.float32)
    for row, text in zip(features, texts.to_pylist()):
        if text and not text.isspace():
            row[:_SHAPE_FEATURE_COUNT], row[_SHAPE_FEATURE_COUNT:] = (
                _extract_shape_and_word_features(text)
            )
    return features


@dataclass(frozen=True)
class TextClassifier:
    """A fitted logistic regression model.

    ``bends`` holds the spline knots, and ``base_log_odds`` is the prior log-odds of label 1.
    """

    bends: np.ndarray
    weights: np.ndarray
    base_log_odds: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "TextClassifier":
        """Fit 0/1 labels with Newton's method. With no training data, every text has even odds."""
        shape_features = (
            features[:, :_SHAPE_FEATURE_COUNT]
            if len(labels)
            else np.zeros((1, _SHAPE_FEATURE_COUNT))
        )
        knots = np.quantile(shape_features, _KNOT_QUANTILES, axis=0)
        base_log_odds = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        design = _build_design_matrix(features, knots)
        weights = np.zeros(design.shape[1])

        def compute_loss(candidate_weights: np.ndarray) -> float:
            log_odds = base_log_odds + design @ candidate_weights
            log_loss = np.logaddexp(0, log_odds) - labels * log_odds
            return (
                log_loss.sum()
                + _RIDGE_PENALTY / 2 * candidate_weights @ candidate_weights
            )

        for _ in range(_MAX_ITERATIONS):
            probs = (1 + np.tanh((base_log_odds + design @ weights) / 2)) / 2
            gradient = design.T @ (probs - labels) + _RIDGE_PENALTY * weights
            step = np.linalg.solve(_compute_hessian(design, probs), gradient)
            if gradient @ step < 1e-4:
                break
            while compute_loss(weights - step) > compute_loss(weights):
                step /= 2
            weights -= step
        return cls(knots, weights, base_log_odds)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood ratio of label 1 to label 0."""
        return _build_design_matrix(extract_features(texts), self.bends) @ self.weights


def _compute_hessian(design: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Compute the Hessian of the loss in chunks, to avoid copying the whole design matrix."""
    hessian = _RIDGE_PENALTY * np.eye(design.shape[1])
    for chunk, chunk_probs in zip(
        np.array_split(design, _HESSIAN_CHUNKS), np.array_split(probs, _HESSIAN_CHUNKS)
    ):
        weighted = chunk * np.sqrt(chunk_probs * (1 - chunk_probs))[:, None]
        hessian += weighted.T @ weighted
    return hessian


def _extract_shape_and_word_features(text: bytes) -> tuple[list[float], np.ndarray]:
    hashes, non_class_counts, bucket_counts, short_word_count = [], 0, 0, 0
    for chunk in _iter_text_chunks(text, _WORD_END):
        words = chunk.lower().split()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        hashes.append(np.fromiter(map(crc32, words), np.uint32, len(words)))
        non_class_counts += np.array(
            [len(chunk.translate(None, chars)) for chars in _CHARACTER_CLASSES]
        )
        bucket_counts += np.bincount(
            hashes[-1] % _WORD_BUCKETS, minlength=_WORD_BUCKETS
        )
        short_word_count += np.count_nonzero((lengths > 1) & (lengths <= 3))
    hashes = np.concatenate(hashes)

    bigrams = np.left_shift(hashes[:-1], 31, dtype=np.int64)
    bigrams ^= hashes[1:]
    lines = (
        line
        for chunk in _iter_text_chunks(text, _LINE_END)
        for line in chunk.splitlines()
    )
    lines = np.fromiter(map(hash, lines), np.int64)
    duplicate_counts = (
        _count_adjacent_duplicates(hashes),
        _count_duplicates(hashes),
        _count_duplicates(bigrams),
    )
    shape_features = [
        *(1 - non_class_counts / len(text)),
        log1p(len(hashes)),
        log1p(len(text) / len(hashes)),
        *(count / len(hashes) for count in (short_word_count, *duplicate_counts)),
        _count_duplicates(lines) / len(lines),
    ]
    return shape_features, np.sqrt(bucket_counts / len(hashes))


def _iter_text_chunks(
    text: bytes, boundary_pattern: re.Pattern[bytes]
) -> Iterator[bytes]:
    end = 0
    while (start := end) < len(text):
        end = boundary_pattern.search(text, start + _STRETCH_BYTES).end()
        yield text[start:end]


def _count_duplicates(values: np.ndarray) -> int:
    """Count duplicate values, excluding first occurrences. Sorts ``values`` in place."""
    values.sort()
    return _count_adjacent_duplicates(values)


def _count_adjacent_duplicates(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])


def _build_design_matrix(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    word_features = features[:, _SHAPE_FEATURE_COUNT:]
    intercept = np.ones((len(features), 1))
    spline_basis = (
        np.clip(
            (features[:, :_SHAPE_FEATURE_COUNT] - low) / np.maximum(high - low, 1e-3),
            0,
            1,
        )
        for low, high in zip(knots, knots[1:])
    )
    return np.hstack([*spline_basis, word_features, intercept])
