"""A support vector machine on the gap-weighted subsequence kernel of words (Lodhi et al., 2002).

Each word is padded with boundary markers and represented as a feature vector of its subsequences
of ``ORDER`` characters. A subsequence is down-weighted by ``DECAY`` for each character it skips, up
to ``MAX_GAPS``, so a word with inserted or deleted characters stays close to the original. The
kernel is the cosine similarity of two feature vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm.arrays import concat_text_bytes, lengths_to_offsets, concat_ranges

ORDER, MAX_GAPS, DECAY = 3, 3, 0.7

# Subsequences are feature-hashed to this many bits, with one odd multiplier per character.
_HASH_BITS = 20
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_BLOCK_WORDS = 1024


@dataclass(frozen=True)
class KernelSvm:
    """A fitted SVM: ``bias`` plus a weighted sum of kernel values against its landmarks.

    The sum is linear in a word's feature vector, so it is stored as one weight per subsequence,
    and scoring cost is independent of the number of landmarks.
    """

    weights: np.ndarray
    bias: float

    @classmethod
    def of_landmarks(
        cls, landmarks: pa.Array, coefficients: np.ndarray, bias: float
    ) -> "KernelSvm":
        """Build a model from landmark words and the coefficients of their kernel values."""
        weights = np.zeros(2**_HASH_BITS, np.float32)
        for rows, features, values in _iter_feature_blocks(landmarks):
            np.add.at(
                weights, features, (values * coefficients[rows]).astype(np.float32)
            )
        return cls(weights, bias)

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the decision value of each word."""
        margins = np.full(len(words), self.bias, np.float32)
        for rows, features, values in _iter_feature_blocks(words):
            np.add.at(margins, rows, values * self.weights[features])
        return margins


def fit_svm(
    words: pa.Array, labels: np.ndarray, sample_weights: np.ndarray, landmarks: pa.Array
) -> KernelSvm:
    """Fit an SVM to weighted words labelled +1 or -1, using the Nystroem approximation.

    Kernel values against the landmarks, whitened by the landmarks' own kernel matrix, form
    embeddings whose dot products approximate the kernel. A linear SVM is fitted to the embeddings.
    """
    eigvals, eigvecs = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
    embeddings = np.column_stack(
        [kernel_matrix(words, landmarks) @ whitening, np.ones(len(words))]
    )
    coef = _minimise_squared_hinge(embeddings, labels, sample_weights)
    return KernelSvm.of_landmarks(landmarks, whitening @ coef[:-1], float(coef[-1]))


def kernel_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the kernel matrix between words and a small set of landmarks."""
    columns, landmark_features, landmark_values = map(
        np.concatenate, zip(*_iter_feature_blocks(landmarks))
    )
    order = np.argsort(landmark_features)
    columns = columns[order]
    landmark_values = landmark_values[order]
    offsets = lengths_to_offsets(
        np.bincount(landmark_features, minlength=2**_HASH_BITS)
    )

    matrix = np.zeros(len(words) * len(landmarks), np.float32)
    for rows, features, values in _iter_feature_blocks(words):
        counts = offsets[features + 1] - offsets[features]
        matches = concat_ranges(offsets[features], counts)
        flat_indices = np.repeat(rows * len(landmarks), counts) + columns[matches]
        np.add.at(
            matrix, flat_indices, np.repeat(values, counts) * landmark_values[matches]
        )
    return matrix.reshape(len(words), len(landmarks)).astype(float)


def _iter_feature_blocks(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of L2-normalised sparse vectors as (word index, feature index, value) arrays."""
    lengths = np.asarray(pc.utf8_length(words))
    shift = np.uint32(32 - _HASH_BITS)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        utf32 = concat_text_bytes(words.take(rows))[0].decode().encode("utf-32-le")
        code_points = np.pad(
            np.frombuffer(utf32, np.uint32).reshape(-1, length), [(0, 0), (1, 1)]
        )
        indices = _subsequence_indices(length + 2)
        gaps = (indices[-1] - indices[0] - ORDER + 1).astype(np.uint32)
        decays = (DECAY ** np.arange(MAX_GAPS + 1)).astype(np.float32)

        for block_start in range(0, len(rows), _BLOCK_WORDS):
            block = code_points[block_start : block_start + _BLOCK_WORDS]
            hashes = sum(
                (block * mult).take(idx, axis=1)
                for mult, idx in zip(_MULTIPLIERS, indices)
            )
            packed = np.sort(hashes >> shift << shift | gaps, axis=1)
            features = packed >> shift
            is_first = np.ones(features.shape, bool)
            is_first[:, 1:] = features[:, 1:] != features[:, :-1]
            starts = np.flatnonzero(is_first)
            counts = is_first.sum(axis=1)
            values = np.add.reduceat(
                decays.take(packed.astype(np.uint8)).ravel(), starts
            )
            norms = np.sqrt(
                np.add.reduceat(values * values, lengths_to_offsets(counts)[:-1])
            )
            word_indices = np.repeat(
                rows[block_start : block_start + _BLOCK_WORDS], counts
            )
            yield word_indices, features.take(starts), values / np.repeat(norms, counts)


def _subsequence_indices(length: int) -> np.ndarray:
    """Return the character indices of a string's subsequences, one column per subsequence."""
    offsets = np.array(
        [(0, *rest) for rest in combinations(range(1, ORDER + MAX_GAPS), ORDER - 1)]
    )
    indices = (np.arange(length)[:, None, None] + offsets).reshape(-1, ORDER)
    return indices[indices[:, -1] < length].T


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Solve the primal problem with Newton steps on the margin violators (Chapelle, 2007)."""

    def objective(coef: np.ndarray) -> float:
        return (
            coef @ coef
            + sample_weights @ np.maximum(0, 1 - labels * (features @ coef)) ** 2
        )

    coef = np.zeros(features.shape[1])
    while True:
        in_margin = labels * (features @ coef) < 1
        sqrt_weights = np.sqrt(sample_weights[in_margin])
        scaled = features[in_margin] * sqrt_weights[:, None]
        hessian = np.eye(len(coef)) + scaled.T @ scaled
        step = (
            np.linalg.solve(hessian, (sqrt_weights * labels[in_margin]) @ scaled) - coef
        )
        next_coef = min(
            (coef + step / 2**halvings for halvings in range(6)), key=objective
        )
        if objective(next_coef) > 0.999 * objective(coef):
            return next_coef
        coef = next_coef
