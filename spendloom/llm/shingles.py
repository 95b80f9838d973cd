"""Word shingle sets, with the Jaccard threshold and prefix-filter bounds used to link them."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import concat_text_bytes, lengths_to_offsets, concat_ranges
from spendloom.llm.hashing import (
    GOLDEN_RATIO_64,
    mix,
    rolling_hashes,
    hash_whitespace_tokens,
)


@dataclass(frozen=True)
class LinkRule:
    """Links texts whose ``width``-word shingle sets meet the Jaccard ``similarity`` threshold.

    A *run* is an n-gram over a set's sorted hashes, wrapping around at the end. Runs are far more
    selective than single shingles, yet each differing shingle changes only ``run_length`` of them.
    """

    width: int
    similarity: Fraction

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return float(1 - self.similarity)

    @property
    def run_length(self) -> int:
        """The largest run length, up to 3, at which linked sets share at least 60% of their runs."""
        return max(
            n
            for n in (1, 2, 3)
            if n == 1 or n * (1 - self.similarity) <= Fraction(2, 5)
        )

    def links(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Test the Jaccard threshold exactly, using integer arithmetic."""
        return (
            intersection_sizes * self.similarity.denominator
            >= union_sizes * self.similarity.numerator
        )

    def spoilable_runs(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's runs that can be missing from a linked set."""
        return _floor_multiply(sizes, self.run_length * (1 - self.similarity))

    def leading_runs(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length, in runs, required for the ``shared_runs`` bound to hold."""
        return np.minimum(
            sizes, self.spoilable_runs(sizes) + 1 + _floor_multiply(sizes, self._spare)
        )

    def shared_runs(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap, in runs, between a set's prefix and any linked set's."""
        return 1 + _floor_multiply(_floor_multiply(sizes, self.similarity), self._spare)

    @property
    def _spare(self) -> Fraction:
        return min(self.similarity, 1 - self.similarity) / 4

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes, as flat values and offsets.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        word_hashes, offsets = hash_whitespace_tokens(texts)
        n_words = np.diff(offsets)
        padding = self.width - 1
        padded = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
        counts = np.maximum(n_words - padding, n_words > 0)
        starts = offsets[:-1] + padding * np.arange(len(counts))
        hashes = mix(rolling_hashes(padded, self.width)[concat_ranges(starts, counts)])

        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        duplicates = np.setdiff1d(
            np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets
        )
        return np.delete(hashes, duplicates), offsets - np.searchsorted(
            duplicates, offsets
        )

    def runs(
        self, shingle_hashes: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the hashes of the first ``counts`` runs of each set."""
        next_index = np.arange(1, len(shingle_hashes) + 1)
        non_empty = np.diff(offsets) > 0
        next_index[offsets[1:][non_empty] - 1] = offsets[:-1][non_empty]
        indices = concat_ranges(offsets[:-1], counts)
        run_hashes = shingle_hashes[indices]
        for _ in range(self.run_length - 1):
            indices = next_index[indices]
            run_hashes = run_hashes * GOLDEN_RATIO_64 + shingle_hashes[indices]
        return run_hashes


def decode_shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column of serialised shingle sets into hashes and offsets."""
    data, offsets = concat_text_bytes(column)
    return np.frombuffer(data, np.uint64), offsets // 8


def _floor_multiply(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return sizes * fraction.numerator // fraction.denominator
