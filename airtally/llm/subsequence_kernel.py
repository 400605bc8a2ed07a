"""A string kernel over gapped subsequences, and its Nyström approximation.

See Lodhi et al., "Text Classification using String Kernels" (2002), and Williams and Seeger, "Using the
Nyström Method to Speed Up Kernel Machines" (2001).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airtally.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    row_indices,
    slices_by_size,
    concat_ranges,
    remaining_in_row,
    row_sums,
    run_offsets,
)
from airtally.llm.tokens import padded_code_points, text_batch_slices

FEATURE_BITS = 22
GAP_BITS = 3
WORD_BYTES_PER_BATCH = 2**14
PRODUCTS_PER_BATCH = 2_000_000


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format with one L2-normalised row per word."""

    word: np.ndarray
    feature: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity between two words' subsequences of the given ``lengths``, including word-boundary markers.

    A subsequence may skip up to ``max_gaps`` characters (at most 7). Each skip multiplies its weight by ``decay``.
    """

    lengths: tuple[int, ...] = (4,)
    max_gaps: int = 2
    decay: float = 0.7

    def features(self, words: pa.Array) -> SparseFeatures:
        """Return the hashed subsequence feature vectors whose dot products give the kernel."""
        characters, word_offsets = padded_code_points(words)
        characters = mix64(characters)
        remaining = remaining_in_row(word_offsets)
        row_prefixes = row_indices(word_offsets).astype(np.uint64) << np.uint64(
            FEATURE_BITS + GAP_BITS
        )
        keys = []
        for length in self.lengths:
            for char_offsets in combinations(
                range(1, length + self.max_gaps), length - 1
            ):
                hashes = characters * GOLDEN_GAMMA
                for offset in char_offsets:
                    hashes[:-offset] += characters[offset:]
                    hashes *= GOLDEN_GAMMA
                features = hashes >> np.uint64(64 - FEATURE_BITS) << np.uint64(GAP_BITS)
                keys.append(
                    (
                        row_prefixes
                        | features
                        | np.uint64(char_offsets[-1] + 1 - length)
                    )[remaining > char_offsets[-1]]
                )

        sorted_keys = np.sort(np.concatenate(keys)).view(np.int64)
        weights = (self.decay ** np.arange(2**GAP_BITS))[
            sorted_keys & (2**GAP_BITS - 1)
        ]
        key_offsets = run_offsets(sorted_keys >> GAP_BITS)
        unique_keys = sorted_keys[key_offsets[:-1]] >> GAP_BITS
        values = row_sums(weights, key_offsets)
        word_idx = unique_keys >> FEATURE_BITS
        return SparseFeatures(
            word_idx,
            unique_keys & (2**FEATURE_BITS - 1),
            values / np.sqrt(np.bincount(word_idx, values**2))[word_idx],
        )

    def matrix(self, left_words: pa.Array, right_words: pa.Array) -> np.ndarray:
        """Compute the pairwise kernel matrix between ``left_words`` and ``right_words``."""
        left = self.features(left_words)
        right = self.features(right_words)
        sort_order = np.argsort(right.feature)
        feature_counts = np.bincount(right.feature, minlength=2**FEATURE_BITS)
        match_counts = feature_counts[left.feature]
        match_starts = (np.cumsum(feature_counts) - feature_counts)[left.feature]
        kernel = np.zeros(len(left_words) * len(right_words))
        for batch_slice in slices_by_size(match_counts, PRODUCTS_PER_BATCH):
            right_idx = sort_order[
                concat_ranges(match_starts[batch_slice], match_counts[batch_slice])
            ]
            flat_idx = (
                np.repeat(
                    left.word[batch_slice] * len(right_words), match_counts[batch_slice]
                )
                + right.word[right_idx]
            )
            np.add.at(
                kernel,
                flat_idx,
                np.repeat(left.value[batch_slice], match_counts[batch_slice])
                * right.value[right_idx],
            )
        return kernel.reshape(len(left_words), len(right_words))


class KernelSum:
    """Evaluates ``bias + sum(coefficient * kernel(word, landmark))`` using one precomputed weight per subsequence."""

    def __init__(
        self,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        coefficients: np.ndarray,
        bias: float,
    ):
        features = kernel.features(landmarks)
        self.kernel, self.bias = kernel, bias
        weights = np.bincount(
            features.feature,
            features.value * coefficients[features.word],
            2**FEATURE_BITS,
        )
        self._weights = weights.astype(np.float32)

    def __call__(self, words: pa.Array) -> np.ndarray:
        sums = np.full(len(words), self.bias)
        for batch_slice in text_batch_slices(words, WORD_BYTES_PER_BATCH):
            features = self.kernel.features(words[batch_slice])
            sums[batch_slice] += np.bincount(
                features.word,
                features.value * self._weights[features.feature],
                len(sums[batch_slice]),
            )
        return sums


def nystrom_basis(kernel: SubsequenceKernel, landmarks: pa.Array) -> np.ndarray:
    """Return the matrix that projects landmark kernel values to vectors whose dot products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    above_tolerance = eigenvalues > 1e-6
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
