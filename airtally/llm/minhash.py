"""Shingling, MinHash signatures, and Bayesian pruning of candidate pairs by signature agreement.

Pruning uses BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtally.llm.arrays import (
    offsets_from_lengths,
    mix64,
    row_indices,
    run_offsets,
    window_hashes,
)
from airtally.llm.tokens import tokenize_whitespace, hash_strings

SHINGLE_DTYPE = np.dtype("<u8")
# Only the low bits of each MinHash value are stored. Collisions can cause false positives, but never false negatives.
MINHASH_DTYPE = np.dtype("<u2")
HASHES_PER_ROUND = 25
SHINGLES_PER_BATCH = 2**16


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if their ``shingle_words``-word shingle sets have a Jaccard index of at least ``threshold``.

    A pair becomes a candidate if it matches in any of ``bands`` LSH bands of ``band_width`` MinHash values. With
    the defaults, the false negative rate at the threshold is 1 in 8 million. A candidate is pruned when its
    probability of reaching the threshold falls below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_width: int = 5
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if (1 - self.threshold**self.band_width) ** self.bands > 0.01:
            raise ValueError(
                "at this threshold the bands miss over 1% of pairs: take more or narrower ones"
            )

    @property
    def values(self) -> int:
        return self.bands * self.band_width


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, built from lowercase whitespace-delimited words.

    A text with fewer than ``shingle_size`` words, including an empty text, produces a single shingle.
    """
    tokens = tokenize_whitespace(texts)
    token_hashes = hash_strings(pc.utf8_lower(tokens.vocabulary))[tokens.ids]
    padding = np.maximum(shingle_size - tokens.lengths, 0)
    shingle_hashes = window_hashes(
        np.insert(token_hashes, np.repeat(tokens.bounds[1:], padding), 0), shingle_size
    )
    offsets = offsets_from_lengths(tokens.lengths + padding).tolist()
    return [
        _sorted_unique(shingle_hashes[start : stop - shingle_size + 1])
        for start, stop in pairwise(offsets)
    ]


def compute_signatures(shingle_sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Compute each set's MinHash signature using ``num_hashes`` permutations of the 32-bit integers."""
    seeds = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64))
        .view(np.uint32)
        .reshape(num_hashes, 2)
    )
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    set_ids = row_indices(offsets_from_lengths(list(map(len, shingle_sets))))
    signatures = np.full((num_hashes, len(shingle_sets)), 2**32 - 1, np.uint32)
    # Permuting batches that fit in the CPU cache is several times faster than permuting the whole array.
    for start in range(0, len(shingles), SHINGLES_PER_BATCH):
        batch = shingles[start : start + SHINGLES_PER_BATCH]
        batch_set_ids = set_ids[start : start + SHINGLES_PER_BATCH]
        set_starts = run_offsets(batch_set_ids)[:-1]
        permuted = np.empty_like(batch)
        for (mask, multiplier), min_hashes in zip(
            seeds, signatures[:, batch_set_ids[0] : batch_set_ids[-1] + 1], strict=True
        ):
            np.multiply(
                np.bitwise_xor(batch, mask, out=permuted),
                multiplier | np.uint32(1),
                out=permuted,
            )
            np.minimum(
                min_hashes, np.minimum.reduceat(permuted, set_starts), out=min_hashes
            )
    return signatures.T.astype(MINHASH_DTYPE, order="C")


def posterior_tail_probabilities(threshold: float, num_compared: int) -> list[float]:
    """Return P(similarity >= threshold) given 0, 1, ... matches among ``num_compared`` hashes, under a uniform prior.

    The posterior is a beta distribution, whose tail is a sum of binomial terms.
    """
    n = num_compared + 1
    return list(
        accumulate(
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n)
        )
    )


class BayesianPruning:
    """Compares signatures incrementally and prunes a pair as soon as it is very unlikely to reach the threshold."""

    def __init__(self, config: SimilarityConfig):
        self.matches_needed = {}
        for num_compared in range(
            HASHES_PER_ROUND, config.values + 1, HASHES_PER_ROUND
        ):
            probs = posterior_tail_probabilities(config.threshold, num_compared)
            self.matches_needed[num_compared] = sum(
                prob < config.tolerance for prob in probs[:-1]
            )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the candidate pairs that pass every pruning round."""
        matches = np.zeros(len(left), np.int64)
        for num_compared, min_matches in self.matches_needed.items():
            hashes = np.ascontiguousarray(
                signatures[:, num_compared - HASHES_PER_ROUND : num_compared]
            )
            matches = matches + np.count_nonzero(
                hashes.take(left, axis=0) == hashes.take(right, axis=0), axis=1
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
