"""Dictionary-encoded tokens for a batch of texts, so expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airtally.llm.arrays import offsets_from_lengths, slices_by_size, take_rows

# Intermediate arrays use roughly a dozen times the memory of the text in a batch.
BYTES_PER_BATCH = 2**20
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts, stored as a ragged array of ``ids`` into a ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of_lists(token_lists: pa.Array) -> Tokens:
        """Build from one list of strings per text, dropping empty strings."""
        strings = token_lists.flatten()
        non_empty = pc.binary_length(strings).to_numpy() > 0
        offsets = offsets_from_lengths(non_empty)[
            offsets_from_lengths(pc.list_value_length(token_lists).to_numpy())
        ]
        encoded = (
            strings if non_empty.all() else strings.filter(non_empty)
        ).dictionary_encode()
        return Tokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across batches."""
        return hash_strings(self.vocabulary)[self.ids]

    def rewritten(self, replacements: pa.Array) -> Tokens:
        """Return new tokens with each vocabulary entry replaced by the corresponding list of strings."""
        parts = Tokens.of_lists(replacements)
        ids, offsets = take_rows(parts.ids, parts.bounds, self.ids)
        return Tokens(parts.vocabulary, ids, offsets[self.bounds])


def tokenize_whitespace(texts: pa.Array) -> Tokens:
    """Split texts on whitespace, preserving case and punctuation."""
    return Tokens.of_lists(pc.utf8_split_whitespace(texts))


def tokenize_alphanumeric(texts: pa.Array) -> Tokens:
    """Split texts into lowercase runs of letters and digits."""
    words = tokenize_whitespace(texts)
    return words.rewritten(
        pc.split_pattern_regex(
            pc.utf8_lower(words.vocabulary), NON_ALPHANUMERIC_PATTERN
        )
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of each word, padded with a space on both sides, as a ragged array."""
    joined = (
        " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " "
        if len(words)
        else ""
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    return code_points, offsets_from_lengths(pc.utf8_length(words).to_numpy() + 2)


def text_batch_slices(
    texts: pa.Array, batch_bytes: int = BYTES_PER_BATCH
) -> Iterator[slice]:
    """Return slices that group whole texts into batches of about ``batch_bytes`` bytes."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), batch_bytes)


class WordCache:
    """Caches a vectorised function of distinct words. The cache resets once it exceeds ``max_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 16 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = self._values = None

    def __call__(self, words: pa.Array) -> pa.Array:
        if (
            self._words is None
            or self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            self._words, self._values = words, self._compute(words)
            return self._values
        # Build the hash table on the few input words to keep it small, and probe it with the many cached words.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._values = pa.concat_arrays([self._values, self._compute(misses)])
        return self._values.take(cache_indices)
