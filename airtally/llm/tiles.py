"""Pairwise comparison of the shingle sets in a tile, within a single task.

A tile pairs one block of a bucket with itself or with another block, so its size is bounded. Candidate
pairs exist only as in-memory arrays in the task, which emits at most one output row per input row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from airtally.llm.arrays import (
    from_binary_rows,
    row_indices,
    slices_by_size,
    concat_ranges,
    run_offsets,
    take_rows,
)
from airtally.llm.batches import rebatch_by_group
from airtally.llm.minhash import (
    MINHASH_DTYPE,
    SHINGLE_DTYPE,
    BayesianPruning,
    SimilarityConfig,
)

TILE_KEYS = ("band", "bucket", "low_block", "high_block")
VERIFIED_SCHEMA = (
    "band int, bucket bigint, node bigint, copies bigint, parent bigint, links bigint"
)
# Sentinel bands for buckets not derived from a signature band: a home bucket, and a large one compared with its pivot.
HOME_BAND = -1
PIVOT_BAND = -2

PAIRS_PER_BATCH = 200_000
SHINGLES_PER_PRODUCT = 2_048


class TileComparer:
    """Prunes and verifies the candidate pairs in each tile.

    Both steps expect rows sorted by tile and ``block``, with ``team`` and ``signature`` columns.
    In the ``PIVOT_BAND``, a pair must reach ``core_threshold`` to count as similar.
    """

    def __init__(self, similarity: SimilarityConfig, core_threshold: float):
        self._core_threshold = core_threshold
        self._similarity = similarity
        self._pruning = BayesianPruning(similarity)

    def keep_hopeful(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Keep rows that belong to at least one candidate pair in their tile after pruning."""
        for batch in rebatch_by_group(batches, *TILE_KEYS):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in self._hopeful_pairs(batch):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidates by exact Jaccard similarity and yield each ``node`` that has a match.

        ``links`` is the sum of its matches' ``copies``, and ``parent`` is the root of its connected component.
        """
        for batch in rebatch_by_group(batches, *TILE_KEYS):
            left, right = map(
                np.concatenate, zip(*self._hopeful_pairs(batch), strict=True)
            )
            shingles, offsets = from_binary_rows(batch["shingles"], SHINGLE_DTYPE)
            thresholds = np.where(
                batch["band"].to_numpy() == PIVOT_BAND,
                self._core_threshold,
                self._similarity.threshold,
            )
            is_similar = _jaccard(shingles, offsets, left, right) >= thresholds[left]
            left, right = left[is_similar], right[is_similar]

            nodes = batch["node"].to_numpy()
            copies = batch["copies"].to_numpy()
            links = np.bincount(left, copies[right], len(batch)) + np.bincount(
                right, copies[left], len(batch)
            )
            parents = nodes[_connected_components(len(batch), left, right)]
            columns = {
                name: batch[name] for name in ("band", "bucket", "node", "copies")
            }
            yield pa.record_batch(
                columns | {"parent": parents, "links": links.astype(np.int64)}
            ).filter(links > 0)

    def _hopeful_pairs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate pairs that pass pruning, skipping pairs handled by another tile."""
        minhashes = from_binary_rows(batch["signature"], MINHASH_DTYPE)[0].reshape(
            len(batch), -1
        )
        row_bands = batch["band"].to_numpy()
        teams = batch["team"].to_numpy()
        bands = minhashes.view(
            f"V{self._similarity.band_width * MINHASH_DTYPE.itemsize}"
        ).T[: max(row_bands.max(), 0)]
        band_keys = [np.unique(band, return_inverse=True)[1] for band in bands]
        for left, right in _iter_tile_pairs(batch):
            is_owned = teams[left] != teams[right]
            for band, keys in enumerate(band_keys):
                left, right = left[is_owned], right[is_owned]
                is_owned = (keys[left] != keys[right]) | (row_bands[left] <= band)
            yield self._pruning.survivors(
                minhashes,
                left[is_owned].astype(np.int32),
                right[is_owned].astype(np.int32),
            )


def _iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's row pairs (left < right) in chunks. Two-block tiles yield only cross-block pairs."""
    tile_keys = [batch[key].to_numpy() for key in TILE_KEYS]
    tile_offsets = run_offsets(*tile_keys)
    block_offsets = run_offsets(*tile_keys, batch["block"].to_numpy())
    indices = np.arange(len(batch))
    starts = np.where(
        tile_keys[-2] == tile_keys[-1],
        indices + 1,
        np.repeat(block_offsets[1:], np.diff(block_offsets)),
    )
    pair_counts = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - starts
    for chunk in slices_by_size(pair_counts, PAIRS_PER_BATCH):
        yield np.repeat(indices[chunk], pair_counts[chunk]), concat_ranges(
            starts[chunk], pair_counts[chunk]
        )


def _connected_components(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each row with the lowest row index in its connected component."""
    roots = np.arange(num_rows, dtype=np.int32)
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _jaccard(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of sets.

    Sets in a connected component share most shingles, so their intersections are computed together.
    """
    sizes = np.diff(offsets)
    similarities = np.zeros(len(left))
    roots = _connected_components(len(sizes), left, right)
    order = np.argsort(roots[left], kind="stable")
    for start, stop in pairwise(run_offsets(roots[left][order])):
        pairs = order[start:stop]
        left_rows, right_rows = left[pairs], right[pairs]
        members = np.flatnonzero(roots == roots[left_rows[0]])
        overlaps = _intersection_sizes(*take_rows(shingles, offsets, members))
        intersections = overlaps[
            np.searchsorted(members, left_rows), np.searchsorted(members, right_rows)
        ]
        similarities[pairs] = intersections / (
            sizes[left_rows] + sizes[right_rows] - intersections
        )
    return similarities


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the shingles shared by any two different sets, as their incidence matrix times its transpose."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    row = row_indices(offsets)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    column = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    overlaps = np.zeros((len(offsets) - 1,) * 2)
    for start in range(0, len(doc_freqs), SHINGLES_PER_PRODUCT):
        entries = slice(*np.searchsorted(column, [start, start + SHINGLES_PER_PRODUCT]))
        matrix = np.zeros(
            (len(overlaps), min(SHINGLES_PER_PRODUCT, len(doc_freqs) - start)),
            np.float32,
        )
        matrix[row[entries], column[entries] - start] = 1
        overlaps += matrix @ matrix.T
    return overlaps
