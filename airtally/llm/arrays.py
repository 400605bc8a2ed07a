"""Vectorised building blocks for the inside of a task.

A ragged array is a flat array with ``bounds``: row i is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def remaining_in_row(bounds: np.ndarray) -> np.ndarray:
    """For each value, how many its row holds from there on."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, concatenated."""
    bounds = offsets_from_lengths(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def take_rows(
    values: np.ndarray, bounds: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The given rows as a new ragged array."""
    lengths = bounds[rows + 1] - bounds[rows]
    return values[concat_ranges(bounds[rows], lengths)], offsets_from_lengths(lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row, which is zero for an empty one."""
    filled = np.diff(bounds) > 0
    sums = np.zeros((len(filled), *values.shape[1:]), values.dtype)
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=values.dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the stretches in which no column changes."""
    size = len(columns[0])
    edges = np.zeros(size + 1, bool)
    edges[[0, size]] = True
    for column in columns:
        edges[1:size] |= column[1:] != column[:-1]
    return np.flatnonzero(edges)


def slices_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most the budget. A larger item gets a slice of its own."""
    bounds = offsets_from_lengths(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """The value of each wanted key in a table sorted by key; zero if it is not there."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    mixed = values >> np.uint64(30)
    mixed ^= values
    for multiplier, shift in zip(MIX_MULTIPLIERS, (27, 31), strict=True):
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(shift)
    return mixed


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """At each place, a hash of the ``width`` 64-bit symbols from there on. Windows take no notice of rows."""
    hashes = symbols + np.uint64(width << 32)
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += symbols[step:]
    return mix64(hashes)


def to_binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A ragged array as Arrow binaries, without a copy."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binary_rows(rows: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``binary_rows``."""
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
