"""Executor-side stages of n-gram scoring, operating on rows that each hold a block of n-grams.

One row per n-gram would shuffle about 20 times the stored corpus size. Instead, each row holds the sorted keys
for one chunk of documents and one count table partition, at about four bytes per key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from airtally.llm.arrays import (
    offsets_from_lengths,
    lookup_sorted,
    row_indices,
    slices_by_size,
    remaining_in_row,
    row_sums,
    run_offsets,
    window_hashes,
)
from airtally.llm.tokens import tokenize_alphanumeric, hash_strings, text_batch_slices

CHUNKS_SCHEMA = "doc_ids array<bigint>, n_words bigint, lengths binary, vocabulary binary, ids binary"
NGRAMS_SCHEMA = "n int, part int, chunk bigint, keys binary, counts binary"
COUNTS_SCHEMA = "n int, part int, keys binary, counts binary"
LOOKUP_RESULTS_SCHEMA = "n int, part int, chunk bigint, counts binary"
SCORES_SCHEMA = "doc_id bigint, n_words bigint, log10_score double"

COMPRESSION = "zstd"
WORDS_PER_BATCH = 2**16


@dataclass(frozen=True)
class PartitionLayout:
    """N-grams of up to ``order`` words are hashed to ``key_bits`` bits, with ``parts`` key range partitions per length."""

    order: int
    key_bits: int
    parts: int

    def width(self, span: int) -> int:
        """Return the size of the key range covered by ``span`` adjacent partitions."""
        return span * (2**self.key_bits // self.parts + 1)


@dataclass(frozen=True)
class BackoffConfig:
    """Backoff scoring parameters. ``without_own`` subtracts each document's own n-gram counts first (leave-one-out)."""

    factor: float
    total_words: int
    without_own: bool


def pack_integers(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, omitting high-order planes that are all zero."""
    values = values.astype("<u8")
    byte_width = math.ceil(int(values.max(initial=0)).bit_length() / 8)
    planes = [
        pa.compress(values.view(np.uint8)[i::8].tobytes(), COMPRESSION, asbytes=True)
        for i in range(byte_width)
    ]
    return np.array(
        [len(values), byte_width, *map(len, planes)], "<u4"
    ).tobytes() + b"".join(planes)


def unpack_integers(packed: bytes) -> np.ndarray:
    size, byte_width = np.frombuffer(packed, "<u4", 2).tolist()
    offsets = (
        8
        + 4 * byte_width
        + offsets_from_lengths(np.frombuffer(packed, "<u4", byte_width, 8))
    )
    values = np.zeros(size, "<u8")
    for i in range(byte_width):
        plane = pa.decompress(packed[offsets[i] : offsets[i + 1]], size, COMPRESSION)
        values.view(np.uint8)[i::8] = np.frombuffer(plane, np.uint8)
    return values


def pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode mostly increasing integers, then compress them with ``pack_integers``."""
    return pack_integers(np.diff(values, prepend=np.uint64(0)))


def unpack_deltas(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_integers(packed))


def encode_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each chunk of documents as one row. Frequent words get small ids, which compress better."""
    for batch in batches:
        for doc_slice in text_batch_slices(batch["text"], chunk_bytes):
            tokens = tokenize_alphanumeric(batch["text"][doc_slice])
            doc_ids = batch["doc_id"][doc_slice]
            hashes = hash_strings(tokens.vocabulary)
            sort_order = np.lexsort(
                (hashes, -np.bincount(tokens.ids, minlength=len(hashes)))
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "n_words": [len(tokens.ids)],
                    "lengths": [pack_integers(tokens.lengths)],
                    "vocabulary": [pack_deltas(hashes[sort_order])],
                    "ids": [pack_integers(np.argsort(sort_order)[tokens.ids])],
                }
            )


class Chunk:
    """A decoded row of ``encode_chunks`` output."""

    def __init__(self, row: dict, layout: PartitionLayout):
        self.bounds = offsets_from_lengths(
            unpack_integers(row["lengths"]).astype(np.int64)
        )
        self._symbols = unpack_deltas(row["vocabulary"])[unpack_integers(row["ids"])]
        self._spare_bits = np.uint64(64 - layout.key_bits)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of n-gram start positions and the n-gram keys. N-grams never cross document boundaries."""
        is_start = remaining_in_row(self.bounds) >= n
        return is_start, window_hashes(self._symbols, n)[is_start] >> self._spare_bits

    def ranks(self, n: int) -> np.ndarray:
        """Return the zero-based dense rank by key of the n-gram starting at each word, or -1 if there is none."""
        is_start, keys = self.ngrams(n)
        positions = np.flatnonzero(is_start).astype(np.int32)[np.argsort(keys)]
        keys.sort()
        ranks = np.full(len(is_start), -1, np.int32)
        ranks[positions[:1]] = 0
        ranks[positions[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
        return ranks


def explode_chunks(
    batches: Iterator[pa.RecordBatch], layout: PartitionLayout, span: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct n-grams and counts, with one row per non-empty range of ``span`` partitions."""
    for batch in batches:
        for row in (batch[i : i + 1].to_pylist()[0] for i in range(len(batch))):
            chunk = Chunk(row, layout)
            for n in range(1, layout.order + 1):
                yield _split_by_partition(
                    *np.unique(chunk.ngrams(n)[1], return_counts=True),
                    n,
                    row["chunk"],
                    layout.width(span),
                )


def repartition_blocks(
    blocks: pa.Table, layout: PartitionLayout, span: int
) -> pa.Table:
    """Merge several chunks' blocks for one key range and split them into finer ranges, using ``relay`` as the chunk id."""
    n = blocks["n"][0].as_py()
    relay_id = blocks["relay"][0].as_py()
    return pa.table(
        _split_by_partition(*_merge_counts(blocks), n, relay_id, layout.width(span))
    )


def aggregate_counts(blocks: pa.Table, min_count: int) -> pa.Table:
    """Aggregate blocks from all chunks into one count table partition, dropping n-grams below ``min_count``."""
    keys, counts = _merge_counts(blocks)
    is_frequent = counts >= min_count
    packed = {
        "keys": [pack_deltas(keys[is_frequent])],
        "counts": [pack_integers(counts[is_frequent])],
    }
    return pa.table({"n": blocks["n"][:1], "part": blocks["part"][:1]} | packed)


def join_counts(blocks: pa.Table, partition: pa.Table) -> pa.Table:
    """Look up each block's n-grams in a count table partition."""
    keys = counts = np.zeros(0, np.uint64)
    for row in partition.to_pylist():
        keys = unpack_deltas(row["keys"])
        counts = unpack_integers(row["counts"])
    return _lookup_counts(blocks, keys, counts)


def hand_back(blocks: pa.Table, lookup_results: pa.Table) -> pa.Table:
    """Map a ``relay`` group's lookup results back to the blocks merged by ``repartition_blocks``."""
    counts = np.concatenate(
        [
            unpack_integers(block)
            for block in lookup_results.sort_by("part")["counts"].to_pylist()
        ]
    )
    return _lookup_counts(blocks, _merge_counts(blocks)[0], counts)


def _split_by_partition(
    keys: np.ndarray, counts: np.ndarray, n: int, chunk_id: int, range_width: int
) -> pa.RecordBatch:
    partition_ids = keys // np.uint64(range_width)
    offsets = run_offsets(partition_ids)
    blocks = [slice(*bounds) for bounds in pairwise(offsets)]
    return pa.record_batch(
        {
            "n": np.full(len(blocks), n, np.int32),
            "part": partition_ids[offsets[:-1]].astype(np.int32),
            "chunk": np.full(len(blocks), chunk_id),
            "keys": pa.array(
                [pack_deltas(keys[block]) for block in blocks], pa.binary()
            ),
            "counts": pa.array(
                [pack_integers(counts[block]) for block in blocks], pa.binary()
            ),
        }
    )


def _merge_counts(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys across the blocks and their summed counts."""
    keys = np.concatenate(
        [unpack_deltas(block) for block in blocks["keys"].to_pylist()]
    )
    counts = np.concatenate(
        [unpack_integers(block) for block in blocks["counts"].to_pylist()]
    )
    sort_order = np.argsort(keys)
    offsets = run_offsets(keys[sort_order])
    return keys[sort_order[offsets[:-1]]], row_sums(counts[sort_order], offsets)


def _lookup_counts(blocks: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Look up the counts for each block. Keys are not shuffled back, since each chunk can recompute their order."""
    packed_counts = [
        pack_integers(lookup_sorted(keys, counts, unpack_deltas(block)))
        for block in blocks["keys"].to_pylist()
    ]
    return blocks.select(["n", "part", "chunk"]).append_column(
        "counts", pa.array(packed_counts, pa.binary())
    )


def sum_scores(
    encoded_chunk: pa.Table,
    lookup_results: pa.Table,
    layout: PartitionLayout,
    backoff: BackoffConfig,
) -> pa.Table:
    """Sum the log scores for each document in a chunk."""
    (row,) = encoded_chunk.to_pylist()
    chunk = Chunk(row, layout)
    blocks = lookup_results.sort_by("part").to_pylist()
    lengths = np.diff(chunk.bounds)
    ranks_by_order = []
    counts_by_order = []
    for n in range(1, layout.order + 1):
        ranks_by_order.append(chunk.ranks(n))
        counts_by_order.append(
            np.concatenate(
                [
                    np.zeros(0),
                    *(
                        unpack_integers(block["counts"])
                        for block in blocks
                        if block["n"] == n
                    ),
                ]
            )
        )

    doc_scores = np.zeros(len(lengths))
    for doc_slice in slices_by_size(lengths, WORDS_PER_BATCH):
        word_slice, offsets = slice(
            chunk.bounds[doc_slice.start], chunk.bounds[doc_slice.stop]
        ), offsets_from_lengths(lengths[doc_slice])
        doc_scores[doc_slice] = row_sums(
            _compute_word_scores(
                [ranks[word_slice] for ranks in ranks_by_order],
                counts_by_order,
                offsets,
                backoff,
            ),
            offsets,
        )
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_words": lengths,
            "log10_score": doc_scores,
        }
    )


def _compute_word_scores(
    ranks_by_order: list[np.ndarray],
    counts_by_order: list[np.ndarray],
    offsets: np.ndarray,
    backoff: BackoffConfig,
) -> np.ndarray:
    """Compute each word's log score from its longest observed n-gram, applying the backoff factor per unseen higher order."""
    doc_indices = row_indices(offsets)
    scores = context_counts = None
    for n, (ranks, counts) in enumerate(
        zip(ranks_by_order, counts_by_order, strict=True), start=1
    ):
        starts = np.flatnonzero(ranks >= 0)
        ngram_counts = counts[ranks[starts]]
        if backoff.without_own:
            doc_ngram_keys = doc_indices[starts] * len(counts) + ranks[starts]
            _, inverse, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            ngram_counts = np.maximum(ngram_counts - in_doc_counts[inverse], 0)
        if n == 1:
            scores = np.log10(
                (ngram_counts + 1)
                / (
                    backoff.total_words
                    - backoff.without_own * np.diff(offsets)[doc_indices]
                    + 1
                )
            )
        else:
            seen_starts = starts[ngram_counts > 0]
            scores[starts + n - 1] += math.log10(backoff.factor)
            scores[seen_starts + n - 1] = np.log10(
                ngram_counts[ngram_counts > 0]
                / np.maximum(
                    context_counts[seen_starts], ngram_counts[ngram_counts > 0]
                )
            )
        context_counts = np.zeros(len(doc_indices))
        context_counts[starts] = ngram_counts
    return scores
