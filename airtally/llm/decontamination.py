"""Benchmark decontamination by fuzzy matching that tolerates word substitutions, insertions and deletions.

If an item is split into k + 1 segments, at least one is unchanged after k edits. Segments are looked up
by exact match, and only the text around a hit is compared with the item. Words are case-insensitive runs of
letters and digits.

Each row is searched in full and independently, so duplicate rows get the same result and null IDs do not matter.
Null or empty text has no leaks. Only ``find_leaks`` overwrites a column, ``leaks``. An empty corpus yields no
rows, and an empty benchmark yields no leaks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from airtally.llm.arrays import slices_by_size, concat_ranges, window_hashes
from airtally.llm.batches import arrow_safe_text, map_text_batches
from airtally.llm.frames import unique_column_name, with_struct_fields
from airtally.llm.tokens import tokenize_alphanumeric
from airtally.workspace import written

# An 8-gram is selective enough, so longer segments are looked up by their first eight words.
MAX_PROBE_WORDS = 8
PREFILTER_BITS = 22
HITS_PER_BATCH = 1_000_000

LEAKS_TYPE = "array<struct<item_id: bigint, distance: int>>"
LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])
)


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching settings. An item of n words matches within ``floor(error_rate * n)`` word-level edits.

    Items shorter than ``min_words`` often occur by chance, so they only match documents that contain nothing else.
    The benchmark is sent to the executors in blocks of about ``block_bytes``, with one corpus scan per block.
    """

    error_rate: float = 0.2
    min_words: int = 6
    block_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be at least 0 and below 1")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``leaks``: a sorted array of (item_id, distance) for the ``benchmark`` rows (item_id, text) found in the text.

    Items with no words, including null ones, never match. Duplicate items are reported once.
    """
    annotated, leaks_col = _with_leaks_column(docs, benchmark, config)
    return annotated.withColumn("leaks", sort_array(leaks_col)).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the other rows unchanged."""
    annotated, leaks_col = _with_leaks_column(docs, benchmark, config)
    return annotated.filter(size(leaks_col) == 0).drop(leaks_col)


def _with_leaks_column(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, str]:
    """Add a uniquely named column of leaks, and return the DataFrame and the column name."""
    leaks_col = unique_column_name(docs, "found")
    items = benchmark.select(
        col("item_id").cast("long"), arrow_safe_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / config.block_bytes)

    def find_block_leaks(block: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        return map_text_batches(
            BenchmarkIndex(block_items.toArrow(), config).search, LEAKS_TYPE
        )

    annotated = with_struct_fields(docs, struct(find_block_leaks(0).alias(leaks_col)))
    for block in range(1, num_blocks):
        annotated = with_struct_fields(
            written(annotated),
            struct(concat(leaks_col, find_block_leaks(block)).alias(leaks_col)),
        )
    return annotated, leaks_col


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Follows Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999): each column of the
    distance matrix is stored as two bit vectors, marking the cells that differ by +1 or -1 from the cell above.
    """
    match_masks: dict[int, int] = {}
    for index, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | (1 << index)
    column_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = column_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = diag_zero & horiz_pos & column_mask
        min_distance = min(min_distance, distance)
    return min_distance


class NgramTable:
    """A lookup table of fixed-width n-grams, sorted by hash, with each one's source item and offset in that item."""

    def __init__(
        self, width: int, hashes: np.ndarray, items: np.ndarray, offsets: np.ndarray
    ):
        order = np.argsort(hashes)
        self.width = width
        self.hashes = hashes[order]
        self.items = items[order]
        self.offsets = offsets[order]

    def hits(
        self, word_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (position in ``word_hashes``, item, offset in the item) for all exact matches."""
        ngram_hashes = window_hashes(word_hashes, self.width)
        shift = np.uint64(64 - PREFILTER_BITS)
        prefilter = np.zeros(2**PREFILTER_BITS, bool)
        prefilter[self.hashes >> shift] = True
        positions = np.flatnonzero(prefilter[ngram_hashes >> shift])
        starts = np.searchsorted(self.hashes, ngram_hashes[positions])
        counts = np.searchsorted(self.hashes, ngram_hashes[positions], "right") - starts
        for batch_slice in slices_by_size(counts, HITS_PER_BATCH):
            indices = concat_ranges(starts[batch_slice], counts[batch_slice])
            yield np.repeat(positions[batch_slice], counts[batch_slice]), self.items[
                indices
            ], self.offsets[indices]


class BenchmarkIndex:
    """An n-gram index over one block of benchmark items."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        self.symbols = words.hashes()
        self.bounds = words.bounds
        self.lengths = words.lengths
        self.budgets = np.floor(self.lengths * config.error_rate + 1e-9).astype(int)
        self.min_words = config.min_words

        widths = np.minimum(self.lengths // (self.budgets + 1), MAX_PROBE_WORDS)
        self.tables = []
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            num_segments = self.budgets[item_indices] + 1
            source_items = np.repeat(item_indices, num_segments)
            offsets = (
                concat_ranges(np.zeros_like(num_segments), num_segments)
                * self.lengths[source_items]
                // (self.budgets[source_items] + 1)
            )
            hashes = window_hashes(self.symbols, width)[
                self.bounds[source_items] + offsets
            ]
            self.tables.append(NgramTable(width, hashes, source_items, offsets))

    def search(self, texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        word_hashes = words.hashes()
        leaks_by_doc: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for doc, item, start, stop in self._candidates(word_hashes, words.bounds):
            pattern = self.symbols[self.bounds[item] : self.bounds[item + 1]]
            distance = substring_edit_distance(
                pattern.tolist(), word_hashes[start:stop].tolist()
            )
            if distance <= leaks_by_doc[doc].get(item, self.budgets[item]):
                leaks_by_doc[doc][item] = distance
        return pa.array(
            [
                [(self.item_ids[item], edits) for item, edits in leaks.items()]
                for leaks in leaks_by_doc
            ],
            LEAKS_ARROW_TYPE,
        )

    def _candidates(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield (doc, item, start, stop) intervals around n-gram hits, merging overlapping ones for the same item."""
        for table in self.tables:
            for positions, items, offsets in table.hits(word_hashes):
                doc_indices = np.searchsorted(bounds, positions, "right") - 1
                lengths = self.lengths[items]
                max_edits = self.budgets[items]
                starts = np.maximum(
                    positions - offsets - max_edits, bounds[doc_indices]
                )
                stops = np.minimum(
                    positions - offsets + lengths + max_edits, bounds[doc_indices + 1]
                )
                eligible = (lengths >= self.min_words) | (
                    np.diff(bounds)[doc_indices] <= lengths + max_edits
                )
                order = np.lexsort((starts, items))
                yield from _merge_intervals(
                    np.stack([doc_indices, items, starts, stops], axis=1)[
                        order[eligible[order]]
                    ]
                )


def _merge_intervals(intervals: np.ndarray) -> Iterator[list[int]]:
    current = None
    for doc, item, start, stop in map(np.ndarray.tolist, intervals):
        if current and current[1] == item and start < current[3]:
            current[3] = max(current[3], stop)
        else:
            if current:
                yield current
            current = [doc, item, start, stop]
    if current:
        yield current
