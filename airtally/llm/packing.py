"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Bin selection follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).

Every row is packed without truncation, including duplicates and rows with a null id. Pieces of equal length are
packed in row order. Only ``doc_id`` and ``text`` are read, so other columns cannot cause name collisions. Empty
input produces empty output.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from airtally.llm.arrays import to_binary_rows, offsets_from_lengths, concat_ranges
from airtally.llm.batches import (
    arrow_safe_text,
    use_system_memory_pool,
    limit_arrow_batch_size,
)
from airtally.llm.tokenizing import TextEncoder
from airtally.llm.tokens import text_batch_slices
from airtally.session import get_shuffle_partitions
from airtally.workspace import written

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Each packer's sequence ids start at its shard id shifted left by this many bits.
SEQUENCE_BITS = 32


def tokenize_and_split(
    docs: DataFrame, encoder: TextEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of ``capacity`` tokens.

    The first piece may be shorter. Each output row has ``doc_id``, ``piece`` (the piece index), ``start`` (the
    token offset in the document), ``length``, and ``ids`` as little-endian 32-bit integers. A null or empty text
    produces one piece containing only ``end_id``.
    """

    def split_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        ids, offsets = encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        stop = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(stop - capacity, 0)
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
        }
        return pa.record_batch(
            columns
            | {
                "length": stop - start,
                "ids": to_binary_rows(ids, offsets_from_lengths(stop - start)),
            }
        )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_system_memory_pool()
        for batch in batches:
            for batch_slice in text_batch_slices(batch["text"]):
                yield split_batch(
                    batch["doc_id"][batch_slice], batch["text"][batch_slice]
                )
        encoder.release()

    return docs.select(
        col("doc_id").cast("long"), arrow_safe_text().alias("text")
    ).mapInArrow(split_partition, PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = 10_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Its ``length`` must be between 1 and ``capacity``.

    Pieces that fill a whole sequence skip the shuffle. The rest are distributed evenly across shards that are
    packed independently, each wasting about one sequence. All pieces are numbered and materialized first, so a
    retried task sees the same rows in the same order. Sequence ids are unique but not consecutive.
    """
    nested_df = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), "length"
    )
    with limit_arrow_batch_size(pieces.sparkSession):
        numbered_df = written(
            nested_df.withColumn("number", monotonically_increasing_id())
        )
    is_full = col("length").eqNullSafe(capacity)
    num_shards = max(
        1, math.ceil(numbered_df.filter(~is_full).count() / pieces_per_shard)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = packer = None
        for batch in batches:
            placements = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist(), strict=True
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = SumOfSquaresPacker(
                        capacity, first_id=shard << SEQUENCE_BITS
                    )
                placements.append(packer.place(length))
            sequence_ids, offsets = np.array(placements, np.int64).T
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    output_schema = (
        StructType([numbered_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = (
        numbered_df.filter(~is_full)
        .withColumn("shard", pmod(F.hash("number"), lit(num_shards)))
        .repartitionById(min(num_shards, get_shuffle_partitions(numbered_df)), "shard")
        .sortWithinPartitions("shard", desc("length"), "number")
        .mapInArrow(pack_partition, output_schema)
        .selectExpr("row.*", "2 * sequence_id + 1 AS sequence_id", "offset")
    )
    return packed_df.union(
        numbered_df.filter(is_full).selectExpr("row.*", "2 * number", "0L")
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, and the ``pieces`` that mark attention boundaries."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            "length",
            transform("members", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


class SumOfSquaresPacker:
    """Bin packer that minimises the sum of squared counts of open sequences, grouped by remaining capacity.

    Ties go to the tightest fit. A new sequence is opened only when the piece fits in no open one: pieces arrive
    in descending length order, so space reserved for later pieces would never be filled.
    """

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity = capacity
        self._next_id = first_id
        self._open: dict[int, list[int]] = defaultdict(list)
        self._counts = np.zeros(capacity, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """Assign the next piece to a sequence and return its (sequence id, offset)."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of length {length} cannot go into sequences of {self._capacity}"
            )
        residual_gaps = np.flatnonzero(self._counts[length:])
        if len(residual_gaps):
            # Decrementing a count n changes the sum by 1 - 2n, incrementing it by 2n + 1. Full sequences are excluded.
            cost_deltas = (residual_gaps > 0) + 2 * (
                self._counts[residual_gaps] - self._counts[residual_gaps + length]
            )
            gap = int(residual_gaps[cost_deltas.argmin()]) + length
            sequence_id = self._open[gap].pop()
            self._counts[gap] -= 1
        else:
            gap, sequence_id = self._capacity, self._next_id
            self._next_id += 1
        if gap > length:
            self._open[gap - length].append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self._capacity - gap
