"""Utilities for passing rows to vectorised Python code in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from airtally.llm.arrays import run_offsets
from airtally.llm.frames import document_text
from airtally.llm.tokens import text_batch_slices
from airtally.session import session_settings

BATCH_BYTES = 3 * 2**20


def limit_arrow_batch_size(
    spark: SparkSession, max_bytes: int = BATCH_BYTES
) -> AbstractContextManager:
    """Temporarily cap the Arrow batch size, since the JVM and Python each hold several copies of a batch."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes)}
    )


def use_system_memory_pool() -> None:
    """Switch Arrow to the system allocator in this worker, so Arrow and NumPy can reuse each other's freed memory."""
    pa.set_memory_pool(pa.system_memory_pool())


def arrow_safe_text() -> Column:
    """Return ``text`` as non-null, valid UTF-8 for Arrow. Invalid bytes become replacement characters."""
    return make_valid_utf8(document_text())


def map_text_batches(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, a few megabytes at a time, without splitting any document."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        use_system_memory_pool()
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in text_batch_slices(texts)]
        )

    return arrow_udf(apply_in_batches, return_type)(arrow_safe_text())


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric keys so that no group spans two batches. Group sizes must be bounded."""
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_group_start = run_offsets(*(combined[key].to_numpy() for key in keys))[-2]
        if last_group_start:
            yield combined[:last_group_start]
        remainder = combined[last_group_start:]
    if remainder is not None:
        yield remainder
