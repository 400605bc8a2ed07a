"""Perplexity scoring using an n-gram language model with stupid backoff.

Follows Brants et al., "Large Language Models in Machine Translation" (2007): a word scores
count(context, word) / count(context) if that n-gram was seen, and otherwise ``backoff`` times its score
given a context one word shorter. The unigram score is (count + 1) / (total words + 1). Words are
case-insensitive runs of letters and digits.

The model is a distributed count table, partitioned by n-gram hash, that grows with the corpus and is never
collected. Documents are exploded into n-grams and joined with it by partition, and their scores are summed.
Each chunk of documents deduplicates its n-grams before the lookup, so no word or phrase becomes a hot key.

With very many partitions, each chunk would fragment into blocks of only a few n-grams. In that case the shuffle
runs in stages: blocks are partitioned coarsely, merged across chunks by ``relay`` group, and repartitioned.

Every row is treated as a document, whatever its length, including duplicates and rows with null ids. Null text is
treated as empty. Only ``doc_id`` and ``text`` are read, so other columns cannot clash. Empty input gives empty output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from airtally.llm import ngram_blocks as blocks
from airtally.llm.batches import arrow_safe_text
from airtally.llm.ngram_blocks import BackoffConfig, PartitionLayout
from airtally.session import get_shuffle_partitions
from airtally.workspace import written


@dataclass(frozen=True)
class NgramConfig:
    """``confusion`` is the target hash collision probability per n-gram; key width grows with the corpus to maintain it.

    ``chunk_bytes`` and ``words_per_part`` bound per-task memory, and ``fan_out`` bounds the number of blocks
    an input is split into per stage. These three settings do not affect the results.
    """

    order: int = 3
    backoff: float = 0.4
    confusion: float = 1e-6
    chunk_bytes: int = 10 * 2**20
    words_per_part: int = 2_000_000
    fan_out: int = 8_192

    def __post_init__(self) -> None:
        if self.order < 1 or self.fan_out < 2:
            raise ValueError("order must be at least 1, and fan_out at least 2")


@dataclass(frozen=True)
class NgramModel:
    """``counts`` has one row per n-gram length ``n`` and partition ``part``, with its packed ``keys`` and ``counts``."""

    settings: NgramConfig
    layout: PartitionLayout
    total_words: int
    counts: DataFrame


def train(docs: DataFrame, config: NgramConfig = NgramConfig()) -> NgramModel:
    """Count every n-gram in a corpus and return a model for scoring other documents with ``score``."""
    model, _ = _count_ngrams(_materialize_chunks(docs, config), config, min_count=1)
    return replace(model, counts=written(model.counts))


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, total ``log10_score`` and per-word ``perplexity``.

    Texts with no words, including null texts, get a score of 0 and a null perplexity.
    """
    chunks = _materialize_chunks(docs, model.settings)
    return _score_chunks(
        chunks,
        _build_ngram_stages(chunks, model.layout, model.settings.fan_out),
        model,
        without_own=False,
    )


def score_leave_one_out(
    docs: DataFrame, config: NgramConfig = NgramConfig()
) -> DataFrame:
    """Like ``score``, but score each document against the counts from all other rows, including its duplicates.

    Otherwise a document's own n-grams would inflate its score. N-grams that occur only once can never
    contribute under leave-one-out, so they are pruned from the count table.
    """
    chunks = _materialize_chunks(docs, config)
    model, stages = _count_ngrams(chunks, config, min_count=2)
    return _score_chunks(chunks, stages, model, without_own=True)


def _materialize_chunks(docs: DataFrame, config: NgramConfig) -> DataFrame:
    """Encode documents into chunks and materialize them, so chunk assignment is stable across task retries."""
    texts = docs.select(col("doc_id").cast("long"), arrow_safe_text().alias("text"))
    encoded = texts.mapInArrow(
        lambda batches: blocks.encode_chunks(batches, config.chunk_bytes),
        blocks.CHUNKS_SCHEMA,
    )
    return written(encoded.withColumn("chunk", monotonically_increasing_id()))


def _build_ngram_stages(
    chunks: DataFrame, layout: PartitionLayout, fan_out: int
) -> list[DataFrame]:
    """Return the n-gram blocks for each shuffle stage. In the last stage, ``part`` is the count table partition."""
    spans = [1]
    while spans[0] * fan_out < layout.parts:
        spans.insert(0, spans[0] * fan_out)
    stages = [
        chunks.mapInArrow(
            lambda batches: blocks.explode_chunks(batches, layout, spans[0]),
            blocks.NGRAMS_SCHEMA,
        )
    ]
    for span, finer_span in pairwise(spans):
        # Salt each range of `span` partitions into `span` relay groups, so each gets about one partition's load.
        stages[-1] = stages[-1].withColumn(
            "relay", expr(f"part * {span}L + pmod(xxhash64(chunk), {span})")
        )
        stages.append(_repartition_ngrams(stages[-1], layout, finer_span))
    return stages


def _repartition_ngrams(
    ngrams: DataFrame, layout: PartitionLayout, span: int
) -> DataFrame:
    def repartition_group(group: pa.Table) -> pa.Table:
        return blocks.repartition_blocks(group, layout, span)

    return ngrams.groupBy("n", "relay").applyInArrow(
        repartition_group, blocks.NGRAMS_SCHEMA
    )


def _count_ngrams(
    chunks: DataFrame, config: NgramConfig, min_count: int
) -> tuple[NgramModel, list[DataFrame]]:
    """Return a lazily evaluated model and the chunks' n-gram stages. A query plan that uses both reuses the shuffle."""
    total_words = chunks.agg(F.sum("n_words")).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(chunks), math.ceil(total_words / config.words_per_part)
    )
    key_bits = min(63, math.ceil(math.log2(max(total_words, 2**24) / config.confusion)))
    layout = PartitionLayout(config.order, key_bits, num_partitions)

    def aggregate_group(group: pa.Table) -> pa.Table:
        return blocks.aggregate_counts(group, min_count)

    stages = _build_ngram_stages(chunks, layout, config.fan_out)
    counts = (
        stages[-1]
        .groupBy("n", "part")
        .applyInArrow(aggregate_group, blocks.COUNTS_SCHEMA)
    )
    return NgramModel(config, layout, total_words, counts), stages


def _score_chunks(
    chunks: DataFrame, stages: list[DataFrame], model: NgramModel, without_own: bool
) -> DataFrame:
    layout = model.layout
    backoff = BackoffConfig(model.settings.backoff, model.total_words, without_own)

    def sum_scores(chunk: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return blocks.sum_scores(chunk, lookup_results, layout, backoff)

    cogrouped = (
        stages[-1].groupBy("n", "part").cogroup(model.counts.groupBy("n", "part"))
    )
    lookup_results = cogrouped.applyInArrow(
        blocks.join_counts, blocks.LOOKUP_RESULTS_SCHEMA
    )
    for stage in reversed(stages[:-1]):
        relay_groups = stage.groupBy("n", "relay").cogroup(
            lookup_results.groupBy("n", "chunk")
        )
        lookup_results = relay_groups.applyInArrow(
            blocks.hand_back, blocks.LOOKUP_RESULTS_SCHEMA
        )
    scores = (
        chunks.groupBy("chunk")
        .cogroup(lookup_results.groupBy("chunk"))
        .applyInArrow(sum_scores, blocks.SCORES_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", expr("pow(10, -try_divide(log10_score, n_words))")
    )
