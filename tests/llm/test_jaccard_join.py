"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import buckets, frames, minhash
from airtally.llm.buckets import BlockSize
from airtally.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from airtally.llm.minhash import BayesianPruning, SimilarityConfig
from airtally.session import session_settings
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    words,
)


def compute_reference_classes(
    texts: list[str | None],
) -> list[tuple[int, int, int, int]]:
    """Return (doc_id, class_id, class_size, n_links) for each text, using its zero-based index as doc_id."""
    tokenized = [tuple((text or "").lower().split()) for text in texts]
    shingle_sets = [
        {tokens[start : start + 5] for start in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]

    def is_similar(left: set, right: set) -> bool:
        return 9 * len(left & right) >= 4 * (len(left) + len(right))

    adjacency = [
        [doc_id for doc_id, right in enumerate(shingle_sets) if is_similar(left, right)]
        for left in shingle_sets
    ]
    class_ids, prev_class_ids = list(range(len(texts))), None
    while class_ids != prev_class_ids:
        class_ids, prev_class_ids = [
            min(class_ids[doc_id] for doc_id in neighbours) for neighbours in adjacency
        ], class_ids
    return [
        (n, class_ids[n], class_ids.count(class_ids[n]), len(adjacency[n]) - 1)
        for n in range(len(texts))
    ]


def make_near_duplicate_corpus() -> list[str | None]:
    """Build a corpus with groups of near-threshold pairs, a long chain, exact duplicates and shared boilerplate."""
    rng = random.Random(7)

    def replace_random_words(original: list[str], num_edits: int) -> str:
        positions = rng.sample(range(len(original)), num_edits)
        return " ".join(
            f"{rng.random()}" if i in positions else word
            for i, word in enumerate(original)
        )

    groups = [
        replace_random_words(words(size, 150), rng.randrange(5))
        for size in (2, 3, 5, 20, 150)
        for _ in range(size)
    ]
    chain = [
        " ".join(words("chain", 400)[start : start + 100]) for start in range(0, 300, 6)
    ]
    exactly_at_threshold = [" ".join(words("edge", length)) for length in (44, 54, 55)]
    boilerplate_texts = [
        f"{prose('shared', 60)} {prose(seed, seed % 30)}" for seed in range(90)
    ]
    texts = [
        *groups,
        *chain,
        *exactly_at_threshold,
        *boilerplate_texts,
        *EDGE_CASE_TEXTS,
        "X",
        "a b",
        "A\n b",
        *groups[-9:] * 4,
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_and_link_counts_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    assert collect_sorted_rows(
        cluster_near_duplicates(make_documents_df(spark, texts))
    ) == compute_reference_classes(texts)


def test_small_tiles_and_shuffle_joins_match_brute_force(spark, monkeypatch):
    texts = make_near_duplicate_corpus()
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        docs_df = make_documents_df(spark, texts)
        small_block = BlockSize(nodes=12, shingles=1_500)
        cluster_rows = collect_sorted_rows(
            cluster_near_duplicates(docs_df, block=small_block)
        )
        deduped_rows = collect_sorted_rows(
            drop_near_duplicates(docs_df, block=small_block)
        )
    assert cluster_rows == compute_reference_classes(texts)
    assert [doc_id for doc_id, _ in deduped_rows] == sorted(
        {class_id for _, class_id, _, _ in cluster_rows}
    )


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    def spy_by_tile(df):
        tile_row_counts.append(df.count())
        return original_by_tile(df)

    tile_row_counts = []
    original_by_tile = buckets.by_tile
    cluster_size = 10_000
    monkeypatch.setattr(buckets, "by_tile", spy_by_tile)
    clusters_df = cluster_near_duplicates(
        make_documents_df(
            spark, [f"{prose('template')} {doc_id}" for doc_id in range(cluster_size)]
        )
    )
    assert collect_sorted_rows(clusters_df) == [
        (doc_id, 0, cluster_size, cluster_size - 1) for doc_id in range(cluster_size)
    ]
    assert sum(tile_row_counts) < 2.1 * cluster_size


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    long_text = prose("long", 40_000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", [*rows, (8, None), (9, "")])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert [row[:2] for row in collect_sorted_rows(deduped_df)] == [
        (None, "alone"),
        rows[1],
        (7, "other"),
        (7, "twice"),
        (8, None),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_posterior_matches_numerical_integration():
    similarity = np.linspace(0, 1, 200_001)
    likelihoods = [
        similarity**matches * (1 - similarity) ** (25 - matches)
        for matches in range(26)
    ]
    expected = [
        likelihood[similarity >= 0.8].sum() / likelihood.sum()
        for likelihood in likelihoods
    ]
    assert minhash.posterior_tail_probabilities(0.8, 25) == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize(("shared", "surviving"), [(80, 300), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, surviving):
    texts = [
        " ".join(words(pair, length + 4))
        for pair in range(300)
        for length in (100, shared)
    ]
    signatures = minhash.compute_signatures(
        minhash.compute_shingle_sets(pa.array(texts), 5), SimilarityConfig().values
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(1)
    true_jaccard = shared / 100
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert estimates.var() == pytest.approx(
        true_jaccard * (1 - true_jaccard) / SimilarityConfig().values, rel=0.25
    )
    left, _ = BayesianPruning(SimilarityConfig()).survivors(
        signatures, np.arange(0, 600, 2), np.arange(1, 600, 2)
    )
    assert len(left) == surviving


def test_rejects_lsh_bands_with_insufficient_recall():
    with pytest.raises(ValueError, match="bands miss"):
        SimilarityConfig(threshold=0.5)
