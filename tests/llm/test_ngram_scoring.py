"""Tests for Stupid Backoff n-gram scoring against a pure Python reference model."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airtally.llm import ngram_blocks, ngram_scoring
from airtally.llm.ngram_scoring import NgramConfig
from tests.builders import make_df
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

SMALL_CHUNK_OPTIONS = {"chunk_bytes": 2_000, "words_per_part": 300}
TEXTS = [
    *(prose(n, n, SYLLABLES[:2]) for n in range(60)),
    None,
    "?",
    "ba " * 500,
    "once only here",
    *[prose(1)] * 3,
]


def split(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"\w+", (text or "").lower()))


def count_ngrams(texts: list, order: int) -> Counter:
    return Counter(
        words[start : start + n]
        for words in map(split, texts)
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )


def compute_reference_score(text: str | None, counts: Counter, order: int) -> float:
    total_words = sum(count for ngram, count in counts.items() if len(ngram) == 1)

    def compute_backoff_score(ngram: tuple[str, ...]) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (total_words + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * compute_backoff_score(ngram[1:])
        )

    words = split(text)
    return sum(
        math.log10(compute_backoff_score(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )


@pytest.mark.parametrize(
    ("order", "fan_out"), [(1, 100), (3, 100), (5, 100), (3, 4), (3, 2)]
)
def test_leave_one_out_scores_match_reference(spark, order, fan_out):
    docs_df = with_conflicting_columns(make_documents_df(spark, TEXTS))
    scores_df = ngram_scoring.score_leave_one_out(
        docs_df, NgramConfig(order, fan_out=fan_out, **SMALL_CHUNK_OPTIONS)
    )
    counts = count_ngrams(TEXTS, order)
    expected = [
        compute_reference_score(text, counts - count_ngrams([text], order), order)
        for text in TEXTS
    ]
    assert collect_by_doc_id(scores_df, "log10_score") == pytest.approx(expected)


@pytest.mark.parametrize("corpus", [TEXTS, []], ids=["trained", "untrained"])
def test_scores_on_separate_corpus_match_reference(spark, corpus):
    model = ngram_scoring.train(
        make_documents_df(spark, corpus), NgramConfig(fan_out=3, **SMALL_CHUNK_OPTIONS)
    )
    eval_texts = [
        prose("new", 30_000, SYLLABLES[:3]),
        "once only here",
        "never seen",
        "",
    ]
    expected = [
        compute_reference_score(text, count_ngrams(corpus, 3), 3) for text in eval_texts
    ]
    assert collect_by_doc_id(
        ngram_scoring.score(make_documents_df(spark, eval_texts), model), "log10_score"
    ) == pytest.approx(expected)


def test_keeps_rows_without_words_or_id_and_handles_empty_input(spark):
    docs_df = make_df(
        spark, "doc_id bigint, text string", [(None, None), (1, ""), (1, "")]
    )
    assert collect_sorted_rows(ngram_scoring.score_leave_one_out(docs_df)) == [
        (None, 0, 0, None),
        (1, 0, 0, None),
        (1, 0, 0, None),
    ]
    assert ngram_scoring.score_leave_one_out(docs_df.limit(0)).isEmpty()


def test_count_and_join_reuse_ngram_shuffle(spark):
    scores_df = ngram_scoring.score_leave_one_out(make_documents_df(spark, TEXTS))
    scores_df.collect()
    assert "ReusedExchange" in get_physical_plan(scores_df)


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_integer_and_delta_packing_round_trip(values):
    numbers = np.array(values, np.uint64)
    assert (
        ngram_blocks.unpack_integers(ngram_blocks.pack_integers(numbers)).tolist()
        == values
    )
    assert (
        ngram_blocks.unpack_deltas(ngram_blocks.pack_deltas(numbers)).tolist() == values
    )
