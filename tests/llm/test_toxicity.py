"""Tests for the subsequence kernel against its definition, and for the toxicity classifier on synthetic sentences."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import toxicity
from airtally.llm.subsequence_kernel import KernelSum, SubsequenceKernel, nystrom_basis
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "worthless"]
WORDS = ["idiot", "idxiot", "idiom", "banana", "aaaaaaa", "é充值", "no"]
KERNEL = SubsequenceKernel(lengths=(2, 3), max_gaps=2, decay=0.5)
LABELS_SCHEMA = "doc_id bigint, toxic bigint"


def make_sentence(seed: int, insult: str = "") -> str:
    return f"{prose(seed, 4)[:-1]} {insult} {prose(-seed, 4).lower()}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_sentence(n, INSULTS[n % 3] if n % 4 == 0 else "") for n in range(400)]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (400, 1),
        (1, None),
        (None, 1),
        (0, 1),
        (999, 0),
    ]
    return toxicity.train(
        with_conflicting_columns(make_documents_df(spark, [*texts, None])),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def compute_reference_kernel(left_word: str, right_word: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for length in KERNEL.lengths:
            for positions in combinations(range(len(padded)), length):
                if (
                    gaps := positions[-1] - positions[0] + 1 - length
                ) <= KERNEL.max_gaps:
                    weights["".join(padded[position] for position in positions)] += (
                        KERNEL.decay**gaps
                    )
        return weights

    left = compute_subsequence_weights(left_word)
    right = compute_subsequence_weights(right_word)
    return (
        sum(left[key] * right[key] for key in left)
        / math.hypot(*left.values())
        / math.hypot(*right.values())
    )


def test_kernel_matrix_and_kernel_sum_match_reference():
    words = pa.array(WORDS)
    coefficients = np.arange(len(WORDS)) - 3.0
    expected = np.array(
        [
            [compute_reference_kernel(left_word, right_word) for right_word in WORDS]
            for left_word in WORDS
        ]
    )
    assert KERNEL.matrix(words, words) == pytest.approx(expected)
    assert KernelSum(KERNEL, words, coefficients, 2.0)(words) == pytest.approx(
        expected @ coefficients + 2, abs=1e-5
    )


def test_nystrom_features_reproduce_kernel_on_landmarks():
    words = pa.array(WORDS)
    features = KERNEL.matrix(words, words[:4]) @ nystrom_basis(KERNEL, words[:4])
    assert features @ features[:4].T == pytest.approx(
        KERNEL.matrix(words, words[:4]), abs=1e-9
    )


def test_flags_obfuscated_insults_but_not_clean_sentences(spark, model):
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "s t u p i d",
        "stu-pid",
        "idxiot",
        "stuupid",
        "wor7thless",
        "worthlesss",
    ]
    texts = [
        make_sentence(1000 + n, insult)
        for n, insult in enumerate(obfuscated + [""] * 100)
    ]
    scores = collect_by_doc_id(
        toxicity.score(
            with_conflicting_columns(make_documents_df(spark, texts)), model
        ),
        "score",
    )
    assert min(scores[: len(obfuscated)]) >= 0.7
    assert max(scores[len(obfuscated) :]) < 0.3


def test_detects_insults_at_end_of_very_long_text(spark, model):
    long_text = prose("long", 50_000)
    clean_score, toxic_score = collect_by_doc_id(
        toxicity.score(
            make_documents_df(spark, [long_text, f"{long_text} stupid idiot"]), model
        ),
        "score",
    )
    assert clean_score < 0.3 and toxic_score >= 0.7


@pytest.mark.parametrize(("labelled", "harmless_words"), [(400, 80), (1000, 400)])
def test_benign_sentences_in_toxic_documents_are_not_learned_as_toxic(
    spark, labelled, harmless_words
):
    # Synthetic insults that differ by one letter from common words in the generated text.
    insults = [
        f"{stem}x{suffix}" for stem in ("sel", "dor", "tan") for suffix in SYLLABLES
    ]
    first_sentences = [
        make_sentence(n, insults[n // 2 % len(insults)] if n % 2 else "")
        for n in range(labelled + 200)
    ]
    docs_df = make_documents_df(
        spark,
        [
            f"{sentence} {prose(f'rest {n}', harmless_words)}"
            for n, sentence in enumerate(first_sentences)
        ],
    )
    trained_model = toxicity.train(
        docs_df, make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(labelled)])
    )
    held_out_scores = collect_by_doc_id(
        toxicity.score(docs_df, trained_model), "score"
    )[labelled:]
    assert min(held_out_scores[1::2]) >= 0.7 and max(held_out_scores[::2]) < 0.3
    assert trained_model.margins(pa.array(SYLLABLES)).max() < 0


def test_edge_case_texts_get_low_scores(spark, model):
    scores = collect_by_doc_id(
        toxicity.score(make_documents_df(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert scores[:4] == [0] * 4 and all(0 <= score < 0.3 for score in scores)
    assert toxicity.score(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_empty_or_single_class_labels_produce_low_scores(spark, labels):
    docs_df = make_documents_df(spark, ["you idiot"])
    assert (
        collect_by_doc_id(
            toxicity.score(
                docs_df, toxicity.train(docs_df, make_df(spark, LABELS_SCHEMA, labels))
            ),
            "score",
        )[0]
        < 0.1
    )


def test_conflicting_labels_produce_low_scores(spark):
    docs_df = make_documents_df(spark, ["you idiot"])
    assert (
        collect_by_doc_id(
            toxicity.score(
                docs_df,
                toxicity.train(
                    docs_df, make_df(spark, LABELS_SCHEMA, [(0, 0), (0, 1)])
                ),
            ),
            "score",
        )[0]
        < 0.1
    )
