"""Tests for text statistics, learned rules and the weakly supervised classifier. Low-quality texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from airtally.llm import decision_list, quality_classifier, quality_rules, weak_labels
from airtally.llm.decision_list import DecisionList
from tests.builders import make_df
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id bigint, quality bigint"
TRAINING_TEXTS = [junk(n) if n % 5 == 0 else prose(n) for n in range(300)]
UNSEEN_TEXTS = [*map(junk, range(1000, 1030)), *map(prose, range(1000, 1030))]


def plain_counts(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(8)
    fragments = [
        "a ",
        "a ",
        "b ",
        "ab ",
        "a",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "#<",
        "😀",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(600)]
    half_repeated = f"{prose(1, 16)} {prose(2, 32)} {prose(1, 16)}"
    texts += [
        *EDGE_CASE_TEXTS,
        prose(3, 49),
        prose(3, 50),
        half_repeated,
        " ".join(map(str, range(200_000))),
    ]
    result_df = quality_rules.apply_quality_rules(
        make_documents_df(spark, texts), DecisionList()
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df.select("doc_id", *COUNT_COLUMNS))
    ] == list(map(plain_counts, texts))


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4_000) for name in "abcd"}
    true_labels = (features["a"] > 0.8) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    noisy_labels = true_labels ^ (rng.random(4_000) < 0.02)
    model = decision_list.learn_decision_list(
        {name: values[:2_000] for name, values in features.items()},
        noisy_labels[:2_000],
    )
    covered = np.any([rule.holds(features) for rule in model.rules], axis=0)
    assert (covered == true_labels)[2_000:].mean() > 0.98 and len(model.rules) <= 5


@pytest.mark.parametrize("seed", range(20))
def test_learns_from_few_labels_despite_weak_feature_shared_by_two_classes(seed):
    rng = np.random.default_rng(seed)
    classes = rng.choice(3, 5_000, p=[0.86, 0.07, 0.07])
    feature_means = {
        "first": 12 * (classes == 1),
        "second": 12 * (classes == 2),
        "shared": 3.5 * (classes > 0),
    }
    features = {name: rng.normal(mean) for name, mean in feature_means.items()}
    model = decision_list.learn_decision_list(
        {name: values[:300] for name, values in features.items()}, classes[:300] > 0
    )
    covered = np.any([rule.holds(features) for rule in model.rules], axis=0)
    assert covered[classes > 0].all() and covered[classes == 0].mean() < 0.005


@pytest.mark.filterwarnings("error")
def test_uninformative_features_produce_no_rules():
    for labels in np.arange(40) < 20, np.zeros(40, bool), np.ones(40, bool):
        assert (
            decision_list.learn_decision_list(
                {"flat": np.ones(40), "even": np.arange(40) % 2.0}, labels
            )
            == DecisionList()
        )


def test_learned_rules_reject_unseen_low_quality_text_and_report_matched_rule(spark):
    labels = [(n, int(n % 5 > 0)) for n in range(300)] + [(0, 0), (1, None), (None, 0)]
    training_df = with_conflicting_columns(make_documents_df(spark, TRAINING_TEXTS))
    rules = quality_rules.learn_rules(
        training_df, make_df(spark, LABELS_SCHEMA, labels)
    )
    unseen_df = with_conflicting_columns(make_documents_df(spark, UNSEEN_TEXTS))
    result_df = quality_rules.apply_quality_rules(unseen_df, rules)
    filtered_df = quality_rules.filter_by_quality(unseen_df, rules)
    assert collect_by_doc_id(result_df, "kept") == [False] * 30 + [True] * 30
    assert set(collect_by_doc_id(result_df, "rule")[:30]) == set(map(str, rules.rules))
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(unseen_df)[30:]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(filtered_df))


@pytest.mark.parametrize("labels", [[], [(0, 0), (5, 0), (10, 0)], [(1, 1), (2, 1)]])
def test_empty_or_single_class_labels_produce_no_rules(spark, labels):
    assert (
        quality_rules.learn_rules(
            make_documents_df(spark, TRAINING_TEXTS),
            make_df(spark, LABELS_SCHEMA, labels),
        )
        == DecisionList()
    )


def test_em_estimates_labelling_function_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.9, 0.8, 0.7, 0.55])
    true_labels = rng.random((20_000, 1)) < 0.7
    votes = np.where(
        rng.random((20_000, 6)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.2] = weak_labels.ABSTAIN
    model = weak_labels.expectation_maximisation(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == weak_labels.GOOD).sum(1) >= (
        votes == weak_labels.BAD
    ).sum(1)
    assert ((model.posterior(votes) > 0.5) == true_labels[:, 0]).mean() > (
        majority_vote == true_labels[:, 0]
    ).mean()


def test_classifier_detects_unseen_low_quality_text_regardless_of_partitioning(spark):
    model = quality_classifier.train(
        with_conflicting_columns(
            make_documents_df(spark, TRAINING_TEXTS + EDGE_CASE_TEXTS)
        )
    )
    unseen_df = with_conflicting_columns(
        make_documents_df(spark, [*UNSEEN_TEXTS, *EDGE_CASE_TEXTS])
    )
    scores_df = quality_classifier.score(unseen_df, model)
    assert (
        collect_by_doc_id(scores_df, "kept")[:63]
        == [False] * 30 + [True] * 30 + [False] * 3
    )
    assert collect_by_doc_id(
        quality_classifier.score(unseen_df.repartition(7), model), "score"
    ) == collect_by_doc_id(scores_df, "score")


def test_classifier_keeps_entire_clean_corpus_and_handles_empty_input(spark):
    for docs_df in make_documents_df(
        spark, [prose(n, 10 + n) for n in range(100)]
    ), make_documents_df(spark, []):
        assert (
            collect_by_doc_id(
                quality_classifier.score(docs_df, quality_classifier.train(docs_df)),
                "kept",
            )
            == [True] * docs_df.count()
        )
