"""Weak supervision: combine the votes of heuristic labelling functions without ground-truth labels.

The label model follows Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using
the EM Algorithm" (1979), with abstention as a third vote value.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, when

from airtally.llm.frames import document_text, let
from airtally.llm.linear import sigmoid
from airtally.llm.text_statistics import compute_statistics, compute_text_counts

BAD, GOOD, ABSTAIN = 0, 1, 2
# Documents are counted per vote combination, and n labelling functions produce up to 3**n combinations.
MAX_LABELLING_FUNCTIONS = 12
MAX_STEPS = 200
# Smoothing counts indexed by [true label, vote], encoding a prior that labelling functions are usually correct.
VOTE_PSEUDOCOUNTS = np.array([[2.0, 1.0, 1.0], [0.1, 2.0, 1.0]])


@dataclass(frozen=True)
class LabellingFunction:
    """Votes bad or good on one statistic from ``compute_statistics``, and abstains if neither condition holds."""

    statistic: str
    bad: Callable[[Column], Column]
    good: Callable[[Column], Column]

    def vote(self, statistics: Mapping[str, Column]) -> Column:
        value = statistics[self.statistic]
        return (
            when(self.bad(value), BAD).when(self.good(value), GOOD).otherwise(ABSTAIN)
        )


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "repeat_share", bad=lambda share: share > 0.3, good=lambda share: share < 0.1
    ),
    LabellingFunction(
        "word_variety",
        bad=lambda variety: variety < 0.7,
        good=lambda variety: variety > 0.85,
    ),
    LabellingFunction(
        "dup_line_share", bad=lambda share: share > 0.3, good=lambda share: share < 0.1
    ),
    LabellingFunction(
        "symbol_share", bad=lambda share: share > 0.05, good=lambda share: share < 0.005
    ),
    LabellingFunction(
        "non_letter_share",
        bad=lambda share: share > 0.1,
        good=lambda share: share < 0.07,
    ),
    LabellingFunction(
        "capital_share",
        bad=lambda share: share > 0.3,
        good=lambda share: share.between(0.005, 0.1),
    ),
    LabellingFunction(
        "mean_word_length",
        bad=lambda mean: ~mean.between(3, 10),
        good=lambda mean: mean.between(4, 7),
    ),
    LabellingFunction(
        "n_words", bad=lambda count: count < 5, good=lambda count: count >= 50
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model, where ``confusion[labelling function, true label, vote]`` is P(vote | true label)."""

    good_share: float
    confusion: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each labelling function, excluding abstentions."""
        joint = self.confusion[:, :, :ABSTAIN] * np.array(
            [[1 - self.good_share], [self.good_share]]
        )
        return np.trace(joint, axis1=1, axis2=2) / joint.sum((1, 2))

    def posterior(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good, for each row of votes.

        Documents with no ``BAD`` vote get probability 1. Otherwise, a corpus with no low-quality
        documents would be split on unrelated differences.
        """
        log_ratios = np.log(self.confusion[:, GOOD] / self.confusion[:, BAD])
        prior_odds = self.good_share / (1 - self.good_share)
        probabilities = sigmoid(
            np.log(prior_odds)
            + log_ratios[np.arange(len(log_ratios)), vote_matrix].sum(1)
        )
        return np.where((vote_matrix == BAD).any(1), probabilities, 1.0)


def votes(
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
) -> Column:
    """Return an array column with each labelling function's vote on the document text."""

    def build_vote_array(counts: Column) -> Column:
        statistics = compute_statistics(counts)
        return array(*(lf.vote(statistics) for lf in labelling_functions))

    return let(compute_text_counts(document_text()), build_vote_array)


def fit_label_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
) -> LabelModel:
    """Estimate the labelling functions' accuracies from their agreement across all documents."""
    if len(labelling_functions) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"at most {MAX_LABELLING_FUNCTIONS} labellers are supported")
    count_rows = sorted(
        docs.select(votes(labelling_functions).alias("votes"))
        .groupBy("votes")
        .count()
        .collect()
    )
    combinations = np.array([row["votes"] for row in count_rows], int).reshape(
        -1, len(labelling_functions)
    )
    return expectation_maximisation(
        combinations, np.array([row["count"] for row in count_rows], float)
    )


def expectation_maximisation(
    combinations: np.ndarray, doc_counts: np.ndarray
) -> LabelModel:
    """Fit the label model to vote combinations and their document counts using EM.

    Low-quality documents usually fail one check and pass the rest, so EM is not initialised by majority
    vote. Instead, P(good) starts at 0.5 for one ``BAD`` vote and at 0 for two or more.
    """
    one_hot_votes = np.eye(3)[combinations]
    p_good = 1 - np.minimum((combinations == BAD).sum(1), 2) / 2
    model = None
    for _ in range(MAX_STEPS):
        class_counts = np.stack([1 - p_good, p_good], axis=1) * doc_counts[:, None]
        vote_counts = (
            np.einsum("pc,plv->lcv", class_counts, one_hot_votes) + VOTE_PSEUDOCOUNTS
        )
        good_share = (class_counts[:, GOOD].sum() + 1) / (doc_counts.sum() + 2)
        model = LabelModel(good_share, vote_counts / vote_counts.sum(2, keepdims=True))
        prev_p_good = p_good
        p_good = model.posterior(combinations)
        if np.allclose(prev_p_good, p_good, atol=1e-9):
            break
    return model
