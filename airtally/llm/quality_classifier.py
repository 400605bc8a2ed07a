"""Weakly supervised quality classifier: a label model combines heuristic votes into targets for a linear scorer.

The scorer uses hashed word and word-shape features that the heuristics do not, so it can also score texts on
which they abstain or disagree.

Each score depends only on the row's full text, so duplicate rows get the same score and null ids have no effect.
Output columns overwrite input columns of the same name, and all other columns are preserved. Empty input produces
empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from airtally.llm import weak_labels
from airtally.llm.arrays import (
    mix64,
    row_indices,
    remaining_in_row,
    run_offsets,
    window_hashes,
)
from airtally.llm.batches import arrow_safe_text, map_text_batches
from airtally.llm.frames import with_struct_fields
from airtally.llm.linear import sigmoid
from airtally.llm.sampling import balanced_sample, limit_by_bytes
from airtally.llm.tokens import tokenize_whitespace, hash_strings, text_batch_slices
from airtally.llm.weak_labels import LABELLING_FUNCTIONS, LabellingFunction, LabelModel

BUCKET_BITS = 20
TRAINING_STEPS = 150
LEARNING_RATE = 4.0
MOMENTUM = 0.9
WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        text_idx, buckets, values = extract_hashed_features(texts)
        probabilities = sigmoid(
            np.bincount(text_idx, values * self.weights[buckets], len(texts))
            + self.bias
        )
        return np.where(
            np.bincount(text_idx, minlength=len(texts)) > 0, probabilities, 0.0
        )


def train(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_rows: int = 6_000,
    max_bytes: int = 24 * 2**20,
) -> QualityModel:
    """Fit the label model on all documents, then fit the scorer to its posterior on a sample.

    The sample is limited to ``max_rows`` rows and ``max_bytes`` bytes of text.
    """
    label_model = weak_labels.fit_label_model(docs, labelling_functions)
    texts_df = docs.select("text", lit(0).alias("label"))
    sample_df = limit_by_bytes(
        balanced_sample(texts_df, "text", "label", max_rows), max_bytes
    ).repartition("text")
    table = sample_df.select(
        arrow_safe_text().alias("text"),
        weak_labels.votes(labelling_functions).alias("votes"),
    ).toArrow()
    table = table.sort_by("text")
    votes = np.array(table["votes"].to_pylist(), int).reshape(
        -1, len(labelling_functions)
    )
    return QualityModel(
        label_model,
        *fit_scorer(table["text"].combine_chunks(), label_model.posterior(votes)),
    )


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, and ``kept``, true if ``score >= threshold``.

    Texts with no words, including null texts, score 0.
    """
    scores = map_text_batches(lambda texts: pa.array(model.predict(texts)), "double")
    return with_struct_fields(docs, struct(scores.alias("score"))).withColumn(
        "kept", col("score") >= threshold
    )


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format, as (text index, bucket, value) arrays.

    Features are unigrams, word-shape bigrams, and the frequency of each trigram within the text. Each value is
    ``sqrt(feature count / word count)``.
    """
    words = tokenize_whitespace(texts)
    text_idx = row_indices(words.bounds).astype(np.uint64)
    remaining = remaining_in_row(words.bounds)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.ids]
    bigram_mask = remaining >= 2
    trigram_mask = remaining >= 3
    _, trigram_idx, trigram_counts = np.unique(
        (window_hashes(word_hashes, 3) + text_idx)[trigram_mask],
        return_inverse=True,
        return_counts=True,
    )
    feature_groups = (
        (text_idx, word_hashes),
        (
            text_idx[bigram_mask],
            window_hashes(_hash_word_shapes(words.vocabulary)[words.ids], 2)[
                bigram_mask
            ],
        ),
        (
            text_idx[trigram_mask],
            mix64(np.minimum(trigram_counts, 4).astype(np.uint64))[trigram_idx],
        ),
    )
    bucket_bits = np.uint64(BUCKET_BITS)
    hash_shift = np.uint64(64 - BUCKET_BITS)
    keys = np.sort(
        np.concatenate(
            [
                (row << bucket_bits) | (hashes >> hash_shift)
                for row, hashes in feature_groups
            ]
        )
    ).view(np.int64)
    offsets = run_offsets(keys)
    text_idx = keys[offsets[:-1]] >> BUCKET_BITS
    buckets = keys[offsets[:-1]] & (2**BUCKET_BITS - 1)
    return text_idx, buckets, np.sqrt(np.diff(offsets) / words.lengths[text_idx])


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape: its casing and non-letter characters, with all numbers treated as equal."""
    has_non_letter = pc.invert(pc.utf8_is_alpha(vocabulary)).to_numpy(
        zero_copy_only=False
    )
    shape_patterns = pc.replace_substring_regex(
        vocabulary.filter(has_non_letter), r"[\p{L}\p{M}]+", "a"
    )
    shapes = np.zeros(len(vocabulary), np.uint64)
    shapes[has_non_letter] = hash_strings(
        pc.replace_substring_regex(shape_patterns, r"\p{N}+", "0")
    )
    for case_code, case_predicate in enumerate(
        (pc.utf8_is_lower, pc.utf8_is_upper), start=1
    ):
        shapes += case_predicate(vocabulary).to_numpy(zero_copy_only=False) * np.uint64(
            case_code
        )
    return mix64(shapes)


def fit_scorer(texts: pa.Array, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft labels by gradient descent with momentum and return (weights, bias)."""
    bucket_weights = np.zeros(2**BUCKET_BITS, np.float32)
    if not len(texts):
        return bucket_weights, 0.0
    feature_batches = []
    for batch_slice in text_batch_slices(texts):
        text_idx, buckets, values = extract_hashed_features(texts[batch_slice])
        feature_batches.append((batch_slice.start + text_idx, buckets, values))
    text_idx, buckets, values = map(np.concatenate, zip(*feature_batches, strict=True))
    active_buckets, feature_idx = np.unique(buckets, return_inverse=True)

    weights = np.zeros(len(active_buckets) + 1)
    velocity = 0.0
    for _ in range(TRAINING_STEPS):
        logits = (
            np.bincount(text_idx, values * weights[feature_idx], len(texts))
            + weights[-1]
        )
        errors = (sigmoid(logits) - targets) / len(texts)
        gradient = np.append(
            np.bincount(feature_idx, values * errors[text_idx], len(active_buckets)),
            errors.sum(),
        )
        velocity = MOMENTUM * velocity - LEARNING_RATE * (
            gradient + WEIGHT_DECAY * weights
        )
        weights += velocity
    bucket_weights[active_buckets] = weights[:-1]
    return bucket_weights, float(weights[-1])
