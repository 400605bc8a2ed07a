"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).

Each row is classified independently from its full text, so duplicate rows get the same prediction and null ids have
no effect. Existing columns with an output name are overwritten; all others are kept. Empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airtally.llm.arrays import (
    offsets_from_lengths,
    concat_ranges,
    remaining_in_row,
    row_sums,
    take_rows,
    window_hashes,
)
from airtally.llm.batches import arrow_safe_text, map_text_batches
from airtally.llm.frames import with_struct_fields
from airtally.llm.sampling import balanced_sample, limit_by_bytes
from airtally.llm.tokens import Tokens, padded_code_points, tokenize_whitespace

UNDETERMINED = "und"
SUBWORD_LENGTHS = (2, 3, 4)
NUM_BUCKETS = 2**18
EMBEDDING_DIM = 16

TRAINING_STEPS = 1_500
BATCH_SIZE = 64
LEARNING_RATE = 1.0
# Examples are spans of one to this many words, so training and calibration also cover short texts.
MAX_EXAMPLE_WORDS = 64
CALIBRATION_EXAMPLES = 4_000
CALIBRATION_EVERY = 5


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. Logits for an n-word text are scaled by ``sharpness * n ** growth`` to calibrate probabilities."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language for each text and its probability."""
        tokens = tokenize_alphabetic(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_tokens = tokens.lengths > 0
            logits = mean_embeddings(self.embeddings, tokens) @ self.weights
            probs = softmax(
                logits * logit_scale(tokens.lengths, self.sharpness, self.growth)
            )[has_tokens]
            languages[has_tokens] = np.array(self.languages, object)[probs.argmax(1)]
            scores[has_tokens] = probs.max(1)
        return languages, scores


def train(
    docs: DataFrame, max_rows: int = 6_000, max_bytes: int = 24 * 2**20
) -> LanguageModel:
    """Train on a language-balanced sample of (``text``, ``lang``) rows, capped by ``max_rows`` and ``max_bytes``.

    Rows with no label or no letters are ignored. If no rows remain, the model always predicts ``und``.
    """
    sample = limit_by_bytes(balanced_sample(docs, "text", "lang", max_rows), max_bytes)
    table = sample.select(arrow_safe_text().alias("text"), "lang").toArrow()
    return fit(table["text"].combine_chunks(), table["lang"].to_pylist())


def identify_language(
    docs: DataFrame, model: LanguageModel, max_error: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``accepted`` (true if ``score >= 1 - max_error``).

    Null texts and texts without letters get ``und`` with score 0. Ties are broken alphabetically by language.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        languages, scores = model.predict(texts)
        columns = [
            pa.array(languages, pa.string()),
            pa.array(scores),
            pa.array(scores >= 1 - max_error),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "accepted"])

    return with_struct_fields(
        docs,
        map_text_batches(
            predict_batch, "lang_pred string, score double, accepted boolean"
        ),
    )


def tokenize_alphabetic(texts: pa.Array) -> Tokens:
    """Split texts into lowercase runs of letters, preserving combining marks."""
    tokens = tokenize_whitespace(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"^\p{M}+", ""
    )
    return tokens.rewritten(pc.split_pattern_regex(normalized, r"[^\p{L}\p{M}]\P{L}*"))


def subword_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams of each word as a ragged array."""
    code_points, offsets = padded_code_points(vocabulary)
    in_bounds = remaining_in_row(offsets)[:, None] >= np.array(SUBWORD_LENGTHS)
    buckets = [
        (window_hashes(code_points, length) % np.uint64(NUM_BUCKETS)).astype(np.int32)
        for length in SUBWORD_LENGTHS
    ]
    return (
        np.stack(buckets, axis=1)[in_bounds],
        offsets_from_lengths(in_bounds.sum(1))[offsets],
    )


def mean_embeddings(embeddings: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Average subword embeddings per word, then average the word embeddings per text.

    This avoids favoring the language with longer words in mixed-language text. Processing one dimension at
    a time keeps the intermediate arrays one-dimensional.
    """
    buckets, offsets = subword_buckets(tokens.vocabulary)
    buckets, token_ids, subwords_per_word = (
        buckets.astype(np.intp),
        tokens.ids.astype(np.intp),
        np.diff(offsets),
    )
    sums = [
        row_sums(
            (row_sums(dimension[buckets], offsets) / subwords_per_word)[token_ids],
            tokens.bounds,
        )
        for dimension in embeddings
    ]
    return np.stack(sums, axis=1) / np.maximum(tokens.lengths, 1)[:, None]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True)


def logit_scale(lengths: np.ndarray, sharpness: float, growth: float) -> np.ndarray:
    """Return a length-based logit scale, since averaging loses the word count. Lengths are clipped to the calibrated range."""
    return sharpness * np.clip(lengths, 1, MAX_EXAMPLE_WORDS)[:, None] ** growth


def fit(texts: pa.Array, labels: Sequence[str]) -> LanguageModel:
    """Train on 80% of each language's texts and calibrate on the held-out remainder."""
    rng = np.random.default_rng(0)
    tokens = tokenize_alphabetic(texts)
    nonempty_indices = np.flatnonzero(tokens.lengths)
    languages, label_ids = np.unique(
        np.array(labels, object)[nonempty_indices], return_inverse=True
    )
    if not len(nonempty_indices):
        return LanguageModel(
            (), np.zeros((EMBEDDING_DIM, 0)), np.zeros((EMBEDDING_DIM, 0))
        )

    is_holdout = np.zeros(len(nonempty_indices), bool)
    for label_id in range(len(languages)):
        is_holdout[
            np.flatnonzero(label_ids == label_id)[
                CALIBRATION_EVERY - 1 :: CALIBRATION_EVERY
            ]
        ] = True

    sample_indices = rng.choice(
        np.flatnonzero(~is_holdout), TRAINING_STEPS * BATCH_SIZE
    )
    embeddings, weights = _fit_sgd(
        _sample_word_spans(tokens, nonempty_indices[sample_indices], rng),
        label_ids[sample_indices],
        len(languages),
        rng,
    )
    if not is_holdout.any():
        return LanguageModel(tuple(languages), embeddings, weights)

    sample_indices = rng.choice(np.flatnonzero(is_holdout), CALIBRATION_EXAMPLES)
    examples = _sample_word_spans(tokens, nonempty_indices[sample_indices], rng)
    logits = mean_embeddings(embeddings, examples) @ weights
    return LanguageModel(
        tuple(languages),
        embeddings,
        weights,
        *_calibrate(logits, examples.lengths, label_ids[sample_indices]),
    )


def _sample_word_spans(
    tokens: Tokens, text_indices: np.ndarray, rng: np.random.Generator
) -> Tokens:
    """Sample one word span from each selected text, with a random start and log-uniform length."""
    text_lengths = tokens.lengths[text_indices]
    span_lengths = np.minimum(
        (MAX_EXAMPLE_WORDS ** rng.random(len(text_indices))).astype(int), text_lengths
    )
    starts = tokens.bounds[text_indices] + rng.integers(
        0, text_lengths - span_lengths + 1
    )
    return Tokens(
        tokens.vocabulary,
        tokens.ids[concat_ranges(starts, span_lengths)],
        offsets_from_lengths(span_lengths),
    )


def _fit_sgd(
    examples: Tokens,
    label_ids: np.ndarray,
    num_languages: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with stochastic gradient descent, decaying the learning rate linearly to zero.

    Embeddings are zero-initialized so that unseen subwords favor no language and unknown scripts are rejected.
    """
    subwords = subword_buckets(examples.vocabulary)
    embeddings = np.zeros((EMBEDDING_DIM, NUM_BUCKETS), np.float32)
    weights = rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, num_languages))
    for step in range(TRAINING_STEPS):
        batch = np.arange(BATCH_SIZE) + step * BATCH_SIZE
        token_ids, word_offsets = take_rows(examples.ids, examples.bounds, batch)
        buckets, subword_offsets = take_rows(*subwords, token_ids)
        subwords_per_example = np.diff(subword_offsets[word_offsets])
        subwords_per_word = np.diff(subword_offsets)
        pooling_weights = 1 / (
            np.repeat(subwords_per_word, subwords_per_word)
            * np.repeat(np.diff(word_offsets), subwords_per_example)
        ).astype(np.float32)
        pooled = np.add.reduceat(
            embeddings.take(buckets, axis=1) * pooling_weights,
            subword_offsets[word_offsets[:-1]],
            axis=1,
        )

        errors = softmax(pooled.T @ weights)
        errors[np.arange(len(batch)), label_ids[batch]] -= 1
        errors *= LEARNING_RATE * (1 - step / TRAINING_STEPS)
        updates = (
            np.repeat(
                (weights @ errors.T).astype(np.float32), subwords_per_example, axis=1
            )
            * pooling_weights
        )
        weights -= pooled @ errors / len(batch)
        for dimension, update in zip(embeddings, updates, strict=True):
            np.subtract.at(dimension, buckets, update)
    return embeddings, weights


def _calibrate(
    logits: np.ndarray, lengths: np.ndarray, label_ids: np.ndarray
) -> tuple[float, float]:
    """Grid-search for the sharpness and growth that maximize the likelihood of the held-out examples."""

    def log_likelihood(params: tuple[float, float]) -> float:
        probs = softmax(logits * logit_scale(lengths, *params))
        return np.log(probs[np.arange(len(label_ids)), label_ids] + 1e-3).sum()

    grid = [
        (sharpness, growth)
        for sharpness in np.geomspace(0.2, 3, 13)
        for growth in np.linspace(0, 0.5, 6)
    ]
    return max(grid, key=log_likelihood)
