"""Toxicity scoring with a support vector machine (SVM) over gapped character subsequences.

A sentence's toxicity is that of its most toxic word, so training follows Andrews et al., "Support Vector
Machines for Multiple-Instance Learning" (2002): every word in a clean sentence is negative, and at least one
word in a toxic sentence is positive. No blocklist is needed. The kernel tolerates inserted letters, and the
tokenizer strips inserted punctuation and rejoins s p a c e d letters.

A score depends only on the row's full text, so duplicate rows get the same score and null ids have no effect.
Duplicate labels count once, and conflicting labels both count. An existing ``score`` column is replaced, all
other columns are preserved, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from airtally.llm.arrays import (
    offsets_from_lengths,
    row_indices,
    concat_ranges,
    run_offsets,
)
from airtally.llm.batches import arrow_safe_text, map_text_batches
from airtally.llm.frames import with_struct_fields
from airtally.llm.linear import fit_logistic, fit_svm, sigmoid
from airtally.llm.sampling import sample_labelled_texts, limit_by_bytes
from airtally.llm.subsequence_kernel import (
    FEATURE_BITS,
    KernelSum,
    SubsequenceKernel,
    nystrom_basis,
)
from airtally.llm.tokens import (
    NON_ALPHANUMERIC_PATTERN,
    Tokens,
    WordCache,
    tokenize_whitespace,
)

SENTENCE_END_PATTERN = r"[.!?]+\s+|\n"
MIN_SPACED_LETTERS = 3
# Longer runs of letters, e.g. in scripts written without spaces, are split into chunks of this length.
MAX_WORD_LENGTH = 32
# Before the first pass, a word is treated as toxic if its lift (toxic to clean frequency ratio) exceeds this.
STRONG_LIFT_THRESHOLD = 6.0
# Up to this many sentences per toxic text are labelled toxic, if their top word's margin exceeds SUSPECT_MARGIN.
TOXIC_SENTENCES = 8
SUSPECT_MARGIN = -0.5
# The labels support a candidate toxic word only if its lift exceeds this.
SUSPECT_LIFT = 3.0
# Some words reach that lift by chance, so additional witnesses also need this fraction of their text's highest lift.
SUSPECT_SHARE = 0.25
# Combined sample weight of a toxic word's obfuscated variants, relative to the word itself.
OBFUSCATION_WEIGHT = 0.3
# A text's score is based on its length and this many of its highest-scoring words.
TOP_K_WORDS = 3
# Prior calibration coefficients: the top-k word weights, the log-length weight and the bias.
PRIOR_CALIBRATION = np.array([3.0, 2.0, 1.0, 0.0, -3.5])


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and SVM hyperparameters. Each pass adds the highest-scoring clean words as hard negatives."""

    max_rows: int = 4_000
    max_bytes: int = 16 * 2**20
    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 768
    cost: float = 3.0
    passes: int = 5
    clean_words_per_pass: int = 1_000


@dataclass(frozen=True)
class ToxicityModel:
    margins: KernelSum
    calibration: np.ndarray

    def scores(self, words: Tokens, margins: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic, given the margin of each vocabulary word."""
        probabilities = sigmoid(
            _calibration_features(words, margins) @ self.calibration[:-1]
            + self.calibration[-1]
        )
        return np.where(words.lengths > 0, probabilities, 0.0)


class _WeightedWords(NamedTuple):
    """Words, most informative first, weighted by the number of texts each represents."""

    words: pa.Array
    votes: np.ndarray


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit on a balanced, size-limited sample of the sentences or documents in ``labels`` (doc_id, toxic).

    Null labels are ignored. If either class is missing, the model classifies nothing as toxic.
    """
    sample = limit_by_bytes(
        sample_labelled_texts(docs, labels, "toxic", config.max_rows), config.max_bytes
    )
    table = sample.select(
        arrow_safe_text().alias("text"), col("toxic").cast("int")
    ).toArrow()
    return fit(table["text"].combine_chunks(), table["toxic"].to_numpy() > 0, config)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic. Null texts and texts without words score 0."""
    margin_cache = WordCache(lambda vocabulary: pa.array(model.margins(vocabulary)))

    def score_batch(texts: pa.Array) -> pa.Array:
        words = tokenize_deobfuscated(texts)
        return pa.array(model.scores(words, margin_cache(words.vocabulary).to_numpy()))

    return with_struct_fields(
        docs, struct(map_text_batches(score_batch, "double").alias("score"))
    )


def tokenize_deobfuscated(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words, stripping non-alphanumeric characters.

    In a run of at least ``MIN_SPACED_LETTERS`` single-character tokens, the first is replaced by the joined word.
    """
    raw_tokens = tokenize_whitespace(texts)
    stripped = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens.vocabulary), NON_ALPHANUMERIC_PATTERN, ""
    )
    is_too_long = pc.greater(pc.utf8_length(stripped), MAX_WORD_LENGTH)
    chunked = pc.replace_substring_regex(
        stripped.filter(is_too_long), f".{{{MAX_WORD_LENGTH}}}", r"\0 "
    )
    words = raw_tokens.rewritten(
        pc.split_pattern(pc.replace_with_mask(stripped, is_too_long, chunked), " ")
    )

    is_single_char = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.ids]
    runs = run_offsets(is_single_char, row_indices(words.bounds))
    is_spaced = is_single_char[runs[:-1]] & (np.diff(runs) >= MIN_SPACED_LETTERS)
    starts = runs[:-1][is_spaced]
    lengths = np.diff(runs)[is_spaced]
    letters = pa.ListArray.from_arrays(
        offsets_from_lengths(lengths),
        words.vocabulary.take(words.ids[concat_ranges(starts, lengths)]),
    )
    joined = pc.binary_join(letters, pa.scalar("", stripped.type))
    extended_vocabulary = pa.concat_arrays(
        [words.vocabulary, joined]
    ).dictionary_encode()
    ids = words.ids.copy()
    ids[starts] = extended_vocabulary.indices.to_numpy()[len(words.vocabulary) :]
    return Tokens(extended_vocabulary.dictionary, ids, words.bounds)


def fit(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Alternate between labelling sentences and training the SVM on their highest-scoring words.

    All sentences in a clean text are negative. In a toxic text, the highest-scoring sentence is positive,
    as are the next few if they exceed ``SUSPECT_MARGIN``; the rest stay unlabelled. Requiring high
    confidence would only reinforce spellings the model already recognises.

    Benign words that resemble toxic ones also score highly, and training on them would compound the false
    positives. Words that are nearly as frequent in clean texts are therefore never used as positives, and
    additional sentences contribute a word only if the word or one of its n-grams has enough lift.
    """
    rng = np.random.default_rng(0)
    sentence_lists = pc.split_pattern_regex(texts, SENTENCE_END_PATTERN)
    sentences = tokenize_deobfuscated(sentence_lists.flatten())
    sentence_offsets = offsets_from_lengths(
        pc.list_value_length(sentence_lists).to_numpy()
    )
    words = Tokens(
        sentences.vocabulary, sentences.ids, sentences.bounds[sentence_offsets]
    )
    toxic_freqs = _document_frequencies(words, is_toxic)
    clean_freqs = _document_frequencies(words, ~is_toxic)
    is_benign = (
        toxic_freqs * clean_freqs.sum()
        <= SUSPECT_LIFT * clean_freqs * toxic_freqs.sum()
    )
    if is_benign.all():
        return ToxicityModel(
            KernelSum(config.kernel, words.vocabulary[:0], np.zeros(0), -1.0),
            PRIOR_CALIBRATION,
        )

    clean_ids = np.flatnonzero(clean_freqs)
    negative_ids = rng.permutation(clean_ids)[: config.clean_words_per_pass]
    lifts = _compute_lifts(words.vocabulary, toxic_freqs, clean_freqs)
    svm, margins = None, lifts - STRONG_LIFT_THRESHOLD
    for _ in range(config.passes):
        witnesses = _select_witnesses(
            sentences,
            sentence_offsets,
            is_toxic,
            np.where(is_benign, -np.inf, margins),
            lifts,
        )
        negative_ids = np.union1d(
            negative_ids,
            clean_ids[np.argsort(-margins[clean_ids])[: config.clean_words_per_pass]],
        )
        negative_ids = negative_ids[np.argsort(-margins[negative_ids], kind="stable")]
        positive_ids, counts = np.unique(witnesses, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        positives = _WeightedWords(
            words.vocabulary.take(positive_ids[order]), counts[order]
        )
        svm = _fit_kernel_svm(
            positives,
            _WeightedWords(
                words.vocabulary.take(negative_ids), clean_freqs[negative_ids]
            ),
            config,
        )
        margins = svm(words.vocabulary)
    return ToxicityModel(
        svm,
        fit_logistic(
            _calibration_features(words, margins),
            is_toxic,
            PRIOR_CALIBRATION,
            strength=1.0,
        ),
    )


def _document_frequencies(words: Tokens, text_mask: np.ndarray) -> np.ndarray:
    """For each vocabulary word, count the texts selected by ``text_mask`` that contain it."""
    text_indices = row_indices(words.bounds)
    vocab_size = max(len(words.vocabulary), 1)
    pairs = np.sort((text_indices * vocab_size + words.ids)[text_mask[text_indices]])
    return np.bincount(
        pairs[run_offsets(pairs)[:-1]] % vocab_size, minlength=len(words.vocabulary)
    )


def _compute_lifts(
    vocabulary: pa.Array, toxic_freqs: np.ndarray, clean_freqs: np.ndarray
) -> np.ndarray:
    """Compute an initial score per word: the highest toxic to clean frequency ratio of the word or its n-grams."""
    ngrams = SubsequenceKernel(lengths=(5, 6), max_gaps=0).features(vocabulary)
    toxic_ngram_freqs, clean_ngram_freqs = (
        np.bincount(ngrams.feature, freqs[ngrams.word], 2**FEATURE_BITS)
        for freqs in (toxic_freqs, clean_freqs)
    )
    expected_ratio = toxic_freqs.sum() / clean_freqs.sum()
    lifts = toxic_freqs / (clean_freqs * expected_ratio + 1)
    np.maximum.at(
        lifts,
        ngrams.word,
        (toxic_ngram_freqs / (clean_ngram_freqs * expected_ratio + 1))[ngrams.feature],
    )
    return lifts


def _rank_within_groups(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return each value's zero-based descending rank within its group. ``groups`` must be sorted."""
    ranks = np.empty(len(values), int)
    ranks[np.lexsort((-values, groups))] = np.arange(len(values)) - np.searchsorted(
        groups, groups
    )
    return ranks


def _select_witnesses(
    sentences: Tokens,
    sentence_offsets: np.ndarray,
    is_toxic: np.ndarray,
    margins: np.ndarray,
    lifts: np.ndarray,
) -> np.ndarray:
    """Return the witness (highest-margin word) of each toxic sentence, excluding words with a margin of ``-inf``."""
    non_empty = np.flatnonzero(sentences.lengths)
    token_margins = margins[sentences.ids]
    starts = sentences.bounds[non_empty]
    text_indices = row_indices(sentence_offsets)[non_empty]
    max_margins = np.maximum.reduceat(token_margins, starts)
    max_positions = np.flatnonzero(
        token_margins == np.repeat(max_margins, sentences.lengths[non_empty])
    )
    top_word_ids = sentences.ids[max_positions[np.searchsorted(max_positions, starts)]]
    max_lifts = np.zeros(len(is_toxic))
    np.maximum.at(max_lifts, text_indices, lifts[top_word_ids])
    has_enough_lift = lifts[top_word_ids] > np.maximum(
        SUSPECT_LIFT, SUSPECT_SHARE * max_lifts[text_indices]
    )
    rank_limits = np.where(
        (max_margins > SUSPECT_MARGIN) & has_enough_lift, TOXIC_SENTENCES, 1
    )
    return top_word_ids[
        is_toxic[text_indices]
        & np.isfinite(max_margins)
        & (_rank_within_groups(max_margins, text_indices) < rank_limits)
    ]


def _generate_obfuscations(positives: _WeightedWords) -> _WeightedWords:
    """Generate variants of each word seen more than once by inserting ``*`` at different positions."""
    variants, weights = [], []
    for word, count in zip(positives.words.to_pylist(), positives.votes, strict=True):
        positions = range(1, len(word), 1 + len(word) // 8) if count > 1 else ()
        variants += [f"{word[:position]}*{word[position:]}" for position in positions]
        weights += [
            OBFUSCATION_WEIGHT * (count - 1) / len(positions) for _ in positions
        ]
    return _WeightedWords(pa.array(variants, positives.words.type), np.array(weights))


def _fit_kernel_svm(
    positives: _WeightedWords, negatives: _WeightedWords, config: TrainingConfig
) -> KernelSum:
    """Fit a kernel SVM using the Nystrom approximation.

    Up to half of the landmarks are the most frequent positives; the rest are the hardest negatives.
    """
    top_positives = _WeightedWords(
        *(field[: config.landmarks // 2] for field in positives)
    )
    landmarks = pa.concat_arrays([top_positives.words, negatives.words])[
        : config.landmarks
    ]
    basis = nystrom_basis(config.kernel, landmarks)
    words, sample_weights = zip(
        positives, _generate_obfuscations(top_positives), negatives, strict=True
    )
    features = config.kernel.matrix(pa.concat_arrays(words), landmarks) @ basis
    labels = np.repeat([1.0, 1.0, -1.0], list(map(len, words)))
    weights = fit_svm(features, labels, config.cost * np.concatenate(sample_weights))
    return KernelSum(config.kernel, landmarks, basis @ weights[:-1], weights[-1])


def _calibration_features(words: Tokens, margins: np.ndarray) -> np.ndarray:
    """Build features per text: how far its top-k words exceed the negative margin (-1), and its log length."""
    excess = np.minimum(margins[words.ids] + 1, 2)
    positions = np.flatnonzero(excess > 0)
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    ranks = _rank_within_groups(excess[positions], text_indices)
    top_excess = np.zeros((len(words.lengths), TOP_K_WORDS))
    in_top_k = ranks < TOP_K_WORDS
    top_excess[text_indices[in_top_k], ranks[in_top_k]] = excess[positions[in_top_k]]
    return np.column_stack([top_excess, np.log1p(words.lengths)])
