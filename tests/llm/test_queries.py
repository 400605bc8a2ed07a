"""Tests for the predefined queries on the sample corpus against pure Python references or held-out labels."""

import re
import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from airtally.llm import queries
from airtally.llm.tables import read_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import collect_by_doc_id
from tests.llm.test_chat import compute_reference_digests
from tests.llm.test_jaccard_join import compute_reference_classes
from tests.llm.test_quality import COUNT_COLUMNS, plain_counts
from tests.llm.test_sanitisation import REFERENCE_PII_RULES, plain_identifiers


@pytest.fixture(scope="module")
def truth(sample_data) -> pd.DataFrame:
    docs, labels = (
        pd.read_parquet(f"{sample_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").sort_values("doc_id")


def compute_hash_buckets(result: pd.DataFrame, num_buckets: int) -> pd.Series:
    return result.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_buckets
    )


def test_language_predictions_are_accurate_on_held_out_data(spark, sample_data, truth):
    result = queries.language_predictions(spark, sample_data).toPandas().merge(truth)
    assert (
        len(result) == len(truth)
        and (result.held_out == (compute_hash_buckets(result, 4) == 2)).all()
    )
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98


def test_duplicate_documents_have_lower_perplexity(spark, sample_data, truth):
    result = queries.backoff_scores(spark, sample_data).toPandas().merge(truth)
    is_duplicate = result.text.duplicated(keep=False)
    assert (
        len(result) == len(truth)
        and 10 * result.perplexity[is_duplicate].median()
        < result.perplexity[~is_duplicate].median()
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(
    spark, sample_data, truth
):
    result = queries.toxicity_scores(spark, sample_data).toPandas().merge(truth)
    assert (
        len(result) == len(truth)
        and (result.held_out == (compute_hash_buckets(result, 3) == 1)).all()
    )
    assert (result.predicted == (result.score >= 0.7)).all()
    held_out = result[result.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.7
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.03


def test_pii_spans_are_ordered_by_kind_and_start(spark, sample_data, truth):
    result = collect_sorted_rows(queries.personal_data_spans(spark, sample_data))
    for (_, *counts, digest, spans), text in zip(result, truth.text, strict=True):
        expected = plain_identifiers(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_PII_RULES
        ]
        assert digest == sha256(
            formatted_spans.encode()
        ).hexdigest() and spans.startswith(formatted_spans)


def test_chat_digests_match_reference(spark, sample_data):
    turns_df = read_table(spark, sample_data, "conversations")
    assert {
        row[0]: row[1:5] for row in collect_sorted_rows(queries.chat_digests(turns_df))
    } == compute_reference_digests(collect_sorted_rows(turns_df))


def test_packed_pieces_match_token_checksums_and_are_contiguous(
    spark, sample_data, truth, tokenizer_dir
):
    reference_tokenizer = Tokenizer.from_file(
        f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"
    )
    token_ids = [
        np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for text in truth.text
    ]
    pieces = (
        queries.packed_pieces(spark, sample_data)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert all(
        zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
        for p in pieces.itertuples()
    )
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == pieces.offset + pieces.length
    ).all() and end_offsets.max() == 1024
    assert (
        pieces.length.sum()
        == sum(map(len, token_ids))
        > 0.99 * 1024 * pieces.sequence_id.nunique()
    )


def test_near_duplicate_clusters_match_brute_force(spark, sample_data, truth):
    assert collect_sorted_rows(
        queries.near_duplicate_clusters(spark, sample_data)
    ) == compute_reference_classes(truth.text.tolist())


def test_quality_rules_match_reference_counts_and_agree_with_labels(
    spark, sample_data, truth
):
    result = truth.merge(queries.rule_verdicts(spark, sample_data).toPandas())
    assert list(result[list(COUNT_COLUMNS)].itertuples(index=False)) == list(
        map(plain_counts, truth.text)
    )
    eval_set = result[~result.base_failed & result.quality.notna()]
    assert not result.kept[result.base_failed].any()
    assert (
        eval_set.kept[eval_set.quality == 1].mean() > 0.995
        and eval_set.kept[eval_set.quality == 0].mean() < 0.02
    )


def test_quality_classifier_agrees_with_unseen_labels(spark, sample_data, truth):
    result = queries.quality_scores(spark, sample_data).toPandas().merge(truth)
    assert (
        result.kept[result.quality == 1].mean() > 0.97
        and result.kept[result.quality == 0].mean() < 0.1
    )


def test_flags_documents_containing_benchmark_items(spark, sample_data, truth):
    def normalise_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = pd.read_parquet(f"{sample_data}/benchmark.parquet").text.map(normalise_text)
    is_contaminated = [
        any(item in text for item in items) for text in truth.text.map(normalise_text)
    ]
    assert (
        any(is_contaminated)
        and collect_by_doc_id(
            queries.benchmark_leaks(spark, sample_data), "contaminated"
        )
        == is_contaminated
    )
