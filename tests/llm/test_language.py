"""Tests for language identification on three synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import language
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

# The first two languages share most syllables, so texts of one or two words are often ambiguous.
LANGUAGES = {
    "north": SYLLABLES[:10],
    "south": SYLLABLES[2:],
    "east": ["ße", "ün", "ço", "жи", "ка", "ëx"],
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose((lang, n), 60, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(100)
    ]
    edge_case_rows = [(None, "north"), ("123", "digits"), (prose(0), None), *rows[:5]]
    return language.train(make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows))


def test_unseen_texts_are_identified_and_accepted(spark, model):
    docs_df = make_documents_df(
        spark, [prose(lang, 40, syllables) for lang, syllables in LANGUAGES.items()]
    )
    predictions_df = language.identify_language(
        with_conflicting_columns(docs_df), model
    )
    assert model.languages == ("east", "north", "south")
    assert collect_by_doc_id(predictions_df, "lang_pred") == list(LANGUAGES)
    assert (
        all(collect_by_doc_id(predictions_df, "accepted"))
        and min(collect_by_doc_id(predictions_df, "score")) > 0.99
    )


def test_prediction_uses_full_text_not_just_prefix(model):
    text = prose(1, 2_000, LANGUAGES["north"]) + prose(2, 50_000, LANGUAGES["east"])
    assert model.predict(pa.array([text]))[0].tolist() == ["east"]


def test_scores_are_calibrated_on_very_short_texts(model):
    labels = np.array(["north", "south"] * 1500)
    predictions, scores = model.predict(
        pa.array(
            [prose(n, 1 + n % 3, LANGUAGES[lang]) for n, lang in enumerate(labels)]
        )
    )
    is_correct = predictions == labels
    is_accepted = scores >= 0.9
    assert is_correct.mean() < 0.9 and 0.3 < is_accepted.mean() < 0.9
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert is_correct[is_accepted].mean() >= 0.95


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_rejected(
    spark, model
):
    predictions_df = language.identify_language(
        make_documents_df(spark, ["这是一种未知的文字", "12 ́ ①", *EDGE_CASE_TEXTS]),
        model,
    )
    predictions = collect_by_doc_id(predictions_df, "lang_pred")
    scores = collect_by_doc_id(predictions_df, "score")
    assert [lang == "und" for lang in predictions] == [
        False,
        True,
        True,
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert scores[1:6] == [0] * 5 and all(0 <= score <= 1 for score in scores)
    assert not any(collect_by_doc_id(predictions_df, "accepted")[:6])


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = language.train(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_by_doc_id(
        language.identify_language(make_documents_df(spark, ["word"]), empty_model),
        "lang_pred",
    ) == ["und"]
    assert language.identify_language(
        make_documents_df(spark, []), empty_model
    ).isEmpty()
