"""Tests for each corpus pipeline stage on injected cases. The email address and benchmark question are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airtally.llm.tables import read_table
from airtally.workspace import written
from tests.builders import make_arrow_table, fail
from tests.compare import collect_sorted_rows
from tests.llm.corpus import junk, prose, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = "Which of the seven made-up moons rises first over Talvera?"
CLEAN_DOC_IDS = list(range(100, 130))
INJECTED_TEXTS = {
    1: None,
    2: "",
    3: junk(3),
    4: prose("copied", 200),
    5: prose("copied", 200),
    6: prose("copied", 200) + " More.",
    7: f"{prose(7)} {QUESTION}",
    8: f"{prose(8)} ann@mail.test",
    None: prose("no id"),
}


def write_corpus(folder, texts: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": make_arrow_table(
            DOCUMENTS_SCHEMA,
            [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts],
        ),
        "labels": make_arrow_table("doc_id bigint, quality bigint", labels),
        "benchmark": make_arrow_table("item_id bigint, text string", [(0, QUESTION)]),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def planted(tmp_path) -> str:
    low_quality_ids = range(200, 215)
    texts = [
        *INJECTED_TEXTS.items(),
        (4, INJECTED_TEXTS[4]),
        *((n, prose(n)) for n in CLEAN_DOC_IDS),
        *((n, junk(n)) for n in low_quality_ids),
    ]
    return write_corpus(
        tmp_path,
        texts,
        [*((n, 1) for n in CLEAN_DOC_IDS), *((n, 0) for n in low_quality_ids)],
    )


def test_each_stage_affects_only_targeted_rows(spark, planted, tokenizer_dir):
    docs_df = with_conflicting_columns(read_table(spark, planted, "documents"))
    input_dtypes = docs_df.dtypes
    input_rows = collect_sorted_rows(docs_df)
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    expected_ids_by_stage = [
        [None, 4, 4, 5, 6, 7, 8],
        [None, 4, 7, 8],
        [None, 4, 8],
        [None, 4, 8],
    ]
    for (_, stage), expected_ids in zip(
        cleaning_stages, expected_ids_by_stage, strict=True
    ):
        docs_df = written(stage(spark, docs_df, planted))
        assert (
            docs_df.dtypes == input_dtypes
            and [row[0] for row in collect_sorted_rows(docs_df)]
            == expected_ids + CLEAN_DOC_IDS
        )

    redacted_text = f"{prose(8)} [EMAIL]"
    assert [
        row[:5] for row in collect_sorted_rows(docs_df) if row not in input_rows
    ] == [(8, redacted_text, None, "web", len(redacted_text))]
    piece_columns = ["doc_id", "piece", "ids"]
    packed_rows = collect_sorted_rows(
        packing_stage(spark, docs_df, planted).select(piece_columns)
    )
    assert [row[0] for row in packed_rows] == expected_ids_by_stage[-1] + CLEAN_DOC_IDS
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, planted).select(piece_columns))
        == packed_rows
    )


def test_run_resumes_from_failed_stage(spark, planted, output, monkeypatch):
    first_stage, _, third_stage, *_ = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (third_stage[0], fail)]
    )
    with pytest.raises(RuntimeError, match="made-up failure"):
        corpus_pipeline.run(spark, planted, output)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], fail), third_stage]
    )
    assert [
        row[0]
        for row in collect_sorted_rows(corpus_pipeline.run(spark, planted, output))
    ] == [None, 4, 4, 5, 6, 8, *CLEAN_DOC_IDS]


def test_empty_corpus_returns_no_sequences(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
