"""Tests for benchmark decontamination against a dynamic programming edit distance. Benchmark items are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from airtally.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    substring_edit_distance,
)
from tests.builders import make_df
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the seven made-up moons rises first over Talvera?"


def compute_reference_edit_distance(pattern: list, text: list) -> int:
    prev_row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        row = [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 4), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == compute_reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(error_rate=0),
        MatchConfig(error_rate=0.34, block_bytes=300),
    ],
)
def test_finds_exactly_the_items_within_max_edit_distance(spark, matching):
    rng = random.Random(9)

    def sample_words(count: int) -> list[str]:
        return rng.choices("abcde", k=count)

    def embed_with_edits(item: list[str]) -> list[str]:
        item = list(item)
        for _ in range(rng.randrange(2 + len(item) // 2)):
            position = rng.randrange(len(item))
            item[position : position + rng.randrange(2)] = sample_words(
                rng.randrange(2)
            )
        return (
            sample_words(rng.randrange(4) ** 2)
            + item
            + sample_words(rng.randrange(4) ** 2)
        )

    items = [
        sample_words(length) for length in (6, 7, 9, 10, 11, 14, 15, 19, 24, 37, 70)
    ]
    texts = [embed_with_edits(item) for item in items * 25]
    benchmark_df = make_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    leaks = collect_by_doc_id(
        find_leaks(
            make_documents_df(spark, map(" ".join, texts)), benchmark_df, matching
        ),
        "leaks",
    )
    assert any(leaks) and leaks == [
        [
            {"item_id": item_id, "distance": distance}
            for item_id, item in enumerate(items)
            if (distance := compute_reference_edit_distance(item, text))
            <= matching.error_rate * len(item)
        ]
        for text in texts
    ]


def test_drops_only_contaminated_rows(spark):
    long_text = prose("long", 50_000)
    clean = [
        *EDGE_CASE_TEXTS,
        long_text,
        "She said yes, of course.",
        QUESTION[:30],
        QUESTION[30:],
    ]
    contaminated = [
        f"{long_text} {QUESTION}",
        QUESTION.upper().replace(" ", " | "),
        "Yes!",
        *[QUESTION * 500] * 2,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, clean + contaminated))
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, QUESTION), (1, QUESTION), (None, "yes"), (2, None), (3, ""), (4, "?!")],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(docs_df)[: len(clean)]
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    assert collect_by_doc_id(find_leaks(docs_df, benchmark_df), "leaks")[-1] == [
        {"item_id": 1, "distance": 0}
    ]


def test_handles_empty_benchmark_or_documents(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [QUESTION]), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert find_leaks(
        make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    ).isEmpty()
