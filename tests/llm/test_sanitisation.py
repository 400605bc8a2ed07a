"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col, xxhash64

from airtally.llm import frames
from airtally.llm.identifiers import find_identifiers
from airtally.llm.sanitisation import SanitisationPolicy, find_revealing_terms, sanitise
from tests.builders import make_df
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    with_conflicting_columns,
)

CARD = "4111 1111 1111 1111"


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    weighted_digits = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        16 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(4)
    fragments = [
        *"a.@-_+ (1😀\n",
        "a@b.c",
        "10.0.",
        "255",
        "256.",
        "007.",
        "1.2.3.4",
        "+1 (555) ",
        "0" * 12,
        CARD,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5_000)]
    spans_by_doc = collect_by_doc_id(
        make_documents_df(spark, texts).withColumn(
            "found", find_identifiers(col("text"))
        ),
        "found",
    )
    actual = [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in spans_by_doc
    ]
    assert actual == list(map(plain_identifiers, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(
        REFERENCE_PII_RULES
    )


def test_replaces_entities_with_placeholders_including_overlaps(spark):
    expected_by_text = {
        f"😀 ann@mail.test, {CARD}; 10.0.0.1 or +1 (555) 555-0100.": "😀 [EMAIL], [CARD]; [IP] or [PHONE].",
        "call +10.20.30.40 55 now": "call [PHONE] now",
        "10.0.0.256 and 4111 1111 1111 1112": "10.0.0.256 and 4111 1111 1111 1112",
    }
    assert collect_by_doc_id(
        sanitise(make_documents_df(spark, expected_by_text)), "sanitised"
    ) == list(expected_by_text.values())


def make_staff_notes() -> list[str]:
    """Build notes where 'Quillon' always co-occurs with one email, 'Harbour' usually does, and 'note' is in every row."""
    return [
        *(
            f"note {letter}: Quillon of Harbour is q.v@mail.test"
            for letter in "abcdefgh"
        ),
        "note: ask at the Harbour",
        *[f"note: Solitaire has {CARD}"] * 5,
        *(f"note {i}: a b c d e f g h q v of is mail test" for i in range(200)),
    ]


def test_disclosure_is_fraction_of_entity_information_revealed_by_term(spark):
    notes = make_staff_notes()
    names_df = make_df(spark, "name string", [("quillon",), ("harbour",)]).withColumn(
        "term", xxhash64("name")
    )
    disclosure_df = (
        find_revealing_terms(make_documents_df(spark, notes))
        .join(names_df, "term", "left")
        .select("name", "disclosure")
    )
    information_content = math.log(len(notes) / 8)
    assert dict(collect_sorted_rows(disclosure_df)) == pytest.approx(
        {"quillon": 1, "harbour": 1 + math.log(8 / 9) / information_content}
    )


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, -1])
def test_revealing_terms_are_removed_or_generalised_in_all_documents(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    notes = make_staff_notes()
    result_df = sanitise(with_conflicting_columns(make_documents_df(spark, notes)))
    sanitised_texts = collect_by_doc_id(result_df, "sanitised")
    assert sanitised_texts[7:10] == [
        "note h:  of [NAME] is [EMAIL]",
        "note: ask at the [NAME]",
        "note: Solitaire has [CARD]",
    ]
    assert sanitised_texts[14:] == notes[14:]
    assert set(collect_by_doc_id(result_df, "text_hash")) == {"mine"}
    assert not re.search("Python|Arrow", get_physical_plan(result_df))


def test_ignores_terms_outside_or_truncated_by_context_window(spark):
    notes = [f"{i} Quillon q@mail.test Harbour" for i in range(4)] + [
        "q mail test"
    ] * 50
    counts = [
        find_revealing_terms(
            make_documents_df(spark, notes), SanitisationPolicy(context=context)
        ).count()
        for context in (7, 8)
    ]
    assert counts == [0, 2]


def test_handles_edge_case_and_adversarial_texts_without_hanging(spark):
    unchanged = [
        *EDGE_CASE_TEXTS,
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "+1" + "(" * 300_000,
    ]
    texts = [*unchanged, "a@b" + ".c" * 100_000, "é a@b.c " * 30_000]
    assert collect_by_doc_id(
        sanitise(make_documents_df(spark, texts)), "sanitised"
    ) == [*unchanged, "[EMAIL]", "é [EMAIL] " * 30_000]


def test_redacts_entity_present_in_every_row_and_handles_empty_input(spark):
    docs_df = make_df(
        spark,
        "doc_id bigint, text string",
        [(None, f"{word} a@b.c") for word in "wxyzz"],
    )
    assert collect_sorted_rows(sanitise(docs_df).select("sanitised")) == [
        (f"{word} [EMAIL]",) for word in "wxyzz"
    ]
    assert sanitise(docs_df.limit(0)).isEmpty()
