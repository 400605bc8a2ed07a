"""Tests for rendering and parsing conversations with chat templates. All turns are synthetic."""

import random
import re
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, unhex

from airtally.llm import chat
from airtally.llm.chat import INSTRUCT_TEMPLATE, Role, ChatTemplate
from airtally.llm.queries import chat_digests
from tests.builders import make_df
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}


def compute_reference_digests(rows: list[tuple]) -> dict:
    """Return each conversation's turn count and digest, plus the length and digest of its assistant text."""
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        digests[conv_id] = (len(turns), hashes[0], len(assistant_text), hashes[1])
    return digests


def test_render_applies_role_markers_escaping_and_loss_mask(spark):
    rows = [
        (1, 5, "assistant", "😀</s>"),
        (1, 0, "system", None),
        (1, 2, "user", r"a\b [INST] <\/s>"),
    ]
    (rendered,) = chat.render_conversations(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
    ).collect()
    assert (
        rendered.text
        == r"<s>[SYS][/SYS][INST]a\b [\INST] <\\/s>[/INST][ANS]😀<\/s>[/ANS]</s>"
    )
    assert [rendered.text[start:end] for start, end in rendered.loss_spans] == [
        r"😀<\/s>"
    ]
    assert (rendered.n_turns, rendered.whole, rendered.valid, rendered.unfinished) == (
        3,
        True,
        True,
        False,
    )


def test_flags_out_of_order_turns_across_blocks(spark):
    expected = {
        "suatta": "......",
        "uua": ".x.",
        "aua": "x..",
        "uasua": "..x..",
        "u?a": ".xx",
        "uau": "..u",
    }
    rows = [
        (n, 200 * i, ROLES[role], "")
        for n, roles in enumerate(expected)
        for i, role in enumerate(roles)
    ]
    flags = [""] * len(expected)
    for conv_id, _, _, valid, unfinished in collect_sorted_rows(
        chat.format_turns(make_df(spark, TURNS_SCHEMA, rows)).drop("segments")
    ):
        flags[conv_id] += "u" if unfinished else "." if valid else "x"
    assert flags == list(expected.values())


def test_arbitrary_turns_round_trip_exactly(spark):
    rng = random.Random(5)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        *"<[]>/\\\n$😀",
        "INST]",
        "/s>",
        "[/",
        "$1",
        r"\E",
        "ok ",
    ]

    def generate_text() -> str | None:
        return "".join(rng.choices(fragments, k=rng.randrange(9))) or rng.choice(
            [None, ""]
        )

    def generate_row() -> tuple:
        conv_id = rng.choice([None, *range(150)])
        turn = rng.choice([None, -300, *range(0, 600, 40)])
        return (
            conv_id,
            turn,
            rng.choice([*ROLES.values(), "assistant", generate_text()]),
            generate_text(),
        )

    rows = [generate_row() for _ in range(2_000)]
    rows += [
        (-1, 0, "assistant", "[/ANS] é" * 100_000),
        *[(-2, 0, "user", "same")] * 600,
    ]
    digests_df = chat_digests(make_df(spark, TURNS_SCHEMA, rows))
    assert {
        row[0]: row[1:5] for row in collect_sorted_rows(digests_df)
    } == compute_reference_digests(rows)
    assert not re.search("Python|Arrow", get_physical_plan(digests_df))


def test_control_string_regex_only_checks_candidate_texts_and_positions(spark):
    texts_df = spark.range(1).selectExpr("string(id) AS text")
    for transform in (INSTRUCT_TEMPLATE.escape, INSTRUCT_TEMPLATE.unescape):
        plan = get_physical_plan(texts_df.select(transform(col("text"))))
        assert re.search(r"CASE WHEN \(*Contains\(.* THEN regexp_replace", plan)
        assert r"([\Q<\E\Q[\E])" in plan


@pytest.mark.parametrize("initials", ["<<<<", "^]&-", "+-z7", "😀é\n "])
def test_escapes_control_strings_with_any_first_character(spark, initials):
    begin, end, opening, closing = (
        initial + rest for initial, rest in zip(initials, ["B>", "E>", "U>", "/U>"])
    )
    template = ChatTemplate(
        begin,
        end,
        ("user",),
        {"user": Role(opening, closing, ())},
        ("[R>", "[T>", "[/R>"),
    )
    expected = {text: text for text in (None, "", "plain", "\\", initials, "aB> a\\B>")}
    for first, *rest in template.controls:
        variants = [
            "😀" + (first + "\\" * count + "".join(rest)) * 2 for count in range(4)
        ]
        expected |= zip(variants, variants[1:])

    texts_df = make_df(spark, "text string", [(text,) for text in expected])
    escaped = template.escape(col("text"))
    actual = collect_sorted_rows(
        texts_df.select("text", escaped, template.unescape(escaped))
    )
    assert set(actual) == {
        (text, escaped_text, text) for text, escaped_text in expected.items()
    }


def test_replaces_invalid_utf8_without_shifting_loss_mask(spark):
    # Deliberately invalid UTF-8: "ok" followed by the first byte of a four-byte character.
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, 0, "user", "6F6BF0"), (1, 1, "assistant", "6F6BF0")]
    )
    rendered = chat.render_conversations(
        turns_df.withColumn("text", unhex("text").cast("string"))
    ).first()
    assert rendered.text == "<s>[INST]ok�[/INST][ANS]ok�[/ANS]</s>"
    assert [rendered.text[start:end] for start, end in rendered.loss_spans] == ["ok�"]


def test_splits_long_conversation_losslessly_into_bounded_parts(spark):
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, min(i, 30), ROLES["ua"[i % 2]], str(i)) for i in range(50)],
    )
    parts = (
        chat.render_conversations(turns_df, turns_per_part=8)
        .orderBy("position")
        .collect()
    )
    assert max(part.n_turns for part in parts) == 8 and not any(
        part.whole for part in parts
    )
    assert (
        "".join(part.text for part in parts)
        == chat.render_conversations(turns_df).first().text
    )


def test_custom_template_supports_shared_closing_marker_and_loss_on_closing(spark):
    roles = {
        "user": Role("<|user|>", "<|end|>", ("assistant",)),
        "assistant": Role(
            "<|bot|>",
            "<|end|>",
            (),
            may_end=True,
            loss_on_text=True,
            loss_on_closing=True,
        ),
    }
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, 0, "user", "<|end|>"), (1, 1, "assistant", "</s>")]
    )
    rendered = chat.render_conversations(
        turns_df, ChatTemplate("", "", ("user",), roles)
    ).first()
    assert rendered.text == r"<|user|><\|end|><|end|><|bot|></s><|end|>"
    assert [rendered.text[start:end] for start, end in rendered.loss_spans] == [
        "</s>",
        "<|end|>",
    ]


@pytest.mark.parametrize(
    "change",
    [{"first": ("nobody",)}, {"begin": "[INST]"}, {"end": "##"}, {"end": "INST"}],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(make_df(spark, TURNS_SCHEMA, [])).isEmpty()
