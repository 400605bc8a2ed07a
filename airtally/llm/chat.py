"""Chat templating for training data, with a loss flag on every segment. Runs entirely in the JVM.

Turns are rows of (conv_id, turn, role, text), ordered by turn, then role, then text, with nulls first.
A null role or text is treated as empty, a null ``conv_id`` is an ordinary conversation, and duplicate rows count
as separate turns. Long conversations are processed in blocks of turn numbers, so none has to fit in one task.
Rows of a conversation that share a turn number are sorted by a single task, spilling to disk if necessary.

Text is never truncated. Other columns are ignored, so their names cannot collide. Empty input yields no rows.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    every,
    expr,
    flatten,
    is_valid_utf8,
    lag,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    some,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from airtally.llm import spans
from airtally.llm.frames import document_text, let, prefix_scan

TURNS_PER_PART = 256


@dataclass(frozen=True)
class Role:
    """A state in the template's state machine: a role's delimiters, loss flags and allowed next roles."""

    opening: str
    closing: str
    followers: tuple[str, ...]
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template, modelled as a finite-state machine whose state is the previous turn's role.

    A turn with an invalid transition is flagged but still rendered, and its role becomes the next state.
    An undefined role is always invalid. Its name and text are rendered between the three ``unknown`` delimiters.
    """

    begin: str
    end: str
    first: tuple[str, ...]
    roles: Mapping[str, Role]
    unknown: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        referenced_roles = {
            *self.first,
            *(
                next_role
                for role in self.roles.values()
                for next_role in role.followers
            ),
        }
        if not referenced_roles <= set(self.roles):
            raise ValueError(
                f"the template does not define {sorted(referenced_roles - set(self.roles))}"
            )
        openings = [role.opening for role in self.roles.values()] + [self.unknown[0]]
        if len(set(openings) - {self.begin, self.end, ""}) < len(openings):
            raise ValueError("every role needs an opening of its own")
        if not all(role.closing for role in self.roles.values()):
            raise ValueError("every role needs a closing")
        for token, other in product(self.controls, repeat=2):
            overlapping = any(
                other.startswith(token[offset:]) for offset in range(1, len(token))
            )
            if (
                len(token) < 2
                or "\\" in token
                or overlapping
                or (token != other and token in other)
            ):
                raise ValueError(
                    f"{token!r} cannot be escaped, or told from {other!r} beside some text"
                )

    @property
    def controls(self) -> list[str]:
        """The control tokens, which must be escaped wherever they appear in text."""
        delimiters = [
            delimiter
            for role in self.roles.values()
            for delimiter in (role.opening, role.closing)
        ]
        return sorted({self.begin, self.end, *delimiters, *self.unknown} - {""})

    def escape(self, text: Column) -> Column:
        r"""Insert a backslash into each control token, including already escaped ones: ``<\/s>``, ``<\\/s>``."""
        return _replaced(
            text, self._first_characters(r"\\*+"), r"$1\\", needs_one_of=self._initials
        )

    def unescape(self, text: Column) -> Column:
        return _replaced(
            text, self._first_characters(r"\\++") + r"\\", "$1", needs_one_of="\\"
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether ``role`` is a valid transition from ``state``, which is null for the first turn."""
        allowed = when(state.isNull(), role.isin(*self.first))
        for name, spec in self.roles.items():
            allowed = allowed.when(state == name, role.isin(*spec.followers))
        return allowed.otherwise(False)

    def setting(self, role: Column, attr: str, default: Column | str | bool) -> Column:
        """Look up an attribute of each row's role, falling back to ``default`` for undefined roles."""
        lookup = create_map(
            *(
                lit(item)
                for name, spec in self.roles.items()
                for item in (name, getattr(spec, attr))
            )
        )
        return coalesce(try_element_at(lookup, role), lit(default))

    @property
    def _initials(self) -> str:
        return "".join(sorted({token[0] for token in self.controls}))

    def _first_characters(self, escape_pattern: str) -> str:
        """Build a regex for a control token's first character. Other characters fail one check, not one per token."""
        char_class = "".join(map(_quote_regex, self._initials))
        token_starts = "|".join(
            f"{_quote_regex(token[0])}(?={escape_pattern}{_quote_regex(token[1:])})"
            for token in self.controls
        )
        return f"([{char_class}])(?<={token_starts})"


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    end="</s>",
    first=("system", "user"),
    roles={
        "system": Role("[SYS]", "[/SYS]", followers=("user",)),
        "user": Role("[INST]", "[/INST]", followers=("assistant",)),
        "assistant": Role(
            "[ANS]",
            "[/ANS]",
            followers=("user", "tool"),
            may_end=True,
            loss_on_text=True,
        ),
        "tool": Role("[TOOL]", "[/TOOL]", followers=("assistant", "tool")),
    },
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return one row per turn: ``conv_id``, 0-based ``position``, ``role``, two flags and ``segments`` of (text, loss).

    A turn is ``valid`` if its role may follow the previous one, and ``unfinished`` if it is the last turn but its
    role may not end a conversation.
    """
    formatted = _format_turns_in_blocks(turns, template, TURNS_PER_PART)
    return formatted.select(
        "conv_id", "position", "role", "valid", "unfinished", "segments"
    )


def render_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render one row per conversation, or one per part if its turn numbers run beyond ``turns_per_part``.

    Each row has ``conv_id``, the ``position`` of its first turn, ``n_turns``, whether it is the ``whole``
    conversation, whether all its turns are ``valid``, whether it ends ``unfinished``, the rendered ``text``, and
    ``loss_spans`` as (start, end) offsets in code points.
    """

    def build_loss_spans(offsets: Column) -> Column:
        def to_span(segment: Column, index: Column) -> Column:
            return when(
                segment["loss"],
                struct(offsets[index].alias("start"), offsets[index + 1].alias("end")),
            )

        return array_compact(transform("segments", to_span))

    lengths = transform("segments", lambda segment: length(segment["text"]))
    return (
        _format_turns_in_blocks(turns, template, turns_per_part)
        .groupBy("block", expr(f"place div {turns_per_part}"))
        .agg(
            F.min("position").alias("position"),
            count("*").alias("n_turns"),
            (count("*") == F.max("total")).alias("whole"),
            every("valid").alias("valid"),
            some("unfinished").alias("unfinished"),
            flatten(
                sort_array(collect_list(struct("position", "segments")))["segments"]
            ).alias("segments"),
        )
        .select(
            "block.conv_id",
            "position",
            "n_turns",
            "whole",
            "valid",
            "unfinished",
            array_join("segments.text", "").alias("text"),
            let(prefix_scan(lengths, operator.add), build_loss_spans).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse rendered text back into an array of (role, text)."""
    opening, separator, closing = template.unknown
    delimiters = [(role.opening, role.closing) for role in template.roles.values()] + [
        (opening, closing)
    ]
    pattern = "(?s)" + "|".join(
        f"{_quote_regex(prefix)}.*?{_quote_regex(suffix)}"
        for prefix, suffix in delimiters
    )

    def parse_turn(rendered: Column) -> Column:
        def strip_delimiters(prefix: str, suffix: str) -> Column:
            return substring(
                rendered, len(prefix) + 1, length(rendered) - len(prefix + suffix)
            )

        def build_turn(role: Column, content: Column) -> Column:
            return struct(role.alias("role"), template.unescape(content).alias("text"))

        role_and_text = split(
            strip_delimiters(opening, closing), _quote_regex(separator)
        )
        parsed = when(
            rendered.startswith(opening),
            build_turn(template.unescape(role_and_text[0]), role_and_text[1]),
        )
        for name, role in template.roles.items():
            parsed = parsed.when(
                rendered.startswith(role.opening),
                build_turn(lit(name), strip_delimiters(role.opening, role.closing)),
            )
        return parsed

    return transform(regexp_extract_all(text, lit(pattern), 0), parse_turn)


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Return the parts of a rendered text covered by its loss spans, unescaped and concatenated."""

    def extract_spans(pages: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: template.unescape(
                spans.paged_substring(pages, span["start"], span["end"])
            ),
        )

    return array_join(let(spans.split_into_pages(text), extract_spans), "")


def _quote_regex(literal: str) -> str:
    return rf"\Q{literal}\E"


def _replaced(
    text: Column, pattern: str, replacement: str, needs_one_of: str
) -> Column:
    """Apply ``regexp_replace``, skipping text that contains none of the characters in ``needs_one_of``.

    Invalid UTF-8 is never skipped: the replacement also repairs it, and text offsets depend on that.
    """

    def replace_if_needed(bound_text: Column) -> Column:
        may_change = reduce(
            operator.or_, map(bound_text.contains, needs_one_of)
        ) | ~is_valid_utf8(bound_text)
        return when(
            may_change, regexp_replace(bound_text, pattern, replacement)
        ).otherwise(bound_text)

    return let(text, replace_if_needed)


def _format_turns_in_blocks(
    turns: DataFrame, template: ChatTemplate, turns_per_block: int
) -> DataFrame:
    role = col("role")
    is_last = col("position") == col("total") - 1
    opening, separator, closing = template.unknown
    unknown_role_opening = concat(lit(opening), template.escape(role), lit(separator))
    segment_exprs = [
        (when(col("position") == 0, template.begin), lit(False)),
        (template.setting(role, "opening", unknown_role_opening), lit(False)),
        (template.escape(col("text")), template.setting(role, "loss_on_text", False)),
        (
            template.setting(role, "closing", closing),
            template.setting(role, "loss_on_closing", False),
        ),
        (when(is_last, template.end), lit(False)),
    ]
    segments = array(
        *(
            struct(text.alias("text"), loss.alias("loss"))
            for text, loss in segment_exprs
        )
    )
    return _with_states(turns, turns_per_block).withColumns(
        {
            "valid": template.allows(col("state"), role),
            "unfinished": is_last & ~template.setting(role, "may_end", False),
            "segments": F.filter(segments, lambda segment: segment["text"] != ""),
        }
    )


def _with_states(turns: DataFrame, turns_per_block: int) -> DataFrame:
    """Add each turn's ``state`` (previous role), ``place`` (index in its ``block``), ``position`` and ``total`` turns.

    Conversation-wide windows run over just one summary row per block, to propagate the state between blocks.
    """
    block = struct("conv_id", expr(f"turn div {turns_per_block} AS number"))
    role = coalesce(col("role").cast("string"), lit(""))
    keyed_turns = turns.select(
        block.alias("block"),
        "conv_id",
        "turn",
        role.alias("role"),
        document_text().alias("text"),
    )

    conversation_window = Window.partitionBy("block.conv_id")
    ordered_conversation_window = conversation_window.orderBy("block.number")
    block_summaries = (
        keyed_turns.groupBy("block")
        .agg(
            count("*").alias("turns"),
            F.max(struct("turn", "role"))["role"].alias("exit"),
        )
        .select(
            "block",
            lag("exit").over(ordered_conversation_window).alias("entry"),
            (F.sum("turns").over(ordered_conversation_window) - col("turns")).alias(
                "earlier"
            ),
            F.sum("turns").over(conversation_window).alias("total"),
        )
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    return (
        keyed_turns.withColumns(
            {
                "place": row_number().over(block_window) - 1,
                "state": lag("role").over(block_window),
            }
        )
        .join(block_summaries, "block")
        .withColumns(
            {
                "state": coalesce("state", "entry"),
                "position": col("earlier") + col("place"),
            }
        )
    )
