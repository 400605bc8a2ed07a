"""Pattern-based detection of personally identifiable information (PII)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    substring,
    transform,
    when,
)

from airtally.llm.frames import index_range, let
from airtally.llm.spans import find_match_spans


@dataclass(frozen=True)
class IdentifierKind:
    """A PII type with its regex and validator. A match that fails ``check`` is dropped, and no part is rescanned."""

    name: str
    pattern: str
    check: Callable[[Column], Column] = isnotnull
    # A substring present in every match, used as a prefilter because it is much cheaper than the regex.
    hint: str = ""


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, index: Column) -> Column:
            weighted = substring(reversed_digits, index + 1, 1).cast("int") * (
                index % 2 + 1
            )
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(
            index_range(lit(0), length(reversed_digits)), lit(0), add_digit
        )
        return when(
            length(reversed_digits).between(16, 19), checksum % 10 == 0
        ).otherwise(False)

    return let(reverse(_extract_digits(value)), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# Matches are anchored to the start of a character run or the end of the previous match, and quantifiers are
# possessive. Neither affects the results, but a long run would otherwise take quadratic time or overflow the stack.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    IdentifierKind(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    IdentifierKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    IdentifierKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, hint="+"),
)


def find_identifiers(
    text: Column, kinds: Sequence[IdentifierKind] = IDENTIFIER_KINDS
) -> Column:
    """Return an array of (start, end, value, kind), ordered by kind, then start. Spans of different kinds may overlap."""

    def find_spans(kind: IdentifierKind) -> Column:
        valid_spans = F.filter(
            find_match_spans(text, kind.pattern), lambda span: kind.check(span["value"])
        )
        tagged_spans = transform(
            valid_spans, lambda span: span.withField("kind", lit(kind.name))
        )
        return when(text.contains(kind.hint), tagged_spans).otherwise(array())

    return concat(*map(find_spans, kinds))
