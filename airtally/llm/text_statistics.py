"""Spark expressions for the counts and ratios that distinguish prose from low-quality text.

A word is a run of characters other than ASCII whitespace.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    log1p,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from airtally.llm.frames import index_range, let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
CAPITAL_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
REPEAT_WINDOW = 3

# Maps each ratio to its (numerator, denominator) count fields.
RATIO_DEFINITIONS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def compute_text_counts(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and ``n_dup_lines`` counts lines that
    duplicate an earlier one. ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(text, lit(CAPITAL_PATTERN)),
            "n_non_letters": regexp_count(text, lit(NON_LETTER_PATTERN)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def compute_statistics(counts: Column) -> dict[str, Column]:
    """Return the ratios, ``n_words`` and ``word_variety``. A ratio is zero when its denominator is zero.

    The type-token ratio decreases with text length, so ``word_variety`` uses the ratio of log counts (Herdan's C).
    """
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIO_DEFINITIONS.items()
    }
    lexical_diversity = log1p(counts["n_distinct_words"]) / log1p(
        greatest(counts["n_words"], lit(1))
    )
    return ratios | {
        "n_words": counts["n_words"].cast("double"),
        "word_variety": lexical_diversity,
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    N-grams are first sorted as longs, with the hash in the high bits and the position in the low bits. Only those
    with matching hashes are then compared as strings.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(REPEAT_WINDOW)]

    def decode_ngram(packed_key: Column) -> Column:
        position = packed_key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("text"), position.alias("place")
        )

    positions = index_range(lit(0), size(words) - (REPEAT_WINDOW - 1))
    packed_keys = transform(
        positions,
        lambda position: shiftleft(F.hash(*get_ngram(position)).cast("long"), 32)
        + position,
    )
    candidates = transform(
        _filter_to_duplicate_keys(
            packed_keys, lambda packed_key: shiftright(packed_key, 32)
        ),
        decode_ngram,
    )
    repeated_ngrams = _filter_to_duplicate_keys(
        candidates, lambda candidate: candidate["text"]
    )
    covered_positions = transform(
        repeated_ngrams,
        lambda ngram: sequence(ngram["place"], ngram["place"] + (REPEAT_WINDOW - 1)),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Their natural ordering must sort by the key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
