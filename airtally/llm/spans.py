"""Spark expressions that find and replace text spans in time linear in the text length.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

import operator

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from airtally.llm.frames import let, prefix_scan

PAGE_SIZE = 256


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return (start, end, value) for each leftmost, non-overlapping match. ``pattern`` must not yield empty matches."""

    def locate_matches(matches: Column) -> Column:
        def compute_end_deltas(gaps: Column) -> Column:
            return transform(matches, lambda value, i: length(gaps[i]) + length(value))

        def build_spans(ends: Column) -> Column:
            return transform(matches, lambda value, i: build_span(value, ends[i + 1]))

        end_offsets = prefix_scan(
            let(split(text, pattern), compute_end_deltas), operator.add
        )
        return when(size(matches) > 0, let(end_offsets, build_spans)).otherwise(array())

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def split_into_pages(text: Column) -> Column:
    """Split a text into fixed-size pages for random access.

    ``substring`` scans from the start of the text, whereas ``paged_substring`` looks up pages by index.
    """
    return regexp_extract_all(text, lit(f"(?s).{{1,{PAGE_SIZE}}}+"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return the substring [start, end) from the output of ``split_into_pages``. ``end`` may exceed the text length."""
    page_indices = sequence(
        (start / PAGE_SIZE).cast("int"), (end / PAGE_SIZE).cast("int")
    )
    concatenated = array_join(transform(page_indices, lambda i: get(pages, i)), "")
    return substring(concatenated, start % PAGE_SIZE + 1, end - start)


def running_max_ends(spans: Column) -> Column:
    """Given n spans sorted by start, return the maximum end offset of the first 0, 1, ..., n spans."""
    return prefix_scan(spans["end"], greatest)


def replace(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``.

    Spans must be sorted by start. A span that overlaps an earlier one is merged into it.
    """

    def apply_replacements(pages: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prefix = paged_substring(pages, max_ends[i], span["start"])
            return when(
                span["start"] >= max_ends[i], concat(prefix, span["replacement"])
            )

        suffix = paged_substring(pages, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    replaced_text = let(
        split_into_pages(text),
        lambda pages: let(
            running_max_ends(spans),
            lambda max_ends: apply_replacements(pages, max_ends),
        ),
    )
    return when(size(spans) > 0, replaced_text).otherwise(text)
