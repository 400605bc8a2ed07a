"""Redact personal data (PII) and the terms from which it could be inferred. Runs inside the JVM.

Every e-mail address, IP address, card number and phone number is a protected entity. Following Sánchez
and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016), a term t
discloses the fraction PMI(c; t) / IC(c) of the information content of an entity c. This disclosure score is 1
if the term only occurs in documents containing the entity, and 0 if the two are independent. All probabilities
are estimated from document frequencies in the corpus.

Texts are searched in full, and ids are not used. Duplicate rows count as separate documents but as one distinct
text, and get identical results. Output columns overwrite input columns of the same name, and all other columns
are preserved. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    inline_outer,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from airtally.llm import spans
from airtally.llm.frames import (
    broadcast_if_small,
    document_text,
    estimate_file_count,
    repartitioning_writer,
    let,
    unique_column_name,
    with_struct_fields,
)
from airtally.llm.identifiers import IDENTIFIER_KINDS, IdentifierKind, find_identifiers
from airtally.workspace import CheckpointFn, scratch_tables, written

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
TERM_PATTERN = f"[{TERM_CHARACTERS}]+"
TERM_KIND = "term"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Disclosure thresholds and co-occurrence settings for redaction.

    A term is generalised to its class when its disclosure score reaches ``generalise_at``, and removed when it
    reaches ``remove_at``. A term co-occurs with an entity if it lies within ``context`` characters of it. The pair
    must co-occur in at least ``min_texts`` distinct texts, since a word seen only once would appear to reveal any
    entity near it.
    """

    generalise_at: float = 0.95
    remove_at: float = 0.999
    context: int = 100
    min_texts: int = 3
    kinds: tuple[IdentifierKind, ...] = IDENTIFIER_KINDS


def find_revealing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return (term, disclosure) for each term to redact: the hash of the lowercased term and its maximum score.

    An entity that occurs in every document has zero information content, so no term reveals it.
    """
    num_files = estimate_file_count(docs)
    min_disclosure = min(policy.generalise_at, policy.remove_at)
    with scratch_tables(docs.sparkSession, "disclosure") as checkpoint:
        mentions = checkpoint(_extract_mentions(docs, policy))
        revealing_terms = _compute_disclosures(
            docs, mentions, policy, repartitioning_writer(checkpoint, num_files)
        ).filter(col("disclosure") >= min_disclosure)
        return written(
            revealing_terms.groupBy("term")
            .agg(F.max("disclosure").alias("disclosure"))
            .coalesce(num_files)
        )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    terms: DataFrame | None = None,
) -> DataFrame:
    """Add the ``spans`` (start, end, kind, replacement) to redact, sorted by start, and the ``sanitised`` text.

    Each entity is replaced by a placeholder for its kind, such as ``[EMAIL]``. ``terms`` are redacted wherever they
    occur, and default to the result of ``find_revealing_terms`` on ``docs``. A null text has no spans and stays null.
    """
    terms = find_revealing_terms(docs, policy) if terms is None else terms
    matched_terms = (
        _explode_terms(docs).join(broadcast_if_small(terms), "term").distinct()
    )
    join_key = unique_column_name(docs, "text_hash")
    disclosures_col = unique_column_name(docs, "disclosures")
    disclosure_map = map_from_entries(collect_list(struct("term", "disclosure")))
    grouped_df = matched_terms.groupBy(col("text_hash").alias(join_key)).agg(
        disclosure_map.alias(disclosures_col)
    )
    disclosures_by_text = written(grouped_df.coalesce(estimate_file_count(docs)))

    def apply_redactions(redaction_spans: Column) -> Column:
        return struct(
            redaction_spans.alias("spans"),
            spans.replace(col("text").cast("string"), redaction_spans).alias(
                "sanitised"
            ),
        )

    join_condition = xxhash64(document_text()) == col(join_key)
    joined_df = docs.join(
        broadcast_if_small(disclosures_by_text, size(disclosures_col)),
        join_condition,
        "left",
    )
    return with_struct_fields(
        joined_df,
        let(_find_redaction_spans(col(disclosures_col), policy), apply_redactions),
    ).drop(join_key, disclosures_col)


def _extract_mentions(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return (row, text_hash, entity, terms) for each entity mention, where ``row`` is a surrogate document id."""
    texts_df = docs.select(
        monotonically_increasing_id().alias("row"), document_text().alias("text")
    )
    mentions = texts_df.select(
        "row",
        xxhash64("text").alias("text_hash"),
        inline_outer(_mentions_column(policy)),
    )
    return mentions.filter("entity IS NOT NULL")


def _compute_disclosures(
    docs: DataFrame,
    mentions: DataFrame,
    policy: SanitisationPolicy,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return (term, disclosure) for each term-entity pair that co-occurs in at least ``policy.min_texts`` texts."""
    cooccurrences = checkpoint(
        mentions.select("entity", explode("terms").alias("term"), "text_hash", "row")
        .groupBy("entity", "term", "text_hash")
        .agg(count_distinct("row").alias("rows"))
        .groupBy("entity", "term")
        .agg(F.sum("rows").alias("with_both"), count("*").alias("texts"))
        .filter(col("texts") >= policy.min_texts)
    )
    entity_counts = checkpoint(
        mentions.groupBy("entity").agg(count_distinct("row").alias("with_entity"))
    )
    vocabulary = _explode_terms(docs).groupBy("term").agg(count("*").alias("with_term"))
    term_counts = checkpoint(
        vocabulary.join(cooccurrences.select("term").distinct(), "term")
    )

    information_content = log(docs.count() / col("with_entity"))
    pmi = information_content + log(col("with_both") / col("with_term"))
    disclosure = try_divide(pmi, information_content).alias("disclosure")
    return (
        cooccurrences.join(entity_counts, "entity")
        .join(term_counts, "term")
        .select("term", disclosure)
    )


def _explode_terms(docs: DataFrame) -> DataFrame:
    """Return (text_hash, term) for each distinct term in each document.

    Uses ``explode_outer`` because with ``explode``, Catalyst infers a non-empty filter that tokenizes every text
    a second time.
    """
    terms = array_distinct(
        regexp_extract_all(lower(document_text()), lit(TERM_PATTERN), 0)
    )
    tokenized_df = docs.select(
        xxhash64(document_text()).alias("text_hash"), terms.alias("terms")
    )
    exploded_df = tokenized_df.select("text_hash", explode_outer("terms").alias("term"))
    return exploded_df.select("text_hash", xxhash64("term").alias("term"))


def _mentions_column(policy: SanitisationPolicy) -> Column:
    """Build an array of (entity, terms) structs holding the hashes of each entity and its context terms."""

    def build_mention(pages: Column, span: Column) -> Column:
        # The window has one extra character on each side, so its first and last tokens are either empty or truncated.
        start = greatest(span["start"] - policy.context, lit(0))
        end = span["end"] + policy.context + 2
        context_tokens = split(
            lower(spans.paged_substring(pages, start, end)), f"[^{TERM_CHARACTERS}]+"
        )
        complete_tokens = let(
            context_tokens,
            lambda tokens: F.slice(tokens, 2, greatest(size(tokens) - 2, lit(0))),
        )
        term_hashes = transform(
            array_distinct(complete_tokens), lambda term: xxhash64(term)
        )
        return struct(
            xxhash64(span["kind"], lower(span["value"])).alias("entity"),
            term_hashes.alias("terms"),
        )

    def build_mentions(entity_spans: Column) -> Column:
        padded_pages = spans.split_into_pages(
            concat(lit(" "), document_text(), lit(" "))
        )
        mentions = let(
            padded_pages,
            lambda pages: transform(
                entity_spans, lambda span: build_mention(pages, span)
            ),
        )
        return when(size(entity_spans) > 0, mentions)

    return let(find_identifiers(document_text(), policy.kinds), build_mentions)


def _find_redaction_spans(disclosures: Column, policy: SanitisationPolicy) -> Column:
    """Return the spans of all entities, and of revealing terms that do not start inside an entity."""

    def build_span(span: Column, kind: Column, replacement: Column) -> Column:
        is_term = (kind == TERM_KIND).alias("is_term")
        start = span["start"].alias("start")
        end = span["end"].alias("end")
        return struct(
            start, is_term, end, kind.alias("kind"), replacement.alias("replacement")
        )

    def build_entity_span(span: Column) -> Column:
        return build_span(
            span, span["kind"], concat(lit("["), upper(span["kind"]), lit("]"))
        )

    def build_term_span(span: Column) -> Column:
        def apply_policy(disclosure: Column) -> Column:
            replacement = when(disclosure >= policy.remove_at, "").otherwise(
                _generalise_term(span["value"])
            )
            return when(
                disclosure.isNotNull(), build_span(span, lit(TERM_KIND), replacement)
            )

        return let(
            try_element_at(disclosures, xxhash64(lower(span["value"]))), apply_policy
        )

    def drop_nested_terms(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: ~span["is_term"] | (span["start"] >= max_ends[i]),
            )

        return transform(
            let(spans.running_max_ends(sorted_spans), filter_spans),
            lambda span: span.dropFields("is_term"),
        )

    entity_spans = transform(
        find_identifiers(document_text(), policy.kinds), build_entity_span
    )
    term_spans = when(
        disclosures.isNotNull(),
        array_compact(
            transform(
                spans.find_match_spans(document_text(), TERM_PATTERN), build_term_span
            )
        ),
    )
    return let(
        sort_array(concat(entity_spans, term_spans.otherwise(array()))),
        drop_nested_terms,
    )


def _generalise_term(term: Column) -> Column:
    return (
        when(term.rlike(r"^\p{N}+$"), "[NUMBER]")
        .when(term.rlike(r"\p{N}"), "[CODE]")
        .when(term.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
