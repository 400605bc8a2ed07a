"""Filter documents with two fixed rules and a learned, interpretable decision list. Runs inside the JVM.

Each result depends only on the row's full text, so duplicate rows get the same result and null ids have no effect.
A value equal to a threshold does not exceed it. Only ``apply_quality_rules`` overwrites input columns that share a
name with its output columns. Empty input produces empty output.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from airtally.llm import decision_list
from airtally.llm.decision_list import DecisionList
from airtally.llm.frames import (
    document_text,
    let,
    unique_column_name,
    with_struct_fields,
)
from airtally.llm.sampling import sample_labelled_texts
from airtally.llm.text_statistics import compute_statistics, compute_text_counts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 6_000
) -> DecisionList:
    """Learn rules that reject documents labelled 0 in ``labels`` (doc_id, quality), from at most ``max_rows`` examples.

    Null labels are ignored. No rules are learned unless both classes are present.
    """
    sample_df = sample_labelled_texts(docs, labels, "quality", max_rows).repartition(
        "text"
    )
    statistics = compute_statistics(col("counts"))
    counts_df = with_struct_fields(
        sample_df, struct(compute_text_counts(document_text()).alias("counts"))
    )
    rows = sorted(
        counts_df.select(F.hash("text"), "quality", *statistics.values()).collect()
    )
    _, quality, *feature_values = (
        np.array(rows, float).reshape(-1, 2 + len(statistics)).T
    )
    return decision_list.learn_decision_list(
        dict(zip(statistics, feature_values, strict=True)), quality == 0
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the counts from ``compute_text_counts`` and the rule results.

    - ``base_failed``: the text is null, has fewer than 50 words, or more than half of its words are repeated.
    - ``rule``: the first learned rule that rejects the text, or null.
    - ``kept``: the text passes both the fixed and the learned rules.
    """
    return with_struct_fields(docs, _build_verdict(rules))


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks as ``kept``, with their columns unchanged."""
    kept_col = unique_column_name(docs, "kept")
    return (
        with_struct_fields(docs, struct(_build_verdict(rules)["kept"].alias(kept_col)))
        .filter(kept_col)
        .drop(kept_col)
    )


def _build_verdict(rules: DecisionList) -> Column:
    def add_verdict_fields(counts: Column) -> Column:
        word_count = counts["n_words"]
        base_failed = (word_count < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * word_count
        )
        matched_rule = rules.first_match(compute_statistics(counts))
        verdict = counts.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & matched_rule.isNull()
        )
        return verdict.withField("rule", matched_rule)

    return let(compute_text_counts(document_text()), add_verdict_fields)
