"""Bounded samples for training classifiers. Sampling is hash-based, so it is independent of partitioning and row order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

MAX_LABELS = 2_000
SAMPLING_RANGE = 2**40


def balanced_sample(
    df: DataFrame, key_col: str, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct, non-null (key, label) pairs, roughly balanced across labels."""
    non_null_df = df.select(key_col, label_col).dropna()
    label_counts = (
        non_null_df.groupBy(label_col)
        .agg(approx_count_distinct(key_col))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    if not label_counts:
        return non_null_df
    count_by_label = create_map(*(lit(item) for pair in label_counts for item in pair))
    # Approximate rank of the row within its label, ordered by hash.
    rank = (
        pmod(xxhash64(key_col), lit(SAMPLING_RANGE))
        / SAMPLING_RANGE
        * count_by_label[col(label_col)]
    )
    return (
        non_null_df.filter(rank < max_rows / len(label_counts))
        .distinct()
        .orderBy(rank, label_col)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct (text, label) pairs, joining ``docs`` to ``labels`` on ``doc_id``."""
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast(
        balanced_sample(matched_labels, "doc_id", label_col, max_rows)
    )
    labelled_texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", label_col)
        .dropna()
    )
    return (
        labelled_texts.distinct().orderBy(xxhash64("text"), label_col).limit(max_rows)
    )


def limit_by_bytes(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Limit an already bounded sample to ``max_bytes`` of text, taking whole texts in deterministic hash order."""
    cumulative_window = Window.orderBy(
        xxhash64(lit("budget"), *sample_df.columns)
    ).rowsBetween(Window.unboundedPreceding, 0)
    text_bytes = octet_length("text")
    cumulative_df = sample_df.filter(text_bytes <= max_bytes).withColumn(
        "bytes", F.sum(text_bytes).over(cumulative_window)
    )
    return cumulative_df.filter(col("bytes") <= max_bytes).drop("bytes")
