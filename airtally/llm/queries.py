"""Predefined queries that run each operator with its default settings on a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    every,
    length,
    lit,
    sha2,
    size,
    some,
    sort_array,
    struct,
    transform,
    when,
)

from airtally.llm import (
    chat,
    decontamination,
    jaccard_join,
    language,
    ngram_scoring,
    packing,
    quality_classifier,
    quality_rules,
    sanitisation,
    toxicity,
)
from airtally.llm.frames import with_struct_fields
from airtally.llm.identifiers import IDENTIFIER_KINDS
from airtally.llm.tables import read_table
from airtally.llm.tokenizing import TextEncoder

TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` quarter is excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = language.train(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's leave-one-out trigram score, using counts from all other documents."""
    return ngram_scoring.score_leave_one_out(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the ``held_out`` third are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's redacted spans as kind:start:end, with counts and a digest of the identifier spans."""

    def format_spans(*kinds: str) -> Column:
        def format_spans_of_kind(kind: str) -> Column:
            matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
            return transform(
                matching_spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            )

        return concat(*map(format_spans_of_kind, kinds))

    kind_names = [kind.name for kind in IDENTIFIER_KINDS]
    return sanitisation.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(format_spans(name)).cast("long").alias(f"n_{name}")
            for name in kind_names
        ),
        sha2(array_join(format_spans(*kind_names), ","), 256).alias("base_sha256"),
        array_join(format_spans(*kind_names, sanitisation.TERM_KIND), ",").alias(
            "spans"
        ),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Render conversations, parse the turns and loss text back out, and hash both for auditing.

    Partial SHA-256 digests cannot be combined, so the parts of a long conversation are collected into one row here.
    """
    parsed = struct(
        chat.parse_turns(col("text")).alias("turns"),
        chat.extract_loss_text(col("text"), col("loss_spans")).alias("learned"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )

    def aggregate_digest(text: Column) -> Column:
        digest_or_text = when(col("whole"), sha2(text, 256)).otherwise(text)
        concatenated = array_join(
            sort_array(collect_list(struct("position", digest_or_text.alias("text"))))[
                "text"
            ],
            "",
        )
        return when(every("whole"), concatenated).otherwise(sha2(concatenated, 256))

    return (
        with_struct_fields(chat.render_conversations(turns), parsed)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            aggregate_digest(array_join(lines, "")).alias("turns_sha256"),
            F.sum(length("learned")).alias("loss_chars"),
            aggregate_digest(col("learned")).alias("loss_sha256"),
            F.sum(length("text")).alias("formatted_chars"),
            every("valid").alias("valid"),
            some("unfinished").alias("unfinished"),
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in 1,024-token sequences, with a checksum instead of its token ids."""
    return packing.pack_pieces(
        token_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of at most 1,024 token ``ids``, each with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    encoder = TextEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return packing.tokenize_and_split(
        docs, encoder, SEQUENCE_TOKENS, END_ID
    ).withColumn("ids_crc32", crc32("ids"))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, data_dir, "documents")
    results_df = quality_rules.apply_quality_rules(
        docs, quality_rules.learn_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on heuristic labels."""
    docs = read_table(spark, data_dir, "documents")
    return quality_classifier.score(docs, quality_classifier.train(docs)).select(
        "doc_id", "score", "kept"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the matched items, their count and the minimum edit distance."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_min("leaks.distance").alias("min_distance"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
