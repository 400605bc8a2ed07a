"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the auxiliary tables.
All stages except the last preserve their input columns, regardless of name. Empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from airtally import files
from airtally.llm import (
    decontamination,
    jaccard_join,
    packing,
    quality_rules,
    queries,
    sanitisation,
)
from airtally.llm.tables import read_table
from airtally.session import build_session
from airtally.workspace import new_workspace_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or those learned from ``labels``. Null and empty texts are too short."""
    return quality_rules.filter_by_quality(
        docs, quality_rules.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest id in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sanitise each text and update ``n_chars`` to match. No rows are dropped, and null texts stay null."""
    sanitised_df = sanitisation.sanitise(docs.select(struct("*").alias("row"), "text"))
    updated = col("row").withField("text", col("sanitised"))
    if "n_chars" in docs.columns:
        updated = updated.withField("n_chars", length("sanitised").cast("long"))
    return sanitised_df.select(
        when(size("spans") > 0, updated).otherwise(col("row")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a packed sequence.

    A null or empty text produces only the end token.
    """
    return packing.pack_pieces(queries.token_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each writes to ``output/<name>``, which the next stage reads.

    A stage's directory appears only once it is complete, so an interrupted run resumes when given the
    same ``output``. The default is a new directory under ``spark.checkpoint.dir``.
    """
    output = output or new_workspace_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not files.exists(spark, f"{output}/{name}"):
            staging_path = f"{output}/draft-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.move(spark, staging_path, f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="folder for the result of each stage; finished stages are not run again",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline", args.local)
    run(spark, args.corpus, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count(), "rows")


if __name__ == "__main__":
    main()
