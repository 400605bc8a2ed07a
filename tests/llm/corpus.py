"""Builders for small test corpora. All prose is generated from random syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

SYLLABLES = ["ba", "ko", "ri", "mu", "sel", "tan", "vo", "ni", "pe", "dor", "la", "shi"]
EDGE_CASE_TEXTS = [None, "", " \n\t", "?!", "x", "😀 é́ 充值 İß\x00", "y" * 200_000]

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "identity",
        "digest",
        "node",
        "first",
        "count",
        "found",
        "leaks",
        "kept",
        "rule",
        "Score",
    ),
    *(
        "spans",
        "sanitised",
        "text_hash",
        "disclosures",
        "term",
        "terms",
        "n_words",
        "counts",
        "label",
        "bytes",
    ),
    *(
        "piece",
        "length",
        "offset",
        "shard",
        "chunk",
        "block",
        "state",
        "position",
        "quality",
        "toxic",
        "a.b`c",
    ),
]


def words(seed: object, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int = 80, syllables: list[str] = SYLLABLES) -> str:
    """Generate ``count`` words of text in eight-word sentences."""
    tokens = words(seed, count, syllables)
    return " ".join(
        " ".join(tokens[start : start + 8]).capitalize() + "."
        for start in range(0, count, 8)
    )


def junk(seed: int) -> str:
    """Generate low-quality text: symbol-heavy, all-caps or repetitive, depending on the seed."""
    tokens = prose(seed).split()
    variants = (
        [f"{word}###" for word in tokens],
        [f"{word.upper()}!!" for word in tokens],
        sorted(tokens[:4] * 20),
    )
    return " ".join(variants[seed % 3])


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id").column(1).to_pylist()
