"""Sort-based prefix matching that avoids joining prefixes to strings.

In byte order, strings sharing a prefix form a contiguous range: from the prefix itself up to the prefix
followed by 0xFF, which never occurs in UTF-8. A single sort of the strings with these two boundary markers
is therefore enough to count matches, even for a prefix such as ``{`` that matches every string.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from airtally.workspace import written

ROWS_PER_BLOCK = 2**18

_OPENS, _TEXT, _CLOSES = 0, 1, 2


def find_completions(prefixes: DataFrame, texts: DataFrame) -> DataFrame:
    """Count distinct matches (``candidates``) per distinct ``prefix``, with the ``completion`` if it is unique."""
    boundaries = prefixes.selectExpr(
        f"stack(2, binary(prefix), {_OPENS}, concat(binary(prefix), X'FF'), {_CLOSES})"
    )
    entries = (
        texts.selectExpr("binary(text) AS key", f"{_TEXT} AS kind")
        .union(boundaries)
        .distinct()
    )
    sorted_entries = written(
        entries.sort("key", "kind")
        .withColumn("place", monotonically_increasing_id())
        .selectExpr("*", f"place div {ROWS_PER_BLOCK} AS block")
    )

    block_offsets = (
        sorted_entries.groupBy("block")
        .agg(expr(f"count_if(kind = {_TEXT}) AS texts"))
        .selectExpr("block", "sum(texts) OVER (ORDER BY block) - texts AS earlier")
    )
    # Shuffle only each string's row id (``place``); the few unique completions are joined back at the end.
    prefix_expr = f"string(CASE kind WHEN {_OPENS} THEN key WHEN {_CLOSES} THEN substr(key, 1, length(key) - 1) END)"
    rank_expr = (
        f"earlier + count_if(kind = {_TEXT}) OVER (PARTITION BY block ORDER BY place)"
    )
    ranked = written(
        sorted_entries.selectExpr("block", "place", "kind", f"{prefix_expr} AS prefix")
        .join(block_offsets, "block")
        .selectExpr("place", "prefix", f"{rank_expr} AS rank")
    )
    match_counts = (
        ranked.filter("prefix IS NOT NULL")
        .groupBy("prefix")
        .agg(expr("max(rank) - min(rank) AS candidates"), expr("max(rank) AS rank"))
    )
    unique_matches = (
        match_counts.filter("candidates = 1")
        .join(ranked.filter("prefix IS NULL").drop("prefix"), "rank")
        .join(sorted_entries, "place")
        .selectExpr("prefix", "candidates", "string(key) AS completion")
    )
    return unique_matches.unionByName(
        match_counts.filter("candidates != 1").drop("rank"), allowMissingColumns=True
    )
