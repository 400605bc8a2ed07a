"""Test the array, token and expression helpers against plain Python equivalents."""

import operator
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from airtally.llm import arrays, spans
from airtally.llm.batches import rebatch_by_group
from airtally.llm.frames import prefix_scan
from airtally.llm.sampling import balanced_sample, limit_by_bytes
from airtally.llm.tokens import WordCache, tokenize_alphanumeric
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import collect_by_doc_id, make_documents_df


@given(st.lists(st.text("aBé1 ,\n -", max_size=12), max_size=5))
def test_tokenize_returns_lowercase_alphanumeric_tokens(texts):
    tokenized = tokenize_alphanumeric(pa.array(texts, pa.string()))
    words = tokenized.vocabulary.take(tokenized.ids)
    assert pa.ListArray.from_arrays(tokenized.bounds, words).to_pylist() == [
        re.findall(r"\w+", t.lower()) for t in texts
    ]


@given(st.lists(st.integers(0, 9), max_size=20))
def test_slices_cover_input_within_size_limit(sizes):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in arrays.slices_by_size(np.array(sizes, int), 6)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk) <= 6 or len(chunk) == 1 for chunk in chunks)


def test_rebatch_does_not_split_groups_across_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3, 4])]
    assert [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 3],
        [4],
    ]


def test_word_cache_computes_each_word_once_until_full():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, max_bytes=100)
    for batch in (["a", "bb"], ["ccc", "a"], ["bb"], ["d" * 100], ["a"]):
        assert cache(pa.array(batch)).to_pylist() == list(map(len, batch))
    assert computed_words == ["a", "bb", "ccc", "d" * 100, "a"]


def test_prefix_scan_accumulates_across_blocks(spark):
    sizes = [0, 1, 255, 256, 257, 700]
    values = F.slice(sequence(lit(1), lit(1000)), 1, col("doc_id").cast("int"))
    sums_df = make_df(spark, "doc_id bigint", zip(sizes)).withColumn(
        "sums", prefix_scan(values, operator.add)
    )
    assert collect_by_doc_id(sums_df, "sums") == [
        list(accumulate(range(size + 1))) for size in sizes
    ]


def test_match_spans_use_code_point_offsets(spark):
    texts = ["", "no", "7", "😀1 é22😀" * 300]
    matches_df = make_documents_df(spark, texts).withColumn(
        "found", spans.find_match_spans(col("text"), "[0-9]+")
    )
    assert collect_by_doc_id(matches_df, "found") == [
        [
            {"start": match.start(), "end": match.end(), "value": match[0]}
            for match in re.finditer("[0-9]+", text)
        ]
        for text in texts
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(9000).selectExpr(
        "string(if(id < 3000, 0, id)) AS text", "int(id >= 8900) AS label"
    )
    sample_df = balanced_sample(df, "text", "label", 100)
    sampled_rows = collect_sorted_rows(sample_df)
    assert len(set(sampled_rows)) == len(sampled_rows) <= 100
    assert min(Counter(label for _, label in sampled_rows).values()) > 30
    assert (
        collect_sorted_rows(balanced_sample(df.repartition(7), "text", "label", 100))
        == sampled_rows
    )
    assert (
        36
        <= sum(
            len(text) for text, _ in collect_sorted_rows(limit_by_bytes(sample_df, 40))
        )
        <= 40
    )
