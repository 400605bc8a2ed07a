"""Tests for tokenization and sequence packing against the tokenizers library and a reference packing rule."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtally.llm import packing
from airtally.llm.packing import SumOfSquaresPacker
from airtally.llm.tokenizing import TextEncoder
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(tokenizer_dir, name):
    rng = random.Random(6)
    fragments = [*"   \n\n\t\r.,.'é充😀7<\x00\x1c\x85\xa0\u2003\u3000—"]
    fragments += ["the", "'s", "'ll", "Word", "...", "<|endoftext|>"]
    encoder = TextEncoder(f"{tokenizer_dir}/{name}")
    reference_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2_000)
        ]
        token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert pa.ListArray.from_arrays(offsets, token_ids).to_pylist() == expected


@given(st.lists(st.integers(1, 12), max_size=60))
def test_placement_minimises_sum_of_squares(lengths):
    def compute_placement_cost(sequence_id: int, length: int) -> int:
        gap_counts = Counter(
            gap - length * (candidate_id == sequence_id)
            for candidate_id, gap in gaps.items()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    packer, gaps = SumOfSquaresPacker(12), {}
    for length in lengths:
        candidates = {
            candidate_id: (compute_placement_cost(candidate_id, length), gap)
            for candidate_id, gap in gaps.items()
            if gap >= length
        }
        sequence_id, offset = packer.place(length)
        assert (
            candidates[sequence_id] == min(candidates.values())
            if candidates
            else sequence_id not in gaps
        )
        assert offset == 12 - gaps.get(sequence_id, 12)
        gaps[sequence_id] = 12 - offset - length


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="length 13"):
        SumOfSquaresPacker(12).place(13)


def test_documents_round_trip_through_tightly_packed_sequences(spark, tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(prose(n, n % 50) for n in range(1_500)),
        *["same"] * 500,
    ]
    pieces_df = packing.tokenize_and_split(
        with_conflicting_columns(make_documents_df(spark, texts)),
        TextEncoder(tokenizer_path),
        64,
        end_id=2,
    )
    sequences = packing.build_sequences(
        packing.pack_pieces(pieces_df, 64, pieces_per_shard=1_500)
    ).collect()

    pieces_by_doc = [{} for _ in texts]
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == sequence.length <= 64
        for offset, length, doc_id, piece_index in sequence.pieces:
            pieces_by_doc[doc_id][piece_index] = token_ids[offset : offset + length]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    for text, doc_pieces in zip(texts, pieces_by_doc, strict=True):
        first, *rest = (
            doc_pieces[piece_index] for piece_index in range(len(doc_pieces))
        )
        assert sum(rest, first) == [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        assert first and all(len(token_ids) == 64 for token_ids in rest)
    assert len(sequences) <= 1.01 * sum(sequence.length for sequence in sequences) / 64


def test_duplicate_rows_are_balanced_across_shards_and_keep_their_columns(spark):
    pieces_df = make_df(
        spark, "length bigint, shard string, offset string", [(2, "mine", "old")] * 400
    )
    packed_rows = collect_sorted_rows(
        packing.pack_pieces(pieces_df, 8, pieces_per_shard=40)
    )
    assert len(set(packed_rows)) == 400 and {row[:2] for row in packed_rows} == {
        (2, "mine")
    }
    assert (
        max(
            Counter(
                sequence_id // 2 >> packing.SEQUENCE_BITS
                for _, _, sequence_id, _ in packed_rows
            ).values()
        )
        < 70
    )
    assert packing.pack_pieces(pieces_df.limit(0), 8).isEmpty()
