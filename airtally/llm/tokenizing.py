"""Encode texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airtally.llm.arrays import (
    to_binary_rows,
    offsets_from_lengths,
    from_binary_rows,
    take_rows,
)
from airtally.llm.tokens import WordCache, text_batch_slices

TOKEN_ID_DTYPE = np.dtype("<u4")
# The library's Encoding objects use about 100 times the memory of the input text.
BYTES_PER_CALL = 2**14
# In UTF-8, every whitespace character starts with one of these bytes.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Words the byte-level pre-tokenizer leaves intact, apart from replacing the space with SPACE_MARKER.
PLAIN_WORD_PATTERN = "^ [A-Za-z]+$"
SPACE_MARKER = "Ġ"


class TextEncoder:
    """Encodes texts to the same ids as the library, without adding special tokens.

    A byte-level tokenizer splits text into words before merging bytes, so each distinct word is encoded
    only once per task. Other tokenizers encode whole texts. The tokenizer definition is serialised with
    the tasks, so the file only needs to exist on the machine that builds the query plan.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._by_word = _supports_word_caching(config)
        token_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._opens_word = ~np.isin(
            np.arange(256), WHITESPACE_LEAD_BYTES + token_lead_bytes
        )
        self._tokenizer = None
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array."""
        if not self._by_word:
            return from_binary_rows(self._encode_each(texts), TOKEN_ID_DTYPE)
        data, text_offsets = from_binary_rows(texts, np.uint8)
        word_offsets = self._word_bounds(data, text_offsets)
        words = to_binary_rows(data, word_offsets).view(pa.string()).dictionary_encode()
        ids, offsets = take_rows(
            *from_binary_rows(self._memo(words.dictionary), TOKEN_ID_DTYPE),
            words.indices.to_numpy(),
        )
        return ids, offsets[np.searchsorted(word_offsets, text_offsets)]

    def release(self) -> None:
        """Free the tokenizer and the word cache, since Spark keeps idle workers alive."""
        self._tokenizer = None
        self._memo = WordCache(self._encode_words)
        pa.default_memory_pool().release_unused()

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return guaranteed split offsets: before a word's leading space, and between a-z and a period or comma."""
        prev_byte, next_byte = data[:-1], data[1:]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = (prev_byte == ord(" ")) & self._opens_word[next_byte]
        is_split[1:-1] |= (
            (prev_byte >= ord("a"))
            & (prev_byte <= ord("z"))
            & ((next_byte == ord(".")) | (next_byte == ord(",")))
        )
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. Plain words go directly to the model, which is three times as fast as the full pipeline."""
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        tokenize = self._loaded().model.tokenize
        pretokenized = pc.replace_substring(
            words.filter(is_plain), " ", SPACE_MARKER
        ).to_numpy(zero_copy_only=False)
        plain_ids = _ids_to_binary_rows(
            [[token.id for token in tokenize(word)] for word in pretokenized]
        )
        encoded = pa.concat_arrays(
            [self._encode_each(words.filter(~is_plain)), plain_ids]
        )
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded = [_ids_to_binary_rows([])]
        for chunk in text_batch_slices(texts, BYTES_PER_CALL):
            results = self._loaded().encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            encoded.append(_ids_to_binary_rows([result.ids for result in results]))
        return pa.concat_arrays(encoded)

    def _loaded(self) -> Tokenizer:
        if self._tokenizer is None:
            # Disable tokenizer parallelism by default, as Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer


def _ids_to_binary_rows(ids: list[list[int]]) -> pa.Array:
    return to_binary_rows(
        np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
        offsets_from_lengths(list(map(len, ids))),
    )


def _supports_word_caching(config: dict) -> bool:
    """Return whether words can be encoded independently.

    The standard byte-level pre-tokenizer must run first, and no added token may match inside a word or span a split.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_safe_tokens = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"^\w|[\s.,]", token["content"])
        for token in config["added_tokens"]
    )
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return config["normalizer"] is None and is_byte_level and has_safe_tokens
