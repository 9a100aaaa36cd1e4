"""Batch tokenization with a per-word cache."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spreadwatch.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    flatten_list_array,
    lengths_to_offsets,
)

# Bytes of text to encode per call. Each call rehashes all cached words.
ENCODE_BYTES = 6 << 20
_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 4096

# Normalizer and pre-tokenizer config of tokenizers that lowercase text and drop whitespace. With
# this config, no token crosses whitespace or a letter-to-punctuation boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


class Encoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    Texts are encoded unsplit if the tokenizer config is unsupported or they contain a special token.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
            and not any(token["normalized"] for token in config["added_tokens"])
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text counts."""
        words, word_offsets = self._cut(texts)
        ids, counts = flatten_list_array(self._looked_up(words))
        # Arrow's memory pool would otherwise retain the lookup's large hash table.
        pa.default_memory_pool().release_unused()
        token_offsets = lengths_to_offsets(counts)[word_offsets]
        return np.insert(ids, token_offsets[1:], end_id), np.diff(token_offsets) + 1

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable segments. Return them with per-text offsets."""
        data, offsets = to_byte_buffer(texts)
        split_by_word = np.full(len(texts), self._by_word)
        for special_token in self._specials:
            has_special_token = pc.match_substring(texts, special_token).fill_null(
                False
            )
            split_by_word &= ~has_special_token.to_numpy(zero_copy_only=False)
        is_splittable = np.repeat(split_by_word, np.diff(offsets))

        is_letter = (
            ((data | 32) >= ord("a")) & ((data | 32) <= ord("z")) & is_splittable
        )
        is_whitespace = ((data == ord(" ")) | (data == ord("\n"))) & is_splittable
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_whitespace[:-1] | (
            is_letter[:-1] & (data[1:] < ord("A"))
        )
        is_boundary[:-1] &= ~is_whitespace
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lowercased = data | (is_letter.view(np.uint8) << 5)
        words = to_binary_array(lowercased, boundaries)
        if self._by_word:
            words = pc.ascii_rtrim(words.view(pa.string()), " \n").view(pa.binary())
        return words, np.searchsorted(boundaries, offsets)

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. If the cache is full, evict words unused in this call."""
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_array.dictionary[num_cached:].view(pa.string())
        new_ids = [
            self._encoded(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        ids = self._ids.take(dict_array.indices[num_cached:])
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            used_indices = dict_array.indices[num_cached:].unique()
            self._words, self._ids = self._words.take(used_indices), self._ids.take(
                used_indices
            )
        return ids

    def _encoded(self, words: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, whose word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
