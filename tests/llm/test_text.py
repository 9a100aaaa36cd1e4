"""Test word hashing and tokenization against unoptimized reference implementations."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spreadwatch.llm import tokens
from spreadwatch.llm.words import hash_alphanumeric_words, hash_whitespace_words

ALPHABET = [*"aZs'.1_ \n\t\x0b\x1c\0éÉΣß—中😀\u0301\u00a0\u0338<"]
ALPHABET += ["'ll", "<|endoftext|>", "longer" * 3]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(ALPHABET)).map("".join), min_size=1
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def assert_hashes_match_words(result, expected: list[list]) -> None:
    hashes, counts = result
    assert counts.tolist() == [len(words) for words in expected]
    pairs = set(zip(hashes.tolist(), (word for words in expected for word in words)))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_whitespace_word_hashes_match_reference(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    assert_hashes_match_words(
        hash_whitespace_words(pa.array(["skipped", *texts])[1:]), expected
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_alphanumeric_word_hashes_match_reference(texts):
    expected = [
        re.findall(r"[^\W_]+", "".join(map(str.lower, text or ""))) for text in texts
    ]
    assert_hashes_match_words(
        hash_alphanumeric_words(pa.array(texts, pa.string())), expected
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_after_cache_eviction(tokenizer, monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    tokenizer_json = tokens.read_tokenizer(name)
    encoder = tokens.Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @HYPOTHESIS_SETTINGS
    @given(TEXTS)
    def assert_matches_reference(texts):
        expected = [
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts, pa.string()), 1)
        assert counts.tolist() == list(map(len, expected))
        assert ids.tolist() == sum(expected, [])

    assert_matches_reference()
