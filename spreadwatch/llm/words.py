"""Vectorized tokenization of text batches into 64-bit word hashes."""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spreadwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def hash_whitespace_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return word hashes and per-text word counts."""
    data, offsets = to_byte_buffer(texts)
    lowercased = data | (_in_char_range(data, "A", "Z").view(np.uint8) << 5)
    return _hash_words(
        lowercased, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def hash_alphanumeric_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of lowercased runs of Unicode letters and digits, and per-text word counts."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    in_word = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    in_word[non_ascii] = _alphanumeric_mask()[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return _hash_words(data, offsets, in_word)


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def _in_char_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


@cache
def _alphanumeric_mask() -> np.ndarray:
    """Build a lookup table of whether each code point is a letter or a digit."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    mask = np.zeros(sys.maxunicode + 1, bool)
    for match in re.finditer(
        r"\w+", all_code_points.decode("utf-32-le", "surrogatepass")
    ):
        mask[match.start() : match.end()] = True
    return mask


def _hash_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    # Read words in 8-byte chunks; most fit in a single chunk.
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    chunks = np.ndarray(len(data), "<u8", padded, strides=1)
    heads = chunks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_RATIO_64)

    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    remaining = np.repeat(lengths[long_words], tail_counts) - tail_offsets
    tails = (
        chunks[np.repeat(starts[long_words], tail_counts) + tail_offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
    )
    tail_hashes = np.add.reduceat(
        joined(tail_offsets.view(np.uint64), tails),
        lengths_to_offsets(tail_counts)[:-1],
    )
    hashes[long_words] = joined(hashes[long_words], tail_hashes)
    return hashes, np.diff(np.searchsorted(starts, offsets))
