"""An inverted index of rare words and short phrases that finds candidates with no false negatives.

This is prefix filtering. A text containing ``least`` of a pattern's ``n`` words is missing at most
``n - least``, so it contains ``k`` of any ``n - least + k``. Only that many of the rarest words
need to be indexed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np

from spreadwatch.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from spreadwatch.llm.words import joined

PHRASE_WORDS = 5

_SLOT_BITS = 18


class Pattern(NamedTuple):
    """An item's words. A match needs ``least`` of them within a window of twice their count."""

    item: int
    words: np.ndarray
    least: int


class _Postings:
    """Posting lists that map each 64-bit hash to the IDs of the sets containing it."""

    def __init__(self, hash_sets: list[np.ndarray]) -> None:
        hashes = np.concatenate([np.empty(0, np.uint64), *hash_sets])
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._numbers = lengths_to_segment_ids(
            np.array([len(members) for members in hash_sets], np.int64)
        )[order]
        self._counts = np.bincount(
            _hashes_to_slots(hashes), minlength=1 << _SLOT_BITS
        ).astype(np.int32)
        self._offsets = lengths_to_offsets(self._counts).astype(np.int32)

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``hashes`` and the set ID of every match, as parallel arrays."""
        slots = _hashes_to_slots(hashes)
        positions = np.flatnonzero(self._counts[slots])
        counts = self._counts[slots[positions]]
        positions, entries = np.repeat(positions, counts), concat_ranges(
            self._offsets[slots[positions]], counts
        )
        is_match = self._hashes[entries] == hashes[positions]
        return positions[is_match], self._numbers[entries[is_match]]


class WordIndex:
    """An index of patterns and (item, phrase) pairs. Phrases of ``PHRASE_WORDS`` words match exactly.

    ``rarity`` scores words for indexing. It affects only the number of false positives.
    """

    def __init__(
        self,
        patterns: list[Pattern],
        phrases: list[tuple[int, np.ndarray]],
        rarity: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        self._items = np.array([entry[0] for entry in (*patterns, *phrases)], np.int64)
        self._spans = np.array(
            [2 * len(pattern.words) for pattern in patterns], np.int64
        )
        # Requiring more hits would index common words; requiring fewer would allow chance matches.
        self._needed = np.array(
            [-(-pattern.least // 3) for pattern in patterns], np.int64
        )
        rarest_words = [
            np.unique(
                words[
                    np.argsort(-rarity(words))[
                        : len(words) - min_matches + required_hits
                    ]
                ]
            )
            for (_, words, min_matches), required_hits in zip(patterns, self._needed)
        ]
        self._words = _Postings(rarest_words)
        self._phrases = _Postings([_hash_phrases(words) for _, words in phrases])

    def suspects(self, words: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """Return candidate (text, item) pairs. ``offsets`` marks each text's start in ``words``."""
        positions, pattern_ids = self._words.hits(words)
        hits = np.sort(pattern_ids << 32 | positions)
        positions = hits & 0xFFFFFFFF
        pattern_ids = hits >> 32
        last_indices = np.arange(len(hits)) + self._needed[pattern_ids] - 1
        in_span = (last_indices < len(hits)) & (
            hits.take(last_indices, mode="clip") - hits < self._spans[pattern_ids]
        )

        phrase_starts, phrase_ids = self._phrases.hits(_hash_phrases(words))
        text_ids = (
            np.searchsorted(
                offsets, np.append(positions[in_span], phrase_starts), "right"
            )
            - 1
        )
        item_ids = self._items[
            np.append(pattern_ids[in_span], len(self._spans) + phrase_ids)
        ]
        return set(zip(text_ids.tolist(), item_ids.tolist()))


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)


def _hash_phrases(words: np.ndarray) -> np.ndarray:
    phrase_count = max(len(words) - PHRASE_WORDS + 1, 0)
    return reduce(
        joined, (words[start : start + phrase_count] for start in range(PHRASE_WORDS))
    )
