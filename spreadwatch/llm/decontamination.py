"""Detect benchmark contamination in a corpus, including paraphrased benchmark items.

1. Convert corpus and item passages to TF-IDF vectors, using IDF weights from the whole corpus.
2. Fit a latent space with a randomised SVD of the item passages and all corpus passages.
   Compare every corpus passage with the item passages by cosine similarity in that space.
3. Paraphrasing rare words can produce any cosine similarity, so a word index adds every
   (text, item) pair that could pass verification. The result never depends on the latent space.
4. Verify each pair by its word-level longest common subsequence (LCS) within a window of twice
   the item's length. A text is a leak if the LCS covers most of the item, or half of it when the
   answer appears verbatim nearby. If an item has no answer, its last words are used instead.
   Matching most of any one excerpt of a long item is also a leak, however small a fraction of
   the item that is, as is a long contiguous match with any item.

Matching ignores case and punctuation. Each row is checked on its own full text, even if its
``doc_id`` is null or duplicated, and null or empty texts are clean. Items under five words are too
short to identify and are ignored; item ids may be null. Other columns pass through. Empty input
produces empty output, and all rows are clean if the benchmark is empty.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from spreadwatch.llm.arrays import find_runs, slice_by_text_bytes
from spreadwatch.llm.corpus import unique_column_name
from spreadwatch.llm.passages import (
    BLOCK_WORDS,
    CorpusMatrix,
    Passages,
    TermWeighting,
    compute_idf,
    compute_latent_axes,
)
from spreadwatch.llm.tasks import make_arrow_udf, required_partitions
from spreadwatch.llm.word_index import PHRASE_WORDS, Pattern, WordIndex

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "overlap": pa.float64(), "has_answer": pa.bool_()}
    )
)
_MIN_ITEM_WORDS = 5
_MAX_SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    ``min_cosine`` is relative to the cosine similarity a verbatim copy would have in that passage.
    Items are broadcast in shards of about ``benchmark_bytes``, each with its own latent space.
    Items longer than ``excerpt_words`` are also matched by excerpts of that length, one starting
    at each block. A verbatim match of ``run_words`` words (minimum five) is always a leak.
    """

    rank: int = 128
    min_cosine: float = 0.4
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    excerpt_words: int = 4 * BLOCK_WORDS
    benchmark_bytes: int = 512 << 10
    run_words: int = 24

    def __post_init__(self) -> None:
        if self.run_words < PHRASE_WORDS:
            raise ValueError(f"a run of {self.run_words} words identifies nothing")


def lcs_length(pattern: list[int], words: list[int]) -> int:
    """Return the LCS length, using a bit-parallel algorithm that packs a DP row into one integer."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(pattern)) - 1
    for word_mask in filter(None, map(position_masks.get, words)):
        matched_bits = row & word_mask
        row = (row + matched_bits | row - matched_bits) & full_mask
    return len(pattern) - row.bit_count()


class _LeakMatcher:
    """Finds and verifies leak candidates for one shard of benchmark items."""

    def __init__(
        self,
        items: pa.RecordBatch,
        weighting: TermWeighting,
        axes: np.ndarray,
        config: LeakSearchConfig,
    ) -> None:
        self._ids = items["item_id"].to_pylist()
        self._search = config
        self._items = Passages.of(items["text"])
        self._answers = Passages.of(items["answer"])
        self._weighting = weighting
        self._axes = weighting.weighted(axes)
        self._norms = weighting.norms(self._items)
        # The projection retains only part of each vector. Rescale to compensate, so that a dot
        # product with these columns estimates the dot product with the original unit vector.
        latent = weighting.coordinates(self._items, self._axes)
        self._directions = latent.T * (
            self._norms / np.maximum(np.square(latent).sum(1), 1e-12)
        )
        self._index = self._indexed()

    def _indexed(self) -> WordIndex:
        """Build an index of patterns and phrases such that every leak matches at least one."""
        config, patterns, phrases = self._search, [], []
        for item_idx in range(len(self._ids)):
            answer = self._answer(item_idx)
            min_overlap = config.min_overlap
            if len(answer) >= PHRASE_WORDS:
                phrases.append((item_idx, answer[-PHRASE_WORDS:]))
            else:
                min_overlap = min(min_overlap, config.min_overlap_with_answer)
            patterns += self._patterns(item_idx, min_overlap)
            # Every contiguous match of at least run_words contains one of these phrases.
            item_words = self._items.of_text(item_idx)
            step = config.run_words - PHRASE_WORDS + 1
            for end in range(config.run_words, len(item_words) + 1, step):
                phrases.append((item_idx, item_words[end - PHRASE_WORDS : end]))
        return WordIndex(patterns, phrases, self._weighting.rarity)

    def _answer(self, item_idx: int) -> np.ndarray:
        answer = self._answers.of_text(item_idx)
        return (
            answer if len(answer) else self._items.of_text(item_idx)[-_MIN_ITEM_WORDS:]
        )

    def _patterns(self, item_idx: int, min_overlap: float) -> Iterator[Pattern]:
        """Yield a full-item pattern requiring ``min_overlap``, plus excerpts for a long item."""
        item_words = self._items.of_text(item_idx)
        excerpt_size = self._search.excerpt_words
        if len(item_words) >= _MIN_ITEM_WORDS:
            yield Pattern(
                item_idx, item_words, _min_matching_words(len(item_words), min_overlap)
            )
        if len(item_words) > excerpt_size:
            min_matches = _min_matching_words(excerpt_size, self._search.min_overlap)
            for start in (
                *range(0, len(item_words) - excerpt_size, BLOCK_WORDS),
                len(item_words) - excerpt_size,
            ):
                yield Pattern(
                    item_idx, item_words[start : start + excerpt_size], min_matches
                )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items leaked by each text."""
        passages = Passages.of(texts)
        pairs = self._index.suspects(passages.words, passages.word_offsets)
        for passage, item_passage in self._candidates(passages):
            pairs.add(
                (int(passages.owners[passage]), int(self._items.owners[item_passage]))
            )
        leaks_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, item_idx in pairs:
            if leak := self._checked(item_idx, passages.of_text(text_idx)):
                leaks_by_text[text_idx].append(leak)
        return pa.array(leaks_by_text, _LEAKS_TYPE)

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int]]:
        latent = (
            self._weighting.coordinates(passages, self._axes) / self._search.min_cosine
        )
        norms = self._weighting.norms(passages)
        chunk_size = required_partitions(_MAX_SCORES_PER_BATCH, len(self._norms))
        for start in range(0, len(latent), chunk_size):
            chunk = slice(start, start + chunk_size)
            verbatim_scores = np.minimum(norms[chunk, None], self._norms)
            hits = np.flatnonzero(latent[chunk] @ self._directions >= verbatim_scores)
            yield from zip(start + hits // len(self._norms), hits % len(self._norms))

    def _checked(self, item_idx: int, text: np.ndarray) -> tuple | None:
        """Return ``(item_id, overlap, has_answer)`` if the text leaks the item, else None."""
        item_words = self._items.of_text(item_idx)
        config = self._search
        if len(item_words) < _MIN_ITEM_WORDS:
            return None
        positions = np.flatnonzero(_isin(text, item_words))
        near_answer = _positions_near_answer(
            self._answer(item_idx), text, positions, 2 * (len(item_words) + BLOCK_WORDS)
        )
        overlap_with_answer = self._given_away(
            item_idx, text, near_answer, config.min_overlap_with_answer
        )
        overlap = max(
            overlap_with_answer,
            self._given_away(item_idx, text, positions, config.min_overlap),
        )
        return (
            (self._ids[item_idx], overlap / len(item_words), overlap_with_answer > 0)
            if overlap
            else None
        )

    def _given_away(
        self, item_idx: int, text: np.ndarray, positions: np.ndarray, min_overlap: float
    ) -> int:
        """Count the item's words matched in order at ``positions``; return 0 if not a leak."""
        if len(positions) < _MIN_ITEM_WORDS:
            return 0
        run_length = _longest_run(
            self._items.of_text(item_idx), text, positions, self._search.run_words
        )
        overlaps = (
            _max_ordered_overlap(pattern, text, positions)
            for pattern in self._patterns(item_idx, min_overlap)
        )
        return max(run_length, *overlaps)


def _min_matching_words(num_words: int, min_overlap: float) -> int:
    return max(math.ceil(round(num_words * min_overlap, 9)), _MIN_ITEM_WORDS)


def _isin(words: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, but without sorting the larger ``words`` array."""
    sorted_targets = np.sort(targets)
    return sorted_targets.take(sorted_targets.searchsorted(words), mode="clip") == words


def _positions_near_answer(
    answer: np.ndarray, text: np.ndarray, positions: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the ``positions`` within ``max_distance`` words of a verbatim match of the answer."""
    starts = np.flatnonzero(text[: max(len(text) - len(answer) + 1, 0)] == answer[0])
    for offset, word in enumerate(answer):
        starts = starts[text[starts + offset] == word]
        if not len(starts):
            return positions[:0]
    num_before_window = starts.searchsorted(
        positions - max_distance - len(answer), "right"
    )
    return positions[
        starts.searchsorted(positions + max_distance, "right") > num_before_window
    ]


def _longest_run(
    item_words: np.ndarray, text: np.ndarray, positions: np.ndarray, min_length: int
) -> int:
    """Return the longest contiguous match length at ``positions``, or 0 if below ``min_length``."""
    starts, lengths = find_runs(positions - np.arange(len(positions)))
    longest = 0
    for start, length in zip(
        positions[starts[lengths >= min_length]], lengths[lengths >= min_length]
    ):
        words = text[start : start + length].tolist()
        match = SequenceMatcher(
            None, words, item_words.tolist(), autojunk=False
        ).find_longest_match()
        longest = max(longest, match.size)
    return longest if longest >= min_length else 0


def _max_ordered_overlap(
    pattern: Pattern, text: np.ndarray, positions: np.ndarray
) -> int:
    """Return the maximum LCS length at ``positions`` in any window of twice the pattern's length.

    The LCS of a span is an upper bound for every window in it, so the best span is bisected until
    it is a single window. Return 0 if no window reaches ``pattern.least``.
    """
    positions = positions[_isin(text[positions], pattern.words)]
    ends = positions.searchsorted(positions + 2 * len(pattern.words))
    starts = np.flatnonzero(ends - np.arange(len(positions)) >= pattern.least)
    if not len(starts):
        return 0
    pattern_words = pattern.words.tolist()
    text_words = text[positions].tolist()
    span_heap = []

    def push_span(low: int, count: int) -> None:
        overlap = lcs_length(
            pattern_words, text_words[starts[low] : ends[starts[low + count - 1]]]
        )
        if overlap >= pattern.least:
            heapq.heappush(span_heap, (-overlap, count, low))

    push_span(0, len(starts))
    while span_heap:
        neg_overlap, count, low = heapq.heappop(span_heap)
        if count == 1:
            return -neg_overlap
        push_span(low, count // 2)
        push_span(low + count // 2, count - count // 2)
    return 0


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    name: str = "leaks",
) -> DataFrame:
    """Add or replace column ``name`` with a sorted array of ``item_id, overlap, has_answer``.

    The array is empty for a clean text. ``benchmark`` has an integer ``item_id``, a ``text`` and
    an optional ``answer`` column.
    """
    spark = docs.sparkSession
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).dropna(subset="text")
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws("", "text", "answer")))
    ).first()[0]
    num_shards = required_partitions(total_bytes, config.benchmark_bytes)
    idf, num_blocks = compute_idf(docs)
    return_type = "array<struct<item_id:long,overlap:double,has_answer:boolean>>"

    leak_columns = [array().cast(return_type)]
    for shard_id in range(num_shards):
        shard = (
            items.filter(pmod(xxhash64("*"), lit(num_shards)) == shard_id)
            .distinct()
            .toArrow()
        )
        shard = shard.sort_by([(column, "ascending") for column in shard.column_names])
        for batch in shard.combine_chunks().to_batches():
            if matcher := _fit_matcher(batch, docs, idf, num_blocks, config):
                finder = _make_leak_finder(spark.sparkContext.broadcast(matcher))
                leak_columns.append(make_arrow_udf(spark, finder, return_type)("text"))
    return docs.withColumn(name, sort_array(reduce(array_union, leak_columns)))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows that leak no benchmark item, preserving all columns."""
    name = unique_column_name(docs, "leaks")
    return with_leaks(docs, benchmark, config, name).filter(size(name) == 0).drop(name)


def _fit_matcher(
    items: pa.RecordBatch,
    docs: DataFrame,
    idf: np.ndarray,
    num_blocks: int,
    config: LeakSearchConfig,
) -> _LeakMatcher | None:
    """Fit a matcher for the items, or return None if they have no passages.

    The items get as much weight as the whole corpus, so that the latent space represents them all.
    """
    passages = Passages.of(items["text"])
    if not len(passages.firsts):
        return None
    weighting = TermWeighting.for_words_of(passages, idf)
    item_weight = max(1.0, num_blocks / len(passages.firsts)) ** 0.5
    item_vectors = docs.sparkSession.createDataFrame(
        pa.table(weighting.vectors(passages, item_weight))
    )
    num_terms = int(weighting.terms.max()) + 1
    axes = compute_latent_axes(
        item_vectors, num_terms, config.rank, corpus=CorpusMatrix(docs, weighting)
    )
    return _LeakMatcher(items, weighting, axes, config)


def _make_leak_finder(
    matcher: Broadcast[_LeakMatcher],
) -> Callable[[pa.Array], pa.Array]:
    def find_leaks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [matcher.value.leaks(texts[chunk]) for chunk in slice_by_text_bytes(texts)]
        )

    return find_leaks
