"""TF-IDF passage vectors and their latent space, computed by distributed randomised SVD.

Each text is split into blocks of ``BLOCK_WORDS`` words. A passage is two adjacent blocks, so
passages overlap by half and cover the whole text. Words are hashed into 2**20 buckets and counted
once per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from spreadwatch.llm.arrays import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    slice_by_text_bytes,
)
from spreadwatch.llm.tasks import (
    PARTIAL_SUMS_SCHEMA,
    Batches,
    to_partial_sums,
    map_batches,
    aggregate_partial_sums,
)
from spreadwatch.llm.words import hash_alphanumeric_words

BLOCK_WORDS = 16
VECTORS_SCHEMA = "terms array<int>, weights array<float>"

_BUCKET_BITS = 20
_PADDING_BUCKET = 1 << _BUCKET_BITS
_OVERSAMPLING = 16
_ROUNDING_TOLERANCE = 1e-6
_DENSE_ROWS = 256
_CACHED_ROWS = 1024


@dataclass(frozen=True, eq=False)
class Passages:
    """Passages for a batch of texts. ``firsts`` indexes each passage's first block in ``blocks``."""

    words: np.ndarray
    word_offsets: np.ndarray
    blocks: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        """Split texts into passages. A text with no words yields no passages."""
        word_hashes, word_counts = hash_alphanumeric_words(texts)
        block_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // BLOCK_WORDS), 2), 0
        )
        block_offsets = lengths_to_offsets(block_counts)
        passage_counts = np.maximum(block_counts - 1, 0)
        blocks = np.full((block_offsets[-1], BLOCK_WORDS), _PADDING_BUCKET, np.int32)
        blocks.ravel()[concat_ranges(block_offsets[:-1] * BLOCK_WORDS, word_counts)] = (
            word_hashes >> 64 - _BUCKET_BITS
        )
        blocks.sort(axis=1)
        blocks[:, 1:][blocks[:, 1:] == blocks[:, :-1]] = _PADDING_BUCKET
        first_blocks = concat_ranges(block_offsets[:-1], passage_counts)
        word_starts = concat_ranges(0, passage_counts) * BLOCK_WORDS
        return cls(
            word_hashes,
            lengths_to_offsets(word_counts),
            blocks,
            first_blocks,
            lengths_to_segment_ids(passage_counts),
            word_starts,
        )

    def of_text(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.words[
            self.word_offsets[text_index] : self.word_offsets[text_index + 1]
        ]

    def total(self, block_values: np.ndarray) -> np.ndarray:
        """Sum per-block values over the two blocks of each passage."""
        return block_values[self.firsts] + block_values[self.firsts + 1]


@dataclass(frozen=True, eq=False)
class TermWeighting:
    """IDF weight and term id for each hash bucket. Out-of-vocabulary buckets have term id 0."""

    idf: np.ndarray
    terms: np.ndarray

    @classmethod
    def for_words_of(cls, passages: Passages, idf: np.ndarray) -> TermWeighting:
        """Build a vocabulary from these passages. Other words cannot affect dot products with them."""
        buckets = np.setdiff1d(passages.blocks, [_PADDING_BUCKET])
        term_ids = np.zeros(len(idf), np.int32)
        term_ids[buckets] = np.arange(1, len(buckets) + 1)
        return cls(idf, term_ids)

    def rarity(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the IDF weight for each word hash."""
        return self.idf[word_hashes >> 64 - _BUCKET_BITS]

    def norms(self, passages: Passages) -> np.ndarray:
        """Return the L2 norm of each passage vector, including out-of-vocabulary words."""
        return np.sqrt(passages.total(np.square(self.idf[passages.blocks]).sum(1)))

    def vectors(self, passages: Passages, target_norm: float = 1.0) -> pa.RecordBatch:
        """Return the passages as sparse ``VECTORS_SCHEMA`` rows, scaled to ``target_norm``."""
        buckets = passages.blocks[passages.firsts[:, None] + [0, 1]].reshape(
            -1, 2 * BLOCK_WORDS
        )
        term_ids = self.terms[buckets]
        weights = (
            self.idf[buckets] * np.float32(target_norm) / self.norms(passages)[:, None]
        )
        in_vocabulary = term_ids > 0
        return pa.record_batch(
            {
                "terms": to_list_array(term_ids[in_vocabulary], in_vocabulary.sum(1)),
                "weights": to_list_array(weights[in_vocabulary], in_vocabulary.sum(1)),
            }
        )

    def weighted(self, axes: np.ndarray) -> np.ndarray:
        """Scale each term's row of ``axes`` by its IDF, giving its contribution per occurrence."""
        return axes * np.append(np.float32(0), self.idf[self.terms > 0])[:, None]

    def coordinates(self, passages: Passages, weighted_axes: np.ndarray) -> np.ndarray:
        """Project the passages into the latent space."""
        term_ids = self.terms[passages.blocks]
        return passages.total(
            _sum_rows_by_group(
                weighted_axes, term_ids[term_ids > 0], (term_ids > 0).sum(1)
            )
        )


@dataclass(frozen=True, eq=False)
class CorpusMatrix:
    """Implicit matrix A with one unit vector per passage of ``text``. Rows are never materialised."""

    docs: DataFrame
    weighting: TermWeighting

    def gram_addends(self, basis_bc: Broadcast[np.ndarray]) -> DataFrame:
        """Return each task's partial sum of A'A times the broadcast basis."""
        weighting_bc = self.docs.sparkSession.sparkContext.broadcast(self.weighting)

        def compute_partial_product(batches: Batches) -> Batches:
            weighting = weighting_bc.value
            weighted_axes = weighting.weighted(basis_bc.value)
            product = np.zeros_like(basis_bc.value)
            for batch in batches:
                for row_slice in slice_by_text_bytes(batch["text"]):
                    _add_gram_product(
                        product,
                        Passages.of(batch["text"][row_slice]),
                        weighting,
                        weighted_axes,
                    )
            yield to_partial_sums(weighting.weighted(product))

        return map_batches(
            self.docs.select("text"), compute_partial_product, PARTIAL_SUMS_SCHEMA
        )


def _add_gram_product(
    product: np.ndarray,
    passages: Passages,
    weighting: TermWeighting,
    weighted_axes: np.ndarray,
) -> None:
    """Add each passage's projection, divided by its squared norm, to its terms' ``product`` rows."""
    term_ids = weighting.terms[passages.blocks]
    term_ids, term_counts = term_ids[term_ids > 0], (term_ids > 0).sum(1)
    scales = np.zeros((len(term_counts), 1), np.float32)
    scales[passages.firsts, 0] = weighting.norms(passages) ** -2
    block_sums = _sum_rows_by_group(weighted_axes, term_ids, term_counts)
    pair_sums = block_sums[:-1] + block_sums[1:]
    pair_sums *= scales[:-1]
    block_sums[:-1], block_sums[-1:] = pair_sums, 0
    block_sums[1:] += pair_sums
    postings = np.sort(
        term_ids.astype(np.int64) << 32 | lengths_to_segment_ids(term_counts)
    )
    run_starts, run_lengths = find_runs(postings >> 32)
    product[postings[run_starts] >> 32] += _sum_rows_by_group(
        block_sums, postings & 0xFFFFFFFF, run_lengths
    )


def _sum_rows_by_group(
    matrix: np.ndarray, row_indices: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` per group, given the groups' concatenated row indices and sizes."""
    sums = np.empty((len(group_sizes), matrix.shape[1]), np.float32)
    offsets = lengths_to_offsets(group_sizes)
    order = np.argsort(group_sizes)
    for run_start, run_length in zip(*find_runs(group_sizes[order])):
        positions = np.arange(group_sizes[order[run_start]])[:, None]
        groups_per_chunk = _CACHED_ROWS // max(len(positions), 1) + 1
        for chunk_start in range(run_start, run_start + run_length, groups_per_chunk):
            groups = order[
                chunk_start : min(
                    chunk_start + groups_per_chunk, run_start + run_length
                )
            ]
            sums[groups] = matrix.take(
                row_indices[offsets[groups] + positions], axis=0
            ).sum(0)
    return sums


def compute_idf(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return each bucket's IDF, based on how many blocks contain it, and the total block count."""

    def count_buckets(batches: Batches) -> Batches:
        partial_counts = np.zeros(_PADDING_BUCKET + 1, np.int64)
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["text"]):
                np.add.at(
                    partial_counts,
                    Passages.of(batch["text"][row_slice]).blocks.ravel(),
                    1,
                )
        yield to_partial_sums(partial_counts)

    bucket_counts = aggregate_partial_sums(
        map_batches(docs.select("text"), count_buckets, PARTIAL_SUMS_SCHEMA),
        (_PADDING_BUCKET + 1,),
    )
    num_blocks = int(bucket_counts.sum(dtype=np.float64)) // BLOCK_WORDS
    idf = np.log1p((num_blocks + 1) / (bucket_counts + 1))
    idf[_PADDING_BUCKET] = 0
    return idf, num_blocks


def compute_latent_axes(
    vectors: DataFrame,
    terms: int,
    rank: int,
    power_iterations: int = 1,
    corpus: CorpusMatrix | None = None,
) -> np.ndarray:
    """Compute the leading right singular vectors of the sparse matrix A (Halko et al., 2011).

    A consists of the rows of ``vectors`` and ``corpus``. These stay distributed, and each pass
    multiplies A'A by a thin matrix. The Nystrom method recovers the axes from the final product.
    """
    shape = terms, min(terms, rank + _OVERSAMPLING)
    product = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(1 + power_iterations):
        basis = np.linalg.qr(product)[0]
        product = _compute_gram_product(vectors, basis, corpus)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T.astype(np.float64) @ product)
    above_tolerance = eigenvalues > eigenvalues[-1] * _ROUNDING_TOLERANCE
    nystrom_factor = (
        product
        @ eigenvectors[:, above_tolerance]
        / np.sqrt(eigenvalues[above_tolerance])
    )
    return np.ascontiguousarray(
        np.linalg.svd(nystrom_factor, full_matrices=False)[0][:, :rank], np.float32
    )


def _compute_gram_product(
    vectors: DataFrame, basis: np.ndarray, corpus: CorpusMatrix | None
) -> np.ndarray:
    basis_bc = vectors.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_product(batches: Batches) -> Batches:
        product = np.zeros_like(basis_bc.value)
        for batch in batches:
            for chunk_start in range(0, len(batch), _DENSE_ROWS):
                rows = batch[chunk_start : chunk_start + _DENSE_ROWS]
                term_ids, term_counts = flatten_list_array(rows["terms"])
                unique_terms, column_indices = np.unique(term_ids, return_inverse=True)
                dense = np.zeros((len(rows), len(unique_terms)), np.float32)
                np.add.at(
                    dense,
                    (lengths_to_segment_ids(term_counts), column_indices),
                    flatten_list_array(rows["weights"])[0],
                )
                product[unique_terms] += dense.T @ (
                    dense @ basis_bc.value[unique_terms]
                )
        yield to_partial_sums(product)

    partial_sums = map_batches(vectors, compute_partial_product, PARTIAL_SUMS_SCHEMA)
    total = aggregate_partial_sums(
        corpus.gram_addends(basis_bc).union(partial_sums) if corpus else partial_sums,
        basis.shape,
    )
    basis_bc.destroy()
    return total
