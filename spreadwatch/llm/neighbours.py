"""Nearest neighbour search by inner product, using multi-index hashing (Norouzi et al., 2012).

A rotation learned by iterative quantisation maps each vector to a 64-bit code. The code is split
into eight bytes, each with its own hash table. Two codes within a Hamming radius must be close
in at least one byte, so probing a few buckets of each table finds all of them. Those candidates
are ranked by their exact inner product.

Every vector is indexed. Vectors and queries are hash-partitioned into blocks by id, and each task
searches one pair of blocks, so neither side is broadcast and duplicate vectors do not cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from spreadwatch.llm.arrays import flatten_list_array, lengths_to_offsets, concat_ranges
from spreadwatch.llm.corpus import deduplicate_by_id
from spreadwatch.llm.tasks import map_groups, required_partitions

BITS = 64
_NUM_TABLES = BITS // 8
_ROTATION_STEPS = 30
_CALIBRATION_QUERIES = 512

# An array of ids and a matrix with one embedding row per id.
Vectors = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Hasher:
    """A learned mapping from vectors to binary codes."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> Hasher:
        """Rotate the principal axes to minimise quantisation error (Gong and Lazebnik, 2011)."""
        centre = _directions(sample).mean(0)
        centred = _directions(sample) - centre
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -BITS:]
        reduced = centred @ axes
        target = np.random.default_rng(0).normal(size=(axes.shape[1], BITS))
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            target = reduced.T @ np.sign(reduced @ (u @ vt))
        return cls(centre, axes @ u @ vt)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each row as an unsigned 64-bit code."""
        signs = (_directions(vectors) - self.centre) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64).ravel()


class MultiIndex:
    """An index with one hash table per code byte, stored in a single array of buckets."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        buckets = _codes_to_buckets(codes).ravel()
        self._members = np.argsort(buckets, kind="stable") // _NUM_TABLES
        self._sizes = np.bincount(buckets, minlength=256 * _NUM_TABLES)
        self._starts = lengths_to_offsets(self._sizes)

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the indices of exactly the codes within Hamming distance ``radius`` of ``code``."""
        tables, flip_masks = _build_probes(radius)
        buckets = _codes_to_buckets(np.array([code]))[0, tables] ^ flip_masks
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._members[concat_ranges(self._starts[buckets], self._sizes[buckets])]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[np.bitwise_count(self._codes[candidates] ^ code) <= radius]


def _codes_to_buckets(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.uint8).reshape(-1, _NUM_TABLES) + 256 * np.arange(_NUM_TABLES)


@cache
def _build_probes(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the table indices and XOR masks that cover every code within ``radius`` bits."""
    table_radii = (radius - np.arange(_NUM_TABLES)) // _NUM_TABLES
    return np.nonzero(np.bitwise_count(np.arange(256)) <= table_radii[:, None])


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.98,
    sample_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` vectors for each query, as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``, and a query never matches its own id. The hasher
    is fitted on at most ``sample_rows`` vectors, and the radius is the smallest that achieves
    ``recall`` on that sample. It expands when a block yields fewer than ``k`` candidates. A
    ``recall`` of 1 gives an exact search. Ties are broken by the smaller id.

    Rows with a null id are dropped, as are vectors that are null, zero, not entirely finite or not
    of the most common dimension. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored. A query without candidates, or an empty input, produces no rows.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dimension_counts = vectors.groupBy(size("embedding").alias("size")).count()
    dimension, num_vectors = dimension_counts.orderBy(
        desc("count"), "size"
    ).first() or (1, 0)
    vectors, queries = (
        df.filter(size("embedding") == dimension) for df in (vectors, queries)
    )

    sample_ids, sample = _sample_vectors(vectors, sample_rows, dimension)
    hasher = Hasher.fit(sample if num_vectors else np.ones((1, 1)))
    calibration_queries = _sample_vectors(queries, _CALIBRATION_QUERIES, dimension)
    radius = _calibrate_radius(
        hasher, (sample_ids, sample), calibration_queries, k, recall
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        vector_batch = _unpack_vectors(tile.filter(~is_query), dimension)
        query_batch = _unpack_vectors(tile.filter(is_query), dimension)
        return _search_block(hasher, vector_batch, query_batch, k, radius)

    num_blocks = required_partitions(num_vectors, block_rows)
    num_query_blocks = required_partitions(queries.count(), block_rows)

    def replicate_to_tiles(
        df: DataFrame, is_query: bool, start: Column, step: int, num_copies: int
    ):
        tile_ids = sequence(
            start, start + step * (num_copies - 1), lit(step).cast("long")
        )
        return df.select(
            "*", lit(is_query).alias("is_query"), explode(tile_ids).alias("tile")
        )

    block, query_block = (
        pmod(F.hash("vec_id"), lit(n)) for n in (num_blocks, num_query_blocks)
    )
    tiles = replicate_to_tiles(
        vectors, False, block.cast("long"), num_blocks, num_query_blocks
    ).unionByName(
        replicate_to_tiles(
            queries, True, query_block.cast("long") * num_blocks, 1, num_blocks
        )
    )
    candidates = map_groups(
        tiles, "tile", search_tile, "query_id long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors without null components, and deduplicate them by id.

    Spark orders NaN above infinity, so the minimum and maximum reveal any non-finite component.
    """
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    vectors = df.select(col("vec_id").cast("long"), "embedding")
    valid_vectors = vectors.filter(
        has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))
    )
    return deduplicate_by_id(valid_vectors, "vec_id", "embedding")


def _directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _unpack_vectors(table: pa.Table, dimension: int) -> Vectors:
    """Return the ids in ascending order and their vectors in double precision."""
    table = table.sort_by("vec_id")
    components, _ = flatten_list_array(table["embedding"])
    return table["vec_id"].to_numpy(), components.astype(float).reshape(-1, dimension)


def _sample_vectors(df: DataFrame, sample_size: int, dimension: int) -> Vectors:
    return _unpack_vectors(
        df.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow(), dimension
    )


def _calibrate_radius(
    hasher: Hasher, vector_batch: Vectors, query_batch: Vectors, k: int, recall: float
) -> int:
    """Return the smallest Hamming radius that achieves ``recall`` on the sample."""
    (ids, vectors), (query_ids, queries) = vector_batch, query_batch
    if recall >= 1 or len(ids) <= k or not len(query_ids):
        return BITS
    neg_scores = np.where(query_ids[:, None] == ids, np.inf, -queries @ vectors.T)
    top_k = np.argpartition(neg_scores, k - 1, axis=1)[:, :k]
    distances = np.bitwise_count(
        hasher.codes(queries)[:, None] ^ hasher.codes(vectors)[top_k]
    )
    return int(np.quantile(distances, recall, method="higher"))


def _search_block(
    hasher: Hasher, vector_batch: Vectors, query_batch: Vectors, k: int, radius: int
) -> pa.Table:
    (ids, vectors), (query_ids, queries) = vector_batch, query_batch
    index = MultiIndex(hasher.codes(vectors))
    neighbour_ids, scores = [ids[:0]], [np.empty(0)]
    for query_id, query, code in zip(query_ids, queries, hasher.codes(queries)):
        for search_radius in range(radius, BITS + 4, 4):
            candidates = index.within(code, search_radius)
            if len(candidates) > k:
                break
        candidates = candidates[ids[candidates] != query_id]
        # Unlike a matrix product, this sums every row in the same order, so duplicates tie exactly.
        inner_products = np.einsum("ij,j->i", vectors[candidates], query)
        top_k = np.argsort(-inner_products, kind="stable")[:k]
        neighbour_ids.append(ids[candidates[top_k]])
        scores.append(inner_products[top_k])
    repeated_query_ids = np.repeat(
        query_ids, np.fromiter(map(len, neighbour_ids[1:]), int)
    )
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(scores),
        }
    )
