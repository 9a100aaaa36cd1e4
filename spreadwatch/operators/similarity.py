"""Approximate cosine similarity self-join for high-dimensional sparse vectors.

Random-hyperplane locality-sensitive hashing (LSH) avoids comparing every pair (Charikar,
"Similarity estimation techniques from rounding algorithms", 2002). Each vector's signature has
one sign bit per hyperplane. Vectors that match on every bit of at least one band, and on most
bits overall, are candidates. Exact similarity is computed only for candidate pairs.

The NumPy UDFs are closures, so executors do not need this package on their path.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    pandas_udf,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from spreadwatch.sources.scratch import materialize

_SEED = 20240102
_SIGNATURE_WORDS = 8
_NUM_HYPERPLANES = 64 * _SIGNATURE_WORDS

# Allowed fraction of pairs exactly at the similarity threshold that match in no band.
_FALSE_NEGATIVE_RATE = 0.002

# Large buckets are salted to limit each join key to about this many left-side rows.
_TILE_ROWS = 512

# Batches of sparse vector chunks are multiplied as dense matrices with this many columns.
_DENSE_COLUMNS = 1024


def _project(coordinate_hashes: Column, weights: Column) -> Column:
    """Compute the dot product of a vector chunk with each random hyperplane.

    Each coordinate's hash selects a sign and a slice of a fixed pool of Gaussian samples, so
    the hyperplanes support any number of dimensions and are never stored.
    """

    @arrow_udf("array<double>")
    def project(hashes: pa.Array, values: pa.Array) -> pa.Array:
        pool = np.random.default_rng(_SEED).standard_normal(1 << 20, dtype=np.float32)
        slices = np.lib.stride_tricks.sliding_window_view(pool, _NUM_HYPERPLANES)
        parent_indices = hashes.value_parent_indices().to_numpy()
        weights = values.flatten().to_numpy()
        order = np.argsort(hashes.flatten())
        unique_hashes, col_indices = np.unique(
            hashes.flatten().take(order), return_inverse=True
        )
        sums = np.zeros((len(hashes), _NUM_HYPERPLANES))
        for start in range(0, len(unique_hashes), _DENSE_COLUMNS):
            batch_hashes = unique_hashes[start : start + _DENSE_COLUMNS]
            batch_slice = slice(
                *col_indices.searchsorted([start, start + _DENSE_COLUMNS])
            )
            batch_rows, row_indices = np.unique(
                parent_indices[order[batch_slice]], return_inverse=True
            )
            dense = np.zeros((len(batch_rows), len(batch_hashes)), np.float32)
            dense[row_indices, col_indices[batch_slice] - start] = weights[
                order[batch_slice]
            ]
            sums[batch_rows] += (
                np.where(batch_hashes < 0, -dense, dense)
                @ slices[batch_hashes % len(slices)]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1) * _NUM_HYPERPLANES, sums.ravel()
        )

    return project(coordinate_hashes, weights)


def _lsh_signature(projections: Column, bands: np.ndarray) -> Column:
    """Return the signature packed into ``words``, and its ``buckets``, one per row of ``bands``."""

    @pandas_udf("words array<bigint>, buckets array<bigint>")
    def compute_signatures(vectors: pd.Series) -> pd.DataFrame:
        bits = np.stack(vectors) > 0
        buckets = np.tile(np.arange(len(bands), dtype=np.int64), (len(bits), 1))
        for bit_indices in bands.T:
            buckets = 2 * buckets + bits[:, bit_indices]
        words = np.packbits(bits, axis=1).view(np.int64)
        return pd.DataFrame({"words": list(words), "buckets": list(buckets)})

    return compute_signatures(projections)


def _dot(*chunk_cols: str) -> Column:
    """Compute the dot product of two vector chunks, each given as position and weight columns."""

    @arrow_udf("double")
    def dot(
        positions_a: pa.Array,
        weights_a: pa.Array,
        positions_b: pa.Array,
        weights_b: pa.Array,
    ) -> pa.Array:
        keys_a, keys_b = (
            positions.value_parent_indices().to_numpy() << 32
            | positions.flatten().to_numpy()
            for positions in (positions_a, positions_b)
        )
        shared_keys, idx_a, idx_b = np.intersect1d(
            keys_a, keys_b, assume_unique=True, return_indices=True
        )
        products = (
            weights_a.flatten().to_numpy()[idx_a]
            * weights_b.flatten().to_numpy()[idx_b]
        )
        return pa.array(
            np.bincount(shared_keys >> 32, products, len(weights_a)), pa.float64()
        )

    return dot(*chunk_cols)


def _choose_lsh_bands(num_items: int, bit_match_prob: float) -> np.ndarray:
    """Sample bit indices for LSH bands, sized to limit bucket collisions and false negatives."""
    band_width = max(8, math.ceil(math.log2(num_items + 1)))
    num_bands = math.ceil(-math.log(_FALSE_NEGATIVE_RATE) / bit_match_prob**band_width)
    rng = np.random.default_rng(_SEED)
    return np.stack(
        [
            rng.choice(_NUM_HYPERPLANES, band_width, replace=False)
            for _ in range(num_bands)
        ]
    )


def _candidates(sketches: DataFrame, min_similarity: float) -> DataFrame:
    """Return distinct pairs that share a bucket and have signatures close in Hamming distance."""
    bit_match_prob = 1 - math.acos(min_similarity) / math.pi
    distance_stddev = math.sqrt(
        _NUM_HYPERPLANES * bit_match_prob * (1 - bit_match_prob)
    )
    max_distance = math.ceil(
        _NUM_HYPERPLANES * (1 - bit_match_prob) + 3.5 * distance_stddev
    )

    signature = _lsh_signature(
        col("projections"), _choose_lsh_bands(sketches.count(), bit_match_prob)
    )
    signatures = materialize(
        sketches.select("item", signature.alias("signature")), "signatures"
    )
    bucket = explode("signature.buckets").alias("bucket")
    entries = signatures.select("item", "signature.words", bucket)
    shared_buckets = (
        entries.groupBy("bucket")
        .count()
        .where(col("count") > 1)
        .select("bucket", ceil(col("count") / _TILE_ROWS).alias("tiles"))
    )
    entries = entries.join(shared_buckets, "bucket")

    def build_join_side(suffix: str, salt: Column) -> DataFrame:
        suffixed_cols = (
            col(name).alias(f"{name}_{suffix}") for name in ("item", "words")
        )
        return entries.select("bucket", salt.alias("tile"), *suffixed_cols)

    left = build_join_side("a", pmod(xxhash64("item"), "tiles"))
    right = build_join_side("b", explode(sequence(lit(0), col("tiles") - 1)))
    xor_words = (
        col("words_a")[i].bitwiseXOR(col("words_b")[i]) for i in range(_SIGNATURE_WORDS)
    )
    hamming_distance = reduce(Column.__add__, map(bit_count, xor_words))
    return (
        left.join(right, ["bucket", "tile"])
        .where((col("item_a") < col("item_b")) & (hamming_distance <= max_distance))
        .select("item_a", "item_b")
        .distinct()
    )


def find_similar_pairs(
    entries: DataFrame, min_similarity: float, min_entries: int = 1
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with exact cosine ``similarity >= min_similarity``.

    ``entries`` has one row per non-zero coordinate: ``item``, ``piece``, ``position`` and
    ``weight``. A coordinate is a chunk ID (``piece``) and a small non-negative position within
    that chunk, so vectors of any length are shuffled in chunks of bounded size. Items with fewer
    than ``min_entries`` entries are excluded. There are no false positives; the false negative
    rate is about 1% at the threshold and decreases above it.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"a similarity must be above 0 and at most 1: {min_similarity}"
        )
    grouped = entries.groupBy("item", "piece").agg(
        collect_list(struct("position", "weight")).alias("entries"),
        F.sum(col("weight") ** 2).alias("energy"),
    )
    chunks = materialize(
        grouped.select("item", "piece", "entries.position", "entries.weight", "energy"),
        "pieces",
    )
    coordinate_hashes = transform(
        "position", lambda position: xxhash64("piece", position)
    )
    projected = chunks.withColumn(
        "projections", _project(coordinate_hashes, col("weight"))
    )
    sketches = projected.groupBy("item").agg(
        vector_to_array(Summarizer.sum(array_to_vector("projections"))).alias(
            "projections"
        ),
        sqrt(F.sum("energy")).alias("norm"),
        F.sum(size("weight")).alias("entries"),
    )
    sketches = materialize(sketches.where(col("entries") >= min_entries), "sketches")

    def add_suffix(df: DataFrame, suffix: str, *names: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("item", *names)}
        )

    chunk_vectors = chunks.drop("energy")
    norms = sketches.select("item", "norm")
    return (
        _candidates(sketches, min_similarity)
        .join(add_suffix(chunk_vectors, "a", "position", "weight"), "item_a")
        .join(add_suffix(chunk_vectors, "b", "position", "weight"), ["item_b", "piece"])
        .withColumn("dot", _dot("position_a", "weight_a", "position_b", "weight_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("dot").alias("dot"))
        .join(add_suffix(norms, "a", "norm"), "item_a")
        .join(add_suffix(norms, "b", "norm"), "item_b")
        .withColumn("similarity", col("dot") / (col("norm_a") * col("norm_b")))
        .where(col("similarity") >= min_similarity)
        .select("item_a", "item_b", least("similarity", lit(1.0)).alias("similarity"))
    )
