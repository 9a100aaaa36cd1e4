"""Compression-based text quality scoring.

Two zstandard dictionaries are trained, one on good and one on bad text. A text's *savings rate* is
the number of bytes the good dictionary saves over the bad one, per byte of text. A logistic curve,
fitted on texts held out from both dictionaries, converts that rate to a probability.

Texts are compressed in full, but split into pieces, because a dictionary only helps with the first
few kilobytes of a frame. A null or empty text gets the score of a typical text. Each row is scored
on its text alone, even if its id is null or duplicated, and empty input yields empty output. Other
columns pass through, except that an existing column with the score's name is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from spreadwatch.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_segment_ids,
    concat_ranges,
)
from spreadwatch.llm.corpus import sample_labelled_texts
from spreadwatch.llm.tasks import Batches, map_batches, staged, with_scores
from spreadwatch.sources.scratch import temporary_folder

_PIECE_BYTES = 1024
_LEVEL = 3
# Short texts give noisy rates, so smooth every text with a prior of this many bytes of typical text.
_PRIOR_BYTES = 100
# Sample bytes per dictionary byte, and the number of folds, one of which is held out for calibration.
_SAMPLE_RATIO = 40
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries trained on good and bad text."""

    good: bytes
    bad: bytes

    def saved_bytes(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes saved per text by using the good dictionary instead of the bad one."""
        pieces, text_indices = _split_into_pieces(texts)
        pieces = pieces.to_pylist()
        savings = _compressed_sizes(pieces, self.bad) - _compressed_sizes(
            pieces, self.good
        )
        return np.bincount(text_indices, savings, len(texts))


@dataclass(frozen=True)
class QualityModel:
    """Picklable model holding the compression dictionaries and their calibration parameters."""

    dictionaries: CompressionDictionaries
    typical: float
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good."""
        sizes = np.diff(to_byte_buffer(texts)[1])
        savings_rates = _smoothed_savings_rates(
            self.dictionaries.saved_bytes(texts), sizes, self.typical
        )
        return 0.5 + 0.5 * np.tanh((self.slope * savings_rates + self.intercept) / 2)

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add column ``name`` with the probability that ``text`` is good."""
        return with_scores(docs, self.probabilities, name)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_rows: int = 20_000,
    dictionary_bytes: int = 256 << 10,
) -> QualityModel:
    """Fit a model on at most ``max_rows`` documents that ``labels`` marks good (1) or bad (0).

    Without labels every score is 0.5.
    """
    with temporary_folder(docs.sparkSession, "quality") as scratch_dir:
        sample = staged(
            sample_labelled_texts(docs, labels, column, max_rows),
            f"{scratch_dir}/sample",
        )
        in_calibration_fold = xxhash64("text") % _CALIBRATION_FOLDS == 0
        good_dictionary, bad_dictionary = (
            _train_dictionary(
                sample.filter(~in_calibration_fold & (col("label") == label)),
                dictionary_bytes,
            )
            for label in (1, 0)
        )
        dictionaries = CompressionDictionaries(good_dictionary, bad_dictionary)
        calibration_set = with_scores(
            sample.filter(in_calibration_fold), dictionaries.saved_bytes, "saved"
        )
        rows = sorted(
            calibration_set.select("saved", octet_length("text"), "label").collect()
        )
    savings, sizes, is_good = np.array(rows, float).reshape(-1, 3).T
    median_rate = float(np.median(savings / np.maximum(sizes, 1))) if rows else 0.0
    coefficients = _fit_platt_scaling(
        _smoothed_savings_rates(savings, sizes, median_rate), is_good == 1
    )
    return QualityModel(dictionaries, median_rate, *coefficients)


def _smoothed_savings_rates(
    savings: np.ndarray, sizes: np.ndarray, prior_rate: float
) -> np.ndarray:
    return (savings + prior_rate * _PRIOR_BYTES) / (sizes + _PRIOR_BYTES)


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts evenly into pieces of at most ``_PIECE_BYTES``. Return pieces and text indices."""
    data, offsets = to_byte_buffer(texts)
    sizes = np.diff(offsets)
    piece_counts = -(-sizes // _PIECE_BYTES)
    text_indices = lengths_to_segment_ids(piece_counts)
    starts = (
        offsets[text_indices]
        + concat_ranges(0, piece_counts)
        * sizes[text_indices]
        // piece_counts[text_indices]
    )
    return to_binary_array(data, np.append(starts, len(data))), text_indices


def _compressed_sizes(pieces: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )
    return np.fromiter(map(len, map(compressor.compress, pieces)), float, len(pieces))


def _train_dictionary(texts: DataFrame, dictionary_bytes: int) -> bytes:
    """Train a dictionary on a bounded sample of pieces, selected by hash."""

    def split_texts(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch({"piece": _split_into_pieces(batch["text"])[0]})

    pieces = map_batches(texts.select("text"), split_texts, "piece binary")
    sampled_pieces = pieces.orderBy(xxhash64("piece")).limit(
        _SAMPLE_RATIO * dictionary_bytes // _PIECE_BYTES
    )
    samples = list(dict.fromkeys(sampled_pieces.toArrow()["piece"].to_pylist()))
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=200, d=8, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw-content dictionary.
        return b"".join(samples)[:dictionary_bytes]


def _fit_platt_scaling(scores: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, using smoothed targets to keep both finite."""
    num_good = is_good.sum()
    num_bad = (~is_good).sum()
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    features = np.column_stack((scores, np.ones(len(scores))))
    ridge, weights = 1e-4 * np.eye(2), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + candidate @ ridge @ candidate / 2
        )

    for _ in range(50):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = features.T * (probabilities * (1 - probabilities)) @ features + ridge
        newton_step = np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + ridge @ weights
        )
        weights = min(
            (weights - newton_step / 2**halvings for halvings in range(8)), key=loss
        )
    return float(weights[0]), float(weights[1])
