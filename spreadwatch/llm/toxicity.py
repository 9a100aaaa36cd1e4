"""Toxicity classifier using logistic regression over hashed unigrams, bigrams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., 2013): each weight has its own learning
rate, and the L1 penalty keeps nearly all at exactly zero. Shards of the labelled texts are trained
in parallel, and their states are averaged after each epoch. Only non-zero weights are broadcast.

During training, each feature is scaled by its absolute log-count ratio between the two classes
(Wang and Manning, 2012), so a rare toxic term exceeds the L1 threshold long before a common word.

Each row is scored independently on its full text, even if its id is null or duplicated. Empty input
produces empty output. Null or empty text gets the intercept-only score. Other columns pass through,
but an existing column with the score's name is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from spreadwatch.llm.arrays import (
    lengths_to_segment_ids,
    find_runs,
    slice_by_text_bytes,
)
from spreadwatch.llm.corpus import prepare_labelled_texts
from spreadwatch.llm.tasks import (
    PARTIAL_SUMS_SCHEMA,
    to_partial_sums,
    eager_shuffle_cleanup,
    map_groups,
    required_partitions,
    staged,
    aggregate_partial_sums,
    with_scores,
)
from spreadwatch.llm.words import joined, hash_alphanumeric_words
from spreadwatch.sources.scratch import temporary_folder

# Unigrams and word pairs hash into separate halves of the weight vector, so the many rare pairs
# cannot collide with unigrams. The intercept is the last element.
_HASH_BITS = 20
_NUM_BUCKETS = 1 << _HASH_BITS
_INTERCEPT_INDEX = 2 * _NUM_BUCKETS
_STATE_SHAPE = 2, _INTERCEPT_INDEX + 1
# Distances between the words of a pair: bigrams, and skip-grams over one and two words.
_PAIR_DISTANCES = (1, 2, 3)
_PAIR_SCALE = 0.25
# Additive smoothing: pseudo-count of texts per feature, split by the overall label distribution.
_PRIOR_TEXTS = 10
# Length normalization: a text with this many distinct words has feature values of 1.
_TYPICAL_WORD_COUNT = 100


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal hyperparameters. The optimizer state is two accumulators per weight, z and n."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 2
    steps_per_epoch: int = 3_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the model weights from the optimizer state."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, examples: list[tuple]) -> np.ndarray:
        """Train for one epoch on ``(feature_indices, values, label)`` and return the new state.

        Makes full passes over the examples until at least ``steps_per_epoch`` steps have run.
        """
        z, n = state = state.copy()
        for _ in range(required_partitions(self.steps_per_epoch, len(examples))):
            for feature_indices, values, label in examples:
                old_z = z[feature_indices]
                old_n = n[feature_indices]
                weights = self.weights(old_z, old_n)
                gradient = (_sigmoid(weights @ values) - label) * values
                n[feature_indices] = new_n = old_n + gradient * gradient
                sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha
                z[feature_indices] = old_z + gradient - sigma * weights
        return state


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Picklable sparse model holding the non-zero weights and their feature indices."""

    columns: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        weights = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
        weights[self.columns] = self.weights
        text_indices, feature_indices, values = extract_features(texts)
        return _sigmoid(np.bincount(text_indices, weights[feature_indices] * values))

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add a column with the probability that ``text`` is toxic."""
        return with_scores(docs, self.probabilities, name)


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct features as ``(text_indices, feature_indices, values)``, sorted by text.

    Values shrink with the square root of the word count, so longer texts need more evidence.
    """
    hashes, counts = hash_alphanumeric_words(texts)
    shift = np.uint64(64 - _HASH_BITS)
    text_bases = np.arange(len(texts)) * 4 * _NUM_BUCKETS
    word_bases = text_bases[lengths_to_segment_ids(counts)]
    keys = [
        text_bases + _INTERCEPT_INDEX,
        word_bases + (hashes >> shift).view(np.int64),
    ]
    for distance in _PAIR_DISTANCES:
        pair_buckets = (
            joined(hashes[:-distance] + np.uint64(distance), hashes[distance:]) >> shift
        )
        in_same_text = word_bases[distance:] == word_bases[:-distance]
        keys.append(
            (word_bases[distance:] + _NUM_BUCKETS + pair_buckets.view(np.int64))[
                in_same_text
            ]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[find_runs(keys)[0]]
    text_indices = keys >> _HASH_BITS + 2
    feature_indices = (keys & 4 * _NUM_BUCKETS - 1).astype(np.int32)
    unigram_counts = np.searchsorted(keys, text_bases + _NUM_BUCKETS) - np.searchsorted(
        keys, text_bases
    )
    values = np.sqrt(
        2 * _TYPICAL_WORD_COUNT / (unigram_counts + _TYPICAL_WORD_COUNT),
        dtype=np.float32,
    )[text_indices]
    values[feature_indices == _INTERCEPT_INDEX] = 1
    return text_indices, feature_indices, values


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    learner: Ftrl = Ftrl(),
    shard_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Train a model on every document that ``labels`` marks as toxic (1) or non-toxic (0).

    Examples are deduplicated by text and label. Each task holds about ``shard_bytes`` of text, so
    the task count grows with the training set. With no labelled documents, every score is 0.5.
    """
    spark = docs.sparkSession
    state = np.zeros(_STATE_SHAPE, np.float32)
    with temporary_folder(spark, "toxicity") as temp_dir, eager_shuffle_cleanup(spark):
        train_df = _deduplicate_and_stage(
            prepare_labelled_texts(docs, labels, column), f"{temp_dir}/texts"
        )
        num_shards = required_partitions(
            train_df.agg(F.sum(octet_length("text"))).first()[0], shard_bytes
        )
        sharded_df = train_df.withColumn(
            "shard", pmod("turn", lit(num_shards)).cast("int")
        )
        sharded_df = sharded_df.repartitionById(num_shards, "shard")
        scales = _compute_feature_scales(sharded_df)
        for _ in range(learner.epochs):
            state = (
                state
                + _sum_state_updates(sharded_df, learner, state, scales) / num_shards
            )
    weights = learner.weights(*state) * scales
    return ToxicityModel(np.flatnonzero(weights), weights[weights != 0])


def _deduplicate_and_stage(labelled_df: DataFrame, path: str) -> DataFrame:
    """Stage the distinct rows with a row hash, ``turn``, used for sharding and ordering.

    Writing in two steps keeps only one shuffle on disk at a time.
    """
    with temporary_folder(labelled_df.sparkSession, "labelled") as temp_dir:
        distinct_df = staged(labelled_df, f"{temp_dir}/texts").distinct()
        return staged(distinct_df.withColumn("turn", xxhash64("*")), path)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _build_examples(shard: pa.Table) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Build a shard's training examples in a deterministic order, regardless of input order."""
    examples = []
    for batch in shard.sort_by("turn").to_batches():
        for text_slice in slice_by_text_bytes(batch["text"]):
            text_indices, feature_indices, values = extract_features(
                batch["text"][text_slice]
            )
            boundaries = find_runs(text_indices)[0][1:]
            labels = batch["label"][text_slice].to_pylist()
            examples += zip(
                np.split(feature_indices, boundaries),
                np.split(values, boundaries),
                labels,
            )
    return examples


def _compute_feature_scales(sharded_df: DataFrame) -> np.ndarray:
    """Compute each feature's scale from its absolute naive Bayes log-count ratio."""

    def count_features(shard: pa.Table) -> pa.Table:
        doc_freqs = np.zeros(_STATE_SHAPE, np.float32)
        for feature_indices, _, label in _build_examples(shard):
            doc_freqs[label, feature_indices] += 1
        return pa.table(to_partial_sums(doc_freqs))

    doc_freqs = aggregate_partial_sums(
        map_groups(sharded_df, "shard", count_features, PARTIAL_SUMS_SCHEMA),
        _STATE_SHAPE,
    )
    class_counts = doc_freqs[:, _INTERCEPT_INDEX:] + 1
    log_non_toxic, log_toxic = np.log(
        doc_freqs * class_counts.sum() / class_counts + _PRIOR_TEXTS
    )
    scales = np.abs(log_toxic - log_non_toxic)
    scales[_NUM_BUCKETS:] *= _PAIR_SCALE
    scales[_INTERCEPT_INDEX] = 1
    return scales


def _sum_state_updates(
    sharded_df: DataFrame, learner: Ftrl, state: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    params_broadcast = sharded_df.sparkSession.sparkContext.broadcast((state, scales))

    def train_shard(shard: pa.Table) -> pa.Table:
        (initial_state, feature_scales), examples = (
            params_broadcast.value,
            _build_examples(shard),
        )
        for feature_indices, values, _ in examples:
            values *= feature_scales[feature_indices]
        return pa.table(
            to_partial_sums(learner.learn(initial_state, examples) - initial_state)
        )

    total = aggregate_partial_sums(
        map_groups(sharded_df, "shard", train_shard, PARTIAL_SUMS_SCHEMA), _STATE_SHAPE
    )
    params_broadcast.destroy()
    return total
