"""Helpers to validate a leak search's latent space against a full SVD. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa

from spreadwatch.llm import decontamination
from spreadwatch.llm.arrays import flatten_list_array, lengths_to_segment_ids
from spreadwatch.llm.passages import Passages
from tests.llm.support import VOCABULARY


def topical_texts(count: int, num_words: int) -> list[str]:
    """Generate texts of ``num_words`` words, each from its own subset of a small vocabulary."""
    rng = random.Random(num_words)
    return [
        " ".join(rng.choices(rng.sample(VOCABULARY[:60], 20), k=num_words))
        for _ in range(count)
    ]


def record_fitted_spaces(monkeypatch) -> list[tuple]:
    """Return a list that captures the weighting and axes of each subsequently fitted space."""
    spaces = []
    original_init = decontamination._LeakMatcher.__init__

    def spy_init(self, items, weighting, axes, config):
        spaces.append((weighting, axes))
        original_init(self, items, weighting, axes, config)

    monkeypatch.setattr(decontamination._LeakMatcher, "__init__", spy_init)
    return spaces


def assert_fitted_on(spaces: list[tuple], items: list, texts: list) -> None:
    [(weighting, axes)] = spaces

    def compute_gram(passages: Passages) -> np.ndarray:
        vectors = weighting.vectors(passages)
        (terms, counts), dense = flatten_list_array(vectors["terms"]), np.zeros(
            (len(vectors), len(axes))
        )
        np.add.at(
            dense,
            (lengths_to_segment_ids(counts), terms),
            flatten_list_array(vectors["weights"])[0],
        )
        return dense.T @ dense

    item_passages = Passages.of(pa.array(items))
    text_passages = Passages.of(pa.array(texts))
    gram = compute_gram(text_passages) + compute_gram(item_passages) * len(
        text_passages.blocks
    ) / len(item_passages.firsts)
    cosine_similarity = np.linalg.svd(gram)[2][:8] @ axes[:, :8]
    assert np.allclose(np.abs(cosine_similarity), np.eye(8), atol=1e-3)
