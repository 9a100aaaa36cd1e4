"""Tests for the quality and toxicity classifiers on held-out texts. The insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from spreadwatch.llm import queries
from spreadwatch.llm.corpus import prepare_labelled_texts
from spreadwatch.llm.quality import fit_quality
from spreadwatch.llm.toxicity import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    make_text,
    words,
    write_tables,
)


def make_noisy_text(seed: int) -> str:
    return random.Random(seed).choice(["!! ", " | ", "### "]).join(words(150, seed))


def make_text_with_phrase(seed: int, phrase: str) -> str:
    return f"{make_text(20 + seed % 60, seed)} {phrase} {make_text(20, 9000 + seed)}"


def make_labels_df(spark, column: str, values: list):
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(values)), column: values})
    )


def test_quality_model_separates_noise_from_prose_at_any_position(spark):
    texts = [
        make_text(150, doc_id) if doc_id % 3 else make_noisy_text(doc_id)
        for doc_id in range(400)
    ]
    labels_df = make_labels_df(
        spark, "quality", [int(doc_id % 3 > 0) for doc_id in range(300)]
    )
    model = fit_quality(
        make_documents_df(spark, enumerate(texts)), labels_df, dictionary_bytes=16 << 10
    )
    scores = model.probabilities(pa.array(texts[300:]))
    assert (scores >= 0.7).tolist() == [doc_id % 3 > 0 for doc_id in range(300, 400)]
    long_prose = make_text(30_000, 1)
    prose_then_noise = make_text(300, 1) + "!! ".join(words(30_000, 2))
    assert np.round(
        model.probabilities(pa.array([long_prose, prose_then_noise]))
    ).tolist() == [1, 0]


def test_sharded_toxicity_model_learns_words_and_word_order(spark):
    def make_example(doc_id: int) -> str:
        filler = words(1, doc_id)[0]
        phrases = [
            "Grobnik!",
            f"you {filler} snarf",
            f"snarf {filler} you",
            "you snarf",
            "fine",
        ]
        return make_text_with_phrase(doc_id, phrases[doc_id % 5])

    docs_df = make_documents_df(
        spark, ((doc_id, make_example(doc_id)) for doc_id in range(1500))
    )
    labels_df = make_labels_df(
        spark, "toxic", [int(doc_id % 5 < 2) for doc_id in range(1500)]
    )
    model = fit_toxicity(docs_df, labels_df, shard_bytes=300_000)
    scores = model.probabilities(pa.array(map(make_example, range(2000, 2200))))
    assert (scores >= 0.5).tolist() == [doc_id % 5 < 2 for doc_id in range(2000, 2200)]
    assert len(model.weights) < 200


def test_labelled_texts_keep_max_text_and_label_per_id(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (2, None),
        (3, "odd label"),
        (4, "no label"),
        (None, "no id"),
    ]
    labels = pa.table(
        {"doc_id": [1, 1, 2, 2, 3, 5, None], "mark": [0, 1, 0, None, 7, 1, 1]}
    )
    result_df = prepare_labelled_texts(
        make_documents_df(spark, rows), spark.createDataFrame(labels), "mark"
    )
    assert sorted(result_df.collect()) == [("", 0), ("b", 1)]


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_edge_case_rows_score_one_half_without_valid_labels(spark, fit):
    rows = [(doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (None, 1, 1)]
    docs_df = make_documents_df(spark, rows, "score", "label")
    model = fit(docs_df, make_labels_df(spark, "mark", [7, None]), "mark")
    assert [row.score for row in model.score(docs_df).collect()] == [0.5] * len(rows)
    assert model.score(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "query, column, fold, folds",
    [
        (queries.quality_scores, "quality", 2, 4),
        (queries.toxicity_scores, "toxic", 0, 5),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tmp_path, query, column, fold, folds
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(80, n) if n % 2 else make_noisy_text(n) for n in range(80)),
    ]
    held_out = [zlib.crc32(str(n).encode()) % folds == fold for n in range(len(texts))]
    results = []
    for flipped in (False, True):
        label_values = [
            n % 2 ^ (flipped and is_held_out) for n, is_held_out in enumerate(held_out)
        ]
        labels = pa.table({"doc_id": range(len(texts)), column: label_values})
        write_tables(
            tmp_path, documents=make_documents_table(enumerate(texts)), labels=labels
        )
        results.append(sorted(query(spark, str(tmp_path)).collect()))
    assert results[0] == results[1]
    assert [row.held_out for row in results[0]] == held_out
    assert all(0 <= row.score <= 1 for row in results[0])


@pytest.mark.parametrize(
    "query, column",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_sample_data(spark, samples, query, column):
    data_dir = str(samples / "sf0.1")
    scored_df = query(spark, data_dir).filter("held_out")
    rows = scored_df.join(queries.table(spark, data_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted == row[column] for row in rows]) >= 0.97
