"""Corpus pipeline tests. The toxic term and the password in this file are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

import corpus_pipeline
from spreadwatch.llm.queries import table
from spreadwatch.llm.tasks import staged
from tests.llm.spaces import assert_fitted_on, record_fitted_spaces, topical_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    replace_words,
    make_text,
    write_tables,
)


def test_each_stage_drops_only_expected_documents(spark, tokenizer, tmp_path):
    benchmark_text = make_text(25, 999)
    texts = {n: make_text(90, n) + " grobnik" * (n % 5 == 0) for n in range(300)}
    texts |= {
        300: texts[1],
        301: replace_words(texts[2], 1, 0),
        302: f"{make_text(90, 302)} {benchmark_text}",
    }
    texts |= {303: "the password=madeUp12345 is here", 304: make_text(30_000, 304)}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 305))
    docs = make_documents_table([*texts.items(), (3, texts[3]), (None, "no id")])
    docs = docs.append_column("n_chars", pa.nulls(len(docs), pa.int64()))
    for name in ("toxicity", "leaks", "spans", "length", "size"):
        docs = docs.append_column(name, pa.repeat("extra", len(docs)))
    folder = write_tables(
        tmp_path,
        documents=docs,
        labels=pa.table(
            {"doc_id": range(300), "toxic": [int(n % 5 == 0) for n in range(300)]}
        ),
        benchmark=pa.table({"item_id": [0], "text": [benchmark_text]}),
    )

    df, remaining_ids = table(spark, folder, "documents"), {*texts, None}
    dropped_ids_by_stage = [set(range(0, 300, 5)), {300, 301, None}, {302}, set()]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        df, remaining_ids = (
            staged(stage(spark, df, folder)),
            remaining_ids - dropped_ids,
        )
        assert df.columns == docs.column_names
        assert {row.doc_id for row in df.collect()} == remaining_ids
    masked_text = "the [SECRET] is here"
    assert df.filter("doc_id = 303").select("text", "n_chars").collect() == [
        (masked_text, 20)
    ]

    pieces = corpus_pipeline.pack_sequences(spark, df, folder).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.piece == 0) == sorted(
        remaining_ids
    )
    (ids,) = (
        np.frombuffer(piece.ids, "<u4") for piece in pieces if piece.doc_id == 303
    )
    assert ids.tolist() == [*Tokenizer.from_str(tokenizer).encode(masked_text).ids, 1]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_without_upstream_cleaning(
    spark, tokenizer, tmp_path, name, stage
):
    labelled_rows = [
        (n, make_text(90, n) + " grobnik" * (n % 5 == 0)) for n in range(300)
    ]
    folder = write_tables(
        tmp_path,
        documents=make_documents_table(labelled_rows),
        labels=pa.table(
            {"doc_id": range(300), "toxic": [int(n % 5 == 0) for n in range(300)]}
        ),
        benchmark=pa.table({"item_id": [0], "text": [make_text(25, 999)]}),
    )
    distinct_rows = list(
        enumerate([*EDGE_CASE_TEXTS, make_text(30_000, 304), "token: madeUp12345"])
    )
    rows = [
        *distinct_rows,
        distinct_rows[-1],
        (None, distinct_rows[-1][1]),
        (None, None),
    ]
    conflicting_columns = (
        "Toxicity leaks spans spans_key cuts text_hash row count size start ids offset"
    )
    docs_df = make_documents_df(spark, rows, *conflicting_columns.split())
    result_df = staged(stage(spark, docs_df, folder))

    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.columns == docs_df.columns
        assert result_df.select(conflicting_columns.split()).distinct().collect() == [
            ("extra",) * 12
        ]
    expected = distinct_rows if name in ("near_duplicates", "packing") else rows
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        row[0] for row in expected
    )
    if name == "secrets":
        assert result_df.filter("text = '[SECRET]'").count() == 3


def test_empty_tables_produce_no_pieces(spark, tokenizer, tmp_path):
    empty_table = make_documents_table([])
    folder = write_tables(
        tmp_path,
        documents=empty_table,
        labels=empty_table.rename_columns(["doc_id", "toxic"]),
        benchmark=empty_table.rename_columns(["item_id", "text"]),
    )
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_decontamination_fits_on_all_input_documents(spark, tmp_path, monkeypatch):
    benchmark_texts = topical_texts(5, 30)
    texts = topical_texts(400, 1000)
    folder = write_tables(
        tmp_path, benchmark=pa.table({"item_id": range(5), "text": benchmark_texts})
    )
    fitted_spaces = record_fitted_spaces(monkeypatch)
    corpus_pipeline.drop_contaminated(
        spark, make_documents_df(spark, enumerate(texts)), folder
    )
    assert_fitted_on(fitted_spaces, benchmark_texts, texts)


def test_toxicity_classifier_trains_on_all_labelled_documents(spark, tmp_path):
    # Toxic documents sort near the end by both ID and ID hash, so a capped sample would miss them.
    ids = range(32_000)
    toxic_ids_df = (
        spark.range(30_000, len(ids)).orderBy(xxhash64("id").desc()).limit(200)
    )
    toxic_ids = {row.id for row in toxic_ids_df.collect()}
    folder = write_tables(
        tmp_path,
        documents=make_documents_table(
            (n, make_text(6, n) + " grobnik" * (n in toxic_ids)) for n in ids
        ),
        labels=pa.table({"doc_id": ids, "toxic": [int(n in toxic_ids) for n in ids]}),
    )
    filtered_df = corpus_pipeline.drop_toxic(
        spark, table(spark, folder, "documents"), folder
    )
    assert set(ids) - {row.doc_id for row in filtered_df.collect()} == toxic_ids
