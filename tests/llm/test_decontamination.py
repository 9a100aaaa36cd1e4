import random

import numpy as np
import pyarrow as pa

from spreadwatch.llm import queries
from spreadwatch.llm.decontamination import LeakSearchConfig, lcs_length, with_leaks
from spreadwatch.llm.passages import VECTORS_SCHEMA, compute_latent_axes
from tests.llm.spaces import assert_fitted_on, record_fitted_spaces, topical_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    replace_words,
    make_text,
    write_tables,
)


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(200):
        left, right = (rng.choices(range(5), k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for left_word in left:
            prev_row, row = row, [0]
            for j, right_word in enumerate(right):
                row.append(
                    prev_row[j] + 1
                    if left_word == right_word
                    else max(prev_row[j + 1], row[-1])
                )
        assert lcs_length(left, right) == row[-1]


def test_randomised_svd_axes_match_full_svd(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(600, 4)) * [8, 6, 4, 2] @ rng.normal(size=(4, 80))
    matrix += rng.normal(size=matrix.shape)
    vectors_df = spark.createDataFrame(
        [(list(range(80)), row.tolist()) for row in matrix], VECTORS_SCHEMA
    )
    cosine_similarity = np.linalg.svd(matrix)[2][:4] @ compute_latent_axes(
        vectors_df, terms=80, rank=4
    )
    assert np.allclose(np.abs(np.diag(cosine_similarity)), 1, atol=1e-3)


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    items = topical_texts(5, 30)
    texts = [*topical_texts(400, 1000), *EDGE_CASE_TEXTS]
    texts += texts[:1] * 50
    spaces = record_fitted_spaces(monkeypatch)
    benchmark_df = spark.createDataFrame(
        pa.table({"item_id": range(len(items)), "text": items})
    )
    with_leaks(make_documents_df(spark, enumerate(texts)), benchmark_df)
    assert_fitted_on(spaces, items, texts)


def test_detects_copies_and_paraphrases_without_false_positives(spark, tmp_path):
    items = [make_text(12 + n % 70, n) for n in range(400)]

    def pad_text(text: str, seed: int) -> str:
        return f"{make_text(seed % 90, 1000 + seed)} {text} {make_text(seed % 50, 2000 + seed)}"

    leaks = [pad_text(item, n) for n, item in enumerate(items)]
    leaks += [
        pad_text(replace_words(item, len(item.split()) // 5, n), n)
        for n, item in enumerate(items)
    ]
    leaks += [f"{make_text(50_000, 999)} {items[0].upper().replace(' ', ', ')}"]
    clean_texts = [
        pad_text(" ".join(sorted(item.split())), n)
        for n, item in enumerate(items[30:60])
    ]
    clean_texts += [*EDGE_CASE_TEXTS, *(make_text(200, 3000 + n) for n in range(300))]
    data_dir = write_tables(
        tmp_path,
        documents=make_documents_table(enumerate(leaks + clean_texts)),
        benchmark=pa.table({"item_id": range(len(items)), "text": items}),
    )
    actual = [
        row.item_ids
        for row in sorted(queries.benchmark_leaks(spark, data_dir).collect())
    ]
    assert actual == [[n % len(items)] for n in range(len(leaks))] + [[]] * len(
        clean_texts
    )


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = make_text(30, 1)
    other_question = make_text(30, 2)
    items = [
        (1, question, "forty two"),
        (2, other_question, None),
        (2, other_question, None),
        (None, other_question, None),
    ]
    items += [(3, None, None), (4, "", None), (5, "x", None), (6, "?!", None)]
    benchmark_df = spark.createDataFrame(
        items, "item_id long, text string, answer string"
    )
    paraphrase = replace_words(question, 11, 0)
    rows = [
        (None, f"{paraphrase}? Forty-two."),
        (1, f"{paraphrase}? Seven."),
        (1, other_question),
        (1, other_question),
    ]
    docs_df = make_documents_df(spark, [*rows, (2, "x")], "leaks", "answer")
    results = with_leaks(
        docs_df, benchmark_df, LeakSearchConfig(benchmark_bytes=400)
    ).collect()
    leaks = [[(leak.item_id, leak.has_answer) for leak in row.leaks] for row in results]
    assert leaks == [[(1, True)], [], *[[(None, True), (2, True)]] * 2, []]


def test_detects_excerpts_of_long_items(spark):
    items = [make_text(600, n) for n in range(40)]

    def make_excerpt_text(item_id: int, length: int, num_edits: int = 0) -> str:
        start = (600 - length) * item_id // (len(items) - 1)
        excerpt = replace_words(
            " ".join(items[item_id].split()[start : start + length]), num_edits, item_id
        )
        return f"{make_text(3 * item_id, 1000 + item_id)} {excerpt} {make_text(item_id, 2000 + item_id)}"

    item_ids = range(len(items))
    texts = [
        make_excerpt_text(n, *params)
        for params in ((55,), (100, 15), (20,))
        for n in item_ids
    ]
    benchmark_df = spark.createDataFrame(pa.table({"item_id": item_ids, "text": items}))
    results = sorted(
        with_leaks(make_documents_df(spark, enumerate(texts)), benchmark_df).collect()
    )
    leaks = [[leak.item_id for leak in row.leaks] for row in results]
    assert leaks == [[n] for n in item_ids] * 2 + [[]] * len(items)


def test_leaks_match_brute_force_when_rare_words_are_replaced(spark):
    rng = random.Random(0)
    stop_words = "the of and to in is that for".split()

    def make_sentence(num_words: int, seed: int) -> list[str]:
        return [
            rng.choice([word, rng.choice(stop_words)])
            for word in make_text(num_words, seed).split()
        ]

    items = [make_sentence(15 + 2 * n, n) for n in range(24)]
    answers = [f"answer{n}" if n % 2 else None for n in range(len(items))]
    texts = [make_sentence(60, 1000 + n) for n in range(100)]
    edit_params = (0.3, 0, 0), (0.3, 0, 1), (0.4, 5, 0), (0.5, 5, 0), (0.6, 5, 0)
    for n, item in enumerate(items):
        for edit_ratio, suffix_length, padding in edit_params:
            rare_first = sorted(
                range(len(item) - suffix_length),
                key=lambda i: (item[i] in stop_words, -i),
            )
            edit_indices, text = rare_first[
                : int(edit_ratio * len(item))
            ], make_sentence(n, 2000 + n)
            for i, word in enumerate(item):
                text += [
                    f"other{i}" if i in edit_indices else word,
                    *["well"] * padding,
                ]
            texts.append(text + [answers[n]] * bool(suffix_length and answers[n]))

    def brute_force_leaks(text: list[str]) -> list[tuple[int, float]]:
        leaks = []
        for n, item in enumerate(items):
            windows = (
                text[start : start + 2 * len(item)] for start in range(len(text))
            )
            overlap = max(lcs_length(item, window) for window in windows) / len(item)
            has_answer = (
                f" {answers[n] or ' '.join(item[-5:])} " in f" {' '.join(text)} "
            )
            leaks += [(n, overlap)] * (overlap >= (0.5 if has_answer else 0.7))
        return leaks

    benchmark_data = {
        "item_id": range(len(items)),
        "text": list(map(" ".join, items)),
        "answer": answers,
    }
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    results = sorted(
        with_leaks(docs_df, spark.createDataFrame(pa.table(benchmark_data))).collect()
    )
    expected = list(map(brute_force_leaks, texts))
    assert sum(map(len, expected)) >= 4 * len(items)
    assert [[leak[:2] for leak in row.leaks] for row in results] == expected


def test_detects_long_verbatim_quotes_regardless_of_item_length(spark):
    items = [make_text(length, length).split() for length in (59, 64, 600)]
    quotes = [
        (n, start, length)
        for n in range(3)
        for start in range(25)
        for length in (23, 24)
    ]
    quotes += [(n, 0, 40) for n in range(3)] + [
        (n, len(items[n]) - 24, 24) for n in range(3)
    ]
    texts = [
        f"as in {' '.join(items[n][start : start + length])} etc"
        for n, start, length in quotes
    ]
    benchmark = pa.table({"item_id": range(3), "text": list(map(" ".join, items))})
    result_df = with_leaks(
        make_documents_df(spark, enumerate(texts)), spark.createDataFrame(benchmark)
    )
    leaks = [[leak[:2] for leak in row.leaks] for row in sorted(result_df.collect())]
    assert leaks == [
        [(n, length / len(items[n]))] * (length >= 24) for n, _, length in quotes
    ]
