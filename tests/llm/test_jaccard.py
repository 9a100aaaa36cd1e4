import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from spreadwatch.llm import queries
from spreadwatch.llm.components import connected_components
from spreadwatch.llm.jaccard import JaccardJoin, remove_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    replace_words,
    make_text,
    write_tables,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    shingle_sets: list, threshold: str
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and len(set_a & set_b) >= Fraction(threshold) * len(set_a | set_b)
    ]


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts() -> list:
    boilerplate = make_text(60, 1)
    revisions = [make_text(100, 2)]
    for step in range(25):
        revisions.append(replace_words(revisions[-1], 1, step))
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\tB",
        "É b",
        "é b",
        "b a",
        *revisions,
    ]
    corpus += [replace_words(make_text(120, 3 + n % 3), n % 4, n) for n in range(300)]
    corpus += [f"{boilerplate} {make_text(n, 100 + n)}" for n in range(30)]
    corpus += [make_text(num_words, 7) for num_words in (20, 23, 27, 100)]
    corpus += [make_text(20_000, 8), replace_words(make_text(20_000, 8), 100, 0)]
    random.Random(0).shuffle(corpus)
    return corpus


def test_near_duplicate_groups_match_brute_force(spark, texts, tmp_path):
    shingle_sets = [shingles(text, 4) for text in texts]
    labels = label_connected_components(
        len(shingle_sets), brute_force_similar_pairs(shingle_sets, "0.85")
    )
    data_dir = write_tables(tmp_path, documents=make_documents_table(enumerate(texts)))
    rows = sorted(queries.near_duplicate_groups(spark, data_dir).collect())
    assert rows == list(zip(range(len(shingle_sets)), map(len, shingle_sets), labels))


def test_finds_all_similar_pairs_when_every_word_is_frequent(spark):
    rng = random.Random(0)
    texts = [
        " ".join(map(str, rng.sample(range(24), rng.randint(8, 12))))
        for _ in range(700)
    ]
    shingle_sets = [shingles(text, 1) for text in texts]
    pairs = brute_force_similar_pairs(shingle_sets, "0.75")
    join = JaccardJoin.of(
        make_documents_df(spark, enumerate(texts)), width=1, threshold=0.75
    )
    first_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(list(enumerate(shingle_sets)))
    }
    expected = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in pairs
        if {a, b} <= set(first_ids.values())
    ]
    assert sorted(join.pairs().select("a", "b", "overlap").collect()) == expected
    component_ids = [row.component_id for row in sorted(join.groups().collect())]
    assert component_ids == label_connected_components(len(shingle_sets), pairs)


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_text(200, 1)
    rows = [
        (5, text),
        (2, replace_words(text, 1, 0)),
        (2, replace_words(text, 1, 0)),
        (None, text),
        (9, None),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (8, None)], "size", "component_id", "row"
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 8, 9]


def test_connected_components_when_edges_exceed_task_limit(spark):
    edges = (
        [(n, n + 1) for n in range(60)] + [(99, n) for n in range(70, 99)] + [(65, 65)]
    )
    table = pa.table(list(zip(*edges)), ["a", "b"])
    actual = connected_components(spark.createDataFrame(table), task_links=40).collect()
    labels = label_connected_components(100, edges)
    assert sorted(actual) == [
        (node, labels[node]) for node in sorted({*sum(edges, ())})
    ]
