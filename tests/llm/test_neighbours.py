import numpy as np
import pyarrow as pa
import pytest

from spreadwatch.llm import queries
from spreadwatch.llm.neighbours import MultiIndex, find_nearest_neighbours
from tests.llm.support import write_tables


@pytest.mark.parametrize("radius", [0, 1, 7, 8, 13, 24, 31, 64])
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    bit_flips = rng.random((3000, 64)) < rng.random((3000, 1)) ** 2
    query_code = np.uint64(0x0123456789ABCDEF)
    codes = np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ query_code
    expected = np.flatnonzero(bit_flips.sum(1) <= radius)
    assert np.array_equal(MultiIndex(codes).within(query_code, radius), expected)


@pytest.mark.parametrize("dimension, spread", [(64, 0.0), (24, 0.5), (200, 0.2)])
def test_recall_against_brute_force(spark, dimension, spread):
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(3000, dimension)) * rng.lognormal(0, spread, (3000, 1))
    table = pa.table(
        {"vec_id": range(3000), "embedding": list(vectors), "score": ["extra"] * 3000}
    )
    df = spark.createDataFrame(table)
    results = find_nearest_neighbours(
        df, df.filter("vec_id % 4 = 0"), sample_rows=1000, block_rows=700
    ).collect()
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (q, v) for q in range(0, 3000, 4) for v in np.argsort(-dot_products[q])[:20]
    }
    assert len(results) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.95 * len(expected)
    assert all(
        np.isclose(row.score, dot_products[row.query_id, row.vec_id]) for row in results
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, np.nan],
        [-np.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        (0, [1, 0]),
        (3, [2, 1]),
        (3, [2, 1]),
        (2, [2, 5]),
        (1, [-1, 0]),
        (None, [9, 9]),
    ]
    rows += [(20 * (i + 1), vector) for i, vector in enumerate(invalid_vectors)]
    ids, vectors = zip(*rows)
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    result_df = queries.nearest_embeddings(
        spark, write_tables(tmp_path, embeddings=table)
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
    for subset in (table[:0], table[:1], table[1:4]):
        assert queries.nearest_embeddings(
            spark, write_tables(tmp_path, embeddings=subset)
        ).isEmpty()
