"""Test that every named query handles empty and all-null input tables."""

import pyarrow as pa
import pytest

from spreadwatch.llm import queries
from spreadwatch.session import run_concurrently
from tests.llm.support import write_tables

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
CONFLICTING_COLUMNS = dict.fromkeys(
    ("score", "count", "size", "batch", "host", "spans", "label"), pa.string()
)

ROW_WISE_QUERIES = (
    queries.secret_findings,
    queries.quality_scores,
    queries.url_verdicts,
    queries.benchmark_leaks,
    queries.toxicity_scores,
)
ID_KEYED_QUERIES = (
    queries.training_shards,
    queries.nearest_embeddings,
    queries.repeats_removed,
    queries.packed_pieces,
    queries.near_duplicate_groups,
)


@pytest.mark.parametrize("rows", [0, 2])
def test_null_rows_are_preserved_unless_query_requires_id(
    spark, tokenizer, tmp_path, rows
):
    tables = {
        name: pa.Table.from_pylist(
            [{}] * rows, pa.schema(columns | CONFLICTING_COLUMNS)
        )
        for name, columns in SCHEMAS.items()
    }
    folder = write_tables(tmp_path, **tables)
    results = run_concurrently(
        spark,
        lambda query: query(spark, folder).collect(),
        ROW_WISE_QUERIES + ID_KEYED_QUERIES,
    )
    assert list(map(len, results)) == [rows] * len(ROW_WISE_QUERIES) + [0] * len(
        ID_KEYED_QUERIES
    )
