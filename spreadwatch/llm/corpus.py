"""Helpers for document DataFrames, which have at least an integer ``doc_id`` and a ``text`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    max_by,
    struct,
    xxhash64,
)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest ``order_col`` for each ID.

    The IDs are checked first to avoid shuffling the full table when there are no duplicates.
    """
    valid_rows = df.filter(col(id_col).isNotNull())
    if valid_rows.select(id_col).groupBy(id_col).count().filter("count > 1").isEmpty():
        return valid_rows
    max_row = max_by(struct("*"), struct(order_col))
    return valid_rows.groupBy(id_col).agg(max_row.alias("row")).select("row.*")


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replace null texts with empty strings, and deduplicate by ID."""
    text = coalesce("text", lit("")).alias("text")
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), text))


def prepare_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return ``text`` and ``label`` for every ID that has both a document and a label.

    Labels other than 0 or 1 are ignored. If an ID has several labels or texts, the maximum of each
    is used.
    """
    # Both sides grow with the corpus, so use a sort-merge join rather than a broadcast.
    return _join_texts(_filter_valid_labels(labels, label_col).hint("merge"), docs)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Like ``prepare_labelled_texts``, but for at most ``max_rows`` IDs, sampled by ID hash."""
    sorted_labels = _filter_valid_labels(labels, label_col).orderBy(
        xxhash64("doc_id"), desc("label")
    )
    return _join_texts(broadcast(sorted_labels.limit(max_rows)), docs)


def _filter_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    return int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")


def _join_texts(labels: DataFrame, docs: DataFrame) -> DataFrame:
    return (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(labels, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("label").alias("label"))
        .drop("doc_id")
    )
