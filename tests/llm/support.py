"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne su ta ri vo ze pü ñe da fo gu be xi".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "😀 ÄÖ İ 中文",
    "a\0b",
    "De " * 700,
    "z" * 3000,
]


def words(num_words: int, seed: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=num_words)


def make_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` words replaced at random."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = rng.choice(VOCABULARY)
    return " ".join(tokens)


def make_documents_table(rows) -> pa.Table:
    rows = list(rows)
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def make_documents_df(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with a constant column for each of ``extra_columns``."""
    docs_df = spark.createDataFrame(make_documents_table(rows))
    return docs_df.withColumns({name: lit("extra") for name in extra_columns})


def write_tables(folder, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
