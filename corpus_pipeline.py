"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory containing the
labels and the benchmark. All stages except the last preserve their input columns.

Null and empty texts are scored normally, never count as duplicates, and are packed as a single EOS
token. Long texts are not truncated. The second stage drops rows with a null id and deduplicates
by id. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from spreadwatch.llm import credentials, packing, queries
from spreadwatch.llm.corpus import unique_column_name
from spreadwatch.llm.decontamination import remove_contaminated
from spreadwatch.llm.jaccard import remove_near_duplicates
from spreadwatch.llm.tasks import staged
from spreadwatch.llm.tokens import read_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring above the toxicity threshold. Without labels, none are dropped."""
    score_col = unique_column_name(docs, "toxicity")
    scored_df = queries.train_toxicity_model(spark, sf_dir).score(docs, score_col)
    return scored_df.filter(col(score_col) <= queries.TOXICITY_THRESHOLD).drop(
        score_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of word 5-grams, keeping the first of each group."""
    return remove_near_duplicates(docs, width=5, threshold="0.8")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark in ``sf_dir``."""
    return remove_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all credentials and recompute ``n_chars`` if present."""
    masked_df = credentials.masked(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    tokenizer = read_tokenizer(queries.TOKENIZER_FILE)
    chunks_df = packing.tokenize_into_pieces(
        docs, tokenizer, queries.EOS_TOKEN_ID, queries.PACKED_SEQUENCE_LENGTH
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", crc32("ids"))
    return packing.pack(
        checksummed_df, queries.PACKED_SEQUENCE_LENGTH, expected_pieces=docs.count()
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result in shared storage."""
    df = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = staged(stage(spark, df, sf_dir))
    return df
