"""Named corpus queries that run each operator on a data directory with its production settings.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each
as ``<table>.parquet``. Where an operator returns full texts or token ids, its query returns a digest.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from spreadwatch.functions.costly import repartition_if_small
from spreadwatch.llm import credentials, packing, url_filter
from spreadwatch.llm.decontamination import with_leaks
from spreadwatch.llm.jaccard import JaccardJoin
from spreadwatch.llm.neighbours import find_nearest_neighbours
from spreadwatch.llm.quality import fit_quality
from spreadwatch.llm.suffix_index import remove_duplicate_substrings
from spreadwatch.llm.tokens import read_tokenizer
from spreadwatch.llm.toxicity import ToxicityModel, fit_toxicity
from spreadwatch.llm.training_order import write_training_order
from spreadwatch.sources.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
PACKED_SEQUENCE_LENGTH = 4096
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# DuckDB SQL reference implementation of ``url_verdicts``, used by the tests.
URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _select_predictions(
    scored_docs: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-confidence secret counts and digest, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return credentials.with_secret_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(k)).cast("long").alias(f"n_{k}")
            for k in credentials.STRONG_KINDS
        ),
        sha2(format_spans(filter_spans(*credentials.STRONG_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on 75% of the labels."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(2, 4)
    model = fit_quality(docs, table(spark, data_dir, "labels").filter(~is_held_out))
    return _select_predictions(model.score(docs), is_held_out, QUALITY_THRESHOLD)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards and return the location of each sequence."""
    output_dir = scratch_folder(spark, "shards")
    tokenizer = read_tokenizer(TOKENIZER_FILE)
    return write_training_order(
        _read_documents(spark, data_dir), output_dir, tokenizer, EOS_TOKEN_ID, "epoch-0"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, most specific matching rule and allow/block verdict."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product of every 20th vector, excluding itself."""
    vectors = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes.

    Returns each document's removal counts and a digest of its remaining text.
    """
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    docs = _read_documents(spark, data_dir)
    pieces = packing.tokenize_into_pieces(
        docs, read_tokenizer(TOKENIZER_FILE), EOS_TOKEN_ID, PACKED_SEQUENCE_LENGTH
    )
    checksummed_pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack(
        checksummed_pieces, PACKED_SEQUENCE_LENGTH, expected_pieces=docs.count()
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return JaccardJoin.of(
        _read_documents(spark, data_dir), width=4, threshold="0.85"
    ).groups()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item ids and maximum overlap."""
    docs = with_leaks(
        _read_documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    return docs.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        array_distinct("leaks.item_id").alias("item_ids"),
        coalesce(array_max("leaks.overlap"), lit(0.0)).alias("overlap"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on 80% of the labels in ``data_dir``."""
    labels = table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return fit_toxicity(table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on 80% of the labels."""
    scored_docs = train_toxicity_model(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    return _select_predictions(scored_docs, _in_fold(0, 5), TOXICITY_THRESHOLD)
