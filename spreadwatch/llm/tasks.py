"""Helpers for running Arrow and NumPy code in Spark tasks and materializing the results."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from spreadwatch.llm.arrays import (
    flatten_list_array,
    to_list_array,
    slice_by_text_bytes,
)
from spreadwatch.session import is_local, unless_set
from spreadwatch.sources.files import PARQUET_OPTIONS
from spreadwatch.sources.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

PARTIAL_SUMS_SCHEMA = "slice long, values array<float>"
_SLICE_LENGTH = 4096
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts, unless the session already sets a limit.

    In local mode, also add the library to the workers' ``PYTHONPATH``. Clusters use ``--py-files``.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "12m")
    if is_local(spark):
        environment = spark.sparkContext.environment
        root = str(Path(__file__).parents[2])
        python_paths = filter(None, environment.get("PYTHONPATH", "").split(os.pathsep))
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys([*python_paths, root])
        )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _prepare_workers(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_groups(rows: DataFrame, key: str, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to each group. Callers must choose a key that bounds the group size."""
    _prepare_workers(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(func, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF."""
    _prepare_workers(spark)
    return arrow_udf(func, return_type)


def with_scores(
    docs: DataFrame, scorer: Callable[[pa.Array], np.ndarray], name: str
) -> DataFrame:
    """Add or replace column ``name`` with scores for ``text``. ``scorer`` must fit in a broadcast."""
    scorer_broadcast = docs.sparkSession.sparkContext.broadcast(scorer)

    def score_texts(texts: pa.Array) -> pa.Array:
        scores = (
            scorer_broadcast.value(texts[text_slice])
            for text_slice in slice_by_text_bytes(texts)
        )
        return pa.array(np.concatenate([np.empty(0), *scores]))

    score_udf = make_arrow_udf(docs.sparkSession, score_texts, "double")
    return docs.withColumn(name, score_udf(col("text").cast("string")))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it ends."""
    return unless_set(spark, {_SHUFFLE_CLEANUP_CONF: True})


def staged(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, by default in the shared checkpoint directory.

    This truncates the lineage, gives the optimizer size statistics, and lets it split skewed joins
    on the result. Upstream shuffle files are no longer needed, so they are deleted immediately.
    """
    spark = rows.sparkSession
    path = path or scratch_folder(spark, "corpus")
    with eager_shuffle_cleanup(spark):
        rows.write.options(**PARQUET_OPTIONS).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def write_whole(
    folder: str, name: str, content: bytes | np.ndarray | pa.Buffer
) -> None:
    """Write to a temporary file and rename it, so failed or duplicate task attempts are safe."""
    file_system, root = FileSystem.from_uri(folder)
    temp_path = f"{root}/_{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as sink:
        sink.write(content)
    file_system.move(temp_path, f"{root}/{name}")


def required_partitions(total_size: float | None, partition_size: int) -> int:
    """Return the number of partitions needed for ``total_size``, with a minimum of one."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def to_partial_sums(values: np.ndarray) -> pa.RecordBatch:
    """Convert one task's partial sum array to rows of ``PARTIAL_SUMS_SCHEMA``."""
    lengths = np.diff(np.arange(0, values.size, _SLICE_LENGTH), append=values.size)
    slices = to_list_array(values.astype(np.float32).ravel(), lengths)
    return pa.record_batch({"slice": np.arange(len(lengths)), "values": slices})


def aggregate_partial_sums(rows: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the ``to_partial_sums`` rows by slice on the executors and collect the total."""

    def sum_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += (
                flatten_list_array(batch["values"])[0]
                .reshape(len(batch), -1)
                .sum(0, dtype=np.float64)
            )
        yield pa.record_batch(
            {"slice": batch["slice"][:1], "values": [total.astype(np.float32)]}
        )

    totals = (
        map_groups(rows, "slice", sum_slice, PARTIAL_SUMS_SCHEMA)
        .toArrow()
        .sort_by("slice")
    )
    return (
        flatten_list_array(totals["values"])[0].reshape(shape)
        if len(totals)
        else np.zeros(shape, np.float32)
    )
