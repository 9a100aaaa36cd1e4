"""Storage for intermediate results that tolerates executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from spreadwatch.session import is_local
from spreadwatch.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spreadwatch-"))
    return sc.getCheckpointDir()


def _unique_path(folder: str, prefix: str) -> str:
    return f"{folder.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return _unique_path(_checkpoint_root(spark), prefix)


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a scratch directory and deletes it on exit."""
    return files.own_folder(spark, scratch_folder(spark, prefix))


def materialize(rows: DataFrame, prefix: str, folder: str | None = None) -> DataFrame:
    """Write ``rows`` under ``folder`` (default: the checkpoint directory) and read them back.

    This truncates the lineage, avoids recomputation, and gives the optimizer accurate sizes.
    """
    path = _unique_path(folder or _checkpoint_root(rows.sparkSession), prefix)
    rows.write.options(**files.PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
