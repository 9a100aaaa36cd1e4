"""Helpers that give named queries access to their data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from spreadwatch.sources import files
from spreadwatch.sources.lake import Lake
from spreadwatch.sources.scratch import scratch_folder

# A fixed default as-of time keeps query results deterministic for a given data directory.
DEFAULT_AS_OF = datetime(2024, 1, 2, 6)


def open_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Open ``data_dir`` for reading. Missing tables are empty; a missing directory is an error."""
    if not files.exists(spark, data_dir):
        raise FileNotFoundError(f"no data folder at {data_dir}")
    return Lake(spark, data_dir)


def create_sandbox_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake in the shared scratch directory, initialized from ``data_dir``."""
    return Lake(spark, scratch_folder(spark, "lake"), open_lake(spark, data_dir))


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create a lake with empty tables in the shared scratch directory."""
    return Lake(spark, scratch_folder(spark, "lake"))
