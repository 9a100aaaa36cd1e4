"""Keyed tables that streams upsert into."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from spreadwatch.operators.dedup import first_per_key
from spreadwatch.schemas import TableSpec
from spreadwatch.sources.lake import Lake


class Changelog:
    """A merge-on-read table: batches append changed rows, reads return the latest row per key.

    Upserts are idempotent, and their cost scales with the number of changed rows. ``compact``
    drops superseded versions.
    """

    def __init__(self, lake: Lake, spec: TableSpec) -> None:
        self._key = spec.key
        self._versions = lake.table(
            replace(spec, columns={**spec.columns, "batch_id": "bigint"})
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df``, superseding any existing rows with the same keys."""
        self._versions.append(df.withColumn("batch_id", lit(batch_id)))

    def read(self, since: datetime | None = None) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._versions.read(since)).drop("batch_id")

    def compact(self, days: Collection[date] | None = None) -> int:
        """Rewrite ``days`` (default: all) with the latest row per key and return the row count."""
        return self._versions.rewrite(self._newest(self._versions.read(days=days)))

    def _newest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self._key, [desc("batch_id")])
