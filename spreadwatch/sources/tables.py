"""Typed Parquet tables that support appends and date partition overwrites, but not deletes.

A table consists of ordinary Spark output directories, numbered in creation order::

    prices/000000-added/event_date=2024-01-01/part-....parquet
    prices/000001-rewritten/event_date=2024-01-01/part-....parquet
    prices/000002-added/event_date=2024-01-02/part-....parquet

A ``rewritten`` directory becomes visible once it has a ``_SUCCESS`` marker. Its partitions then
supersede the same dates in all earlier directories. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr

from spreadwatch.functions.times import as_utc, to_utc_date, timestamp_ntz_literal
from spreadwatch.schemas import TableSpec
from spreadwatch.sources import files

_ADDED = "added"
_REWRITTEN = "rewritten"

# Default partition for rows with a null timestamp.
_NULL_PARTITION_DATE = date(1970, 1, 1)


def time_range_aggregates(time_col: Column) -> list[Column]:
    """Return aggregates for the ``Table.read`` bounds (``since``, ``days``) covering a column."""
    return [
        F.min(time_col).alias("since"),
        collect_set(to_utc_date(time_col)).alias("days"),
    ]


def _scan(spark: SparkSession, ddl: str, paths: Sequence[str]) -> DataFrame:
    df = spark.read.schema(ddl).parquet(*paths)
    return df if paths else df.limit(0)


def _read_stream(spark: SparkSession, spec: TableSpec, pattern: str) -> DataFrame:
    return spark.readStream.schema(spec.ddl).parquet(pattern, recursiveFileLookup=True)


def _partition_date(spec: TableSpec) -> Column:
    return expr(
        f"coalesce(CAST({spec.dated_by} AS date), DATE '{_NULL_PARTITION_DATE}')"
    )


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table's files. ``rows`` includes the partition column, if any."""

    spec: TableSpec
    rows: DataFrame

    def read(
        self, since: datetime | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return the rows, optionally filtered by ``since`` (inclusive) and ``days``.

        Filters apply to the date column for partition pruning, and to the timestamp column for
        row group skipping.
        """
        spec, df = self.spec, self.rows
        if spec.dated_by and days is not None:
            df = df.filter(col(spec.day_column).isin(list(days)))
            if (
                since is None
                and min(days, default=_NULL_PARTITION_DATE) > _NULL_PARTITION_DATE
            ):
                since = datetime.combine(min(days), time.min)
        if spec.dated_by and since:
            date_filter = col(spec.day_column) >= as_utc(since).date()
            df = df.filter(
                date_filter & (col(spec.dated_by) >= timestamp_ntz_literal(since))
            )
        return df.drop(spec.day_column) if spec.dated_by else df


@dataclass(frozen=True)
class Export:
    """A read-only table export in a Parquet file or directory. A missing path reads as empty."""

    spark: SparkSession
    spec: TableSpec
    path: str

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the export's current rows."""
        spec = self.spec
        paths = [self.path] if files.exists(self.spark, self.path) else []
        df = _scan(self.spark, spec.ddl, paths).selectExpr(*spec.columns)
        partition_cols = (
            {spec.day_column: _partition_date(spec)} if spec.dated_by else {}
        )
        return Snapshot(spec, df.withColumns(partition_cols))

    def stream(self) -> DataFrame:
        """Read the export as a streaming DataFrame."""
        # The file stream source accepts a single file only as a glob, hence the braces.
        folder, name = self.path.rsplit("/", 1)
        return _read_stream(self.spark, self.spec, f"{folder}/{{{name}}}")


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``. Without data, it reads as an empty DataFrame with its schema.

    The initial rows come from ``seed``, which is read in place and never modified, so a large
    history can be reused without copying it.
    """

    spark: SparkSession
    spec: TableSpec
    path: str
    seed: Export | Table | None = None

    def read(
        self, since: datetime | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by ``since`` (inclusive) and ``days``."""
        return self.snapshot().read(since, days)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the table, so that multiple reads see the same files."""
        if self.spec.dated_by:
            return Snapshot(self.spec, self._dated_rows())
        paths, seeds = [], [self.seed] if self.seed else []
        for path in self._newest_first():
            paths.append(path)
            if path.endswith(_REWRITTEN):
                seeds = []
                break
        dfs = [
            *(seed.snapshot().rows for seed in seeds),
            _scan(self.spark, self.spec.ddl, paths),
        ]
        return Snapshot(self.spec, reduce(DataFrame.unionByName, dfs))

    def read_written(self, since: datetime | None = None) -> DataFrame:
        """Return the current rows from this table's own files, excluding the seed."""
        return replace(self, seed=None).read(since)

    def stream(self) -> DataFrame:
        """Stream the seed and all appended rows exactly once. Rewrites are not re-emitted.

        Each micro-batch reads all new files, because file order does not imply row order.
        """
        appended = _read_stream(self.spark, self.spec, f"{self.path}/*-{_ADDED}")
        return self.seed.stream().unionByName(appended) if self.seed else appended

    def append_folder(self) -> str:
        """Return the output directory for appends."""
        folders = self._folders()
        if folders and folders[-1].endswith(_ADDED):
            return f"{self.path}/{folders[-1]}"
        return self._new_folder(_ADDED)

    def append(self, df: DataFrame, *metrics: tuple[Observation, Column]) -> int:
        """Append ``df`` and return the row count, observing ``metrics`` during the write."""
        return self._write(df, self.append_folder(), *metrics)

    def insert_new(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        since: datetime | None = None,
        days: Collection[date] | None = None,
    ) -> int:
        """Insert the rows whose key is not already in the table and return the number inserted.

        The call is idempotent. ``since`` and ``days`` let the anti join avoid a full table scan
        and must cover every row of ``df``.
        """
        existing_keys = self.read(since, days).select(*key_cols)
        return self.append(df.join(existing_keys, list(key_cols), "left_anti"))

    def rewrite(self, df: DataFrame) -> int:
        """Overwrite the date partitions present in ``df`` and return the row count.

        An unpartitioned table is overwritten in full. Rewrites are atomic for readers.
        """
        return self._write(df, self._new_folder(_REWRITTEN))

    def _folders(self) -> list[str]:
        return files.list_dir(
            self.spark, self.path, rf"\d{{6}}-({_ADDED}|{_REWRITTEN})"
        )

    def _new_folder(self, suffix: str) -> str:
        last_index = max(
            (int(name.partition("-")[0]) for name in self._folders()), default=-1
        )
        return f"{self.path}/{last_index + 1:06d}-{suffix}"

    def _newest_first(self) -> list[str]:
        paths = (f"{self.path}/{name}" for name in reversed(self._folders()))
        return [
            p
            for p in paths
            if p.endswith(_ADDED) or files.is_write_complete(self.spark, p)
        ]

    def _dated_rows(self) -> DataFrame:
        """Union the seed and output directories, excluding partitions that were later rewritten."""
        day_col, dfs, rewritten_days = self.spec.day_column, [], set()

        def drop_superseded(df: DataFrame) -> DataFrame:
            return (
                df.filter(~col(day_col).isin(list(rewritten_days)))
                if rewritten_days
                else df
            )

        ddl = f"{self.spec.ddl}, {day_col} date"
        for path in self._newest_first():
            partition_dirs = files.list_dir(self.spark, path, f"{day_col}=.*")
            partition_days = {
                date.fromisoformat(name.partition("=")[2]) for name in partition_dirs
            }
            if partition_days - rewritten_days:
                dfs.append(drop_superseded(_scan(self.spark, ddl, [path])))
            if path.endswith(_REWRITTEN):
                rewritten_days |= partition_days
        seed_df = (
            drop_superseded(self.seed.snapshot().rows)
            if self.seed
            else _scan(self.spark, ddl, [])
        )
        return reduce(DataFrame.unionByName, dfs, seed_df)

    def _write(
        self, df: DataFrame, folder: str, *metrics: tuple[Observation, Column]
    ) -> int:
        spec = self.spec
        df = df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in spec.columns.items())
        )
        if spec.dated_by:
            df = df.withColumn(spec.day_column, _partition_date(spec))
            df = files.in_even_files(df, spec.day_column)
            df = df.sortWithinPartitions(spec.day_column, spec.dated_by)
        else:
            df = files.in_even_files(df)
        count_observation = Observation()
        for observation, aggregate in (
            (count_observation, count("*").alias("rows")),
            *metrics,
        ):
            df = df.observe(observation, aggregate)
        df.write.options(**files.PARQUET_OPTIONS).parquet(
            folder,
            mode="append",
            partitionBy=spec.day_column if spec.dated_by else None,
        )
        return count_observation.get["rows"]
