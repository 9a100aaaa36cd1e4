"""Shuffle-free lookups of string keys, using an array of entries sorted by key digest."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, pmod, struct, transform, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from spreadwatch.llm.arrays import (
    flatten_list_array,
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
)
from spreadwatch.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    required_partitions,
    write_whole,
)
from spreadwatch.sources import files
from spreadwatch.sources.scratch import scratch_folder


def probe(
    table: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the indices of the ``keys`` found in a table sorted by digest, and their entries.

    Binary search finds all entries with a key's digest; comparing stored keys resolves collisions.
    """
    stored_digests = table["digest"].to_numpy()
    starts = np.searchsorted(stored_digests, digests)
    counts = np.searchsorted(stored_digests, digests, "right") - starts
    key_indices = lengths_to_segment_ids(counts)
    entries = table["entry"].take(concat_ranges(starts, counts))
    is_match = pc.equal(entries.field("key"), keys.take(key_indices))
    return key_indices[is_match.to_numpy(zero_copy_only=False)], entries.filter(
        is_match
    )


@lru_cache(maxsize=256)
def _memory_map_shard(name: str) -> pa.RecordBatch:
    """Memory-map a shard so that all workers on a host share it. Pages are read on demand."""
    return pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)


@dataclass(frozen=True)
class DigestArray:
    """A lookup table with a unique ``key``, stored as Arrow files replicated to every executor."""

    shard_names: tuple[str, ...]
    entry_type: str

    @classmethod
    def ship(
        cls, entries: DataFrame, size: int, shard_bytes: int = 64 << 20
    ) -> DigestArray:
        """Write shards sorted by xxhash, one task per shard, and distribute them to executors.

        ``size`` is the approximate total size of the entries in bytes.
        """
        spark = entries.sparkSession
        folder = scratch_folder(entries.sparkSession, "digests")
        shard_names = tuple(
            f"{uuid.uuid4().hex}.arrow"
            for _ in range(required_partitions(size, shard_bytes))
        )
        hashed_entries = entries.select(
            xxhash64("key").alias("digest"), struct("*").alias("entry")
        )
        empty_batch = pa.RecordBatch.from_pylist(
            [], to_arrow_schema(hashed_entries.schema)
        )

        def write_shard(batches: Batches) -> Batches:
            shard = pa.concat_batches(list(batches) or [empty_batch]).sort_by("digest")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_file(sink, shard.schema) as writer:
                writer.write_batch(shard)
            write_whole(
                folder, shard_names[TaskContext.get().partitionId()], sink.getvalue()
            )
            yield pa.record_batch({"entries": [len(shard)]})

        files.make_folder(spark, folder)
        shards = hashed_entries.repartitionById(
            len(shard_names), pmod("digest", lit(len(shard_names))).cast("int")
        )
        map_batches(shards, write_shard, "entries long").collect()
        for shard_name in shard_names:
            spark.sparkContext.addFile(f"{folder}/{shard_name}")
        return cls(shard_names, entries.schema.simpleString())

    def with_entries(self, df: DataFrame, name: str, keys: Column) -> DataFrame:
        """Add or replace column ``name`` with the entries matching each row's array of keys."""
        shard_names = self.shard_names

        def lookup_entries(key_lists: pa.Array, digest_lists: pa.Array) -> pa.Array:
            digests, counts = flatten_list_array(digest_lists)
            flat_keys = pc.list_flatten(key_lists)
            shard_ids = digests % len(shard_names)
            matched_key_indices, entries = [], []
            for shard_id, shard_name in enumerate(shard_names):
                key_indices = np.flatnonzero(shard_ids == shard_id)
                hits, matches = probe(
                    _memory_map_shard(shard_name),
                    digests[key_indices],
                    flat_keys.take(key_indices),
                )
                matched_key_indices.append(key_indices[hits])
                entries.append(matches)
            row_indices = lengths_to_segment_ids(counts)[
                np.concatenate(matched_key_indices)
            ]
            entries_by_row = pa.concat_arrays(entries).take(
                np.argsort(row_indices, kind="stable")
            )
            return to_list_array(
                entries_by_row, np.bincount(row_indices, minlength=len(counts))
            )

        # Emit the keys from a generator so they are evaluated once for both strings and digests.
        keyed_df = df.withColumn(name, explode(array(keys)))
        digests = transform(name, lambda key: xxhash64(key))
        lookup_udf = make_arrow_udf(
            df.sparkSession, lookup_entries, f"array<{self.entry_type}>"
        )
        return keyed_df.withColumn(name, lookup_udf(name, digests))
