"""Sorted arrays of small fixed-width records, stored in pages to avoid Spark's per-row overhead.

Records are sorted bytewise. Each row holds a *page* of consecutive records and a copy of the first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from spreadwatch.llm.arrays import to_binary_array, to_byte_buffer, find_runs
from spreadwatch.llm.tasks import Batches, map_batches, map_groups, required_partitions

PAGES_SCHEMA = "first binary, records binary"

_RECORDS_PER_PAGE = 256
_PAGES_PER_TASK = 2048
_SAMPLES_PER_RANGE = 16


def sort_records(records: np.ndarray) -> np.ndarray:
    """Sort records bytewise. Presorted runs are merged rather than sorted again."""
    return np.sort(records.view(f"S{records.itemsize}"), kind="stable").view(
        records.dtype
    )


def paged(ordered: np.ndarray) -> pa.RecordBatch:
    """Split sorted records into pages, one ``PAGES_SCHEMA`` row per page."""
    byte_strings = ordered.view(f"S{ordered.itemsize}")
    page_starts = np.arange(0, len(ordered), _RECORDS_PER_PAGE)
    first_records = to_binary_array(
        byte_strings[page_starts], np.arange(len(page_starts) + 1)
    )
    pages = to_binary_array(byte_strings, np.append(page_starts, len(ordered)))
    return pa.record_batch({"first": first_records, "records": pages})


def merge_sorted_pages(
    pages: DataFrame,
    record_dtype: np.dtype,
    process_range: Callable[[np.ndarray], pa.RecordBatch | pa.Table] = paged,
    schema: str = PAGES_SCHEMA,
) -> DataFrame:
    """Range-partition stored pages and pass each range's sorted records to ``process_range``.

    Range bounds are sampled from the pages' first records, so partitions are balanced regardless
    of the record distribution.
    """
    sc = pages.sparkSession.sparkContext
    bytes_dtype = f"S{record_dtype.itemsize}"
    num_partitions = max(
        required_partitions(pages.count(), _PAGES_PER_TASK), sc.defaultParallelism
    )
    sample = (
        pages.select("first")
        .orderBy(xxhash64("first"))
        .limit(num_partitions * _SAMPLES_PER_RANGE)
    )
    sampled_keys = np.sort(
        to_byte_buffer(sample.toArrow()["first"].combine_chunks())[0].view(bytes_dtype)
    )
    bounds_bc = sc.broadcast(sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])

    def split_by_range(batches: Batches) -> Batches:
        for batch in batches:
            byte_strings = to_byte_buffer(batch["records"])[0].view(bytes_dtype)
            partition_ids = np.searchsorted(bounds_bc.value, byte_strings).astype(
                np.int32
            )
            run_starts, _ = find_runs(partition_ids)
            runs = to_binary_array(
                byte_strings, np.append(run_starts, len(byte_strings))
            )
            yield pa.record_batch({"part": partition_ids[run_starts], "records": runs})

    def merge_runs(runs: pa.Table) -> pa.Table:
        records = to_byte_buffer(runs["records"].combine_chunks())[0].view(record_dtype)
        return pa.table(process_range(sort_records(records)))

    runs_by_range = map_batches(
        pages.select("records"), split_by_range, "part int, records binary"
    )
    return map_groups(
        runs_by_range.repartitionById(num_partitions, "part"),
        "part",
        merge_runs,
        schema,
    )
