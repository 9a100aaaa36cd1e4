"""Incremental deduplication of long substrings using log-structured suffix arrays.

A *level* is the sparse suffix array of 1, 2, 4, ... batches, stored as pages of suffixes sorted by
prefix (``suffixes.py`` explains which are selected and why no duplicate is missed). Adding a batch

1. sorts its suffixes into runs,
2. merges the runs with the levels and scans for *ties*: adjacent suffixes with the same prefix,
3. writes a new level from the same merge, compacting equal-sized levels like the carries of a
   binary counter, and
4. fetches the bytes around the few tied suffixes and compares them exactly.

There are at most log2(batches) + 1 levels, which also bounds how often a suffix is rewritten. Even
a passage shared by a third of the corpus is spread across tasks by the merge's range partitioning
and split into small tie groups. Windows that these groups leave unresolved are sorted by hash, and
only those with equal hashes are compared again.

A byte is removed if a window that covers it also occurs earlier: in an earlier batch, in a document
with a smaller id, or earlier in the same document. Windows never cross documents, and a null text
is treated as empty. Rows with a null id are dropped, duplicate ids within a batch keep the greatest
text, and other columns are ignored. Texts are read in full, and empty input yields empty output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    percentile_approx,
    struct,
    substring,
)

from spreadwatch.llm import suffixes
from spreadwatch.llm.arrays import SLICE_BYTES, slice_by_text_bytes
from spreadwatch.llm.corpus import prepare_texts
from spreadwatch.llm.sorted_pages import (
    PAGES_SCHEMA,
    sort_records,
    merge_sorted_pages,
    paged,
)
from spreadwatch.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    required_partitions,
    staged,
)
from spreadwatch.sources import files
from spreadwatch.sources.scratch import scratch_folder, temporary_folder

_DOCUMENT_KEY = ["batch", "doc_id"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_TABLE_SCHEMAS = {
    "texts": "batch int, doc_id long, text string",
    "level": f"{PAGES_SCHEMA}, tied_bytes long",
    "repeats": "batch int, doc_id long, spans array<struct<start:int,length:int>>",
}
_CLEANED_SCHEMA = "batch int, doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
_SPAN_BYTES_PER_TASK = 12 << 20


class SuffixIndex:
    """Suffix index stored in a shared directory. Supports one writer at a time.

    Each attempt to add a batch writes a new subdirectory, which is committed once its ``repeats``
    table is complete. To recover from an interruption, reopen the index and add the missing batch.
    """

    def __init__(self, spark: SparkSession, folder: str, min_length: int = 100) -> None:
        if min_length < suffixes.PREFIX_BYTES:
            raise ValueError(
                f"repeats must be at least {suffixes.PREFIX_BYTES} bytes long"
            )
        self._spark, self._window = spark, min_length
        self._folder = f"{folder}/length-{min_length}"
        attempt_dirs = [
            f"{self._folder}/{name}" for name in files.list_dir(spark, self._folder)
        ]
        self._homes = [
            path
            for path in attempt_dirs
            if files.is_write_complete(spark, f"{path}/repeats")
        ]
        self._levels_made_here: dict[int, str] = {}

    @property
    def batches(self) -> int:
        """The number of committed batches."""
        return len(self._homes)

    @property
    def levels(self) -> list[range]:
        """The batch id range of each level, oldest first. A level is stored with its last batch."""
        sizes = [
            1 << bit
            for bit in range(self.batches.bit_length())
            if self.batches >> bit & 1
        ]
        ends = [self.batches // size * size for size in sizes]
        return [range(end - size, end) for size, end in zip(sizes, ends)][::-1]

    def add(self, docs: DataFrame) -> int:
        """Index a new batch, record its duplicate spans, and return its batch id."""
        batch_id = self.batches
        batch_dir = f"{self._folder}/batch-{batch_id:08d}-{uuid.uuid4().hex}"
        batch_docs = prepare_texts(docs).select(lit(batch_id).alias("batch"), "*")
        texts = staged(batch_docs, f"{batch_dir}/texts")
        level_ids = [level[-1] for level in self.levels]
        compacted_ids = [
            level_id for level_id in level_ids if level_id >= batch_id & (batch_id + 1)
        ]
        with temporary_folder(self._spark, "suffixes") as scratch_dir:
            ties = self._merge(texts, level_ids, f"{batch_dir}/level")
            spans = self._repeats(
                ties, self._with("texts", range(batch_id), texts), scratch_dir
            )
            spans_agg = collect_list(struct("start", "length")).alias("spans")
            staged(spans.groupBy(*_DOCUMENT_KEY).agg(spans_agg), f"{batch_dir}/repeats")

        self._homes.append(batch_dir)
        self._levels_made_here[batch_id] = f"{batch_dir}/level"
        for level_id in self._levels_made_here.keys() & compacted_ids:
            files.remove_owned_folder(self._spark, self._levels_made_here.pop(level_id))
        return batch_id

    def cleaned(self, first_batch: int = 0) -> DataFrame:
        """Return ``batch, doc_id, n_bytes, removed, kept`` per document from ``first_batch`` on.

        ``removed`` lists the maximal removed spans as byte offsets. ``kept`` is binary because a
        span may end inside a multi-byte character.
        """
        batch_ids = range(first_batch, self.batches)
        if not batch_ids:
            return self._spark.createDataFrame([], _CLEANED_SCHEMA)
        texts = self._with("texts", batch_ids).join(
            self._with("repeats", batch_ids), _DOCUMENT_KEY, "left"
        )
        return _by_slices(texts, suffixes.without_spans, _CLEANED_SCHEMA)

    def _with(
        self, table: str, batches: list[int] | range, *extra_dfs: DataFrame
    ) -> DataFrame:
        paths = [f"{self._homes[batch_id]}/{table}" for batch_id in batches]
        stored_dfs = (
            [self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*paths)]
            if paths
            else []
        )
        return reduce(DataFrame.union, [*stored_dfs, *extra_dfs])

    def _merge(self, texts: DataFrame, level_ids: list[int], path: str) -> DataFrame:
        """Merge the new suffixes with the levels, write the new level, and return the ties.

        ``level_ids`` identifies each level by its last batch id. A single shuffle produces both
        outputs, so the ties are stored in the level's files as pages with non-null ``tied_bytes``.
        """
        batch_id, window_size = self.batches, self._window

        def build_sorted_runs(batches: Batches) -> Batches:
            for docs in batches:
                row_slices = slice_by_text_bytes(docs["text"], SLICE_BYTES // 8)
                suffix_chunks = [
                    suffixes.select_minimizer_suffixes(docs[row_slice], window_size)
                    for row_slice in row_slices
                ]
                yield paged(
                    sort_records(
                        np.concatenate(suffix_chunks, dtype=suffixes.SUFFIX_DTYPE)
                    )
                )

        def build_level_and_ties(sorted_suffixes: np.ndarray) -> pa.Table:
            level = paged(
                sorted_suffixes.compress(
                    sorted_suffixes["batch"] >= batch_id & (batch_id + 1)
                )
            )
            tied_suffixes = sort_records(
                suffixes.find_tied_suffixes(sorted_suffixes, batch_id, window_size)
            )
            ties = paged(tied_suffixes)
            mean_bytes_per_page = required_partitions(
                int(tied_suffixes["length"].sum()), len(ties)
            )
            ties = ties.append_column(
                "tied_bytes", pa.repeat(mean_bytes_per_page, len(ties))
            )
            return pa.concat_tables(
                map(pa.table, (level, ties)), promote_options="default"
            )

        with temporary_folder(self._spark, "runs") as scratch_dir:
            sorted_runs = staged(
                map_batches(texts, build_sorted_runs, PAGES_SCHEMA),
                f"{scratch_dir}/runs",
            )
            pages = self._with(
                "level", level_ids, sorted_runs.withColumn("tied_bytes", lit(None))
            )
            pages = pages.filter("tied_bytes IS NULL")
            level_and_ties = staged(
                merge_sorted_pages(
                    pages,
                    suffixes.SUFFIX_DTYPE,
                    build_level_and_ties,
                    _TABLE_SCHEMAS["level"],
                ),
                path,
            )
        return level_and_ties.filter("tied_bytes IS NOT NULL")

    def _repeats(
        self, ties: DataFrame, texts: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Return the spans that cover the duplicate windows in the new batch."""
        batch_id, window_size = self.batches, self._window
        num_partitions = required_partitions(
            ties.agg(F.sum("tied_bytes")).first()[0], _SPAN_BYTES_PER_TASK
        )
        num_partitions = max(
            num_partitions, self._spark.sparkContext.defaultParallelism
        )

        def compare_ties(bundles: pa.Table) -> pa.Table:
            results = [
                suffixes.compare_windows(rows, window_size)
                for rows in suffixes.iter_tie_batches(bundles)
            ]
            return pa.Table.from_batches(results)

        ties_by_doc = merge_sorted_pages(
            ties, suffixes.TIED_SUFFIX_DTYPE, suffixes.by_document, suffixes.TIES_SCHEMA
        )
        # Force a sort-merge join: duplicates compress so well that Spark would broadcast a large batch.
        texts_with_ties = texts.join(ties_by_doc.hint("merge"), _DOCUMENT_KEY)
        extract_spans = partial(suffixes.bundled_stretches, parts=num_partitions)
        candidate_spans = _by_slices(
            texts_with_ties, extract_spans, suffixes.SPANS_SCHEMA, 8 * SLICE_BYTES
        )
        spans_by_tie = staged(
            candidate_spans, f"{scratch_dir}/stretches"
        ).repartitionById(num_partitions, "part")
        is_new = col("batch") == batch_id
        is_pending = col("bytes").isNotNull()
        findings = map_groups(
            spans_by_tie, "part", compare_ties, suffixes.FINDINGS_SCHEMA
        ).filter(is_new | is_pending)
        findings = staged(findings, f"{scratch_dir}/findings")

        windows = staged(
            self._tied_windows(findings.filter(is_pending), scratch_dir),
            f"{scratch_dir}/tied",
        )
        position = struct(*_POSITION_KEY)
        position_aggs = F.min(position).alias("first"), F.max(position).alias("last")
        first_occurrences = (
            windows.groupBy("bytes").agg(*position_aggs).filter("first < last")
        )
        matched_windows = windows.filter(is_new).join(
            staged(first_occurrences, f"{scratch_dir}/firsts"), "bytes"
        )
        duplicate_windows = matched_windows.filter(position > col("first")).drop(
            "first", "last"
        )
        return findings.filter(~is_pending).unionByName(duplicate_windows)

    def _tied_windows(self, spans: DataFrame, scratch_dir: str) -> DataFrame:
        """Return the spans' candidate duplicate windows without materialising the others as rows."""
        window_size = self._window

        def build_hash_pages(batches: Batches) -> Batches:
            for rows in batches:
                for row_slice in slice_by_text_bytes(rows["bytes"], 4 * SLICE_BYTES):
                    yield paged(
                        sort_records(
                            suffixes.hash_windows(rows[row_slice], window_size)
                        )
                    )

        pages = staged(
            map_batches(spans, build_hash_pages, PAGES_SCHEMA), f"{scratch_dir}/windows"
        )
        tied_positions = merge_sorted_pages(
            pages,
            suffixes.WINDOW_DTYPE,
            suffixes.tied_windows,
            suffixes.WINDOW_POSITIONS_SCHEMA,
        )
        return spans.join(tied_positions.hint("merge"), _POSITION_KEY).select(
            *_DOCUMENT_KEY,
            (col("start") + col("shift")).alias("start"),
            lit(window_size).alias("length"),
            substring("bytes", col("shift") + 1, window_size).alias("bytes"),
        )


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 100, batches: int = 3
) -> DataFrame:
    """Deduplicate substrings across a corpus using a new index and roughly equal id-range batches.

    Batches are added in ascending id order. Returns ``SuffixIndex.cleaned`` without its ``batch``
    column. The result does not depend on ``batches``.
    """
    index = SuffixIndex(
        docs.sparkSession, scratch_folder(docs.sparkSession, "index"), min_length
    )
    quantiles = [i / batches for i in range(batches)]
    split_points = sorted(
        set(docs.agg(percentile_approx("doc_id", quantiles)).first()[0] or [])
    )[1:]
    doc_id = col("doc_id")
    for lower_bound, upper_bound in zip([None, *split_points], [*split_points, None]):
        remaining_docs = (
            docs if lower_bound is None else docs.filter(doc_id >= lower_bound)
        )
        index.add(
            remaining_docs
            if upper_bound is None
            else remaining_docs.filter(doc_id < upper_bound)
        )
    return index.cleaned().drop("batch")


def _by_slices(
    docs: DataFrame, step: Callable, schema: str, limit: int = SLICE_BYTES
) -> DataFrame:
    def apply_to_slices(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                step(batch[row_slice])
                for row_slice in slice_by_text_bytes(batch["text"], limit)
            )

    return map_batches(docs, apply_to_slices, schema)
