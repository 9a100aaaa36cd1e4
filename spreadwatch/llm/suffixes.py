"""Vectorized operations for the suffix index: suffix sampling, scanning and window comparison.

A *window* is a substring of the minimum length that counts as a duplicate. The *prefix* of a suffix
(the ``head`` field) is its first ``PREFIX_BYTES`` bytes. Each window selects its *minimizer*, the
suffix within it whose prefix has the smallest hash. Identical windows therefore select identical
prefixes, and adjacent windows usually select the same suffix. A suffix's *span* is the byte range
covered by the windows that selected it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from spreadwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    slice_by_size,
)
from spreadwatch.llm.words import joined

PREFIX_BYTES = 24

# Suffix record. Big-endian, so a bytewise sort orders by prefix and then by position.
_POSITION_TYPES = {"batch": "i4", "doc_id": "i8", "start": "i4", "length": "i4"}
_SUFFIX_FIELDS = [
    ("head", "u1", PREFIX_BYTES),
    *_POSITION_TYPES.items(),
    ("periodic", "?"),
]
SUFFIX_DTYPE = np.dtype(_SUFFIX_FIELDS).newbyteorder(">")

# Tied suffix record, sortable by position.
_TIE_FIELDS = [("tie", "u8"), ("partial", "?"), ("periodic", "?")]
TIED_SUFFIX_DTYPE = np.dtype([*_POSITION_TYPES.items(), *_TIE_FIELDS]).newbyteorder(">")

# Window record, sortable by hash. ``shift`` is the window's byte offset within its span.
WINDOW_DTYPE = np.dtype(
    [
        ("hash", "u8"),
        ("batch", "i4"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("shift", "i4"),
    ]
)

TIES_SCHEMA = "batch int, doc_id long, ties binary"
SPANS_SCHEMA = "part int, ties binary, bytes binary"
FINDINGS_SCHEMA = "batch int, doc_id long, start int, length int, bytes binary"
WINDOW_POSITIONS_SCHEMA = "batch int, doc_id long, start int, shift int"

_MAX_WINDOWS_PER_SPAN = 1024
_MAX_WINDOWS_PER_TIE = 256 * _MAX_WINDOWS_PER_SPAN


def select_minimizer_suffixes(docs: pa.RecordBatch, window_size: int) -> np.ndarray:
    """Return the minimizer suffixes of the texts, each with the position of its span.

    In periodic text, consecutive windows select different suffixes with the same prefix. These
    are merged into one record and flagged as ``periodic``.
    """
    data, offsets = to_byte_buffer(docs["text"])
    padded = np.concatenate((data, np.zeros(window_size, np.uint8)))
    minimizers = _find_minimizers(padded, window_size)
    has_windows = np.diff(offsets) >= window_size
    is_span_start = np.diff(minimizers, prepend=np.uint32(1 << 31)) != 0
    is_span_start[offsets[:-1][has_windows]] = True
    starts = np.flatnonzero(is_span_start[: len(data)])
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window_size <= offsets[doc_indices + 1]
    starts = starts[in_bounds]
    doc_indices = doc_indices[in_bounds]

    prefixes = sliding_window_view(padded, PREFIX_BYTES)[minimizers[starts]]
    chunk_ids = (starts - offsets[doc_indices]) // _MAX_WINDOWS_PER_SPAN
    run_starts, run_lengths = find_runs(doc_indices, chunk_ids, *prefixes.view("<u8").T)
    starts = starts[run_starts]
    doc_indices = doc_indices[run_starts]
    ends = np.minimum(
        np.append(starts, len(data))[1:] + window_size - 1, offsets[doc_indices + 1]
    )
    suffixes = np.empty(len(run_starts), SUFFIX_DTYPE)
    suffixes["head"], suffixes["periodic"] = prefixes[run_starts], run_lengths > 1
    suffixes["start"], suffixes["length"] = starts - offsets[doc_indices], ends - starts
    for name in ("batch", "doc_id"):
        suffixes[name] = docs[name].to_numpy()[doc_indices]
    return suffixes


def _find_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost prefix with the smallest hash in each window."""
    words64 = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    num_prefixes = len(data) - PREFIX_BYTES + 1
    keys = np.zeros(num_prefixes, np.uint64)
    for offset in range(0, PREFIX_BYTES, 8):
        keys += words64[offset : offset + num_prefixes]
        keys *= GOLDEN_RATIO_64
    keys.view("<u4")[::2] = np.arange(num_prefixes, dtype=np.uint32)
    covered = 1
    prefixes_per_window = window_size - PREFIX_BYTES + 1
    while covered < prefixes_per_window:
        step = min(covered, prefixes_per_window - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys.astype(np.uint32)


def find_tied_suffixes(
    ordered: np.ndarray, batch_id: int, window_size: int
) -> np.ndarray:
    """Return the suffixes in a sorted slice that may share a window with batch ``batch_id``.

    Adjacent suffixes with the same prefix form a ``tie`` group. A group is ``partial`` if the
    prefix may also occur outside it, because the run is at a slice boundary or was split for
    having too many windows.
    """
    starts, counts = find_runs(*np.ascontiguousarray(ordered["head"]).view("<u8").T)
    has_new_suffix = np.logical_or.reduceat(ordered["batch"] == batch_id, starts)
    is_candidate = has_new_suffix & ((counts > 1) | ordered["periodic"][starts])
    is_candidate[[0, -1]] = True
    starts = starts[is_candidate]
    counts = counts[is_candidate]
    tied = ordered.take(concat_ranges(starts, counts))
    run_offsets = lengths_to_offsets(counts)
    window_offsets = lengths_to_offsets(tied["length"] - (window_size - 1))
    chunk_ids = (
        window_offsets[:-1] - np.repeat(window_offsets[run_offsets[:-1]], counts)
    ) // _MAX_WINDOWS_PER_TIE
    is_partial = chunk_ids[run_offsets[1:] - 1] > 0
    is_partial[[0, -1]] = True
    tie_starts, tie_sizes = find_runs(lengths_to_segment_ids(counts), chunk_ids)
    tie_ids = joined(
        mix64(tied["doc_id"][tie_starts].astype("u8")),
        tied["start"][tie_starts].astype("u8"),
    )
    records = np.empty(len(tied), TIED_SUFFIX_DTYPE)
    records["tie"], records["partial"] = np.repeat(tie_ids, tie_sizes), np.repeat(
        is_partial, counts
    )
    for name in (*_POSITION_TYPES, "periodic"):
        records[name] = tied[name]
    return records


def by_document(ordered: np.ndarray) -> pa.RecordBatch:
    """Group tied suffixes, already sorted by position, into one row per document."""
    starts, _ = find_runs(ordered["batch"], ordered["doc_id"])
    keys = {
        name: ordered[name][starts].astype(_POSITION_TYPES[name])
        for name in ("batch", "doc_id")
    }
    return pa.record_batch(
        keys | {"ties": to_binary_array(ordered, np.append(starts, len(ordered)))}
    )


def bundled_stretches(docs: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """Pack the documents' ``ties`` and their span bytes into one row per target partition."""
    data, offsets = to_byte_buffer(docs["text"])
    records, record_offsets = to_byte_buffer(docs["ties"])
    tied = records.view(TIED_SUFFIX_DTYPE)
    starts = (
        np.repeat(offsets[:-1], np.diff(record_offsets) // TIED_SUFFIX_DTYPE.itemsize)
        + tied["start"]
    )
    partition_ids = (tied["tie"] % parts).astype(np.int32)
    order = np.argsort(partition_ids, kind="stable")
    tied = tied.take(order)
    starts = starts[order]
    partition_ids = partition_ids[order]
    lengths = tied["length"].astype(np.int64)
    span_bytes = (
        pa.LargeListViewArray.from_arrays(starts, lengths, data).flatten().to_numpy()
    )
    bounds = np.append(find_runs(partition_ids)[0], len(tied))
    packed = {
        "ties": to_binary_array(tied, bounds),
        "bytes": to_binary_array(span_bytes, lengths_to_offsets(lengths)[bounds]),
    }
    return pa.record_batch({"part": partition_ids[bounds[:-1]]} | packed)


def iter_tie_batches(packed_spans: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield one partition's spans as rows in small batches, never splitting a tie group."""
    columns = _to_native_columns(
        to_byte_buffer(packed_spans["ties"].combine_chunks())[0].view(TIED_SUFFIX_DTYPE)
    )
    data, _ = to_byte_buffer(packed_spans["bytes"].combine_chunks())
    spans = pa.record_batch(
        columns
        | {"bytes": to_binary_array(data, lengths_to_offsets(columns["length"]))}
    )
    order = np.argsort(columns["tie"])
    bounds = np.append(find_runs(columns["tie"][order])[0], len(order))
    for tie_slice in slice_by_size(
        np.add.reduceat(columns["length"][order], bounds[:-1]), SLICE_BYTES
    ):
        yield spans.take(order[bounds[tie_slice.start] : bounds[tie_slice.stop]])


def _to_native_columns(records: np.ndarray) -> dict[str, np.ndarray]:
    native_dtype = records.dtype.newbyteorder("=")
    return {
        name: records[name].astype(native_dtype[name]) for name in native_dtype.names
    }


def compare_windows(spans: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Find duplicate windows in a batch of whole tie groups by exact byte comparison.

    An output span with null ``bytes`` duplicates earlier text. A span with ``bytes`` holds windows
    that are first occurrences locally, but belong to a partial group and must still be compared
    with windows from other tasks.
    """
    spans = spans.sort_by(
        [(name, "ascending") for name in ("batch", "doc_id", "start")]
    )
    is_duplicate_span = _is_repeat(spans["bytes"])
    duplicates = spans.filter(is_duplicate_span)
    distinct = spans.filter(~is_duplicate_span)
    # The only distinct span of a non-partial group can contain duplicates only if it is periodic.
    _, tie_indices, tie_sizes = np.unique(
        distinct["tie"], return_inverse=True, return_counts=True
    )
    is_candidate = np.asarray(pc.or_(distinct["partial"], distinct["periodic"])) | (
        tie_sizes[tie_indices] > 1
    )
    if not is_candidate.any():
        return _build_findings_batch(duplicates, 0, duplicates["length"].to_numpy())
    distinct = distinct.filter(is_candidate)

    data, offsets = to_byte_buffer(distinct["bytes"])
    counts = np.diff(offsets) - window_size + 1
    span_indices = lengths_to_segment_ids(counts)
    shifts = concat_ranges(0, counts)
    windows = sliding_window_view(data, window_size)[offsets[span_indices] + shifts]
    is_duplicate_window = _is_repeat(
        to_binary_array(windows, np.arange(len(span_indices) + 1) * window_size)
    )
    run_starts, counts = find_runs(span_indices, is_duplicate_window)
    span_indices = span_indices[run_starts]
    shifts = shifts[run_starts]
    lengths = counts + window_size - 1
    is_duplicate_run = is_duplicate_window[run_starts]
    is_pending = ~is_duplicate_run & np.asarray(distinct["partial"])[span_indices]
    pending_bytes = data[
        concat_ranges((offsets[span_indices] + shifts)[is_pending], lengths[is_pending])
    ]
    pending_bytes = to_binary_array(
        pending_bytes, lengths_to_offsets(lengths[is_pending])
    )

    positions = distinct.select(["batch", "doc_id", "start"])
    return pa.concat_batches(
        [
            _build_findings_batch(duplicates, 0, duplicates["length"].to_numpy()),
            _build_findings_batch(
                positions.take(span_indices[is_duplicate_run]),
                shifts[is_duplicate_run],
                lengths[is_duplicate_run],
            ),
            _build_findings_batch(
                positions.take(span_indices[is_pending]),
                shifts[is_pending],
                lengths[is_pending],
                pending_bytes,
            ),
        ]
    )


def hash_windows(spans: pa.RecordBatch, window_size: int) -> np.ndarray:
    """Return the hash and position of every window in the spans' ``bytes``."""
    data, offsets = to_byte_buffer(spans["bytes"])
    counts = np.diff(offsets) - window_size + 1
    records = np.empty(counts.sum(), WINDOW_DTYPE)
    words64 = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    starts = concat_ranges(offsets[:-1], counts)
    word_offsets = (*range(0, window_size - 8, 8), window_size - 8)
    records["hash"] = reduce(
        joined, (words64[starts + offset] for offset in word_offsets)
    )
    records["shift"] = concat_ranges(0, counts)
    for name in ("batch", "doc_id", "start"):
        records[name] = np.repeat(spans[name].to_numpy(), counts)
    return records


def tied_windows(ordered: np.ndarray) -> pa.RecordBatch:
    """Return the windows in a sorted slice that share a hash or may match an adjacent slice."""
    _, counts = find_runs(ordered["hash"])
    is_candidate = counts > 1
    is_candidate[[0, -1]] = True
    return pa.record_batch(
        _to_native_columns(ordered[np.repeat(is_candidate, counts)])
    ).drop_columns("hash")


def _is_repeat(values: pa.Array) -> np.ndarray:
    """Flag duplicates of earlier values. Arrow assigns dictionary indices in first-seen order."""
    running_max = np.maximum.accumulate(values.dictionary_encode().indices.to_numpy())
    return np.diff(running_max, prepend=-1) == 0


def _build_findings_batch(
    positions: pa.RecordBatch,
    shifts: np.ndarray | int,
    lengths: np.ndarray,
    span_bytes: pa.Array | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "batch": positions["batch"],
            "doc_id": positions["doc_id"],
            "start": (positions["start"].to_numpy() + shifts).astype(np.int32),
            "length": lengths.astype(np.int32),
            "bytes": (
                pa.nulls(len(positions), pa.binary())
                if span_bytes is None
                else span_bytes
            ),
        }
    )


def without_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Remove each document's ``spans``. Return its original size, merged spans and kept bytes."""
    data, offsets = to_byte_buffer(docs["text"])
    spans = pc.list_flatten(docs["spans"])
    doc_indices = lengths_to_segment_ids(
        pc.list_value_length(docs["spans"]).fill_null(0).to_numpy()
    )
    starts = offsets[doc_indices] + spans.field("start").to_numpy()
    starts, ends = np.sort(starts), np.sort(starts + spans.field("length").to_numpy())
    run_starts, run_lengths = find_runs(
        doc_indices, np.cumsum(starts > np.roll(ends, 1))
    )
    doc_indices = doc_indices[run_starts]
    starts = starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]

    bounds = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [len(data)]))
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    removed_lengths = np.bincount(doc_indices, ends - starts, len(docs)).astype(
        np.int64
    )
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "batch": docs["batch"],
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(
                merged_spans, np.bincount(doc_indices, minlength=len(docs))
            ),
            "kept": to_binary_array(
                data[keep_mask], offsets - lengths_to_offsets(removed_lengths)
            ),
        }
    )
